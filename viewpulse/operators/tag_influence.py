"""Tags that lead into other tags, ranked by influence over the whole tag network."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.timefmt import parse_utc
from viewpulse.operators.history import with_previous
from viewpulse.operators.reports import video_tags
from viewpulse.session import stored

#: The share of its influence that a tag gets from the tags it leads into.
DAMPING = 0.85
#: Steps after which the scores go on from the best mix of all of them, which takes far fewer steps in all than
#: going on from the last; and the relative change in a step at which scores count as settled.
STEPS, SETTLED = 8, 1e-11


def tag_steps(videos: DataFrame) -> DataFrame:
    """One row (tag, next_tag, n): how often a channel's next video takes up next_tag after one with tag."""
    published = videos.select("video_id", "channel_id", parse_utc(F.col("published_at")).alias("published_at"))
    tags = video_tags(videos).groupBy("video_id").agg(F.collect_list("tag").alias("tags"))
    uploads = published.where("channel_id is not null and published_at is not null").join(tags, "video_id", "left")
    uploads = uploads.withColumn("tags", F.coalesce("tags", F.array().cast("array<string>")))
    uploads = with_previous(uploads, "published_at", "channel_id", "tags", "video_id")
    fresh = uploads.select(F.col("previous_tags").alias("earlier"), F.explode(F.array_except("tags", "previous_tags")).alias("next_tag"))
    steps = fresh.select(F.explode("earlier").alias("tag"), "next_tag")
    return steps.groupBy("tag", "next_tag").agg(F.count("*").alias("n"))


def best_mix(scores: DataFrame) -> np.ndarray:
    """Weights, with a sum of 1, by which the changes of all steps (x0 to x1, x1 to x2, ...) cancel out best."""
    changes = [F.col(f"x{k + 1}") - F.col(f"x{k}") for k in range(STEPS)]
    sums = scores.agg(*(F.sum(a * b) for a in changes for b in changes)).first()
    products = np.array(sums, float).reshape(STEPS, STEPS)
    shift = np.diff(np.eye(STEPS), axis=0).T  # moves weight from a step to the next one
    moved = np.linalg.lstsq(shift.T @ products @ shift, -shift.T @ products[:, -1], rcond=1e-13)[0]
    return np.eye(STEPS)[-1] + shift @ moved


def leading_tags(videos: DataFrame) -> DataFrame:
    """One row (tag, leads_into, score) per tag of videos with a channel and a publication time.

    A tag scores high if channels took it up before other tags that score high: every tag shares
    its score among the tags that led into it. Scores sum to 1.
    """
    dated = videos.where(F.col("channel_id").isNotNull() & parse_utc(F.col("published_at")).isNotNull())
    tags = stored(video_tags(dated).select("tag").distinct(), "tags")
    steps = stored(tag_steps(videos), "tag-steps")
    led = steps.groupBy("next_tag").agg(F.sum("n").alias("all"))
    shares = stored(steps.join(led, "next_tag").select("tag", "next_tag", (F.col("n") / F.col("all")).alias("share")), "tag-shares")

    # What tags without predecessors pass on goes to all tags alike. That only scales the scores, so
    # it is left out here, and the scores are brought to a sum of 1 at the end.
    start, plain, least, settled = tags.withColumn("x0", F.lit(1.0)), None, np.inf, False
    while not settled:
        scores = start
        for j in range(STEPS):
            last, following = F.col(f"x{j}"), F.col(f"x{j + 1}")
            passed = shares.join(scores.select(F.col("tag").alias("next_tag"), last.alias("score")), "next_tag")
            passed = passed.groupBy("tag").agg(F.sum(F.col("share") * F.col("score")).alias("passed"))
            scores = scores.join(passed, "tag", "left").withColumn(f"x{j + 1}", 1 + DAMPING * F.coalesce("passed", F.lit(0.0)))
            scores = stored(scores.drop("passed"), "tag-scores")
            total, change = (x or 0.0 for x in scores.agg(F.sum(following), F.sum(F.abs(following - last))).first())
            settled = change <= SETTLED * total
            if settled or change > least:
                break
            least = np.inf
        if settled:
            scores = scores.select("tag", following.alias("score"))
        elif j + 1 < STEPS:  # the mix was further off than the scores it was made of
            start, least = plain, np.inf
        else:
            plain, least = scores.select("tag", following.alias("x0")), change
            start = scores.select("tag", sum(float(w) * F.col(f"x{k + 1}") for k, w in enumerate(best_mix(scores))).alias("x0"))
    onward = steps.groupBy("tag").agg(F.count("*").alias("leads_into"))
    found = scores.join(onward, "tag", "left")
    return found.select("tag", F.coalesce("leads_into", F.lit(0)).cast("long").alias("leads_into"), (F.col("score") / F.lit(total or 1.0)).alias("score"))
