"""Phases of steady growth in a video's views.

A video's days are divided where that explains its growth best: every further phase must lower
the error by a set share. The best division is found exactly, by dynamic programming over
one row of daily counts per video.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of this module

#: Divisions whose costs differ by less than this share of the whole error are equally good.
SAME = 1e-9


def phase_starts(days: np.ndarray, views: np.ndarray, penalty: float) -> list[int]:
    """The first row of every phase, for rows in order of their days."""
    length, gain = np.diff(days), np.diff(views)
    if (gain * length.sum() == gain.sum() * length).all():
        return [0]  # growth is steady throughout
    rate = gain / length - gain.sum() / length.sum()  # around the mean, so that sums of squares stay exact enough
    time, moved, square = (np.append(0, np.cumsum(x)) for x in (length, rate * length, rate**2 * length))
    n = len(gain)
    cost, phases, follower = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for i in reversed(range(n)):
        # the phase from row i ends at row i + 1, i + 2, ...; what follows is known already
        error = square[i + 1 :] - square[i] - (moved[i + 1 :] - moved[i]) ** 2 / (time[i + 1 :] - time[i])
        total = error / square[-1] + penalty + cost[i + 1 :]
        best = np.flatnonzero(total <= total.min() + SAME)
        end = i + 1 + best[phases[i + 1 :][best].argmin()]  # the fewest phases, then the earliest next start
        cost[i], phases[i], follower[i] = total[end - i - 1], phases[end] + 1, end
    starts = [0]
    while follower[starts[-1]] < n:
        starts.append(int(follower[starts[-1]]))
    return starts


def view_growth_phases(daily: DataFrame, penalty: float = 0.05) -> DataFrame:
    """One row per phase of a video, in time order; each begins on the day the previous one ends.

    daily has one row per video and day. Rows without a view count are left out, as are
    videos with fewer than two rows.
    """
    def divide(days: pd.Series, views: pd.Series) -> pd.Series:
        return pd.Series([phase_starts(d.astype(np.int64), v.astype(np.int64), penalty) for d, v in zip(days, views)])

    starts_of = F.pandas_udf(divide, "array<int>")
    rows = daily.where(F.col("view_count").isNotNull()).groupBy("video_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "view_count"))).alias("rows")  # one for each day of the video
    )
    rows = rows.where(F.size("rows") > 1)
    rows = rows.withColumn("starts", starts_of(F.transform("rows", lambda r: F.unix_date(r["day"])), F.col("rows.view_count")))
    phases = rows.select("video_id", "rows", "starts", F.posexplode("starts").alias("at", "first"))
    last = F.coalesce(F.get("starts", F.col("at") + 1), F.size("rows") - 1)
    phases = phases.select("video_id", "at", F.get("rows", "first").alias("a"), F.get("rows", last).alias("b"))
    gained = F.col("b.view_count") - F.col("a.view_count")
    return phases.select(
        "video_id", (F.col("at") + 1).alias("phase"), F.col("a.day").alias("start_day"), F.col("b.day").alias("end_day"),
        gained.alias("views_gained"), (gained / F.datediff("b.day", "a.day")).alias("views_per_day"),
    )
