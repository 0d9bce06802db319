"""Charts, channels, views and tags through time: hand-worked cases and plain versions, on made-up rows."""

import itertools
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest

from viewpulse.operators import chart_runs as runs
from viewpulse.operators import growth, history, tag_influence, trending_days
from viewpulse.plans import history as plans

START = datetime(2024, 7, 1)
TOP = "region string, video_id string, fetched_at timestamp, rank int"


def chart(spark, pages: dict[str, list[str | None]], hours: int = 4):
    """Pages of each region, `hours` apart; each letter is a listed video and None a page that was not polled."""
    rows = [(r, v, START + timedelta(hours=hours * i), n) for r, p in pages.items() for i, ids in enumerate(p) for n, v in enumerate(ids or "", 1)]
    return spark.createDataFrame(rows + [("US", None, START, 9), ("US", "x", None, 9)], TOP)


def test_runs_end_with_a_page_that_lacks_the_video(spark):
    top = chart(spark, {"US": ["ab", "ba", "b", None, "ab", "b", "b", "a"], "GB": ["a"]})
    for missed, expected in {
        0: {("US", "a", 0): (2, 1, 4.0, False), ("US", "a", 16): (1, 1, 0.0, False), ("US", "a", 28): (1, 1, 0.0, True), ("US", "b", 0): (6, 1, 24.0, False)},
        1: {("US", "a", 0): (3, 1, 16.0, False), ("US", "a", 28): (1, 1, 0.0, True), ("US", "b", 0): (6, 1, 24.0, True)},
        2: {("US", "a", 0): (4, 1, 28.0, True), ("US", "b", 0): (6, 1, 24.0, True)},
    }.items():
        found = runs.chart_runs(top.union(top), missed).collect()
        found = {(r.region, r.video_id, (r.first_seen - START).total_seconds() / 3600): (r.pages, r.best_rank, r.hours, r.ongoing) for r in found}
        assert found == {("GB", "a", 0): (1, 1, 0.0, True)} | expected


def test_survival_counts_runs_still_going_on(spark):
    lasting = [(0, False), (0, False), (1, False), (1, True), (3, False), (5, True)]
    rows = [("US", float(24 * d + 5), o) for d, o in lasting]
    found = runs.chart_survival(spark.createDataFrame(rows, "region string, hours double, ongoing boolean")).orderBy("days").collect()
    assert [tuple(r)[1:5] for r in found] == [(0, 6, 2, 0), (1, 4, 1, 1), (3, 2, 1, 0), (5, 1, 0, 1)]
    assert [r.survival for r in found] == pytest.approx([4 / 6, 4 / 6 * 3 / 4, 4 / 6 * 3 / 4 / 2, 4 / 6 * 3 / 4 / 2])


def test_shared_time_against_every_pair_of_runs(spark):
    rng = np.random.default_rng(1)
    rows = []
    for region, video in itertools.product(["BR", "GB", "US"], "abc"):
        borders = np.sort(rng.choice(2000, 12, replace=False)).tolist()  # runs of up to several weeks
        rows += [(region, video, START + timedelta(hours=a), START + timedelta(hours=b)) for a, b in zip(borders[::2], borders[1::2])]
    rows.append(("JP", "a", START, START))
    expected, totals = defaultdict(float), Counter()
    for r, _, a, b in rows:
        totals[r] += (b - a).total_seconds() / 3600
    for (r, v, a, b), (s, w, c, d) in itertools.product(rows, rows):
        if r < s and v == w:
            expected[r, s] += max((min(b, d) - max(a, c)).total_seconds() / 3600, 0)
    frame = spark.createDataFrame(rows, "region string, video_id string, first_seen timestamp, last_seen timestamp")
    found = {(r.region_a, r.region_b): r for r in runs.shared_chart_time(frame).collect()}
    assert len(found) == 6 and found["GB", "JP"].videos == found["GB", "JP"].shared_hours == 0
    for (a, b), r in found.items():
        assert r.shared_hours == pytest.approx(expected[a, b]) and (r.hours_a, r.hours_b) == pytest.approx((totals[a], totals[b]))
        assert r.overlap == pytest.approx(expected[a, b] / (totals[a] + totals[b] - expected[a, b]))


def test_report_has_every_subtotal(spark):
    top = chart(spark, {"US": ["aab", "a"], "GB": ["c", "a"]}, hours=7 * 24)
    categories = spark.createDataFrame([("a", "10"), ("b", None), ("unseen", "7")], "video_id string, category_id string")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in trending_days.trend_report(top, categories).collect()}
    first, second = date(2024, 7, 1), date(2024, 7, 8)
    assert found[None, None, None, True, True, True] == (3, 6, 1)
    assert found["US", "10", first, False, False, False] == (1, 2, 1)
    assert found["US", None, first, False, False, False] == (1, 1, 3)
    assert found[None, None, None, True, False, True] == (2, 2, 1)  # unknown categories
    assert found["US", None, None, False, True, True] == (2, 4, 1)
    assert found[None, "10", second, True, False, False] == (1, 2, 1)
    assert sum(n for k, (_, n, _) in found.items() if not any(k[3:])) == 6


def test_distinct_videos_over_any_days(spark, sf01, workdir):
    top = plans.top_trending(spark, sf01)
    seen = defaultdict(set)
    for r in top.where("video_id is not null").collect():
        seen[r.region, r.fetched_at.date()].add(r.video_id)
    found = plans.rolling_distinct_trending(spark, sf01, days=28, summaries=f"{workdir}/days").collect()
    spans = {r: [d for s, d in seen if s == r] for r, _ in seen}
    assert len(found) == sum((max(d) - min(d)).days + 1 for d in spans.values())
    for r in found:
        exact = set().union(*(seen.get((r.region, r.day - timedelta(days=i)), set()) for i in range(28)))
        assert r.estimated_videos == pytest.approx(len(exact), rel=0.05)
    # summaries of the same pages change nothing, and answer other questions
    again = plans.rolling_distinct_trending(spark, sf01, days=28, summaries=f"{workdir}/days")
    assert sorted(again.collect()) == sorted(found)
    whole = trending_days.distinct_between(spark.read.parquet(f"{workdir}/days"), "2000-01-01", "2100-01-01")
    for r in whole.collect():
        assert r.estimated_videos == pytest.approx(len(set().union(*(v for (s, _), v in seen.items() if s == r.region))), rel=0.05)


def test_facts_as_of_a_moment(spark):
    rng = np.random.default_rng(2)
    moment = lambda n: START + timedelta(hours=int(n))
    facts = {("hot", int(h)): i for i, h in enumerate(rng.choice(900, 60, replace=False))} | {("rare", 500): 99}
    events = [("hot", moment(h)) for h in rng.integers(0, 1000, 2000)] + [("rare", moment(499)), ("rare", moment(500)), ("none", moment(1)), (None, moment(1))]
    found = history.as_of(
        spark.createDataFrame(events, "key string, at timestamp"), "at",
        spark.createDataFrame([(k, moment(h), v) for (k, h), v in facts.items()], "key string, since timestamp, value int"), "since", "key", "value",
    )
    newest = lambda k, at: max(((h, v) for (f, h), v in facts.items() if f == k and moment(h) <= at), default=(0, None))[1]
    assert Counter(map(tuple, found.collect())) == Counter((k, at, newest(k, at)) for k, at in events)


def plain_phases(rows, penalty):
    """The best of all divisions, in exact fractions."""
    n = len(rows) - 1
    step = [((b[0] - a[0]), (b[1] - a[1])) for a, b in zip(rows, rows[1:])]

    def error(i, j):
        mean = Fraction(sum(g for _, g in step[i:j]), sum(d for d, _ in step[i:j]))
        return sum(d * (Fraction(g, d) - mean) ** 2 for d, g in step[i:j])

    if error(0, n) == 0:
        return [0]
    ways = [(0, *c) for k in range(n) for c in itertools.combinations(range(1, n), k)]
    cost = lambda w: sum(error(i, j) for i, j in zip(w, [*w[1:], n])) / error(0, n) + Fraction(str(penalty)) * len(w)
    return list(min(ways, key=lambda w: (cost(w), len(w), w)))


def test_best_phases_of_all():
    rng = np.random.default_rng(3)
    for n in range(2, 9):
        for _ in range(40):
            days, views = np.cumsum(rng.integers(1, 4, n)), np.cumsum(rng.integers(0, 4, n) * 10 ** rng.integers(0, 9))
            for penalty in (0.05, 0.25):
                expected = plain_phases(list(zip(days.tolist(), views.tolist())), penalty)
                assert growth.phase_starts(days, views, penalty) == expected, (days, views, penalty)


def test_phases_follow_each_other(spark):
    day = lambda n: date(2024, 7, n)
    rows = [("a", day(n), v) for n, v in [(1, 0), (2, 10), (4, 30), (5, 1030), (6, 2030)]] + [("a", day(3), None), ("b", day(1), 5), ("c", day(1), 7), ("c", day(9), 7)]
    found = growth.view_growth_phases(spark.createDataFrame(rows, "video_id string, day date, view_count long"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, day(1), day(4), 30, 10.0), ("a", 2, day(4), day(6), 2000, 1000.0), ("c", 1, day(1), day(9), 0, 0.0),
    ]


def test_leading_tags_solve_the_equation(spark):
    rng = np.random.default_rng(4)
    videos = []
    for i in range(150):
        tags = "|".join(rng.choice(list("abcdefghij"), rng.integers(0, 4)))
        videos.append((f"v{i:03d}", f"c{i % 4}" if i % 9 else None, f"2024-07-{1 + i % 28:02d}" if i % 11 else "soon", f" {tags.upper()} |"))
    frame = spark.createDataFrame(videos + [("z", "alone", "2024-07-01", "only")], "video_id string, channel_id string, published_at string, tags string")
    owned, names, steps = defaultdict(list), {"only"}, Counter()
    for v, c, at, tags in videos:
        if c and at != "soon":
            own = {t.strip().lower() for t in tags.split("|")} - {""}
            owned[c].append((at, v, own))
            names |= own
    for uploads in owned.values():
        for (_, _, a), (_, _, b) in itertools.pairwise(sorted(uploads, key=lambda u: u[:2])):
            steps.update(itertools.product(a, b - a))
    names = sorted(names)
    w = np.array([[steps[a, b] for b in names] for a in names], float)
    whole, n = w.sum(axis=0), len(names)
    share = np.where(whole > 0, w / np.maximum(whole, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))
    found = {r.tag: r for r in tag_influence.leading_tags(frame).collect()}
    assert sorted(found) == names and sum(r.score for r in found.values()) == pytest.approx(1)
    assert [found[t].score for t in names] == pytest.approx(exact.tolist(), rel=1e-8)
    assert [found[t].leads_into for t in names] == (w > 0).sum(axis=1).tolist()


def test_leading_tags_go_over_the_network_a_few_times_only(spark, monkeypatch):
    videos = [(f"v{i:02d}", "c", f"2024-07-{1 + i:02d}", "abcd"[i % 4]) for i in range(17)]
    frame = spark.createDataFrame(videos, "video_id string, channel_id string, published_at string, tags string")
    join, passes = type(frame).join, []
    monkeypatch.setattr(type(frame), "join", lambda self, other, on=None, how=None: (passes.append(on), join(self, other, on, how))[1])
    found = tag_influence.leading_tags(frame).collect()
    assert [r.score for r in found] == pytest.approx([0.25] * 4) and passes.count("next_tag") < 30
