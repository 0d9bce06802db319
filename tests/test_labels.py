"""The nine-row labelling example: weighted edges, tied and falling peaks, the q75 boundary."""

from viewpulse.operators.labels import bucket_edges, trend_labels
from viewpulse.sources.schemas import STATISTICS_SCHEMA, VIDEO_SCHEMA

PUB = "2024-01-01T00:00:00Z"
SNAPS = {
    "A": [(0, 50), (1, 100), (2, 100)],
    "B": [(0, 200), (3, 150)],
    "C": [(2, 300)],
    "D": [(1, 400)],
    "E": [(4, 500)],
    "F": [(9, 1000)],
}
WANT = {
    "A": (100, 1, 0, "Standard"),
    "B": (200, 0, 0, "Standard"),
    "C": (300, 2, 0, "Popular"),
    "D": (400, 1, 1, "Popular"),
    "E": (500, 4, 1, "High-Performing"),
    "F": (1000, 9, 1, "Viral"),
}


def _video(vid, published=PUB):
    row = {c: None for c in VIDEO_SCHEMA.fieldNames()}
    row.update(video_id=vid, published_at=published)
    return tuple(row[c] for c in VIDEO_SCHEMA.fieldNames())


def _tables(spark, extra_videos=(), extra_snaps=()):
    videos = [_video(v) for v in SNAPS] + list(extra_videos)
    snaps = [(v, f"2024-01-{1 + d:02d}T06:00:00.000000", n, 0, 0) for v, rows in SNAPS.items() for d, n in rows]
    return spark.createDataFrame(videos, VIDEO_SCHEMA), spark.createDataFrame(snaps + list(extra_snaps), STATISTICS_SCHEMA)


def test_labels_of_the_example(spark):
    v, s = _tables(spark)
    got = {r.video_id: (r.peak_view_count, r.days_to_peak, r.will_trend, r.performance_bucket)
           for r in trend_labels(v, s).collect()}
    assert got == WANT
    edges = [r.edge for r in bucket_edges(v, s).orderBy("q").collect()]
    assert edges == [100.0, 200.0, 400.0, 600.0, 1000.0]


def test_noise_changes_nothing(spark):
    # Made-up noise rows: a video without snapshots, an orphan snapshot and an unparsable fetch time.
    v, s = _tables(
        spark,
        extra_videos=[_video("G")],
        extra_snaps=[("orphan", "2024-01-02T00:00:00.000000", 10**9, 0, 0), ("A", "2024-02-30", 10**9, 0, 0)],
    )
    got = {r.video_id: (r.peak_view_count, r.days_to_peak, r.will_trend, r.performance_bucket)
           for r in trend_labels(v, s).collect()}
    assert got == WANT


def test_peak_is_at_least_every_count(spark, sf01):
    from viewpulse.plans.features import peak_view_count

    bad = peak_view_count(spark, sf01).where("view_count > peak_view_count").count()
    assert bad == 0
