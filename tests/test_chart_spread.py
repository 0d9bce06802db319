"""Which region charts a video first, worked out by hand on made-up rows."""

from viewpulse.operators.charts import chart_spread


def test_spread_between_regions(spark):
    at = lambda cycle, minute=0: f"2024-07-01 {4 * cycle:02d}:{minute:02d}:00"
    rows = [
        (1, "US", at(1, 5), "x"), (1, "GB", at(1), "y"), (2, "GB", at(2), "x"), (2, "US", at(2), "y"), (3, "US", at(3), "x"),
        (1, "US", at(1, 5), "z"), (1, "GB", at(1), "z"), (1, "US", at(1, 5), "only"), (2, "JP", at(2), "other"), (2, "JP", at(2), None),
    ]
    top = spark.createDataFrame(rows, "cycle_id long, region string, fetched_at string, video_id string")
    found = {(r.region_a, r.region_b): tuple(r)[2:] for r in chart_spread(top.withColumn("fetched_at", top.fetched_at.cast("timestamp"))).collect()}
    assert found == {
        ("GB", "US"): (3, 1, 1, 1, 3 / 4, 0.0),
        ("GB", "JP"): (0, 0, 0, 0, 0.0, None),
        ("JP", "US"): (0, 0, 0, 0, 0.0, None),
    }
