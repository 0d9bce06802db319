"""A rebuild gives what the legacy import and a replay of the cycles, one after another, give."""

import pytest
from pyspark.sql import functions as F

from tests.test_ingest_cycle import TABLE
from viewpulse.plans.common import Tables
from viewpulse.plans.rebuild import rebuild_from_sources
from viewpulse.sources.tables import NAMES, read_corpus, read_features, table_path


@pytest.fixture(scope="module")
def rebuilt(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("rebuilt") / "tables")
    return root, sorted(rebuild_from_sources(spark, sf001, root).collect())


def rows(frame):
    return sorted(frame.collect(), key=str)


def test_publishes_features_and_corpus(spark, rebuilt):
    root, found = rebuilt
    labelled = [r for r in found if r.will_trend is not None]
    features = read_features(spark, f"{root}/features")
    assert len(features.columns) == 45 and features.select("video_id").distinct().count() == len(labelled)
    assert read_corpus(spark, f"{root}/corpus").count() >= len(labelled)
    assert sum(r.snapshots for r in found) <= Tables(spark, root).statistics().count()
    with pytest.raises(ValueError):
        rebuild_from_sources(spark, root, root)


def test_order_of_landing_does_not_matter(spark, sf001, rebuilt, workdir):
    for name in (NAMES.legacy_master, NAMES.legacy_daily, NAMES.lexicon):
        spark.read.parquet(table_path(sf001, name)).write.parquet(table_path(workdir, name))
    for name in TABLE.values():  # responses land backwards, each of them twice
        landed = spark.read.parquet(table_path(sf001, name))
        late = landed.union(landed).withColumn("landed_at", F.lit("2030-01-01").cast("timestamp") - (F.col("landed_at") - F.lit("2024-01-01").cast("timestamp")))
        late.repartitionByRange(3, "landed_at").write.parquet(table_path(workdir, name))
    assert sorted(rebuild_from_sources(spark, workdir, f"{workdir}/tables").collect()) == rebuilt[1]
