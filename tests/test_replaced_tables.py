"""Tables that runs replace: one current version at one path, whatever happens half-way."""

import pytest
from pyspark.sql import functions as F

from hiercast.sources.replaced import current_slot, read_current, replace_table


def values(df):
    return sorted(r[0] for r in df.collect())


def test_each_run_replaces_the_table(spark, tmp_path):
    path = f"file://{tmp_path}/table"
    assert read_current(spark, path) is None
    for run in range(4):
        before = read_current(spark, path)
        assert values(replace_table(spark.range(run, run + 3), path)) == [run, run + 1, run + 2]
        assert values(read_current(spark, path)) == [run, run + 1, run + 2]
        if before is not None:  # a reader of the former version can finish
            assert values(before) == [run - 1, run, run + 1]


def test_a_version_may_build_on_the_one_before(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(2), path)
    for size in (4, 8):
        old = read_current(spark, path)
        assert replace_table(old.unionAll(old), path).count() == size


def test_a_failed_run_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(5), path)
    slot = current_slot(spark, path)
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        replace_table(broken, path)
    assert current_slot(spark, path) == slot
    assert values(read_current(spark, path)) == [0, 1, 2, 3, 4]
    assert values(replace_table(spark.range(1), path)) == [0]
