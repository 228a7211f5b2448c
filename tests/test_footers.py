"""Tests for row count upper bounds from Parquet footers, with a fallback to a full count."""

import pytest
from pyspark.sql import functions as F

from spanhouse.sources.footers import row_count_upper_bound


def write_and_read_parquet(spark, directory, num_rows, num_files):
    path = str(directory / "a 100% odd name")
    spark.range(0, num_rows, 1, num_files).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(("count", "files"), [(0, 1), (100, 3), (100, 20)])
def test_filters_and_projections_are_bounded_without_scanning_data(
    spark, tmp_path, count, files
):
    df = write_and_read_parquet(spark, tmp_path, count, files)
    fail_on_scan_df = df.filter(F.assert_true(F.col("id") < 0).isNull())
    assert row_count_upper_bound(df) == count
    assert (
        row_count_upper_bound(fail_on_scan_df.select(F.col("id") + 1).union(df))
        == 2 * count
    )


def test_falls_back_to_count_when_plan_can_add_rows(spark, tmp_path):
    df = write_and_read_parquet(spark, tmp_path, 10, 2)
    exploded_df = df.select("id", F.explode(F.lit([1, 2, 3]))).select("id")
    assert (
        row_count_upper_bound(exploded_df)
        == row_count_upper_bound(df.join(exploded_df, "id"))
        == 30
    )
    assert row_count_upper_bound(df.union(spark.range(5))) == 15


def test_falls_back_to_count_for_files_without_footers(spark, tmp_path):
    spark.range(7).write.csv(str(tmp_path / "numbers"))
    assert (
        row_count_upper_bound(spark.read.csv(str(tmp_path / "numbers"), "id long")) == 7
    )
