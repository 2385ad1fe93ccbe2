"""Tests for table storage, scratch space and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cupel import runtime
from cupel.sources.tables import (
    MAX_INCREMENTAL_VERSIONS,
    Lakehouse,
    overwrite_table,
    scan_table,
)
from cupel.sources.versions import list_superseded_versions
from tests.support import assert_same_rows, rows


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises, possibly after the others have been written."""
    return spark.range(0, 4, numPartitions=4).selectExpr(
        "if(id < 3, id, raise_error('disk full')) AS id"
    )


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_table_can_be_overwritten_with_rows_read_from_itself(spark, tmp_path, fmt):
    path = str(tmp_path)
    assert overwrite_table(spark.range(5), path, fmt) == 5
    assert (
        overwrite_table(scan_table(spark, path, fmt).filter("id < 2"), path, fmt) == 2
    )
    assert_same_rows(scan_table(spark, path, fmt), [(0,), (1,)])
    assert [
        Path(folder).name[:11] for folder in list_superseded_versions(spark, path)
    ] == ["v0000000001"]


def test_failed_write_keeps_previous_version_and_leaves_no_partial_files(
    spark, tmp_path
):
    overwrite_table(spark.range(1), str(tmp_path))
    files_before = sorted(tmp_path.rglob("part-*"))
    with pytest.raises(Exception, match="disk full"):
        overwrite_table(make_failing_df(spark), str(tmp_path))
    assert rows(scan_table(spark, str(tmp_path))) == [(0,)]
    assert sorted(tmp_path.glob("*/part-*")) == files_before


def test_uncommitted_version_is_never_read(spark, lake):
    lake.replace("silver", "t", spark.range(3))
    next(Path(lake.path("silver", "t")).glob("*/_SUCCESS")).unlink()
    assert not lake.has("silver", "t")
    with pytest.raises(FileNotFoundError):
        lake.read("silver", "t")
    assert rows(lake.publish("silver", "t", spark.range(1))) == [(0,)]


def test_catalog_table_resolves_to_latest_committed_version(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "a lake"), database="published")
    other_session = spark.newSession()
    for n_rows in (5, 2):
        lake.replace("bronze", "t", spark.range(n_rows))
        assert other_session.table("published.bronze_t").count() == n_rows
    with pytest.raises(Exception, match="disk full"):
        lake.replace("bronze", "t", make_failing_df(spark))
    assert_same_rows(other_session.table("published.bronze_t"), [(0,), (1,)])


def test_upserts_are_merged_on_read_until_compaction(spark, frame, tmp_path):
    lake = Lakehouse(spark, str(tmp_path), database="amended")
    unchanged_rows = [(2, "twice", None), (2, "twice", None), (None, "keyless", None)]
    lake.replace(
        "silver",
        "t",
        frame(
            "k int, v string",
            [(1, "a"), (1, "b"), *(row[:2] for row in unchanged_rows)],
        ),
    )
    for i in range(MAX_INCREMENTAL_VERSIONS + 1):
        assert not list_superseded_versions(spark, lake.path("silver", "t"))
        lake.amend("silver", "t", frame("k int, n int", [(1 + 2 * (i % 2), i)]), ["k"])
        if i in (2, MAX_INCREMENTAL_VERSIONS):
            for df in (lake.read("silver", "t"), spark.table("amended.silver_t")):
                assert_same_rows(df, [(1, None, i), (3, None, i - 1), *unchanged_rows])
    assert (
        len(list_superseded_versions(spark, lake.path("silver", "t")))
        == 1 + MAX_INCREMENTAL_VERSIONS
    )
    assert_same_rows(
        lake.read("silver", "t", version=2), [(1, None, 0), *unchanged_rows]
    )


def test_empty_table_preserves_schema(frame, lake):
    assert lake.replace("silver", "t", frame("a int, b string", [])) == 0
    assert lake.read("silver", "t").dtypes == [("a", "int"), ("b", "string")]


def test_unversioned_folders_can_be_previewed(spark, tmp_path):
    spark.range(9).withColumn("twice", F.col("id") * 2).write.parquet(
        str(tmp_path / "t")
    )
    preview_df = scan_table(spark, str(tmp_path / "t"), columns=["twice"], limit=2)
    assert (preview_df.columns, preview_df.count()) == (["twice"], 2)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, metrics = runtime.materialize_with_metrics(
        spark.range(4), F.sum("id").alias("total")
    )
    assert metrics == {"total": 6}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(cluster_session)


def test_concurrent_jobs_all_finish_before_the_first_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda n: results.append(6 // n), [0, 1, 2])
    assert sorted(results) == [3, 6]
