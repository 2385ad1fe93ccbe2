"""Tests that ``map_shards`` processes each shard in full and in isolation, regardless of the task count."""

import pytest

from cupel.llm.arrays import map_shards
from tests.support import assert_same_rows


@pytest.mark.parametrize(("max_tasks", "n_tasks"), [(3, 3), (100, 20)])
def test_each_shard_is_processed_once_across_batches(
    spark, monkeypatch, max_tasks, n_tasks
):
    monkeypatch.setattr("cupel.llm.arrays.MAX_SHARD_TASKS", max_tasks)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def collect_ids(batches):
        yield {
            "ids": [
                sorted(
                    row_id for batch in batches for row_id in batch["id"].to_pylist()
                )
            ]
        }

    actual = map_shards(
        session.range(200).selectExpr("id", "int(id % 20) AS shard"),
        "ids array<long>",
        collect_ids,
        20,
    )
    assert_same_rows(actual, [(list(range(shard, 200, 20)),) for shard in range(20)])
    assert actual.selectExpr("spark_partition_id()").distinct().count() == n_tasks
