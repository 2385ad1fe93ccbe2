"""Tests for physical plan properties that matter on a cluster: skew handling, scans and shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from cupel.marketplace import MARKETPLACE, ORDER_ITEMS, ORDER_REVIEWS, ORDERS
from cupel.operators.comparison import diff_rows
from cupel.operators.duplicates import duplicate_rows
from cupel.operators.joins import (
    mark_known,
    salted_join,
    two_sided_salted_join,
    skew_safe_join,
)
from cupel.queries import catalog
from cupel.runtime import materialize
from cupel.sources.text_tables import TextTables
from cupel.streaming.inbox import read_parquet_stream
from cupel.streaming.ingestion import SilverItems
from cupel.streaming.orders import OrderReviewJoin
from tests.support import get_final_plan

N_ROWS = 60_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with lowered size thresholds so that small inputs get cluster-scale plans."""
    session = spark.newSession()
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "16",
        "spark.sql.shuffle.partitions": "32",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_skewed_df(session, payload: str, hot_key: str = "0"):
    """Return a DataFrame in which a third of the rows share one hot key."""
    keyed_df = session.range(0, N_ROWS, numPartitions=16).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS k"
    )
    return keyed_df.selectExpr("k", f"md5(string({payload})) AS v")


def max_rows_per_task(df) -> int:
    task_counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max(F.struct("*"))
    )
    return max(row.n for row in task_counts_df.collect())


@pytest.mark.parametrize(
    "join",
    [
        pytest.param(
            lambda df: skew_safe_join(df, df.groupBy("k").count(), ["k"]),
            id="grouped_lookup",
        ),
        pytest.param(lambda df: mark_known(df, df, "k", "known"), id="mark_known"),
        pytest.param(lambda df: duplicate_rows(df, ["k"]), id="duplicate_rows"),
    ],
)
def test_join_distributes_hot_key_across_tasks(session, join):
    assert max_rows_per_task(join(make_skewed_df(session, payload="id"))) < N_ROWS / 10


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_distributes_identical_rows_across_tasks(session, hot_key):
    skewed_df = make_skewed_df(session, payload="k", hot_key=hot_key)
    lookup_df = skewed_df.groupBy("k").count()
    assert max_rows_per_task(skew_safe_join(skewed_df, lookup_df, ["k"])) > N_ROWS / 3
    assert max_rows_per_task(salted_join(skewed_df, lookup_df, ["k"])) < N_ROWS / 10


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_salted_join_matches_plain_join(session, how, key_type):
    skewed_df = make_skewed_df(session, payload="k")
    lookup_df = session.range(3000).selectExpr(
        f"CAST(nullif(id DIV 2, 5) AS {key_type}) AS k", "id AS entry"
    )
    assert diff_rows(
        skewed_df.join(lookup_df, "k", how),
        salted_join(skewed_df, lookup_df, ["k"], how),
    ).isEmpty()


def test_two_sided_salted_join_matches_plain_join(session, monkeypatch):
    monkeypatch.setattr("cupel.operators.joins._SAMPLE_SHARE", 1.0)
    left_df, right_df = (
        session.range(300).selectExpr(
            f"elt(int(id % 3) + 1, 'both', '{side}', string(id)) AS k",
            f"id % 9 AS {side}_v",
        )
        for side in ("left", "right")
    )
    left_df = left_df.union(session.sql("VALUES ('right', 1), (NULL, 1)"))
    assert diff_rows(
        left_df.join(right_df, "k"), two_sided_salted_join(left_df, right_df, ["k"])
    ).isEmpty()


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_salted_join_distributes_hot_key_from_single_partition(session, key_type):
    skewed_df = materialize(make_skewed_df(session, payload="k").orderBy("k"))
    lookup_df = session.range(N_ROWS).selectExpr(
        f"CAST(id AS {key_type}) AS k", "id AS entry"
    )
    assert max_rows_per_task(skewed_df) >= N_ROWS / 3
    assert max_rows_per_task(salted_join(skewed_df, lookup_df, ["k"])) < N_ROWS / 10


def test_salt_assignment_is_independent_of_row_order_within_partitions(session):
    skewed_df = make_skewed_df(session, payload="id % 7")
    lookup_df = session.range(N_ROWS).toDF("k")
    asc_df, desc_df = (
        salted_join(
            skewed_df.sortWithinPartitions(sort_order),
            lookup_df,
            ["k"],
            "inner",
            source=skewed_df,
        ).withColumn("task", F.spark_partition_id())
        for sort_order in (F.asc("v"), F.desc("v"))
    )
    assert diff_rows(materialize(asc_df), materialize(desc_df)).isEmpty()


@pytest.mark.parametrize(
    "hot_table", [ORDER_ITEMS, ORDERS, ORDER_REVIEWS], ids=lambda spec: spec.name
)
def test_stream_distributes_key_that_becomes_hot_in_second_batch(
    session, tmp_path, hot_table
):
    def make_df(spec, keys_df):
        values = (
            F.col("k").cast("string") if "_id" in name else F.lit("2025-01-01")
            for name in spec.columns
        )
        return keys_df.select(*values).toDF(*spec.columns)

    all_keys_df = session.range(N_ROWS).toDF("k")
    if hot_table is ORDER_ITEMS:
        job = SilverItems(
            session,
            str(tmp_path),
            TextTables(session, MARKETPLACE, lambda spec: make_df(spec, all_keys_df)),
        )
        specs, output = [ORDER_ITEMS], job.silver
    else:
        job = OrderReviewJoin(session, str(tmp_path))
        specs, output = [ORDERS, ORDER_REVIEWS], job.pairs
    for batch in (
        [(spec, all_keys_df) for spec in specs],
        [(hot_table, make_skewed_df(session, payload="k").orderBy("k"))],
    ):
        for spec, keys_df in batch:
            make_df(spec, keys_df).write.parquet(
                f"{tmp_path}/{spec.name}", mode="append"
            )
        job.run(
            *(
                read_parquet_stream(
                    session, f"{tmp_path}/{spec.name}", spec.text_schema
                )
                for spec in specs
            )
        )
    rows_per_task = [
        n for _, n in output.read([1]).groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == N_ROWS and max(rows_per_task) < N_ROWS / 10


@pytest.mark.parametrize(
    "name",
    ["locations_by_zip", "order_time_ranges", "repeated_item_keys", "review_key_check"],
)
def test_plan_has_single_scan_partial_aggregation_and_no_python_udfs(
    spark, extracts, name
):
    plan = get_final_plan(catalog()[name](spark, extracts["small"]))
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert not re.search("Join|Python|Window", plan)


@pytest.mark.parametrize(
    ("name", "n_tables"), [("conversion_dry_run", 8), ("source_nulls", 9)]
)
def test_audits_read_each_table_once(spark, extracts, name, n_tables):
    assert (
        get_final_plan(catalog()[name](spark, extracts["small"])).count("FileScan")
        == n_tables
    )


def test_foreign_key_checks_share_one_shuffle_and_read_only_key_columns(
    spark, extracts
):
    plan = get_final_plan(
        catalog()["orphan_rows_per_relation"](spark, extracts["small"])
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    assert not any(
        "," in columns for columns in re.findall("ReadSchema: struct<(.*)>", plan)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, extracts):
    plan = get_final_plan(catalog()["frequent_values"](spark, extracts["small"]))
    assert re.search("WindowGroupLimit .* 5, Partial", plan)
