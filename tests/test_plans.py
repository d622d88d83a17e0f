"""Check the physical plan properties that affect performance on a large cluster."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from lakewright.operators.lookups import join_dimension
from lakewright.operators.policies import Policy
from lakewright.operators.rows import split_rows
from lakewright.plans import governance
from lakewright.queries.datasets import dataset
from lakewright.queries.index import all_queries
from lakewright.session import temporary_settings
from lakewright.star.model import SALES_METRICS
from lakewright.tables.changes import Merge
from lakewright.tables.governed import read_as_user
from tests.expected import assert_rows

# Disable broadcast joins and partition coalescing so small test data is planned like large tables.
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 32,
}


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "customer_history_backfill",
        "fact_sales_lookup",
        "file_ingestion_audit",
        "foreign_key_audit",
        "governed_sales_report",
        "inventory_sell_through",
        "inventory_snapshot_grid",
        "layer_reconciliation",
        "mask_email_addresses",
        "metric_view_sales",
        "payment_reconciliation",
        "product_insights",
        "sales_at_customer_version",
        "stock_roll_forward",
        "customer_scd2_stream",
        "governed_customer_views",
        "stream_customer_totals",
        "top_products_per_category",
    ],
)
def test_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    spark, tiny_data, plan_of, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    with temporary_settings(spark, SHUFFLE_JOIN_SETTINGS):
        with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
            plans.append(plan_of(all_queries()[name](spark, tiny_data)))
    assert not re.findall(
        "EvalPython|InPandas|Cartesian|SinglePartition|Broadcast", "".join(plans)
    )


def test_exposure_report_scans_customers_once_per_view(spark, tiny_data, plan_of):
    plan = plan_of(all_queries()["governed_customer_views"](spark, tiny_data))
    assert len(re.findall(r"\) Scan parquet", plan)) == 3 and "Join" not in plan


def test_rankings_apply_window_group_limit_before_shuffle(spark, tiny_data, plan_of):
    plan = plan_of(all_queries()["top_products_per_category"](spark, tiny_data))
    assert re.search(r"row_number\(\), 5, Partial", plan)


def test_filters_and_row_policies_are_pushed_down(spark, lake, tiny_data, plan_of):
    contacts_df = dataset(spark, tiny_data, "contacts")
    governance.publish_customers(lake, contacts_df, {"analyst": ["da"]})
    for df in (
        split_rows(contacts_df, "country = 'Japan'").kept,
        Policy(rows=governance.COUNTRY_RULES).apply(contacts_df, ["da"]),
        read_as_user(lake, "gold.customers_geo", "analyst"),
    ):
        assert "EqualTo(country,Japan)" in plan_of(df)


def test_metric_selection_prunes_unused_joins_and_columns(spark, tiny_data, plan_of):
    view = SALES_METRICS.over(lambda name: dataset(spark, tiny_data, name))
    plan = plan_of(view.select(["channel"], ["units"]))
    assert "stage_stores" in plan and "stage_products" not in plan
    assert "ReadSchema: struct<store_key:bigint,quantity:int>" in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_and_null_keys_and_matches_unsalted_join(
    spark, how
):
    key_expr = "CASE pmod(id, 3) WHEN 0 THEN 8 WHEN 1 THEN int(id) END AS key"
    fact_df = spark.range(0, 30_000, 1, 32).selectExpr(key_expr)
    dim_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    with temporary_settings(spark, SHUFFLE_JOIN_SETTINGS):
        salted_df = join_dimension(fact_df, dim_df, ["key"], how)
        unsalted_df = fact_df.join(dim_df, "key", how)
        assert_rows(salted_df, unsalted_df)
        assert largest_task_share(salted_df) < 0.25 < largest_task_share(unsalted_df)


def test_merge_broadcasts_small_source_and_otherwise_salts_hot_keys(spark, plan_of):
    target_df = spark.range(0, 30_000, 1, 32).selectExpr(
        "if(pmod(id, 3) = 0, 0, id) AS key", "id"
    )
    source_df = spark.range(100).selectExpr("id AS key", "id")
    broadcast_df = Merge(target_df, source_df, ["key"]).apply(target_df)
    assert not re.search(r"\bExchange", plan_of(broadcast_df))
    with temporary_settings(spark, SHUFFLE_JOIN_SETTINGS):
        salted_df = Merge(target_df, source_df, ["key"]).apply(target_df)
        assert largest_task_share(salted_df) < 0.2
        assert_rows(salted_df, broadcast_df)
