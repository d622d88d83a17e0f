import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from lakewright import Lakehouse, Table, cli
from lakewright.plans import medallion_batch, medallion_stream
from lakewright.plans.erasure import erase_customers
from lakewright.plans.prepare_flow import ConfigError, Flow, refresh_view
from lakewright.retail import (
    CUSTOMER_CHANGE_SCHEMA,
    PRODUCT_CHANGE_SCHEMA,
    SALE_COLUMNS,
)
from lakewright.sqltext import as_schema
from lakewright.tables import layout
from lakewright.tables.kinds import open_table
from lakewright.tables.metric_views import MetricDefinition, publish_metric_view
from lakewright.tables.versioned import VersionedTable
from tests.expected import assert_rows
from tests.failures import stopped_at

SALES_HEADER = ",".join(SALE_COLUMNS)
SOURCE = {"type": "table", "name": "people"}
OUTPUT = {"type": "table", "name": "adults"}


@pytest.fixture
def sales_folder(land):
    duplicate_row = "1,1,1,2,1,0.0,5.2,2024-01-01"
    land(
        "sales/a.csv",
        SALES_HEADER,
        duplicate_row,
        duplicate_row,
        "2,2,2,1,1,0.0,9.6,2024-01-02",
    )
    incomplete_rows = ["3,3,3,1,1,,1.0,2024-01-03", ",4,4,1,1,0.0,99.0,2024-01-04"]
    return land("sales/b.csv", SALES_HEADER, duplicate_row, *incomplete_rows)


@pytest.fixture
def people(lake, frame):
    Table(lake, "people").append(frame([(1, 30), (2, 9), (3, None)], "id int, age int"))


def test_batch_job_reruns_idempotently_after_failure(lake, sales_folder):
    with stopped_at(medallion_batch, "clean_silver"):
        medallion_batch.run(lake, "prod", sales_folder)
    assert lake.exists("prod.bronze.sales") and not lake.exists(
        "prod.gold.top_5_products"
    )
    for _ in range(2):
        assert_rows(
            medallion_batch.run(lake, "prod", sales_folder),
            [
                ("top_5_customers", 1, 1, Decimal("10.40")),
                ("top_5_customers", 2, 2, Decimal("9.60")),
                ("top_5_products", 1, 1, 10),
                ("top_5_products", 2, 2, 10),
            ],
        )
    assert lake.read("prod.bronze.sales").count() == 6 and not lake.exists(
        "dev.bronze.sales"
    )


def test_batch_job_fails_on_missing_source_path(lake, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        medallion_batch.run(lake, "dev", str(tmp_path / "absent"))


def test_bronze_and_silver_follow_source_schema(lake, land):
    lines = ["1,2.5,mine,A", "1,2.5,mine,B", "1,2.5,mine,B", "2,3.5,mine,"]
    source_dir = land("a.csv", "order_id,total_amount,file_name,coupon", *lines)
    medallion_batch.load_bronze(lake, "dev", "sales", source_dir)
    silver_df = medallion_batch.clean_silver(lake, "dev")
    assert silver_df.columns == [
        "order_id",
        "total_amount",
        "source_file_name",
        "coupon",
    ]
    assert_rows(silver_df, [(1, 2.5, "mine", "A"), (1, 2.5, "mine", "B")])
    land("b.csv", "order_id,never_filled", "3,")
    medallion_batch.load_bronze(lake, "dev", "sales", source_dir)
    with pytest.warns(UserWarning, match="is empty"):
        medallion_batch.clean_silver(lake, "dev")


def header(schema):
    return ",".join(as_schema(schema).names)


def test_streaming_job_resumes_and_evolves_schema_after_erasure_and_compaction(
    spark, lake, land, sales_folder
):
    products_dir = land(
        "products/a.csv", header(PRODUCT_CHANGE_SCHEMA), "1,1,Pan,Pots,2.0,INSERT,1"
    )
    changes = [
        "1,1,Ann,,,,,INSERT,1",
        "2,2,Bo,,,,,INSERT,1",
        "3,1,,,,,,DELETE,2",
        "4,1,Ann,,,,,,",
    ]
    customers_dir = land("customers/a.csv", header(CUSTOMER_CHANGE_SCHEMA), *changes)
    landing_zones = [
        medallion_stream.Landing(path)
        for path in (sales_folder, products_dir, customers_dir)
    ]
    medallion_stream.run(lake, *landing_zones)

    table_names = (
        "bronze.customers",
        "bronze.sales",
        "silver.sales",
        "silver.customers",
    )
    feed_table, *other_tables = tables = [
        open_table(lake, name) for name in table_names
    ]
    report_df = erase_customers(feed_table, other_tables).select(
        "table_name", "rows_deleted"
    )
    assert_rows(report_df, zip(table_names, (3, 3, 1, 1)))
    recursive_reader = spark.read.schema("customer_id bigint").options(
        recursiveFileLookup=True
    )
    assert (
        recursive_reader.parquet(lake.root, pathGlobFilter="*.parquet")
        .filter("customer_id = 1")
        .isEmpty()
    )
    for table in tables:
        layout.compact(table)
        layout.cluster(table, ["customer_id"])

    new_row = "X,5,2,5,1,1,0.0,1.0,"
    resent_row = "Y,3,3,3,1,1,,1.0,2024-01-03"
    land("sales/c.csv", f"coupon,{SALES_HEADER}", new_row, resent_row)
    land("customers/b.csv", "customer_id,customer_name,sequence_num", "2,Bob,2")
    assert_rows(
        medallion_stream.run(lake, *landing_zones).select("total_orders"), [(3,)]
    )
    expected_bronze = [(2, None), (3, None), (None, None), (5, "X"), (3, "Y")]
    assert_rows(lake.read("bronze.sales").select("order_id", "coupon"), expected_bronze)
    assert_rows(lake.read("silver.sales").select("order_id"), [(2,), (3,), (5,)])
    history_df = lake.read("silver.customers").select("customer_name", "valid_to")
    assert_rows(history_df, [("Bo", 2), ("Bob", None)])


def test_streaming_job_populates_all_tables(lake, land, sales_folder):
    products_dir = land(
        "products/a.csv", header(PRODUCT_CHANGE_SCHEMA), "1,1,Pan,Pots,2.0,INSERT,1"
    )
    changes = [
        "1,1,Ann,,,North,2024-01-01T10:00:00,INSERT,1",
        "2,1,Ann,,,South,,UPDATE,2",
    ]
    customers_dir = land("customers/a.csv", header(CUSTOMER_CHANGE_SCHEMA), *changes)
    landing_zones = map(
        medallion_stream.Landing, (sales_folder, products_dir, customers_dir)
    )
    gold_df = medallion_stream.run(lake, *landing_zones)

    metrics_df = gold_df.select("product_name", "total_orders", "avg_order_value")
    assert_rows(metrics_df, [("Pan", 2, Decimal("5.30"))])
    assert lake.read("bronze.sales").filter("load_date IS NOT NULL").count() == 6
    assert lake.read("silver.sales").count() == 3
    drop_counts_df = lake.read("silver.sales_expectations").select(
        "rule_name", "dropped_rows"
    )
    assert_rows(drop_counts_df, [("valid_order_id", 1)])
    history_df = lake.read("silver.customers").select(
        "customer_state", "valid_from", "valid_to"
    )
    assert_rows(history_df, [("North", 1, 2), ("South", 2, None)])


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"source": None}, "needs a source"),
        ({"source": {"type": "files"}}, "needs a path"),
        ({"source": {"type": "sql"}}, "needs a query"),
        ({"source": {"type": "queue"}}, "must be one of"),
        (
            {"source": {"type": "metrics", "name": "m", "measures": []}},
            "lists of dimensions",
        ),
        ({"output": {"type": "table"}}, "needs a name"),
        ({"output": {"type": "stored_view"}}, "needs a name"),
        ({"output": {**OUTPUT, "catalog": "dev"}}, "needs a schema"),
        ({"output": {**OUTPUT, "write_mode": "upsert"}}, "unknown write mode"),
        ({"output": {**OUTPUT, "write_mode": "merge"}}, "needs merge_keys"),
        (
            {
                "output": {
                    "type": "file",
                    "directory": "d",
                    "name": "n",
                    "file_type": "x",
                }
            },
            "type 'x'",
        ),
        ({"fliter": "age > 0"}, "unknown settings"),
    ],
)
def test_flow_rejects_invalid_config(change, complaint):
    with pytest.raises(ConfigError, match=complaint):
        Flow.from_config({"source": SOURCE, "output": OUTPUT, **change})


@pytest.mark.usefixtures("people")
@pytest.mark.parametrize(
    ("write_mode", "copies"), [("overwrite", 1), ("append", 2), ("merge", 1)]
)
def test_flow_write_modes(lake, write_mode, copies):
    output = {**OUTPUT, "write_mode": write_mode, "merge_keys": ["id"]}
    flow = Flow.from_config({"source": SOURCE, "filter": "age >= 18", "output": output})
    assert [df.count() for df in flow.preview(lake, 1)] == [1, 1]
    assert flow.preview(lake, 0).kept.columns == ["id", "age"] and not lake.exists(
        "adults"
    )
    flow.run(lake)
    included_df, excluded_df = flow.run(lake)
    assert_rows(included_df, [(1, 30)] * copies)
    assert_rows(excluded_df, [(2, 9), (3, None)])


@pytest.mark.usefixtures("people")
def test_flow_writes_metric_view_to_stored_view_and_file(lake, tmp_path):
    definition = MetricDefinition(
        "people", {"is_adult": "age >= 18"}, {"heads": "count(*)"}
    )
    publish_metric_view(lake, "census", definition)
    config = {
        "source": {
            "type": "metrics",
            "name": "census",
            "dimensions": ["is_adult"],
            "measures": ["heads"],
        },
        "reshape": {"derive": {"heads": "heads * 10"}},
        "filter": "is_adult",
        "output": {
            "type": "stored_view",
            "name": "v",
            "comment": "Adults",
            "cluster_by": ["heads"],
        },
        "excluded_output": {"type": "file", "directory": str(tmp_path), "name": "rest"},
    }
    included_df, excluded_df = Flow.from_config(config).run(lake)
    assert_rows(included_df, [(True, 10)])
    assert_rows(excluded_df, [(False, 10), (None, 10)])
    assert lake.describe("v")["comment"] == "Adults"
    assert lake.properties("v")["clustering_columns"] == '["heads"]'
    Table(lake, "people").insert_values([(4, 50)])
    assert_rows(refresh_view(lake.use("elsewhere"), "dev.retail.v"), [(True, 20)])


def test_cli_commands(spark, sales_folder, tiny_data, tmp_path, capsys):
    def run_cli(*args):
        cli.main([*args, "--root", str(tmp_path / "lake"), "--catalog", "cli"])
        return capsys.readouterr().out

    assert "top_5_products" in run_cli("batch", sales_folder)
    assert "b.csv" in run_cli(
        "load", "bronze.raw", sales_folder, "--option", "pathGlobFilter=b.*"
    )
    config = {"source": {"type": "table", "name": "bronze.raw"}, "output": OUTPUT}
    (tmp_path / "flow.json").write_text(json.dumps(config))
    run_cli("flow", str(tmp_path / "flow.json"))
    run_cli("layout", "adults", "--cluster", "order_id")
    assert "order_date" in run_cli("describe", "adults")
    assert Lakehouse(spark, str(tmp_path / "lake"), "cli").read("adults").count() == 3

    fact_table = VersionedTable(
        Lakehouse(spark, str(tmp_path / "lake"), "cli"), "facts"
    )
    fact_table.append(spark.range(9).selectExpr("id", "id / 4 AS amount"))
    assert "expired" in run_cli(
        "maintain", "facts", "--order-by", "id", "--control-total", "amount"
    )
    assert ".parquet" in run_cli("layout", "facts", "--zorder", "id", "amount")
    operations = [entry.operation for entry in fact_table.log.entries()]
    assert operations == ["append", "compact", "cluster", "zorder"]

    cli.main(["query", "date_dimension", tiny_data, "--show", "1"])
    assert "calendar_date" in capsys.readouterr().out
