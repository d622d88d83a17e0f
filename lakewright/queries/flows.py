"""Config-driven flows and catalog tables created from files or queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from lakewright.operators.rows import Reshape, split_rows, union_by_name
from lakewright.operators.schema import conform_to_schema
from lakewright.plans.prepare_flow import Flow
from lakewright.queries.datasets import dataset, register_dataset_table, stage_raw_files
from lakewright.queries.shared_sql import csv_text_sql, strict_cast_sql
from lakewright.sources.files import read_files
from lakewright.sources.records import source_file
from lakewright.sqltext import to_ddl
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.loads import load_files
from lakewright.tables.table import Table
from lakewright.tables.views import publish_view

CENSUS_TYPES = {
    "respondent_id": "bigint",
    "age": "int",
    "workclass": "string",
    "education.num": "int",
    "occupation": "string",
    "race": "string",
    "sex": "string",
    "capital.gain": "int",
    "capital.loss": "int",
    "hours.per.week": "int",
    "income": "string",
}
# Hint the filter column and numeric columns, which one malformed value would make infer as strings.
CENSUS_HINTS = to_ddl(
    {
        name: data_type
        for name, data_type in CENSUS_TYPES.items()
        if data_type != "string" or name == "workclass"
    }
)

_CENSUS_FIELDS = ", ".join(
    f"{strict_cast_sql(name, data_type)} AS {name.replace('.', '_')}"
    for name, data_type in CENSUS_TYPES.items()
)
CENSUS_ROWS_SQL = (
    f"SELECT {_CENSUS_FIELDS}, delivery FROM ({csv_text_sql('census', CENSUS_TYPES)})"
)


def census_prepare_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a config-driven flow that writes valid and excluded census rows to separate tables."""
    folder = stage_raw_files(spark, data_dir, "census").deliver().folder("census")
    source = {
        "type": "files",
        "path": folder,
        "file_format": "csv",
        "hints": CENSUS_HINTS,
    }
    output = {
        "type": "table",
        "catalog": "dev",
        "schema": "silver",
        "write_mode": "overwrite",
    }
    flow = Flow.from_config(
        {
            "source": source,
            "filter": "age >= 0 AND workclass IS NOT NULL",
            "output": {**output, "name": "census"},
            "excluded_output": {**output, "name": "census_excluded"},
        }
    )
    valid_df = conform_to_schema(
        flow.run(Lakehouse.sandbox(spark)).kept, to_ddl(CENSUS_TYPES)
    )
    return valid_df.toDF(*[name.replace(".", "_") for name in valid_df.columns])


CENSUS_PREPARE_FLOW_SQL = f"""
    SELECT * EXCLUDE (delivery) FROM ({CENSUS_ROWS_SQL}) WHERE age >= 0 AND workclass IS NOT NULL"""


def census_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the census files into a table, then filter rows, rename columns and add ``env``."""
    folder = stage_raw_files(spark, data_dir, "census").deliver().folder("census")
    table = Table(Lakehouse.sandbox(spark), "bronze.census")
    load_files(
        table,
        read_files(spark, folder, "csv", hints=CENSUS_HINTS),
        current_timestamp().alias("ingestion_ts"),
        source_file("file_path"),
    )
    projection = Reshape(
        rename={"capital.gain": "capital_gain", "capital.loss": "capital_loss"},
        derive={"env": lit(table.lake.catalog)},
        select=[
            *(
                "respondent_id",
                "age",
                "workclass",
                "race",
                "capital_gain",
                "capital_loss",
            ),
            *("ingestion_ts", "env", "file_path"),
        ],
    )
    bronze_df = conform_to_schema(
        table.read(),
        f"{to_ddl(CENSUS_TYPES)}, ingestion_ts timestamp, file_path string",
    )
    return projection.apply(bronze_df.filter("workclass = 'Private' AND sex = 'Male'"))


CENSUS_TABLE_LOAD_SQL = f"""
    SELECT respondent_id, age, workclass, race, capital_gain, capital_loss, 'dev' AS env
    FROM ({CENSUS_ROWS_SQL}) WHERE workclass = 'Private' AND sex = 'Male'"""


def sql_source_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish frequent buyers as a clustered materialized view, using a flow with a SQL source."""
    lake = Lakehouse.sandbox(spark)
    tables = {
        name: register_dataset_table(lake, data_dir, name, f"samples.{name}").name
        for name in ("customer", "orders")
    }
    orders_per_customer_sql = """
        SELECT c_custkey, c_mktsegment, order_count, total_price
        FROM IDENTIFIER(:customer)
        JOIN (
            SELECT o_custkey, count(*) AS order_count,
                CAST(sum(CAST(o_totalprice AS decimal(28,8))) AS double) AS total_price
            FROM IDENTIFIER(:orders) GROUP BY o_custkey
        ) ON o_custkey = c_custkey"""
    flow = Flow.from_config(
        {
            "source": {"type": "sql", "sql": orders_per_customer_sql, "tables": tables},
            "filter": "order_count >= 10 AND c_mktsegment IS NOT NULL",
            "output": {
                "type": "stored_view",
                "schema": "gold",
                "name": "frequent_buyers",
                "comment": "Customers in a known segment who have ten orders or more",
                "cluster_by": ["c_mktsegment"],
            },
        }
    )
    return flow.run(lake).kept


SQL_SOURCE_FLOW_SQL = """
    SELECT c_custkey, c_mktsegment, count(*) AS order_count,
        sum(o_totalprice::varchar::decimal(28,8))::varchar::double AS total_price
    FROM customer JOIN orders ON o_custkey = c_custkey
    WHERE c_mktsegment IS NOT NULL GROUP BY ALL HAVING order_count >= 10"""


def parameterized_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up contacts by state, parameterizing the table and state to prevent SQL injection."""
    lake = Lakehouse.sandbox(spark)
    table = register_dataset_table(lake, data_dir, "contacts", "dev.retail.contacts")
    lookup_sql = """
        SELECT customer_id, first_name, last_name, city, state
        FROM IDENTIFIER(:contacts) WHERE state = :state"""
    states = ("Kelmora", "Ismark Vale", "x' OR '1'='1")
    return union_by_name(
        lake.query(lookup_sql, {"contacts": table.name}, state=state)
        for state in states
    )


PARAMETERIZED_TABLE_SCAN_SQL = """
    SELECT customer_id, first_name, last_name, city, state FROM contacts
    WHERE state IN ('Kelmora', 'Ismark Vale', 'x'' OR ''1''=''1')"""


def payment_method_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments into a table and query a view of payment counts per method."""
    lake = Lakehouse.sandbox(spark)
    table = Table(lake, "silver.transactions")
    table.replace(dataset(spark, data_dir, "payments"))
    counts_sql = f"""
        SELECT payment_method, upper(payment_method) AS payment_method_upper,
            count(*) AS payment_count
        FROM {table.identifier} GROUP BY payment_method"""
    publish_view(lake, "gold.payment_methods", counts_sql)
    return lake.read("gold.payment_methods")


# Unicode uppercases ß to SS, but DuckDB only supports one-to-one case mappings.
PAYMENT_METHOD_REPORT_SQL = """
    SELECT payment_method, upper(replace(payment_method, 'ß', 'SS')) AS payment_method_upper,
        count(*) AS payment_count
    FROM payments GROUP BY payment_method"""


def payment_filter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payments into kept and excluded sets without dropping rows with a null amount."""
    payments = dataset(spark, data_dir, "payments")
    splits = split_rows(payments, "amount >= 0 AND payment_method IS NOT NULL")
    return union_by_name(
        df.select(
            lit(split_name).alias("side"), "transaction_id", "amount", "payment_method"
        )
        for split_name, df in splits._asdict().items()
    )


PAYMENT_FILTER_SPLIT_SQL = """
    SELECT if(amount >= 0 AND payment_method IS NOT NULL, 'kept', 'excluded') AS side,
        transaction_id, amount, payment_method
    FROM payments"""
