"""Batch and incremental ingestion of CSV and JSON files with malformed data and schema drift."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from lakewright.operators.rows import union_by_name
from lakewright.operators.schema import conform_to_schema
from lakewright.queries.datasets import (
    DOCUMENT_FOLDERS,
    FIRST_RUN_LAST_DELIVERY,
    dataset,
    stage_raw_files,
)
from lakewright.queries.shared_sql import (
    CSV_DATA_LINES,
    CSV_HEADERS,
    SALE_COLUMNS_SQL,
    csv_text_sql,
    strict_cast_sql,
)
from lakewright.retail import SALE_COLUMNS, SALE_TYPES
from lakewright.session import run_concurrently
from lakewright.sources.drift import detect_header_drift
from lakewright.sources.files import describe_csv_columns, read_files
from lakewright.sources.records import source_file
from lakewright.sources.replay import FileReplay
from lakewright.sqltext import to_ddl, literal_rows
from lakewright.streaming.ingest import FileLoader
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.loads import ColumnSpec, TableSpec, load_files, load_typed
from lakewright.tables.table import Table

DATED_SALE_TYPES = {**SALE_TYPES, "order_date": "date"}
SALE_FILE_COLUMNS = (*SALE_COLUMNS, "coupon_code")
VISIT_TYPES = {
    "patient_id": "bigint",
    "patient_name": "string",
    "doctor": "string",
    "remark": "string",
    "bp": "string",
    "hr": "bigint",
    "physician": "string",
}
TYPED_SALES = TableSpec(
    "Order lines whose values all have their declared type",
    [
        ColumnSpec(
            "order_id", "bigint", "The order that the line belongs to", required=True
        ),
        ColumnSpec("customer_id", "bigint", "Who ordered"),
        ColumnSpec("transaction_id", "bigint", "The order's payment"),
        ColumnSpec("product_id", "bigint", "What was ordered"),
        ColumnSpec("quantity", "int", "Units on the line"),
        ColumnSpec("discount_amount", "decimal(12,2)", "Taken off the line's total"),
        ColumnSpec("total_amount", "decimal(12,2)", "The line's value before discount"),
        ColumnSpec("order_date", "date", "Day of the order"),
    ],
)


def _load_in_runs(
    spark: SparkSession,
    files: FileReplay,
    folder: str,
    cutoffs: Iterable[int | None],
    **options: object,
) -> DataFrame:
    """Load files incrementally, running a new loader for each delivery cutoff in ``cutoffs``."""
    lake = Lakehouse.sandbox(spark)
    for cutoff in cutoffs:
        landing_dir = files.deliver(cutoff).folder(folder)
        loader = FileLoader(lake, f"bronze.{folder}", landing_dir, **options)
        loader.catch_up()
    return loader.read()


def _union_reports(
    spark: SparkSession, reports: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union the per-folder reports, returning an empty DataFrame if there are none."""
    return conform_to_schema(
        union_by_name([literal_rows(spark, [], schema), *reports]), schema
    )


def _cast_columns_sql(types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{strict_cast_sql(name, dtype)} AS {name}" for name, dtype in types.items()
    )


def _rescued_sql(types: Mapping[str, str], extra_columns: Iterable[str] = ()) -> str:
    rescue_conditions = {
        name: f"{strict_cast_sql(name, dtype)} IS NULL" for name, dtype in types.items()
    }
    rescue_conditions.update(dict.fromkeys(extra_columns, "true"))
    json_fields = ", ".join(
        f"CASE WHEN {rescue_conditions[name]} THEN '\"{name}\":' || to_json(raw.{name})::varchar END"
        for name in sorted(rescue_conditions)
    )
    return f"'{{' || nullif(concat_ws(',', {json_fields}), '') || '}}' AS rescued_data"


def sales_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load sales files as strings, adding columns as their headers change."""
    files = stage_raw_files(spark, data_dir, "months")
    bronze_df = _load_in_runs(
        spark, files, "months", [FIRST_RUN_LAST_DELIVERY, FIRST_RUN_LAST_DELIVERY, None]
    )
    return conform_to_schema(
        bronze_df, to_ddl(dict.fromkeys(SALE_FILE_COLUMNS, "string"))
    )


SALES_INCREMENTAL_LOAD_SQL = f"""
    SELECT {SALE_COLUMNS_SQL}, coupon_code FROM ({csv_text_sql("months", SALE_FILE_COLUMNS)})"""


def visit_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visit files one delivery at a time, handling added, dropped and reordered columns."""
    files = stage_raw_files(spark, data_dir, "visits")
    bronze_df = _load_in_runs(spark, files, "visits", files.deliveries or [None])
    return conform_to_schema(
        bronze_df, to_ddl(dict.fromkeys([*VISIT_TYPES, "file_name"], "string"))
    )


VISIT_SCHEMA_EVOLUTION_SQL = (
    f"SELECT * EXCLUDE (delivery) FROM ({csv_text_sql('visits', VISIT_TYPES)})"
)


def stream_auto_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream visit files into a table with stable column types, rescuing mismatched values.

    Columns are discovered from the files. Schema hints prevent a malformed value in the first
    delivery from determining a known column's type; all other column types are inferred.
    """
    files = stage_raw_files(spark, data_dir, "visits")
    cutoffs = files.deliveries or [None]
    hints = to_ddl(VISIT_TYPES)
    bronze_df = _load_in_runs(
        spark, files, "visits", cutoffs, infer_types=True, hints=hints
    )
    return conform_to_schema(bronze_df, f"{hints}, rescued_data string", exact=True)


STREAM_AUTO_SCHEMA_SQL = f"""
    SELECT {_cast_columns_sql(VISIT_TYPES)}, {_rescued_sql(VISIT_TYPES)}
    FROM ({csv_text_sql("visits", VISIT_TYPES)}) raw"""


def booking_json_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load JSON documents, adding new fields and widening numeric types."""
    files = stage_raw_files(spark, data_dir, "bookings")
    cutoffs = [1, 4, None, None]
    bookings = conform_to_schema(
        _load_in_runs(spark, files, "bookings", cutoffs, multiLine=True),
        "booking_id bigint, customer_id bigint, status string, total_amount double, guests bigint,"
        " stay struct<check_in: string, nights: bigint>",
    )
    return bookings.select("*", "stay.*").drop("stay")


BOOKING_DOCUMENTS_SQL = """
    SELECT file_name, string_agg(line_text, chr(10) ORDER BY line_no) AS text,
        CASE WHEN json_valid(text) THEN text END AS document
    FROM landing_lines WHERE folder = 'bookings' GROUP BY file_name"""
BOOKING_JSON_INCREMENTAL_LOAD_SQL = f"""
    SELECT (item->>'booking_id')::bigint AS booking_id,
        (item->>'customer_id')::bigint AS customer_id, item->>'status' AS status,
        (item->>'total_amount')::double AS total_amount, (item->>'guests')::bigint AS guests,
        item->>'$.stay.check_in' AS check_in, (item->>'$.stay.nights')::bigint AS nights
    FROM (SELECT unnest(json_extract(document, '$[*]')) AS item FROM ({BOOKING_DOCUMENTS_SQL}))"""


def customer_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all customers from JSON Lines with ingestion metadata, then filter to one state."""
    lake = Lakehouse.sandbox(spark)
    files = stage_raw_files(spark, data_dir, "customers").deliver()
    table = Table(lake, "dev.bronze.customers")
    load_files(
        table,
        read_files(
            spark, files.folder("customers"), "json", hints="customer_state string"
        ),
        current_timestamp().alias("ingestion_ts"),
        source_file("file_path"),
        source_file("file_name"),
    )
    state_customers = lake.query(
        "SELECT * FROM IDENTIFIER(:customers) WHERE customer_state = :state",
        {"customers": table.name},
        state="Kelmora",
    )
    customer_ddl = "customer_id long, customer_name string, customer_city string, customer_state string"
    audit_ddl = "ingestion_ts timestamp, file_path string, file_name string"
    nested_ddl = "loyalty struct<tier: string, points: bigint>, tags array<string>"
    return conform_to_schema(
        state_customers, f"{customer_ddl}, {nested_ddl}, {audit_ddl}"
    ).selectExpr(
        *("customer_id", "customer_name", "customer_city", "customer_state"),
        *("loyalty.tier AS loyalty_tier", "loyalty.points AS loyalty_points", "tags"),
        *("ingestion_ts", "file_path", "file_name"),
    )


JSON_LINES_SQL = """
    SELECT folder, file_name,
        CASE WHEN json_valid(line_text) AND ltrim(line_text) LIKE '{%' THEN line_text END AS item
    FROM landing_lines
    WHERE file_name LIKE '%.json' AND folder <> 'bookings' AND trim(line_text) <> ''"""
CUSTOMER_JSON_LOAD_SQL = f"""
    SELECT (item->>'customer_id')::bigint AS customer_id, item->>'customer_name' AS customer_name,
        item->>'customer_city' AS customer_city, item->>'customer_state' AS customer_state,
        item->>'$.loyalty.tier' AS loyalty_tier,
        (item->>'$.loyalty.points')::bigint AS loyalty_points,
        (item->'tags')::varchar[] AS tags, file_name
    FROM ({JSON_LINES_SQL}) WHERE folder = 'customers' AND customer_state = 'Kelmora'"""


def sales_rescued_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw sales files with an explicit schema, rescuing values that do not match it."""
    folder = stage_raw_files(spark, data_dir, "months").deliver().folder("months")
    return (
        read_files(spark, folder, "csv", infer_types=False)
        .typed(to_ddl(DATED_SALE_TYPES))
        .rows()
    )


SALES_RESCUED_DATA_SQL = f"""
    SELECT {_cast_columns_sql(DATED_SALE_TYPES)}, {_rescued_sql(DATED_SALE_TYPES, ["coupon_code"])}
    FROM ({csv_text_sql("months", SALE_FILE_COLUMNS)}) raw"""


def typed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw sales into a typed table twice, quarantining rows that fail to cast."""
    folder = stage_raw_files(spark, data_dir, "months").deliver().folder("months")
    raw_df = read_files(spark, folder, "csv", infer_types=False).rows()
    table = Table(Lakehouse.sandbox(spark), "silver.typed_sales")
    for _ in range(2):
        load_typed(table, TYPED_SALES, raw_df)
    return table.read()


_DECLARED_TYPES = {column.name: column.data_type for column in TYPED_SALES.columns}
_ALL_CASTS_VALID_SQL = " AND ".join(
    f"(raw.{name} IS NULL OR {strict_cast_sql(name, dtype)} IS NOT NULL)"
    for name, dtype in _DECLARED_TYPES.items()
)
TYPED_TABLE_LOAD_SQL = f"""
    SELECT {_cast_columns_sql(_DECLARED_TYPES)} FROM ({csv_text_sql("months", SALE_COLUMNS)}) raw
    WHERE raw.order_id IS NOT NULL AND {_ALL_CASTS_VALID_SQL}"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV folder from all of its files."""
    lines = dataset(spark, data_dir, "landing_lines")
    files = FileReplay.of_lines(
        lines.filter(col("file_name").endswith(".csv"))
    ).deliver()

    def describe_folder(folder: str) -> DataFrame:
        return describe_csv_columns(spark, files.folder(folder)).withColumn(
            "folder", lit(folder)
        )

    return _union_reports(
        spark,
        run_concurrently(
            spark, describe_folder, [folder for folder, _ in files.contents]
        ),
        "folder string, column_name string, inferred_type string, file_count long,"
        " filled_values long",
    )


CSV_SCHEMA_INFERENCE_SQL = f"""
    WITH headed AS (
        SELECT folder, column_name, count(*) AS file_count
        FROM (SELECT folder, unnest(fields) AS column_name FROM ({CSV_HEADERS})) GROUP BY ALL),
    cells AS (
        SELECT folder, unnest(names) AS column_name, unnest(fields) AS cell FROM ({CSV_DATA_LINES}))
    SELECT folder, column_name,
        CASE count(cell)
            WHEN 0 THEN 'string'
            WHEN count({strict_cast_sql("cell", "int")}) THEN 'int'
            WHEN count({strict_cast_sql("cell", "bigint")}) THEN 'bigint'
            WHEN count({strict_cast_sql("cell", "double")}) THEN 'double'
            WHEN count({strict_cast_sql("cell", "date")}) THEN 'date'
            ELSE 'string' END AS inferred_type,
        file_count, count(cell) AS filled_values
    FROM headed LEFT JOIN cells USING (folder, column_name)
    GROUP BY folder, column_name, file_count"""


def read_files_any_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every landing folder with format auto-detection and count the records per file."""
    files = FileReplay.of_lines(
        dataset(spark, data_dir, "landing_lines"), DOCUMENT_FOLDERS
    ).deliver()

    def count_records(source: tuple[str, str]) -> DataFrame:
        folder, extension = source
        options = {
            "pathGlobFilter": f"*.{extension}",
            "multiLine": folder in DOCUMENT_FOLDERS,
        }
        records = read_files(spark, files.folder(folder), infer_types=False, **options)
        grouped_by_file = records.per_file().groupBy("file_name", "file_format")
        totals = [F.sum(name).alias(name) for name in ("good_records", "bad_records")]
        return grouped_by_file.agg(*totals, lit(folder).alias("folder"))

    return _union_reports(
        spark,
        run_concurrently(spark, count_records, files.contents),
        "file_name string, folder string, file_format string, good_records long, bad_records long",
    )


READ_FILES_ANY_FORMAT_SQL = f"""
    WITH records AS (
        SELECT file_name, (len(fields) = len(names))::int AS good, 1 - good AS bad
        FROM ({CSV_DATA_LINES})
        UNION ALL
        SELECT file_name, (item IS NOT NULL)::int, (item IS NULL)::int FROM ({JSON_LINES_SQL})
        UNION ALL
        SELECT file_name, json_array_length(document)::int, (document IS NULL)::int
        FROM ({BOOKING_DOCUMENTS_SQL}))
    SELECT file_name, folder, split_part(file_name, '.', 2) AS file_format,
        coalesce(sum(good), 0)::bigint AS good_records, coalesce(sum(bad), 0)::bigint AS bad_records
    FROM (SELECT DISTINCT file_name, folder FROM landing_lines) LEFT JOIN records USING (file_name)
    GROUP BY ALL"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added, dropped or reordered in each delivery of a CSV folder."""
    lines = dataset(spark, data_dir, "landing_lines")
    headers = lines.filter((col("line_no") == 1) & col("file_name").endswith(".csv"))
    return detect_header_drift(headers.withColumnRenamed("line_text", "header"))


SCHEMA_DRIFT_REPORT_SQL = f"""
    WITH places AS (
        SELECT folder, delivery, column_name, min(place)::int AS place
        FROM (SELECT folder, delivery, unnest(fields) AS column_name,
            generate_subscripts(fields, 1) AS place FROM ({CSV_HEADERS}))
        GROUP BY ALL),
    steps AS (
        SELECT *, lead(delivery) OVER (PARTITION BY folder ORDER BY delivery) AS following
        FROM (SELECT DISTINCT folder, delivery FROM places)),
    earlier AS (
        SELECT folder, following AS delivery, column_name, place AS old_position
        FROM places JOIN steps USING (folder, delivery) WHERE following IS NOT NULL)
    SELECT folder, delivery, column_name,
        CASE WHEN old_position IS NULL THEN 'added' WHEN place IS NULL THEN 'dropped'
            ELSE 'moved' END AS drift,
        old_position, place AS new_position
    FROM places FULL JOIN earlier USING (folder, delivery, column_name)
    WHERE old_position IS DISTINCT FROM place"""
