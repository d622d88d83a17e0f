"""Shared DuckDB SQL fragments for computing expected query results."""

from __future__ import annotations

from collections.abc import Iterable

from lakewright.retail import CUSTOMER_DETAILS, SALE_COLUMNS

SALE_COLUMNS_SQL = ", ".join(SALE_COLUMNS)
CUSTOMER_DETAILS_SQL = ", ".join(CUSTOMER_DETAILS)

ALL_SALES = f"SELECT {SALE_COLUMNS_SQL} FROM order_feed"
CLEAN_SALES = (
    f"SELECT DISTINCT {SALE_COLUMNS_SQL} FROM order_feed WHERE order_id IS NOT NULL"
)

LATEST_PRODUCT_CHANGES = """
    SELECT *, operation IS NOT DISTINCT FROM 'DELETE' AS deleted
    FROM product_feed WHERE product_id IS NOT NULL AND seq_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq_num DESC, record_id DESC) = 1"""
CURRENT_PRODUCTS = f"""
    SELECT product_id, product_name, product_category, product_price
    FROM ({LATEST_PRODUCT_CHANGES}) WHERE NOT deleted"""

SPLIT_CSV_LINES = """
    SELECT folder, delivery, file_name, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS fields
    FROM landing_lines WHERE file_name LIKE '%.csv' AND line_text <> ''"""
CSV_HEADERS = f"SELECT * FROM ({SPLIT_CSV_LINES}) WHERE line_no = 1"
CSV_DATA_LINES = f"""
    SELECT line.*, head.fields AS names
    FROM ({SPLIT_CSV_LINES}) line JOIN ({CSV_HEADERS}) head USING (file_name)
    WHERE line.line_no > 1"""


def csv_text_sql(folder: str, columns: Iterable[str]) -> str:
    """Build SQL that selects the given columns as strings from a folder's CSV data rows."""
    select_list = ", ".join(
        f"fields[list_position(names, '{name}')] AS \"{name}\"" for name in columns
    )
    return f"SELECT {select_list}, file_name, delivery FROM ({CSV_DATA_LINES}) WHERE folder = '{folder}'"


def strict_cast_sql(column: str, data_type: str) -> str:
    """Build SQL that casts a string column, yielding null unless it matches the type's format."""
    if data_type == "string":
        return f'"{column}"'
    patterns = {
        "int": "-?[0-9]+",
        "bigint": "-?[0-9]+",
        "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }
    pattern = patterns.get(data_type, r"-?[0-9]+(\.[0-9]+)?")
    return (
        f"CASE WHEN regexp_full_match(\"{column}\", '{pattern}')"
        f' THEN try_cast("{column}" AS {data_type}) END'
    )


def exact_sum(column: str) -> str:
    """Build SQL that sums a monetary column as a decimal, exact to the cent."""
    return f"sum({column}::decimal(20,2))::decimal(20,2)"
