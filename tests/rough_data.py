"""Generate a deliberately corrupted copy of the datasets as synthetic test data.

About 10% of nullable values are set to null, about a third of the rows are skewed onto one hot key,
and some rows are heavily duplicated. Some raw landing lines are truncated or given extra content or
edge-case values.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FEED_COLUMNS = {"record_id", "delivery", "file_name", "landed_at"}
NON_NULL_COLUMNS = {
    "order_feed": FEED_COLUMNS,
    "product_feed": FEED_COLUMNS,
    "customer_feed": FEED_COLUMNS,
    "contacts": {"customer_id"},
    "payments": {"transaction_id", "paid_at"},
    "stage_products": {"product_key"},
    "stage_customers": {"customer_key"},
    "stage_stores": {"store_key"},
    "stage_sales": set(),
    "stage_returns": {"return_id"},
    "stage_inventory": set(),
    "customer": {"c_custkey"},
    "orders": {"o_orderkey"},
    "landing_lines": {"file_name", "line_no", "folder", "delivery", "line_text"},
}
SKEWED_COLUMNS = {
    "product_id",
    "customer_id",
    "product_key",
    "order_id",
    "phone_number",
}
DATASETS_ALLOWING_DUPLICATES = {
    "order_feed",
    "payments",
    "stage_sales",
    "stage_returns",
    "stage_inventory",
}
EDGE_CASE_FIELDS = (
    "",
    '""',
    " 1",
    "+1",
    "-0",
    "1e3",
    "0.5",
    '"a,""b"""',
    "\\",
    "𠮷",
    "9" * 20,
)


def _corrupt_csv_line(line: dict, rng: random.Random) -> str:
    text = line["line_text"]
    if line["folder"] == "customers":
        return rng.choice([text[:-1], f"[{text}]", f"{text} x", f" {text} "])
    if (
        line["folder"] not in ("months", "census")
        or line["line_no"] == 1
        or '"' in text
    ):
        return text
    fields = text.split(",")
    fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
    return ",".join(rng.choice([fields, fields[:3], [*fields, "surplus"]]))


def write_dirty_copy(source: str, target: Path) -> str:
    rng = random.Random(7)
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = list({tuple(row.values()): row for row in table.to_pylist()}.values())
        for column in sorted(set(table.column_names) - non_null_columns):
            hot_value = next(row[column] for row in rows if row[column] is not None)
            for row in rows:
                if rng.random() < 0.1:
                    row[column] = None
                elif column in SKEWED_COLUMNS and rng.random() < 1 / 3:
                    row[column] = hot_value
        if name == "landing_lines":
            for row in rng.sample(rows, len(rows) // 10):
                row["line_text"] = _corrupt_csv_line(row, rng)
        if name in DATASETS_ALLOWING_DUPLICATES:
            rows += rng.choices(rows[::50], k=len(rows) // 4)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)
