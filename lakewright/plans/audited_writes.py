"""Apply a sequence of writes to a table, recording control totals after each one."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lakewright.functions.money import MONEY_TYPE
from lakewright.operators.rows import union_by_name
from lakewright.scratch import materialize
from lakewright.sqltext import col
from lakewright.tables.table import Table, TableExistsError


class Write(NamedTuple):
    """A DataFrame and the save mode to pass to :meth:`Table.write`."""

    rows: DataFrame
    mode: str

    def apply(self, table: Table) -> str:
        """Execute the write and return its outcome: ``written``, ``skipped`` or ``refused``."""
        try:
            return "written" if table.write(self.rows, self.mode) else "skipped"
        except TableExistsError:
            return "refused"


class Insert(NamedTuple):
    """Literal rows to append, with values matched to columns by position."""

    values: Sequence[Sequence[object]]

    def apply(self, table: Table) -> str:
        """Execute the insert and return its outcome."""
        table.insert_values(self.values)
        return "written"


def run_writes(
    table: Table, steps: Iterable[Write | Insert], control_total_col: str
) -> DataFrame:
    """Apply the steps in order, and report the outcome and table statistics after each one.

    A write rejected because the table exists does not stop later steps. ``control_total_col`` is
    the decimal column to sum.
    """
    reports = []
    for step_no, step in enumerate(steps, start=1):
        outcome = step.apply(table)
        table_df = table.read()
        report_df = table_df.agg(
            lit(step_no).alias("step_no"),
            lit(outcome).alias("outcome"),
            count("*").alias("row_count"),
            lit(len(table_df.columns)).alias("column_count"),
            F.sum(col(control_total_col)).cast(MONEY_TYPE).alias("amount_total"),
        )
        reports.append(materialize(report_df))
    return union_by_name(reports)
