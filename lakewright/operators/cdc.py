"""Change data capture (CDC): build table state from a feed of inserts, updates and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, max_by, min_by, struct, zeroifnull

from lakewright.operators.rows import Split, split_rows, union_by_name
from lakewright.operators.skew import with_preceding_max, with_next_value
from lakewright.scratch import materialize
from lakewright.sqltext import col, quote_columns, quote

IS_DELETE = "is_delete"


@dataclass(frozen=True)
class ChangeFeed:
    """Configuration for a CDC feed in which every change contains the full new row.

    Attributes:
        keys: The columns that identify the changed row.
        sequence: The column that orders a key's changes as they happened at the source,
            regardless of arrival order.
        values: The non-key columns to keep.
        delete_when: SQL condition that marks a delete. Null is treated as false.
        arrival: A column with a unique, increasing number per ingested row. Ties on key and
            sequence resolve to the latest arrival or, if this is unset, to the greatest values.
    """

    keys: Sequence[str]
    sequence: str
    values: Sequence[str]
    delete_when: str = "false"
    arrival: str | None = None

    @property
    def usable_when(self) -> str:
        """SQL condition for valid changes: those with a non-null key and sequence."""
        return " AND ".join(
            f"{quote(name)} IS NOT NULL" for name in (*self.keys, self.sequence)
        )

    @property
    def precedence(self) -> Column:
        """Ordering expression for a key's changes; the highest value takes precedence."""
        tiebreak_cols = [self.arrival] if self.arrival else [IS_DELETE, *self.values]
        return struct(*quote_columns([self.sequence, *tiebreak_cols]))

    def split(self, changes: DataFrame, carry: Sequence[str] = ()) -> Split:
        """Split into valid changes (projected, with ``is_delete``) and unmodified invalid ones."""
        valid_df, invalid_df = split_rows(changes, self.usable_when)
        arrival_cols = [self.arrival] if self.arrival else []
        output_cols = dict.fromkeys(
            [*self.keys, *self.values, self.sequence, *arrival_cols, *carry]
        )
        is_delete = expr(self.delete_when).eqNullSafe(True).alias(IS_DELETE)
        return Split(
            valid_df.select(*quote_columns(output_cols), is_delete), invalid_df
        )


def deduplicate_by_precedence(
    changes: DataFrame, group_cols: Sequence[str], precedence: Column
) -> DataFrame:
    """Return the row with the highest ``precedence`` in each group.

    Uses an aggregate rather than a window, so every task reduces a hot key to a single row
    before the shuffle.
    """
    value_cols = [name for name in changes.columns if name not in group_cols]
    return (
        changes.groupBy(*quote_columns(group_cols))
        .agg(max_by(struct(*quote_columns(value_cols)), precedence).alias("_winner"))
        .select(*quote_columns(group_cols), "_winner.*")
    )


def get_latest_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest change per key, including deletes, which are flagged with ``is_delete``."""
    return deduplicate_by_precedence(
        feed.split(changes).kept, feed.keys, feed.precedence
    )


def build_scd1_table(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Build an SCD Type 1 table with the latest values per key, omitting currently deleted keys."""
    latest = get_latest_changes(changes, feed).filter(~F.col(IS_DELETE))
    return latest.select(*quote_columns([*feed.keys, *feed.values]))


def with_validity_range(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Deduplicate valid changes by key and sequence, and add ``valid_from`` and ``valid_to``.

    Delete rows are retained because they close the preceding version.
    """
    deduplicated = materialize(
        deduplicate_by_precedence(changes, [*feed.keys, feed.sequence], feed.precedence)
    )
    versions = deduplicated.withColumn("valid_from", col(feed.sequence))
    return with_next_value(versions, feed.keys, feed.sequence, "valid_to")


def build_scd2_table(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Build an SCD Type 2 table: one row per version, valid from its sequence until the key's next.

    ``valid_to`` is exclusive and is null for a current version.
    """
    versions = with_validity_range(feed.split(changes).kept, feed).filter(
        ~F.col(IS_DELETE)
    )
    return versions.select(
        *quote_columns([*feed.keys, *feed.values]), "valid_from", "valid_to"
    )


def get_states_per_load(
    changes: DataFrame, feed: ChangeFeed, load_col: str
) -> DataFrame:
    """Return each key's state after every load that contains a change for it.

    A late-arriving change does not overwrite newer state from an earlier load. Each load is
    deduplicated first, so a key's window holds at most one row per load.
    """
    latest_per_load = deduplicate_by_precedence(
        feed.split(changes, carry=[load_col]).kept,
        [*feed.keys, load_col],
        feed.precedence,
    )
    running_window = Window.partitionBy(*quote_columns(feed.keys)).orderBy(
        col(load_col)
    )
    state = max_by(
        struct(*quote_columns([*feed.values, IS_DELETE])), feed.precedence
    ).over(running_window)
    return latest_per_load.withColumn("_state", state).select(
        *quote_columns([*feed.keys, load_col]), "_state.*"
    )


def compute_feed_health(
    changes: DataFrame,
    feed: ChangeFeed,
    group_col: str,
    ignore_cols: Sequence[str] = (),
) -> DataFrame:
    """Count changes per ``group_col``, assigning each to the first matching category.

    * ``unusable``: has a null key or sequence.
    * ``replayed``: duplicates an earlier arrival, ignoring ``group_col`` and ``ignore_cols``.
    * ``conflicting``: an earlier arrival has the same key and sequence.
    * ``late``: an earlier arrival has the same key and a higher sequence.
    * ``in_order``: all others.

    Two aggregations deduplicate the feed to first arrivals. Category counts are the differences
    between the counts at each level, so duplicates never have to be shuffled to a single task.
    """
    if not feed.arrival:
        raise ValueError(
            "the feed needs an arrival column to tell earlier changes from later ones"
        )

    def get_first_arrivals(df: DataFrame, dedup_cols: Sequence[str]) -> DataFrame:
        first_arrivals = df.groupBy(*quote_columns(dedup_cols)).agg(
            F.min(col(feed.arrival)).alias(feed.arrival),
            min_by(col(group_col), col(feed.arrival)).alias(group_col),
        )
        return materialize(
            first_arrivals.select(
                *quote_columns([*feed.keys, feed.sequence, feed.arrival, group_col])
            )
        )

    def count_matches(df: DataFrame, **conditions: str) -> DataFrame:
        counts = [count_if(expr(sql)).alias(name) for name, sql in conditions.items()]
        return df.groupBy(col(group_col)).agg(*counts)

    def sum_or_zero(name: str) -> Column:
        return zeroifnull(F.sum(name))

    content_cols = [
        name
        for name in changes.columns
        if name not in (feed.arrival, group_col, *ignore_cols)
    ]
    distinct_changes = get_first_arrivals(
        changes.filter(feed.usable_when), content_cols
    )
    first_per_sequence = get_first_arrivals(
        distinct_changes, [*feed.keys, feed.sequence]
    )
    with_max_sequence = with_preceding_max(
        first_per_sequence, feed.keys, feed.arrival, feed.sequence, "_highest"
    )
    level_counts = [
        count_matches(changes, received="true", usable=feed.usable_when),
        count_matches(distinct_changes, original="true"),
        count_matches(
            with_max_sequence,
            undisputed="true",
            late=f"_highest > {quote(feed.sequence)}",
        ),
    ]
    return (
        union_by_name(level_counts)
        .groupBy(col(group_col))
        .agg(
            (sum_or_zero("received") - sum_or_zero("usable")).alias("unusable"),
            (sum_or_zero("usable") - sum_or_zero("original")).alias("replayed"),
            (sum_or_zero("original") - sum_or_zero("undisputed")).alias("conflicting"),
            sum_or_zero("late").alias("late"),
            (sum_or_zero("undisputed") - sum_or_zero("late")).alias("in_order"),
        )
    )
