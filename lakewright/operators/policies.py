"""Row filters and column masks based on the reader's group membership.

Policies only control what a reader is shown. They do not prevent direct access to the underlying
table, which must be restricted with storage-level permissions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakewright.sqltext import quote, text_literal

REDACTED = "REDACTED"

Mask = Callable[[str], str]
Memberships = Mapping[str, Sequence[str]]


def redact(_value: str) -> str:
    """Mask every value, including nulls, with the ``REDACTED`` literal."""
    return text_literal(REDACTED)


@dataclass(frozen=True)
class ColumnRule:
    """Apply ``mask`` to ``column`` for either the members or the non-members of a group."""

    column: str
    group: str
    hits_members: bool
    mask: Mask = redact


def mask_for_group(group: str, column: str, mask: Mask = redact) -> ColumnRule:
    """Create a rule that masks ``column`` only for members of ``group``."""
    return ColumnRule(column, group, True, mask)


def mask_except_for_group(group: str, column: str, mask: Mask = redact) -> ColumnRule:
    """Create a rule that masks ``column`` for everyone except members of ``group``."""
    return ColumnRule(column, group, False, mask)


@dataclass(frozen=True)
class RowRule:
    """Members of ``group`` see the rows that meet the SQL ``condition``."""

    group: str
    condition: str


@dataclass(frozen=True)
class Policy:
    """Column masking rules and ordered row filter rules.

    Only a reader's *first* matching row rule applies. If none match, ``default_rows`` applies,
    which allows *every* row by default; set it to ``"false"`` to deny instead. Row rules are
    evaluated on unmasked values. Columns with a masking rule are cast to string.
    """

    columns: Sequence[ColumnRule] = ()
    rows: Sequence[RowRule] = ()
    default_rows: str = "true"

    def where_sql(self, groups_expr: str) -> str:
        """Build the row filter, given a SQL expression for the array of the reader's groups."""
        branches = [
            (_is_member_sql(groups_expr, rule.group), rule.condition)
            for rule in self.rows
        ]
        return _case_when_sql(branches, self.default_rows)

    def select_sql(self, columns: Sequence[str], groups_expr: str) -> list[str]:
        """Build the select list, given a SQL expression for the array of the reader's groups."""
        missing_cols = {rule.column for rule in self.columns} - set(columns)
        if missing_cols:
            raise ValueError(
                f"the policy protects columns that do not exist: {sorted(missing_cols)}"
            )
        return [
            f"{self._shown(name, groups_expr)} AS {quote(name)}" for name in columns
        ]

    def _shown(self, column: str, groups_expr: str) -> str:
        string_expr = f"CAST({quote(column)} AS STRING)"
        branches = [
            (
                f"{_is_member_sql(groups_expr, rule.group)} = {rule.hits_members}",
                rule.mask(string_expr),
            )
            for rule in self.columns
            if rule.column == column
        ]
        return _case_when_sql(branches, string_expr) if branches else quote(column)

    def apply(self, df: DataFrame, groups: Sequence[str]) -> DataFrame:
        """Apply the policy for one reader. Rules constant-fold, enabling predicate pushdown."""
        groups_expr = groups_sql(groups)
        visible_df = df.filter(self.where_sql(groups_expr))
        return visible_df.selectExpr(*self.select_sql(df.columns, groups_expr))

    def apply_for_each(self, df: DataFrame, memberships: Memberships) -> DataFrame:
        """Apply the policy for each reader in one scan of ``df``, labelling rows by ``reader``."""
        readers = ", ".join(map(text_literal, memberships))
        groups_expr = membership_sql(memberships, "reader")
        return (
            df.selectExpr(f"explode(array({readers})) AS reader", "*")
            .filter(self.where_sql(groups_expr))
            .selectExpr("reader", *self.select_sql(df.columns, groups_expr))
        )


def groups_sql(groups: Sequence[str]) -> str:
    """Format group names as a SQL array."""
    return f"CAST(array({', '.join(map(text_literal, groups))}) AS array<string>)"


def membership_sql(memberships: Memberships, reader_expr: str) -> str:
    """Build SQL that maps ``reader_expr`` to its groups. Unknown readers get an empty array."""
    branches = [
        (f"{reader_expr} = {text_literal(name)}", groups_sql(groups))
        for name, groups in memberships.items()
    ]
    return _case_when_sql(branches, groups_sql(()))


def _is_member_sql(groups_expr: str, group: str) -> str:
    return f"array_contains({groups_expr}, {text_literal(group)})"


def _case_when_sql(branches: Sequence[tuple[str, str]], default: str) -> str:
    cases = " ".join(
        f"WHEN {condition} THEN ({result})" for condition, result in branches
    )
    return f"CASE {cases} ELSE ({default}) END" if cases else f"({default})"
