from dataclasses import replace
from decimal import Decimal

import pytest

from lakewright import Table, filesystem
from lakewright.tables.changes import delete_where, merge_into
from lakewright.tables.detail import describe_table
from lakewright.tables.loads import ColumnSpec, TableSpec, load_if_complete, load_typed
from lakewright.tables.table import TableExistsError
from lakewright.tables.version_log import VersionLog
from lakewright.tables.versioned import VersionedTable
from lakewright.tables.views import StoredView, publish_view
from tests.expected import assert_rows
from tests.failures import FAILURE_MESSAGE, inject_task_failure, stopped_at

ID_NAME_SCHEMA = "id int, name string"


@pytest.fixture
def table(lake, frame):
    sample_table = Table(lake, "things")
    sample_table.append(frame([(1, "a"), (2, None)], ID_NAME_SCHEMA))
    return sample_table


def test_short_names_resolve_with_default_catalog_and_schema(lake, table, frame):
    Table(lake, "prod.retail.things").append(frame([(9, "z")], ID_NAME_SCHEMA))
    for name in ("things", "retail.things", "DEV.Retail.Things"):
        assert lake.read(name).count() == 2
    assert_rows(lake.use("prod").read("things"), [(9, "z")])


@pytest.mark.parametrize(
    "name", ["", "a.b.c.d", "a..b", "x; DROP TABLE y", "a__b.c", "`t`"]
)
def test_rejects_unsafe_table_names(lake, name):
    with pytest.raises(ValueError, match="not a valid"):
        lake.resolve(name)


def test_query_parameters_prevent_sql_injection(lake, table):
    table.insert_values([(3, "x' OR '1'='1")])
    query = "SELECT id FROM IDENTIFIER(:source) WHERE name = :name"
    assert_rows(lake.query(query, {"source": "things"}, name="x' OR '1'='1"), [(3,)])


def test_write_modes(table, frame):
    df = frame([(3, "c")], ID_NAME_SCHEMA)
    with pytest.raises(TableExistsError):
        table.write(df)
    with pytest.raises(ValueError, match="unknown write mode"):
        table.write(df, "upsert")
    assert not table.write(df, "ignore") and table.read().count() == 2
    assert table.write(df, "append") and table.read().count() == 3
    assert table.write(df, "overwrite")
    assert_rows(table.read(), [(3, "c")])
    assert table.write(table.read().select("name"), "replace")
    assert_rows(table.read(), [("c",)])


def test_append_matches_by_name_and_rejects_unknown_columns(table, frame):
    table.append(frame([("c", 3)], "name string, id int"))
    table.append(frame([(4,)], "id int"))
    with pytest.raises(ValueError, match="has no columns"):
        table.append(frame([(5, 0)], "id int, size int"))
    assert_rows(table.read(), [(1, "a"), (2, None), (3, "c"), (4, None)])


def test_failed_replace_preserves_existing_rows(lake, table, frame):
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        table.replace_rows(inject_task_failure(frame([(3, "c")], ID_NAME_SCHEMA)))
    assert_rows(table.read(), [(1, "a"), (2, None)])
    table.purge()
    assert len(lake.names_starting_with("things__")) == 1


def test_failure_after_swap_preserves_new_rows(spark, table, frame):
    old_location = table.location()
    with stopped_at(Table, "_drop_companions"):
        table.replace_rows(frame([(3, "c")], ID_NAME_SCHEMA))
    assert_rows(table.read(), [(3, "c")])
    table.replace_rows(table.read())
    assert not filesystem.exists(spark, old_location)


def test_drop_deletes_data_only_for_managed_tables(spark, lake, table, tmp_path):
    external = Table(lake, "kept")
    external.create(ID_NAME_SCHEMA, location=str(tmp_path / "it's kept"))
    external.append(table.read())
    managed_location = table.location()
    table.drop()
    external.drop()
    assert not table.exists() and not external.exists()
    assert not filesystem.exists(spark, managed_location)
    assert spark.read.parquet(str(tmp_path / "it's kept")).count() == 2


def test_external_table_files_are_never_replaced(lake, frame, tmp_path):
    external = Table(lake, "kept")
    external.create(ID_NAME_SCHEMA, location=str(tmp_path / "kept"))
    external.insert_values([(1, "a")])
    with pytest.raises(ValueError, match="not this library's to replace"):
        delete_where(external)
    assert external.read().count() == 1


def test_delete_keeps_rows_where_predicate_is_null(table):
    assert delete_where(table, "name = 'a'") == 1
    location = table.location()
    assert delete_where(table, "name = 'a'") == 0 and table.location() == location
    assert_rows(table.read(), [(2, None)])
    delete_where(table)
    assert table.read().isEmpty() and table.read().columns == ["id", "name"]


@pytest.mark.parametrize("kind", [Table, VersionedTable])
def test_merge(lake, frame, kind):
    table = kind(lake, "merged")
    merge_into(
        table,
        frame([(1, "a"), (2, "b"), (2, "b"), (4, "d"), (None, "x")], ID_NAME_SCHEMA),
        ["id"],
    )
    source_rows = [(2, None), (3, "c"), (3, "cc"), (4, "p"), (4, "q"), (None, "y")]
    merge_into(table, frame(source_rows, ID_NAME_SCHEMA), ["id"], record_action=True)
    assert_rows(
        table.read(),
        [
            *[(*row, None) for row in [(1, "a"), (4, "d"), (None, "x")]],
            *[(2, None, "updated")] * 2,
            *[(*row, "inserted") for row in [(3, "c"), (3, "cc"), (None, "y")]],
        ],
    )
    assert_rows(lake.read("merged_quarantine"), [(4, "p"), (4, "q")])


def test_merge_on_key_column_with_dot_in_name(lake, frame):
    table = Table(lake, "merged")
    schema = "`a.b` string, `c.d` int"
    merge_into(table, frame([("x", 1), ("y", 2)], schema), ["c.d"])
    merge_into(table, frame([("z", 2)], schema), ["c.d"])
    assert_rows(table.read(), [("x", 1), ("z", 2)])


def test_merge_requires_keys_and_all_columns(table, frame):
    with pytest.raises(ValueError, match="at least one key"):
        merge_into(table, table.read(), [])
    with pytest.raises(ValueError, match="every column"):
        merge_into(table, frame([(1,)], "id int"), ["id"])


def test_typed_load_preserves_metadata_and_quarantines_invalid_rows(lake, frame):
    spec = TableSpec(
        "The shop's prices",
        [
            ColumnSpec("id", "int", "Key", required=True),
            ColumnSpec("price", "decimal(4,2)", "Gross"),
        ],
        ["id"],
    )
    raw_df = frame(
        [("1", "9.995", "x"), ("2", None, "x"), (None, "1", "x"), ("a", "100", "x")],
        "id string, price string, other string",
    )
    table = Table(lake, "prices")
    assert load_typed(table, spec, raw_df) == load_typed(table, spec, raw_df) == (2, 2)
    assert_rows(table.read(), [(1, Decimal("10.00")), (2, None)])
    rejected_rows = [(None, "1", "x", "id"), ("a", "100", "x", "id,price")]
    assert_rows(lake.read("prices_quarantine"), rejected_rows)
    entry = lake.describe("prices")
    assert entry["comment"] == "The shop's prices"
    assert [column["comment"] for column in entry["columns"]] == ["Key", "Gross"]
    assert table.properties()["primary_key"] == "id"


def test_load_with_nulls_in_required_columns_writes_nothing(table, frame):
    report_df = load_if_complete(
        table, frame([(7, None), (8, "h")], ID_NAME_SCHEMA), ["id", "name"]
    )
    assert_rows(report_df, [("id", 2, 0, False), ("name", 2, 1, False)])
    assert_rows(table.read(), [(1, "a"), (2, None)])
    load_if_complete(table, frame([(7, None)], ID_NAME_SCHEMA), ["id"])
    assert_rows(table.read(), [(7, None)])


def test_view_reflects_table_changes_and_materialized_view_requires_refresh(
    lake, table
):
    publish_view(lake, "live", f"SELECT count(*) AS n FROM {table.identifier}")
    materialized_view = StoredView(
        lake, "kept", lambda: lake.read("live"), comment="Counts"
    )
    materialized_view.refresh()
    delete_where(table, "id = 1")
    assert_rows(lake.read("live"), [(1,)])
    assert_rows(materialized_view.read(), [(2,)])
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        StoredView(
            lake, "kept", lambda: inject_task_failure(lake.read("live"))
        ).refresh()
    assert_rows(materialized_view.read(), [(2,)])
    assert_rows(materialized_view.refresh(), [(1,)])
    assert lake.describe("kept")["comment"] == "Counts"


def test_describe_table_counts_only_data_files(table):
    table.insert_values([(3, "")])
    detail_df = describe_table(table)
    expected = [("id", 1, "int", 0, 3, 2), ("name", 2, "string", 1, 3, 2)]
    assert_rows(detail_df.drop("size_bytes"), expected)
    assert all(row.size_bytes > 0 for row in detail_df.collect())


def test_materialized_view_can_be_reopened_by_name_and_refreshed(lake, table):
    StoredView(
        lake, "kept", f"SELECT id FROM {table.identifier}", "Ids", ["id"]
    ).refresh()
    table.insert_values([(3, "c")])
    reopened = StoredView.open(replace(lake, spark=lake.spark.newSession()), "kept")
    assert_rows(reopened.refresh(), [(1,), (2,), (3,)])
    assert (reopened.comment, reopened.cluster_by) == ("Ids", ["id"])


@pytest.mark.parametrize("kind", [Table, VersionedTable])
def test_failed_merge_preserves_table_and_retry_quarantines_rows_once(
    lake, frame, kind
):
    table = kind(lake, "merged")
    original_rows = [(1, "a"), (2, "b")]
    table.append(frame(original_rows, ID_NAME_SCHEMA))
    source_df = frame([(1, "p"), (1, "q"), (2, "c")], ID_NAME_SCHEMA)
    with stopped_at(*((Table, "_stage") if kind is Table else (VersionLog, "add"))):
        merge_into(table, source_df, ["id"], record_action=True)
    assert_rows(table.read(), original_rows)
    merge_into(table, source_df, ["id"], record_action=True)
    assert_rows(lake.read("merged_quarantine"), [(1, "p"), (1, "q")])
    merge_into(table, frame([(3, "d")], ID_NAME_SCHEMA), ["id"], record_action=True)
    assert_rows(table.read(), [(1, "a", None), (2, "c", None), (3, "d", "inserted")])


@pytest.mark.parametrize(
    "row, complaint",
    [((1, 19.99), "19.99 in `amount` does not fit"), ((None, 1), "may not be null")],
)
def test_writes_reject_lossy_casts_and_nulls_in_required_columns(
    lake, frame, row, complaint
):
    table = Table(lake, "amounts")
    columns = [
        ColumnSpec("id", "int", "Key", required=True),
        ColumnSpec("amount", "int", "Sum"),
    ]
    load_typed(
        table, TableSpec("Amounts", columns), frame([(1, 10)], "id int, amount int")
    )
    for write in (
        table.append,
        table.replace_rows,
        lambda df: merge_into(table, df, ["id"]),
    ):
        with pytest.raises(Exception, match=complaint):
            write(frame([row], "id int, amount double"))
    with pytest.raises(Exception, match="may not be null"):
        table.insert_values([(None, 1)])
    assert_rows(table.read(), [(1, 10)])
