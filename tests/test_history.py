from datetime import datetime, timedelta, timezone

import pytest

from lakewright.operators.cdc import ChangeFeed
from lakewright.tables import layout
from lakewright.tables.batches import BatchTable
from lakewright.tables.changes import delete_where, merge_into
from lakewright.tables.history import KeyedHistory
from lakewright.tables.version_log import VersionError, VersionLog
from lakewright.tables.versioned import VersionedTable
from tests.expected import assert_rows
from tests.failures import stopped_at

FEED = ChangeFeed(["id"], "seq", ["value"], delete_when="value = 'gone'")
# Rows are (load, key, sequence, value). Load 3 is skipped; load 5 has only a late-arriving change.
CHANGES = [
    *[(1, 1, 1, "a"), (1, 2, 1, "b"), (1, 3, 1, None)],
    *[(2, 1, 5, "c"), (2, 2, 2, "gone"), (2, 3, 2, None), (2, 9, 1, "gone")],
    *[(4, 1, 6, "a"), (4, 2, 3, "d")],
    (5, 1, 2, "late"),
]
EXPECTED_STATES = {
    1: [(1, "a"), (2, "b"), (3, None)],
    2: [(1, "c"), (3, None)],
    3: [(1, "c"), (3, None)],
    4: [(1, "a"), (2, "d"), (3, None)],
    5: [(1, "a"), (2, "d"), (3, None)],
}


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


@pytest.fixture
def load(lake, frame):
    def load_up_to(max_load_id):
        rows = [
            (*change, day(change[0])) for change in CHANGES if change[0] <= max_load_id
        ]
        changes_df = frame(
            rows, "load int, id int, seq int, value string, at timestamp_ntz"
        )
        history = KeyedHistory(lake, "things", ["id"])
        history.load_changes(changes_df, FEED, "load", "at")
        return history

    return load_up_to


@pytest.mark.parametrize("runs", [[5], [1, 4, 4, 5]])
def test_versions_are_independent_of_load_batching(load, runs):
    history = [load(max_load_id) for max_load_id in runs][-1]
    for version_no, state in EXPECTED_STATES.items():
        assert_rows(history.as_of_version(version_no), state)
    assert_rows(
        history.change_counts().drop("committed_at", "operation"),
        [(1, 3, 0, 0, 3), (2, 0, 1, 1, 2), (4, 1, 1, 0, 3), (5, 0, 0, 0, 3)],
    )


def test_time_travel_and_version_diffs(load):
    history = load(5)
    assert history.as_of_time(datetime(2023, 12, 31)).isEmpty()
    assert_rows(history.as_of_time(day(2)), EXPECTED_STATES[2])
    assert_rows(
        history.as_of_time(day(2).replace(tzinfo=timezone(timedelta(hours=1)))),
        EXPECTED_STATES[1],
    )
    assert_rows(history.diff(1), [(2, "updated", ("b",), ("d",))])
    assert_rows(
        history.diff(1, 2),
        [(1, "updated", ("a",), ("c",)), (2, "deleted", ("b",), None)],
    )
    with pytest.raises(VersionError):
        history.as_of_version(6)


def test_restore_after_full_delete_preserves_all_versions(load):
    history = load(4)
    history.delete_where()
    assert history.read().isEmpty()
    history.restore(2)
    assert_rows(history.read(), EXPECTED_STATES[2])
    assert_rows(history.as_of_version(4), EXPECTED_STATES[4])
    assert history.as_of_version(5).isEmpty()
    operations = [entry.operation for entry in history.log.entries()]
    assert operations == ["load", "load", "load", "delete", "restore 2"]


def test_loads_continue_after_other_operations_use_their_version_numbers(load):
    load(1).delete_where("id = 3")
    history = load(4)
    assert [entry.version_no for entry in history.log.entries()] == [1, 2, 3, 5]
    assert_rows(history.as_of_version(2), EXPECTED_STATES[1][:2])
    assert_rows(history.as_of_version(3), EXPECTED_STATES[2])
    assert_rows(history.read(), EXPECTED_STATES[4])


def test_upsert_requires_unique_keys(lake, frame):
    history = KeyedHistory(lake, "things", ["id"])
    history.upsert(frame([(1, "a"), (2, "b")], "id int, value string"))
    history.upsert(frame([(2, "c")], "id int, value string"))
    with pytest.raises(ValueError, match="unique keys"):
        history.upsert(frame([(3, "x"), (3, "y")], "id int, value string"))
    assert_rows(
        history.row_versions(), [(1, "a", 1, None), (2, "b", 1, 2), (2, "c", 2, None)]
    )


def test_uncommitted_version_is_invisible_and_rewritten_on_retry(lake, load):
    load(1)
    with stopped_at(VersionLog, "add"):
        load(4)
    assert_rows(KeyedHistory(lake, "things", ["id"]).read(), EXPECTED_STATES[1])
    assert load(4).row_versions().count() == 6


@pytest.mark.parametrize(
    "stop", [(VersionLog, "keep_only"), (BatchTable, "drop_batches")]
)
def test_expiry_recovers_from_interruption_and_deletes_expired_rows(lake, load, stop):
    history = load(5)
    with stopped_at(*stop):
        history.expire(timedelta(days=3), now=day(5))
    assert_rows(history.read(), EXPECTED_STATES[5])

    history.expire(timedelta(days=3), now=day(5))
    assert_rows(history.as_of_version(2), EXPECTED_STATES[2])
    for read_expired in (
        lambda: history.as_of_version(1),
        lambda: history.as_of_time(day(1)),
    ):
        with pytest.raises(VersionError, match="expired"):
            read_expired()

    history.expire(timedelta(0))
    assert_rows(
        history.row_versions(),
        [(1, "a", 4, None), (2, "d", 4, None), (3, None, 1, None)],
    )
    assert lake.read("things__changes").count() == 3
    assert_rows(lake.read("things"), EXPECTED_STATES[5])


def test_unkeyed_table_supports_time_travel_restore_and_expiry(lake, frame):
    table = VersionedTable(lake, "facts")
    table.create("n int")
    assert lake.read("facts").isEmpty()
    table.insert_values([(1,), (1,)])
    table.append(frame([(2,)], "n int"))
    delete_where(table)
    assert lake.read("facts").isEmpty()
    table.restore(1)
    table.append(frame([(3,)], "n int"))
    assert_rows(lake.read("facts"), [(1,), (1,), (3,)])
    assert_rows(VersionedTable(lake, "facts").as_of_version(2), [(1,), (1,), (2,)])
    assert_rows(table.as_of_time(table.log.numbered(1).committed_at), [(1,), (1,)])

    table.expire()
    assert len(table.log.entries()) == 5
    table.expire(timedelta(0))
    with pytest.raises(VersionError, match="expired"):
        table.as_of_version(4)
    assert_rows(table.stored_files(), table.data_files())
    assert_rows(table.read(), [(1,), (1,), (3,)])


def test_merge_and_delete_rewrite_only_affected_batches(lake, frame):
    def get_file_names():
        return {file.file_name for file in table.data_files().collect()}

    table = VersionedTable(lake, "facts")
    schema = "id int, value string"
    table.append(frame([(1, "a")], schema))
    unaffected_files = get_file_names()
    table.append(frame([(2, "b"), (3, "c")], schema))
    files_before = get_file_names()

    merge_into(table, frame([(2, "new"), (4, "d")], schema), ["id"])
    delete_where(table, "id = 3")
    assert_rows(table.read(), [(1, "a"), (2, "new"), (4, "d")])
    assert get_file_names() & files_before == unaffected_files

    table.restore(2)
    table.purge()
    assert get_file_names() == files_before
    assert_rows(lake.read("facts"), [(1, "a"), (2, "b"), (3, "c")])


def test_compaction_skips_batches_already_at_target_file_size(spark, lake):
    table = VersionedTable(lake, "facts")
    table.append(spark.range(0, 10_000, 1, 1))
    (target_size_file,) = table.data_files().collect()
    table.append(spark.range(0, 50, 1, 5))
    assert layout.compact(table, target_size_file.size_bytes)
    files = table.data_files().collect()
    assert (
        len(files) == 2 and target_size_file in files and table.read().count() == 10_050
    )


def test_delete_from_clustered_table_rewrites_one_sorted_batch(spark, lake):
    table = VersionedTable(lake, "facts", files_per_batch=2)
    table.append(spark.range(800).selectExpr("pmod(id * 37, 800) AS id"))
    layout.cluster(table, ["id"], min_files=8)
    files_before = set(table.data_files().collect())
    for file in files_before:
        ids = [row.id for row in spark.read.parquet(file.file_path).collect()]
        assert ids == sorted(ids)

    delete_where(table, "id = 5")
    assert (
        len(files_before) == 8
        and len(files_before & set(table.data_files().collect())) == 6
    )
    assert table.read().count() == 799


def test_uncommitted_batches_are_invisible_and_replaced_by_next_write(spark, lake):
    table = VersionedTable(lake, "facts", files_per_batch=1)
    table.append(spark.range(2))
    with stopped_at(VersionLog, "add"):
        table.replace_rows(spark.range(10, 20, 1, 4))
    assert_rows(lake.read("facts"), [(0,), (1,)])
    table.append(spark.range(2, 3, 1, 1))
    assert_rows(table.read(), [(0,), (1,), (2,)])
    assert_rows(table.stored_files(), table.data_files())
