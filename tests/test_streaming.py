import json
import os
import random
import re
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, input_file_name, length, substring_index

from lakewright import Lakehouse, Table
from lakewright.operators.cdc import ChangeFeed, build_scd1_table, build_scd2_table
from lakewright.operators.quality import Expectations
from lakewright.plans import live_sales
from lakewright.retail import SALE_SCHEMA
from lakewright.session import temporary_settings
from lakewright.sources.files import read_files, stream_csv
from lakewright.streaming.cdc import CurrentStateTable, HistoryTable
from lakewright.streaming.distinct import deduplicate_stream
from lakewright.streaming.expectations import ValidatedTable
from lakewright.streaming.ingest import FileLoader
from lakewright.streaming.runner import append_stream
from lakewright.streaming.totals import RunningTotals
from lakewright.tables import layout
from lakewright.tables.batches import BatchTable, OutOfOrderBatchError
from lakewright.tables.changes import delete_where
from lakewright.tables.streamed import StreamedTable, UnreadRowsError
from lakewright.tables.upserts import UpsertTable
from tests.expected import assert_rows
from tests.failures import stopped_at

# All file contents in this module, including the corrupt ones, are synthetic test data.

FEED = ChangeFeed(
    ["id"], "seq", ["value"], delete_when="op = 'DELETE'", arrival="arrival"
)
CHANGE_SCHEMA = "arrival int, id int, seq int, value string, op string"
PAYMENT_SCHEMA = (
    "transaction_id bigint, store_key bigint, paid_at timestamp_ntz, amount decimal(12,2),"
    " payment_method string"
)


@pytest.fixture
def source(lake):
    return Table(lake, "source")


def brute_force_history(changes):
    deduplicated = {
        (key, seq): (value, op) for _, key, seq, value, op in changes if key and seq
    }
    return [
        (
            key,
            value,
            seq,
            min((s for k, s in deduplicated if k == key and s > seq), default=None),
        )
        for (key, seq), (value, op) in deduplicated.items()
        if op != "DELETE"
    ]


def test_scd_tables_match_brute_force_after_every_batch(lake, frame, source):
    rng = random.Random(3)
    keys = [None, *[1] * 8, *range(2, 16)]
    sequences = [None, *range(1, 20)]
    operations = ["UPDATE", "UPDATE", "DELETE", "delete", None]
    changes = [
        (n, *map(rng.choice, (keys, sequences, ["a", "b", None], operations)))
        for n in range(120)
    ]
    shuffled = rng.sample(changes, len(changes))
    for end in (40, 80, 120):
        source.append(frame(shuffled[end - 40 : end], CHANGE_SCHEMA))
        current = CurrentStateTable(lake, "now", FEED)
        history = HistoryTable(lake, "ever", FEED)
        current.catch_up(lake.read_stream("source"))
        history.catch_up(lake.read_stream("source"))
        versions = brute_force_history(sorted(shuffled[:end]))
        assert_rows(history.read(), versions)
        assert_rows(
            current.read(), [version[:2] for version in versions if version[3] is None]
        )
    assert_rows(current.quarantined(), [row for row in changes if None in row[1:3]])
    assert_rows(build_scd1_table(source.read(), FEED), current.read())
    assert_rows(build_scd2_table(source.read(), FEED), history.read())


def test_backlog_split_into_micro_batches_produces_same_tables(spark, frame, tmp_path):
    lake = replace(Lakehouse.sandbox(spark), root=str(tmp_path / "a lake"))
    changes = [(1, 1, 5, "e", None), *[(2, 1, 1, "a", None)] * 2, (3, 1, 3, "c", None)]
    for change in changes:
        Table(lake, "source").append(frame([change], CHANGE_SCHEMA))
    stream_df = lake.read_stream("source", maxFilesPerTrigger=1)

    history = HistoryTable(lake, "ever", FEED)
    history.catch_up(stream_df)
    assert_rows(history.read(), brute_force_history(changes))
    deduplicated_table = ValidatedTable(lake, "once", Expectations({"any": "true"}))
    deduplicated_table.catch_up(stream_df, distinct=True)
    assert_rows(deduplicated_table.read(), set(changes))
    assert StreamedTable(lake, "once").parts()[0].numbers() == [0, 1, 2, 3]


def test_late_update_does_not_restore_deleted_key(lake, frame, source):
    current = CurrentStateTable(lake, "now", FEED)
    steps = [((1, 1, 3, None, "DELETE"), []), ((2, 1, 2, "late", "UPDATE"), [])]
    for change, expected in [*steps, ((3, 1, 4, "new", "INSERT"), [(1, "new")])]:
        source.append(frame([change], CHANGE_SCHEMA))
        current.catch_up(lake.read_stream("source"))
        assert_rows(lake.read("now"), expected)


def test_history_batch_replay_is_idempotent(lake, frame, source):
    source.append(frame([(1, 1, 1, "a", None), (2, 1, 3, "c", None)], CHANGE_SCHEMA))
    history = HistoryTable(lake, "ever", FEED)
    with stopped_at(BatchTable, "drop_batches"):
        history.catch_up(lake.read_stream("source"))
    history.catch_up(lake.read_stream("source"))
    assert_rows(history.read(), [(1, "a", 1, 3), (1, "c", 3, None)])


def test_single_key_upsert_reads_and_rewrites_one_bucket(lake, frame):
    table = UpsertTable(lake, "keyed")
    counts_by_id = dict.fromkeys([None, *range(99)], 1)
    files_read = set()

    def sum_by_id(df):
        files_read.update(df.select(input_file_name()).collect())
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table.create(frame([], "id bigint, n bigint").schema, ["id"], buckets=6)
    table.update(0, frame(counts_by_id.items(), "id bigint, n bigint"), sum_by_id)
    before = set(table.data_files().select("file_path").collect())
    table.update(1, frame([(7, 1)], "id int, n int"), sum_by_id)
    after = set(table.data_files().select("file_path").collect())
    assert_rows(table.read(), (counts_by_id | {7: 2}).items())
    assert (
        len(before),
        len(before - after),
        len(after - before),
        len(files_read - {("",)}),
    ) == (6, 1, 1, 1)
    with pytest.raises(OutOfOrderBatchError):
        table.update(0, table.read(), sum_by_id)


def test_skewed_key_history_is_not_joined_or_windowed_by_key_alone(spark, lake, source):
    history = HistoryTable(lake, "ever", FEED)
    plans = []
    original_write = BatchTable.write_many

    def capture_plan_and_write(table, batch_range, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(table, batch_range, df, *args)

    columns = "int(id) arrival", "1 id", "int(id) seq", "'v' value", "'UPDATE' op"
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with mock.patch.object(BatchTable, "write_many", capture_plan_and_write):
            for start in (0, 1):
                source.append(spark.range(start, 2000, 2).selectExpr(*columns))
                history.catch_up(lake.read_stream("source"))
    assert history.read().filter("valid_to = valid_from + 1").count() == 1999
    plan_nodes = re.findall(r"Join \[.*|Window \[min\(seq.*", plans[-1])
    assert len(plan_nodes) == 2 and all("_piece" in node for node in plan_nodes)


def test_delete_persists_after_failure_and_batch_replay(lake, frame):
    table = StreamedTable(lake, "events")
    df = frame([(1,), (2,)], "id int")
    table.write(0, df)
    with stopped_at(Lakehouse, "set_properties"):
        delete_where(table, "id = 1")
    assert_rows(table.read(), df)
    with stopped_at(StreamedTable, "purge", after_calls=1):
        delete_where(table, "id = 1")
    delete_where(table, "id = 1")
    table.write(0, df)
    assert_rows(table.read(), [(2,)])


def test_readers_get_each_row_exactly_once_across_compaction(lake, frame):
    table = StreamedTable(lake, "events")

    def consume_new_rows(reader):
        with table.new_rows(reader) as stream_df:
            return append_stream(lake, reader, stream_df)

    table.write(0, frame([(1,)], "id int"))
    consume_new_rows("early")
    table.write(1, frame([(2,)], "id int"))
    with pytest.raises(UnreadRowsError):
        layout.compact(table)
    consume_new_rows("early")
    layout.compact(table)
    table.write(2, frame([(3,)], "id int"))
    for reader in ("early", "late"):
        assert_rows(consume_new_rows(reader), [(1,), (2,), (3,)])


def test_compaction_skips_batches_at_target_file_size(spark, lake):
    table = StreamedTable(lake, "events")
    for batch_id, row_count in enumerate((10_000, 1, 1)):
        table.write(batch_id, spark.range(0, row_count, 1, 1))
    largest_file = table.data_files().orderBy(desc("size_bytes")).first()
    assert layout.compact(table, largest_file.size_bytes)
    files = table.data_files().collect()
    assert len(files) == 2 and largest_file in files and table.read().count() == 10_002


def test_deduplicated_rows_and_metrics_recover_from_failure_between_writes(
    lake, frame, source
):
    validated_table = ValidatedTable(
        lake, "clean", Expectations({"has_id": "id IS NOT NULL"})
    )

    def run_stream():
        validated_table.catch_up(lake.read_stream("source"), distinct=True)

    source.append(frame([(1, None), (1, None), (None, "x")], "id int, value string"))
    run_stream()
    source.insert_values([(1, None), (2, "b"), (2, "b"), (None, "y")])
    with stopped_at(BatchTable, "write", after_calls=1):
        run_stream()
    run_stream()
    assert_rows(validated_table.read(), [(1, None), (2, "b")])
    assert_rows(validated_table.metrics(), [("has_id", 2, 2, 2)])


@pytest.mark.parametrize("step", ["write_many", "drop_batches"])
def test_running_totals_apply_each_batch_exactly_once(lake, frame, source, step):
    totals = RunningTotals(
        lake,
        "totals",
        ["key"],
        lambda df: df.groupBy("key").agg(F.sum("n").alias("total")),
    )

    def run_stream():
        totals.catch_up(deduplicate_stream(lake.read_stream("source")))

    source.append(frame([("a", 1), (None, 2), ("b", 3)], "key string, n int"))
    run_stream()
    source.insert_values([("a", 1), ("a", 10), (None, 20), ("c", 30)])
    with stopped_at(BatchTable, step):
        run_stream()
    run_stream()
    source.insert_values([("a", 10), ("a", 100)])
    run_stream()
    assert_rows(totals.read(), [("a", 111), (None, 22), ("b", 3), ("c", 30)])


def test_late_payment_updates_hourly_total_regardless_of_time_zone(
    spark, lake, frame, source
):
    first_payment = (1, 7, datetime(2024, 3, 10, 2, 0), Decimal(5), None)
    batches = [
        [first_payment, (2, None, datetime(2025, 6, 1, 9, 30), None, None)],
        [first_payment, (3, 7, datetime(2024, 3, 10, 2, 59, 59), Decimal(-1), None)],
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        for payments in batches:
            source.append(frame(payments, PAYMENT_SCHEMA))
            hourly_totals_df = live_sales.hourly_takings(lake, "source")
    expected = [
        (7, datetime(2024, 3, 10, 2), 2, 4),
        (None, datetime(2025, 6, 1, 9), 1, 0),
    ]
    assert_rows(hourly_totals_df, expected)


def test_sales_join_payments_regardless_of_arrival_order(lake, frame):
    def make_sale(order_id):
        return (order_id, 1, order_id, 1, 1, None, 1.0, "2024-01-01")

    def make_payment(transaction_id, paid_at=datetime(2024, 1, 7, 23, 59)):
        return (transaction_id, 1, paid_at, None, None)

    too_late = make_payment(4, datetime(2024, 1, 8))
    too_early = make_payment(5, datetime(2023, 12, 31, 23))
    batches = [
        (
            [make_sale(1), make_sale(2), make_sale(4), make_sale(5)],
            [make_payment(1), make_payment(3)],
        ),
        (
            [make_sale(1), make_sale(3)],
            [make_payment(1), make_payment(2), too_late, too_early],
        ),
    ]
    for (sales, payments), expected in zip(batches, [[1], [1, 2, 3]]):
        Table(lake, "sales").append(frame(sales, SALE_SCHEMA))
        Table(lake, "payments").append(frame(payments, PAYMENT_SCHEMA))
        paid_sales_df = live_sales.paid_sales(lake, "sales", "payments")
        assert_rows(paid_sales_df.select("order_id"), zip(expected))


def test_csv_stream_ingests_late_files_and_fails_on_header_change(spark, lake, land):
    folder = land("a.csv", "id,name", "1,a", "x,b")
    stream_df = stream_csv(spark, folder, "id int, name string")
    append_stream(lake, "bronze", stream_df)
    land("old.csv", "id,name", "2,c")
    os.utime(f"{folder}/old.csv", (10**9, 10**9))
    assert_rows(
        append_stream(lake, "bronze", stream_df),
        [
            (1, "a", None, "a.csv"),
            (None, "b", '{"id":"x"}', "a.csv"),
            (2, "c", None, "old.csv"),
        ],
    )
    land("swapped.csv", "name,id", "d,3")
    with pytest.raises(StreamingQueryException):
        append_stream(lake, "bronze", stream_df)
    assert lake.read("bronze").count() == 3


def test_each_file_is_loaded_exactly_once_despite_failure(lake, land):
    loader = FileLoader(lake, "loaded", land("a.csv", "id,name", "1,a", "1,a"))
    assert loader.read().columns == []
    loader.catch_up()
    land("zero_bytes.csv")
    loader.catch_up()
    land("b.csv", "id,size,Name", "2,9,b")
    land("header_only.csv", "id")
    with stopped_at(BatchTable, "write", after_calls=1):
        loader.catch_up()
    loader.catch_up()
    loader.catch_up()
    df = loader.read().select("id", "name", "size")
    assert_rows(df, [("1", "a", None), ("1", "a", None), ("2", "b", "9")])
    file_name = substring_index("file_path", "/", -1)
    assert_rows(
        loader.loaded_files().select("load_no", file_name, "row_count"),
        [(0, "a.csv", 2), (2, "b.csv", 1), (2, "header_only.csv", 0)],
    )


@pytest.mark.parametrize("clean_rows", [1, 19])
def test_hints_and_inferred_types_persist_regardless_of_invalid_value_ratio(
    lake, land, clean_rows
):
    folder = land("a.csv", "hr,weight", *["70,"] * clean_rows, "?,")
    FileLoader(lake, "visits", folder, infer_types=True, hints="hr bigint").catch_up()
    land("b.csv", "bp,hr,weight", "120/80,72.5,61.5", ",9000000000,")
    restarted_loader = FileLoader(lake, "visits", folder, infer_types=True)
    restarted_loader.catch_up()
    assert_rows(
        restarted_loader.read().select("hr", "bp", "weight", "rescued_data").distinct(),
        [
            (70, None, None, None),
            (None, None, None, '{"hr":"?"}'),
            (None, "120/80", 61.5, '{"hr":"72.5"}'),
            (9000000000, None, None, None),
        ],
    )


@pytest.mark.parametrize("files_per_batch", [1, 9])
def test_inferred_types_do_not_depend_on_batch_size(lake, land, files_per_batch):
    land("a.csv", "hr", *["70"] * 30)
    folder = land("b.csv", "hr,seen", "72.5,true")
    os.utime(f"{folder}/a.csv", (10**9, 10**9))
    loader = FileLoader(
        lake, "visits", folder, infer_types=True, maxFilesPerTrigger=files_per_batch
    )
    loader.catch_up()
    assert loader.read().dtypes[:2] == [("hr", "double"), ("seen", "boolean")]
    assert_rows(
        loader.read().select("hr", "rescued_data").distinct(),
        [(70, None), (72.5, None)],
    )


def test_json_schema_evolution_widens_types_and_adds_nested_fields(lake, land):
    loader = FileLoader(
        lake, "bookings", land("cut.json", '[{"n": 0},'), multiLine=True
    )
    loader.catch_up()
    documents = [
        '[{"n": 1, "stay": null}]',
        '[{"n": 2, "stay": {"nights": 3}}]',
        '[{"n": 2.5, "stay": {"from": "May", "nights": 4}}]',
    ]
    for index, document in enumerate(documents):
        land(f"{index}.json", document)
        loader.catch_up()
    assert_rows(
        lake.read("bookings").select("n", "stay"),
        [(1.0, None), (2.0, (3, None)), (2.5, (4, "May"))],
    )
    assert_rows(
        loader.quarantined().select("segment", "content"),
        [(0, "["), (1, '{"n": 0},\n')],
    )


def test_large_malformed_document_is_fully_quarantined_and_counted_once(
    spark, lake, land
):
    text = json.dumps([{"n": n} for n in range(1500)])[:-4]
    land("sound.json", '[{"n": -1}]')
    folder = land("cut.json", text)
    loader = FileLoader(lake, "bookings", folder, multiLine=True)
    loader.catch_up()
    assert (
        loader.quarantined().agg(F.sum(length("content"))).first()[0] == len(text) + 1
    )
    quarantined_rows = loader.quarantined().orderBy("segment").collect()
    assert "".join(row.content for row in quarantined_rows) == f"{text}\n"
    assert [row.segment for row in quarantined_rows] == list(range(1501))
    assert_rows(loader.read().select("n"), [(-1,)])
    counts_df = read_files(spark, folder, hints="n int", multiLine=True).per_file()
    assert_rows(counts_df.select("good_records", "bad_records"), [(1, 0), (0, 1)])


def test_adds_segment_column_to_legacy_quarantine_table(lake, land, frame):
    legacy_df = frame([("old.json", "[")], "file_path string, content string")
    BatchTable(lake, "bookings_quarantine").write(-1, legacy_df)
    loader = FileLoader(lake, "bookings", land("cut.json", '[{"n":'), multiLine=True)
    loader.catch_up()
    expected = [(None, "["), (0, "["), (1, '{"n":\n')]
    assert_rows(loader.quarantined().select("segment", "content"), expected)
