import gzip
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, hour, length

from lakewright.queries.ingestion import stream_auto_schema
from lakewright.scratch import materialize
from lakewright.session import temporary_settings
from lakewright.sources import csv_files, json_files, replay
from lakewright.sources.drift import detect_header_drift
from lakewright.sources.files import describe_csv_columns, read_files
from lakewright.sources.records import AUDIT_COLUMNS, audit_columns, source_file
from lakewright.sources.replay import FileReplay
from lakewright.streaming.ingest import FileLoader
from tests.expected import assert_rows

# All file contents in this module, including the corrupt ones, are synthetic test data.


def test_csv_fields_are_mapped_by_per_file_header(spark, land):
    land("a.csv", "id,name", '1," x, ""y"" "', "", "2", "3,z,surplus", "id,name")
    folder = land("b [2] 100%.csv", "name,extra.col,id", "back\\slash,,4")
    df = read_files(spark, folder, infer_types=False).rows()
    assert df.columns == ["id", "name", "extra.col"]
    assert_rows(
        df.drop("extra.col"),
        [
            ("1", ' x, "y" '),
            ("2", None),
            ("3", "z"),
            ("id", "name"),
            ("4", "back\\slash"),
        ],
    )


def test_detects_headers_in_files_spanning_multiple_partitions(spark, land):
    land("a.csv", "a,b", *[f"{n},x" for n in range(500)])
    folder = land("b.csv", "b,a", *[f"y,{n}" for n in range(500)])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 512}):
        df = read_files(spark, folder).rows()
        assert_rows(df, [(n, text) for n in range(500) for text in "xy"])


def test_single_outlier_widens_inferred_type(spark, land):
    land("a.csv", "i,l,d,t,s,none", "1,1,1,2024-02-29,2024-02-29,")
    folder = land(
        "b.csv", "i,l,d,t,s", "-2147483648,2147483648,99999999999999999999,,1"
    )
    assert_rows(
        describe_csv_columns(spark, folder),
        [
            ("i", "int", 2, 2),
            ("l", "bigint", 2, 2),
            ("d", "double", 2, 2),
            ("t", "date", 2, 1),
            ("s", "string", 2, 2),
            ("none", "string", 1, 0),
        ],
    )


def test_values_not_matching_schema_hints_are_rescued(spark, land):
    folder = land("a.csv", "age,day", "41,2024-01-02", "n/a,")
    df = read_files(spark, folder, hints="age int").rows()
    assert_rows(df, [(41, date(2024, 1, 2), None), (None, None, '{"age":"n/a"}')])


def test_passes_reader_options_and_detects_compression(spark, tmp_path):
    path = tmp_path / "a.csv.gz"
    path.write_bytes(gzip.compress("﻿a;;a\r\n1;2;3\r\n".encode()))
    df = read_files(spark, str(path), sep=";").rows()
    assert df.columns == ["a", "_c1", "_c2"]
    assert_rows(df, [(1, 2, 3)])
    assert read_files(spark, str(path), sep=";", header=False).rows().count() == 2


def test_read_files_supports_parquet(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "numbers"))
    assert_rows(read_files(spark, str(tmp_path / "numbers")).rows(), [(0,), (1,), (2,)])


def test_invalid_paths_and_formats_raise(spark, land):
    land("a.csv", "a", "1")
    folder = land("b.json", "{}")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_files(spark, f"{folder}/absent")
    with pytest.raises(ValueError, match="path is required"):
        read_files(spark, "")
    with pytest.raises(ValueError, match="cannot tell the format"):
        read_files(spark, folder)
    with pytest.raises(ValueError, match="unsupported"):
        read_files(spark, folder, "xlsx")


def test_empty_folder_has_no_records(spark, tmp_path):
    assert read_files(spark, str(tmp_path), "csv").typed("a int").rows().isEmpty()
    assert read_files(spark, str(tmp_path), "json").rows().isEmpty()


def test_audit_columns_contain_source_file_metadata(spark, land):
    path = Path(land("a.csv", "n", "1")) / "a.csv"
    df = read_files(spark, str(path)).rows(*audit_columns())
    (row,) = df.collect()
    assert df.columns == ["n", *AUDIT_COLUMNS]
    assert row.file_name == "a.csv" and row.file_path.endswith(str(path))
    assert row.last_modified_ts.timestamp() == pytest.approx(
        path.stat().st_mtime, abs=1
    )


def test_json_lines_that_are_not_a_single_object_are_rejected(spark, land):
    invalid_lines = [
        '{"a": 1',
        '[{"a": 2}]',
        "null",
        "7",
        '{"a": 3}{"a": 4}',
        "{'a': 5}",
    ]
    folder = land(
        "a.json",
        '{"a": 1, "t": []}',
        "",
        "{}",
        r'{"t": ["é"], "a": null}',
        *invalid_lines,
    )
    records = read_files(spark, folder)
    assert_rows(records.rows(), [(1, []), (None, None), (None, ["é"])])
    assert_rows(records.unreadable().select("content"), zip(invalid_lines))


def test_multiline_json_is_accepted_or_rejected_per_file(spark, land):
    land("array.json", "[", '{"a": 1},', '{"a": 2.5}', "]")
    land("object.json", "{", '"a": 3', "}")
    land("empty.json", "[", "]")
    land("cut.json", "[", '{"a": 4},', '{"a":')
    land("trailing.json", '[{"a": 5}]', "{")
    records = read_files(spark, land("blank.json", ""), multiLine=True)
    assert_rows(records.rows(), [(1.0,), (2.5,), (3.0,)])
    assert_rows(
        records.per_file().select("file_name", "good_records", "bad_records"),
        [
            ("array.json", 2, 0),
            ("object.json", 1, 0),
            ("empty.json", 0, 0),
            ("cut.json", 0, 1),
            ("trailing.json", 0, 1),
            ("blank.json", 0, 1),
        ],
    )


def test_csv_lines_with_wrong_field_count_are_bad_records(spark, land):
    land("header_only.csv", "a,b")
    folder = land("ragged.csv", "a,b", "1,2", '"1,2"', "1,2,", ",", "")
    counts_df = (
        read_files(spark, folder)
        .per_file()
        .select("file_name", "good_records", "bad_records")
    )
    assert_rows(counts_df, [("header_only.csv", 0, 0), ("ragged.csv", 2, 2)])


def test_header_drift_compares_with_previous_available_delivery(frame):
    headers_df = frame(
        [("f", 1, 'a,"b,""c"""'), ("f", 4, "x,a"), ("f", 4, "y,x,a"), ("f", 5, "x,a")],
        "folder string, delivery int, header string",
    )
    assert_rows(
        detect_header_drift(headers_df).drop("folder"),
        [
            (1, "a", "added", None, 1),
            (1, 'b,"c"', "added", None, 2),
            (4, "a", "moved", 1, 2),
            (4, 'b,"c"', "dropped", 2, None),
            (4, "x", "added", None, 1),
            (4, "y", "added", None, 1),
            (5, "y", "dropped", 1, None),
        ],
    )


def test_replayed_feed_round_trips(spark, frame):
    rows = [
        (' a, "b" ', 12345678.9),
        ("two\nlines", 0.0001),
        ("c\rr", None),
        (None, None),
    ]
    feed_df = frame(
        [(*row, n // 2 + 1, f"f{n // 2}.csv") for n, row in enumerate(rows)],
        "text string, amount double, delivery int, file_name string",
    )
    file_replay = FileReplay.of_feed(feed_df)
    assert_rows(
        read_files(
            spark, file_replay.deliver(1).folder(), **file_replay.options
        ).rows(),
        rows[:2],
    )
    assert_rows(
        read_files(spark, file_replay.deliver().folder(), **file_replay.options).rows(),
        rows,
    )


def test_large_file_is_replayed_in_chunks_with_same_file_name(spark):
    feed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "1 AS delivery", "'big.csv' AS file_name"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        file_replay = FileReplay.of_feed(feed_df).deliver()
    records = read_files(spark, file_replay.folder())
    df = records.rows(source_file("file_name"), source_file("file_path"))
    id_count, name_count, path_count = df.agg(
        *map(count_distinct, df.columns)
    ).collect()[0]
    assert (df.count(), id_count, name_count, path_count) == (
        40_000,
        40_000,
        1,
        1,
    ) and records.files.count() > 1


def test_replay_splits_line_delimited_files_but_not_json_documents(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(replay, "LINES_PER_PIECE", 2)
    contents = {"a.csv": ["n", "1", "2", "3", "4"], "b.json": ["[", '{"n":', "5}", "]"]}
    lines_df = frame(
        [
            (name, name[0], 1, *line)
            for name in contents
            for line in enumerate(contents[name], 1)
        ],
        "file_name string, folder string, delivery int, line_no bigint, line_text string",
    )
    file_replay = FileReplay.of_lines(lines_df, document_folders=["b"]).deliver()
    csv_records = read_files(spark, file_replay.folder("a"))
    assert csv_records.files.count() == 3
    assert_rows(csv_records.rows(), [(1,), (2,), (3,), (4,)])
    assert_rows(
        read_files(spark, file_replay.folder("b"), multiLine=True).rows(), [(5,)]
    )


def make_archive_df(frame, *lines: str):
    return frame(
        [("a.csv", "visits", 1, *line) for line in enumerate(lines, 1)],
        "file_name string, folder string, delivery int, line_no bigint, line_text string",
    )


@pytest.mark.parametrize("lines_per_piece", [2, 100])
def test_file_is_counted_once_regardless_of_chunk_count(
    spark, lake, frame, monkeypatch, lines_per_piece
):
    monkeypatch.setattr(replay, "LINES_PER_PIECE", lines_per_piece)
    folder = (
        FileReplay.of_lines(make_archive_df(frame, *"n1234")).deliver().folder("visits")
    )
    assert_rows(describe_csv_columns(spark, folder), [("n", "int", 1, 4)])
    loader = FileLoader(lake, "loaded", folder)
    loader.catch_up()
    assert_rows(
        loader.loaded_files().select("file_path", "row_count"), [(f"{folder}/a.csv", 4)]
    )


def test_non_integer_heart_rates_in_first_delivery_are_rescued(spark, frame, tmp_path):
    make_archive_df(frame, "hr", "70", "72.5", "n/a").write.parquet(
        f"{tmp_path}/landing_lines.parquet"
    )
    visits_df = stream_auto_schema(spark, str(tmp_path)).select("hr", "rescued_data")
    assert_rows(
        visits_df, [(70, None), (None, '{"hr":"72.5"}'), (None, '{"hr":"n/a"}')]
    )


def test_timestamps_booleans_and_exponents_are_inferred_but_reported_as_string(
    spark, land
):
    folder = land(
        "a.csv", "at,flag,size", "2024-01-01 10:00:00,true,1.0E7", "2024-01-02,FALSE,2"
    )
    df = read_files(spark, folder).rows()
    assert [dtype for _, dtype in df.dtypes] == ["timestamp", "boolean", "double"]
    assert_rows(df.withColumn("at", hour("at")), [(10, True, 1e7), (0, False, 2)])
    assert {
        row.inferred_type for row in describe_csv_columns(spark, folder).collect()
    } == {"string"}


def test_detects_headers_of_many_small_files(spark, land, monkeypatch):
    monkeypatch.setattr(csv_files, "FEW_FILES_PER_TASK", 0)
    land("a.csv", "a,b", "1,2")
    folder = land("b.csv", "", "a,b", "3,4")
    assert csv_files.group_paths_by_header(spark, [folder], {}) == {
        ("a", "b"): [folder]
    }
    land("c.csv", "b,a", "6,5")
    assert_rows(read_files(spark, folder).rows(), [(1, 2), (3, 4), (5, 6)])


@pytest.mark.parametrize("few", [0, 16])
def test_detects_header_of_large_file_without_full_scan(spark, land, monkeypatch, few):
    monkeypatch.setattr(csv_files, "FEW_FILES_PER_TASK", few)
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", 100)
    folder = land("small.csv", "b,a", "1,2")
    # The gzip file is deliberately truncated, so a full scan would fail.
    Path(folder, "large.csv.gz").write_bytes(
        gzip.compress(b"\na,b\n" + b"1,2\n" * 10**7)[:-99]
    )
    assert list(csv_files.group_paths_by_header(spark, [folder], {})) == [
        ("a", "b"),
        ("b", "a"),
    ]


def test_json_document_is_split_on_object_boundaries_across_partitions(spark, land):
    objects = [{"n": n, "s": '{["\\' * (n % 3), "deep": [{"x": n}]} for n in range(300)]
    text = json.dumps(objects, indent=1)
    land("cut.json", text[:-900])
    land("no_comma.json", text.replace("},\n {", "}{", 1))
    folder = land("whole.json", text)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        records = read_files(spark, folder, multiLine=True)
    expected = [(obj["n"], obj["s"], [obj["n"]]) for obj in objects]
    assert_rows(records.rows().select("n", "s", "deep.x"), expected)
    rejected_by_file = {}
    for path, _, content in sorted(records.unreadable().collect()):
        rejected_by_file[Path(path).name] = (
            rejected_by_file.get(Path(path).name, "") + content
        )
    assert rejected_by_file == {
        name: Path(folder, name).read_text() for name in ("cut.json", "no_comma.json")
    }
    segments_df = json_files._split_documents(spark.read.text(folder, lineSep="{"))
    assert segments_df.agg(F.max(length("text"))).first()[0] < 120


def test_replaying_empty_feed_produces_no_files(frame):
    file_replay = FileReplay.of_feed(
        materialize(frame([], "name string, delivery int, file_name string"))
    )
    assert (file_replay.deliveries, file_replay.options) == ([], {})
