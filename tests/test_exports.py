import csv
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from lakewright.sinks.exports import Export, ExportError
from tests.expected import assert_rows
from tests.failures import FAILURE_MESSAGE, inject_task_failure


@pytest.fixture
def export(spark, tmp_path):
    return Export(spark, str(tmp_path), "out", "csv")


def read_csv_files(export):
    contents = []
    for path in Path(export.path).glob("part-*"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            contents.append(list(csv.reader(csv_file)))
    return contents


def test_csv_preserves_special_characters_and_escapes_formulas(export, frame):
    # Synthetic edge-case cell values.
    safe_values = [
        ' a, "b" ',
        "back\\slash\\",
        "a\r\nb\rc\nd",
        "\x01\x00",
        "007",
        "𠮷é",
        "a=b",
        '"',
        "#",
    ]
    formulas = ["=1+1", "+1", "-1", "@x", "\tx", "\rx"]
    export.write(
        frame(
            [(-5, text) for text in [*safe_values, *formulas, "", None]],
            "n int, `=t` string",
        )
    )
    cells = [*safe_values, *(f"'{text}" for text in formulas)]
    assert_rows(export.read(), [(-5, text) for text in [*cells, None, None]])
    assert read_csv_files(export) == [
        [["n", "=t"], *(["-5", text] for text in [*cells, "", ""])]
    ]


def test_single_column_csv_preserves_null_rows(export, frame):
    export.write(frame([(None,), ("a",)], "text string"))
    assert_rows(export.read(), [(None,), ("a",)])


def test_csv_preserves_microseconds(export, frame):
    timestamp = datetime(2024, 2, 29, 1, 2, 3, 456789)
    df = frame([(timestamp, timestamp)], "local timestamp_ntz, instant timestamp")
    export.write(df)
    assert_rows(export.read(), df)


def test_json_serializes_nulls_dates_and_decimals(spark, frame, tmp_path):
    export = Export(spark, str(tmp_path), "out", "json")
    row = (2**63 - 1, date(2024, 2, 9), Decimal("12.5"), "=x", None)
    export.write(
        frame([row], "id bigint, day date, amount decimal(12,2), a string, b int")
    )
    (path,) = Path(export.path).glob("part-*")
    expected = {
        "id": 2**63 - 1,
        "day": "2024-02-09",
        "amount": "12.50",
        "a": "=x",
        "b": None,
    }
    assert json.loads(path.read_text()) == expected


def test_write_overwrites_previous_export(export, frame):
    export.write(frame([(1,)], "a int"))
    export.write(frame([("x",)], "b string"))
    with pytest.raises(ExportError, match="read from it"):
        export.write(export.read())
    assert read_csv_files(export) == [[["b"], ["x"]]]


def test_append_preserves_header_and_rejected_appends_write_nothing(export, frame):
    export.append(frame([(1, "x")], "a int, b string"))
    export.append(frame([("y", 2)], "b string, a int"), max_rows=2)
    with pytest.raises(ExportError, match="has the columns"):
        export.append(frame([(3, "z")], "a int, c string"))
    with pytest.raises(ExportError, match="cap"):
        export.append(frame([(3, "z")], "a int, b string"), max_rows=2)
    assert sorted(read_csv_files(export)) == [
        [["a", "b"], ["1", "x"]],
        [["a", "b"], ["2", "y"]],
    ]


def test_does_not_overwrite_directories_with_unmanaged_files(spark, export, tmp_path):
    spark.range(1).write.csv(export.path)
    with pytest.raises(ExportError, match="not an earlier export"):
        export.write(spark.range(2))

    modified_export = Export(spark, str(tmp_path), "added_to", "csv")
    modified_export.write(spark.range(1))
    notes_path = Path(modified_export.path) / "notes.txt"
    notes_path.write_text("keep")
    with pytest.raises(ExportError, match="not an earlier export"):
        modified_export.write(spark.range(2))
    assert notes_path.exists()


@pytest.mark.parametrize(
    ("name", "file_type"), [("a/b", "csv"), ("..", "csv"), ("a", "xlsx")]
)
def test_rejects_invalid_names_and_file_types(spark, tmp_path, name, file_type):
    with pytest.raises(ExportError):
        Export(spark, str(tmp_path), name, file_type)


def test_append_with_lossy_cast_writes_nothing(export, frame):
    export.write(frame([(1,)], "n int"))
    with pytest.raises(Exception, match="2.75 in `n` does not fit"):
        export.append(frame([(3.0,), (2.75,)], "n double"))
    export.append(frame([(2.0,)], "n double"))
    assert_rows(export.read(), [(1,), (2,)])


def test_failed_write_preserves_previous_export(export, frame, tmp_path):
    export.write(frame([(1,)], "n int"))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        export.write(inject_task_failure(frame([("x",)], "other string")))
    assert_rows(export.read(), [(1,)])
    assert sorted(tmp_path.rglob("*")) == paths_before
