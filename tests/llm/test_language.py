import math
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from lakewright.llm import queries
from lakewright.llm.frames import sample_training_data
from lakewright.llm.language import identify_language, train_language_model
from tests.expected import to_multiset
from tests.llm.prose import SYLLABLES, prose

SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (prose(Random(seed), 80, lang), lang) for lang in SYLLABLES for seed in range(4)
]


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits using a naive PPM (method C with exclusions)."""
    context_counts = defaultdict(Counter)
    for content in map(str.encode, training_texts):
        for pos, byte in enumerate(content):
            for length in range(min(order, pos) + 1):
                context_counts[content[pos - length : pos]][byte] += 1
    bits, content = 0.0, text.encode()
    for pos, byte in enumerate(content):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            if counts := context_counts.get(content[pos - length : pos]):
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                bits -= math.log2(counts.get(byte, len(counts)) / total)
                if byte in counts:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 4, 6])
def test_code_lengths_match_reference_ppm(table, order):
    model = train_language_model(table(TRAINING_ROWS, SCHEMA), order=order)
    texts = [
        prose(Random(9), 25_000),
        "",
        "l",
        "Quite 新 bytes\0",
        prose(Random(8), 40, "east"),
    ]
    for text, code_lengths in zip(texts, model.code_lengths(pa.array(texts))):
        for language, bits in zip(model.languages, code_lengths):
            training_texts = [
                sample for sample, label in TRAINING_ROWS if label == language
            ]
            assert bits == pytest.approx(
                reference_ppm_bits(training_texts, text, order)
            )


def test_handles_edge_case_rows(table):
    model = train_language_model(
        table([*TRAINING_ROWS, (None, "x"), ("", "y"), ("abc", None)], SCHEMA)
    )
    mostly_east = prose(Random(1), 300) + " " + prose(Random(2), 150_000, "east")
    texts = [None, "", "12 -- 3!", "skarvik holen", "skarvik holen", mostly_east]
    docs = table(
        [(text, "old", 7) for text in texts], "text string, score string, _result int"
    )
    rows = identify_language(docs, model).collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "north",
        "north",
        "east",
    ]
    assert [round(row.score) for row in rows] == [0, 0, 0, 1, 1, 1]
    assert {row["_result"] for row in rows} == {7}
    assert identify_language(docs.limit(0), model).count() == 0


def test_tie_predicts_first_language_and_empty_model_predicts_undetermined(table):
    docs = table([("same text", "b"), ("same text", "a")], SCHEMA)
    prediction = identify_language(docs, train_language_model(docs)).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)
    assert (
        identify_language(docs, train_language_model(table([], SCHEMA)))
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_oversized_model(table):
    with pytest.raises(ValueError, match="too large"):
        train_language_model(table(TRAINING_ROWS, SCHEMA), max_model_bytes=1000)


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(table):
    docs = table(
        [(f"{n:010}", "big") for n in range(2000)] + [("rare", "small")] * 50, SCHEMA
    )
    sample = to_multiset(sample_training_data(docs, ["lang"], 500))
    assert Counter(language for _, language in sample.elements()) == {
        "big": 50,
        "small": 1,
    }
    assert sample == to_multiset(
        sample_training_data(docs.repartition(5), ["lang"], 500)
    )


def test_held_out_accuracy_exceeds_threshold(spark, small_data):
    labels_df = spark.read.parquet(f"{small_data}/documents.parquet").select(
        "doc_id", "lang"
    )
    df = (
        queries.document_languages(spark, small_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
