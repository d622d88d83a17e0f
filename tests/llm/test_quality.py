import re
from collections import Counter, defaultdict
from random import Random

from pyspark.sql.functions import col, lit, translate, when

from lakewright.llm import queries
from lakewright.llm.quality import (
    QualityRules,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.expected import assert_rows
from tests.llm.prose import prose

SCHEMA = "doc_id long, text string, source string"
split_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_metrics_match_python_reference(table):
    rng = Random(1)
    fragments = [*"ab😀#|\n\n\r\t\x0b\x0c\xa0\x85", " a", " b", " a b", "  "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(800)]
    texts += [None, "a a a", "a a a a", prose(rng, 200_000), "a " * 100_000]
    metrics_df = table(enumerate(texts)).select(
        compute_text_metrics(col("text")).alias("it")
    )
    assert_rows(metrics_df.select("it.*"), map(plain_measures, texts))


def test_removes_boilerplate_per_host_and_rejects_documents_with_too_little_left(table):
    bodies = [prose(Random(n), 8) for n in range(9)]
    notice = "Page {} of the  SITE"
    cases = [
        (1, f"{bodies[1]}\n{notice.format(1)}\n", "a", f"{bodies[1]}\n", True),
        (2, f"{notice.format(22).lower()} \n{bodies[2]}", "a", bodies[2], True),
        (None, f"{notice.format(3)}\nhello", "a", "hello", False),
        # The limit is two distinct documents; duplicate rows and repeated lines count once.
        *[(4, f"{bodies[4]}\n{notice.format(1)}", "b", ..., True)] * 3,
        (
            5,
            f"{notice.format(1)}\n{bodies[5]} {bodies[0]}\n{notice.format(1)}",
            "b",
            ...,
            True,
        ),
        *[(6, f"{bodies[n]}\nshared", None, bodies[n], True) for n in (6, 7, 8)],
        (7, None, "a", None, False),
        (8, "", "a", "", False),
        (9, "x y z " * 4, "a", ..., False),
    ]
    docs_df = table(
        [(*case[:3], 0, 1) for case in cases], f"{SCHEMA}, kept int, _measured int"
    )
    result_df = apply_quality_rules(
        docs_df, QualityRules(min_words=5, max_line_documents=2)
    )
    expected = [
        (doc_id, text if clean is ... else clean, kept, 1)
        for doc_id, text, _, clean, kept in cases
    ]
    assert_rows(result_df.select("doc_id", "clean_text", "kept", "_measured"), expected)


def test_removed_words_are_counted_once_per_line_regardless_of_whitespace(table):
    notices = [
        "all rights kept",
        " All\trights \x0b kept\r",
        "all  rights\x0ckept\nall rights kept",
    ]
    rows = [
        (n, f"own{'s' * n} words\n \t\n{notice}", "a")
        for n, notice in enumerate(notices)
    ]
    result_df = apply_quality_rules(
        table(rows * 2, SCHEMA), QualityRules(max_line_documents=2)
    )
    removed_counts_df = result_df.select("doc_id", "n_removed_lines", "n_removed_words")
    assert_rows(removed_counts_df, [(0, 1, 3), (1, 1, 3), (2, 2, 6)] * 2)


def test_boilerplate_threshold_does_not_scale_with_host_size(spark):
    doc_id = col("id")
    unique_text = translate(doc_id.cast("string"), "0123456789", "abcdefghij")
    text = (
        when(doc_id < 36, "shared by three dozen")
        .when(doc_id < 47, "shared by eleven")
        .when(doc_id < 57, "shared by ten")
        .otherwise(unique_text)
    )
    df = spark.range(100_000).withColumns(
        {"doc_id": doc_id, "text": text, "source": lit("a")}
    )
    result_df = apply_quality_rules(df, QualityRules(min_words=1))
    affected_df = result_df.filter("n_removed_lines > 0 OR NOT kept")
    expected = [(n, 1, False) for n in range(47)]
    assert_rows(affected_df.select("doc_id", "n_removed_lines", "kept"), expected)


def test_empty_input_returns_no_rows(table):
    assert apply_quality_rules(table([], SCHEMA)).collect() == []


def test_report_matches_reference_and_uses_no_python_udfs(spark, small_data):
    def get_line_keys(doc) -> list[tuple]:
        lines = (
            split_words(re.sub("[0-9]+", "0", line.lower()))
            for line in doc.text.split("\n")
        )
        return [(doc.source, *words) for words in lines]

    docs = spark.read.parquet(f"{small_data}/documents.parquet").collect()
    ids_by_line = defaultdict(set)
    for doc in docs:
        for key in get_line_keys(doc):
            ids_by_line[key].add(doc.doc_id)
    expected = []
    for doc in docs:
        n_words, *_, n_repeated = metrics = plain_measures(doc.text)
        failed = n_words < 50 or 2 * n_repeated > n_words
        removed_sizes = [
            len(key) - 1
            for key in get_line_keys(doc)
            if len(key) > 1 and len(ids_by_line[key]) > 10
        ]
        kept = not failed and 10 * (n_words - sum(removed_sizes)) >= 3 * n_words
        expected.append(
            (doc.doc_id, *metrics, failed, kept, len(removed_sizes), sum(removed_sizes))
        )
    report_df = queries.document_quality(spark, small_data)
    assert_rows(report_df, expected)
    assert not re.search(
        "Python|Arrow", report_df._jdf.queryExecution().executedPlan().toString()
    )


def test_report_does_not_shuffle_text_column(spark, tiny_data, capsys):
    queries.document_quality(spark, tiny_data).explain("formatted")
    exchanges = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert exchanges and not any(
        re.search(r"\btext#", exchange) for exchange in exchanges
    )
