"""PII detection tests. All addresses and numbers are synthetic or published examples."""

import hashlib
import re
from random import Random

from lakewright.llm import queries
from lakewright.llm.pii import detect_pii
from tests.expected import assert_rows


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_basic_pii_types_match_reference_regexes_on_random_text(table):
    parts = [*"a@._+- (😀\n", "b.c", "a@b.c", "1.2", "255.", "256", "007."]
    parts += ["4111111111111111", "+49 30 1234"]
    rng = Random(1)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(1500)]
    for row in detect_pii(table(enumerate(texts))).collect():
        assert [
            span[:3] for span in row.pii_spans if span.kind in REFERENCE_RULES
        ] == find_reference_spans(row.text)


def test_detects_extended_pii_types_using_checksums_and_context(table):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "GB82WEST12345698765432, GB83WEST12345698765432": "[IBAN], GB83WEST12345698765432",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "part 123-45-6789": "part 123-45-6789",
        "SSN 666-45-6789": "SSN 666-45-6789",
        "routing 123456780, not 123456781": "routing [ROUTING_NUMBER], not 123456781",
        "Call (555) 555-0100.": "Call [LOCAL_PHONE].",
        "recall 555-555-0100": "recall 555-555-0100",
    }
    result_df = detect_pii(table(enumerate(cases)))
    assert_rows(result_df.select("text", "redacted_text"), cases.items())
    scored_df = detect_pii(
        table(enumerate(["1.2.3.4", "server 1.2.3.4", "version 1.2.3.4"]))
    )
    assert [row.pii_spans[0].score for row in scored_df.collect()] == [0.7, 1.0, 0.5]


def test_handles_edge_case_rows(table):
    digit_runs = "7" * 300_000 + " @ " + "1-" * 100_000 + ".1"
    cases = [
        (None, None),
        ("", ""),
        *[("😀a@b.io\ufeffé 10.0.0.1", "😀[EMAIL]\ufeffé [IP]")] * 2,
        ("<4111111111111111@10.0.0.1>", "<[EMAIL]>"),
        (digit_runs, digit_runs),
        ("é a@b.io" * 20_000, "é [EMAIL]" * 20_000),
    ]
    docs = table(
        [(text, 1, 2) for text, _ in cases], "text string, pii_spans int, _result int"
    )
    result_df = detect_pii(docs)
    assert_rows(
        result_df.select("text", "redacted_text", "_result"),
        [(*case, 2) for case in cases],
    )
    assert detect_pii(table([])).collect() == []


def test_report_matches_reference_regexes_without_python_udfs_or_shuffle(
    spark, small_data
):
    expected = []
    for doc in spark.read.parquet(f"{small_data}/documents.parquet").collect():
        spans = find_reference_spans(doc.text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        )
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    report_df = queries.personal_data_spans(spark, small_data)
    assert_rows(report_df, expected)
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
