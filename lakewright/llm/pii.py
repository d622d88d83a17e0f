"""PII detection and redaction using built-in Spark functions, applied per row with no shuffle.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums verify
them, and surrounding context words raise or lower each span's confidence score.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    forall,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from lakewright.llm.frames import let, with_struct_fields
from lakewright.sqltext import col

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_BONUS, CONTEXT_PENALTY = 0.35, 0.2
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

_CUMSUM_BLOCK_SIZE = 256


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _weighted_digit_sum(
    digits: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    terms = transform(
        split(digits, ""), lambda digit, i: weight_fn(F.ascii(digit) - 48, i)
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def passes_luhn(digits: Column) -> Column:
    """Validate a card number with the Luhn (mod-10) checksum."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    return _weighted_digit_sum(reverse(digits), weight_digit) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN with the mod-97 checksum (ISO 7064), mapping A-Z to 10-35."""
    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))

    def update_remainder(acc: Column, char: Column) -> Column:
        code = F.ascii(char)
        return (
            when(code < 65, acc * 10 + code - 48).otherwise(acc * 100 + code - 55) % 97
        )

    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: when(length(digits).between(13, 19), passes_luhn(digits)),
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    compact = replace(match, lit(" "))
    return let(
        compact, lambda iban: when(length(iban).between(15, 34), passes_mod_97(iban))
    )


def _is_routing_number(match: Column) -> Column:
    weights = array(lit(3), lit(7), lit(1))
    return _weighted_digit_sum(match, lambda digit, i: digit * weights[i % 3]) % 10 == 0


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: Regex that finds candidate spans, left to right and without overlap.
        hint: A much cheaper prefilter regex. It must match every text that ``pattern`` matches.
        confirms: Validator for a candidate span. A span that fails is dropped entirely.
        score: Base confidence of a valid span, before context adjustments.
        context: Nearby words that raise the confidence score.
    """

    kind: str
    pattern: str
    hint: str
    confirms: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and stack depth constant on very long runs of letters or digits.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda match: lit(True),
        0.9,
        ("contact", "correo", "courriel", "email", "mail"),
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        _is_ip,
        0.7,
        ("address", "client", "host", "ip", "server"),
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        _is_card,
        0.8,
        ("amex", "card", "carte", "credit", "karte", "mastercard", "tarjeta", "visa"),
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        _is_phone,
        0.7,
        ("call", "fax", "mobile", "phone", "tel", "telefon", "teléfono", "téléphone"),
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        "[A-Z][0-9]",
        _is_iban,
        0.8,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recogniser(
        "routing_number",
        r"\b[0-9]{9}\b",
        "[0-9]{9}",
        _is_routing_number,
        0.2,
        ("aba", "routing"),
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "-[0-9]{2}-",
        _is_social_security_number,
        0.4,
        ("social security", "ssn", "taxpayer"),
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        "[ .-][0-9]{4}",
        _is_phone,
        0.3,
        ("call", "fax", "mobile", "phone", "tel", "telefon", "teléfono", "téléphone"),
    ),
)


def _running_totals(values: Column) -> Column:
    """Return the cumulative sums of a non-empty array.

    Each append copies the accumulator, so long arrays are summed in blocks and each block is then
    offset by the total of the preceding ones.
    """

    def compute_prefix_sums(items: Column) -> Column:
        return aggregate(
            items,
            array(lit(0)),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def add_block_offsets(blocks: Column) -> Column:
        return let(
            compute_prefix_sums(transform(blocks, lambda sums: element_at(sums, -1))),
            lambda offsets: transform(
                blocks,
                lambda sums, i: transform(
                    F.slice(sums, 2, _CUMSUM_BLOCK_SIZE),
                    lambda total: total + offsets[i],
                ),
            ),
        )

    def compute_block_sums(items: Column) -> Column:
        starts = sequence(lit(1), size(items), lit(_CUMSUM_BLOCK_SIZE))
        return transform(
            starts,
            lambda start: compute_prefix_sums(
                F.slice(items, start, _CUMSUM_BLOCK_SIZE)
            ),
        )

    return flatten(let(let(values, compute_block_sums), add_block_offsets))


def _score_match(recogniser: Recogniser, before: Column, after: Column) -> Column:
    def contains_any(context: Column, words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
        ).cast("int")

    def adjust_score(context: Column) -> Column:
        bonus = CONTEXT_BONUS * contains_any(context, recogniser.context)
        penalty = CONTEXT_PENALTY * contains_any(context, NEGATIVE_CONTEXT_WORDS)
        return least(F.round(recogniser.score + bonus - penalty, 2), lit(1.0))

    context_parts = right(before, lit(CONTEXT_BEFORE)), left(after, lit(CONTEXT_AFTER))
    return let(concat_ws(" ", *context_parts), adjust_score)


def _find_recogniser_spans(
    text: Column, recogniser: Recogniser, min_score: float
) -> Column:
    """Find one recogniser's spans, deriving offsets from the lengths of the matches and gaps."""

    def locate_spans(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, i: Column, end: Column) -> Column:
            score = when(
                recogniser.confirms(match),
                _score_match(recogniser, gaps[i], gaps[i + 1]),
            )
            return struct(
                lit(recogniser.kind).alias("kind"),
                (end - length(match)).alias("start"),
                end.alias("end"),
                score.alias("score"),
            )

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return let(
            _running_totals(segment_lengths),
            lambda ends: transform(
                matches, lambda match, i: build_span(match, i, ends[i])
            ),
        )

    def get_valid_spans(matches: Column) -> Column:
        spans = let(
            split(text, recogniser.pattern), lambda gaps: locate_spans(matches, gaps)
        )
        return when(
            size(matches) > 0, F.filter(spans, lambda span: span["score"] >= min_score)
        )

    candidates = regexp_extract_all(text, lit(recogniser.pattern), 0)
    return coalesce(
        when(text.rlike(recogniser.hint), let(candidates, get_valid_spans)),
        _empty_spans(),
    )


def _empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def find_pii_spans(
    text: Column,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    hint: str = "[0-9@]",
) -> Column:
    """Return valid PII spans scoring at least ``min_score``, ordered by recogniser, then start.

    Offsets are zero-based code point positions with an exclusive end. Spans of different kinds may
    overlap. By default, every valid email address, IP address, card number, international phone
    number and IBAN is reported; the other kinds require one of their context words nearby.
    Texts that do not match the ``hint`` prefilter are skipped; pass ``""`` for recognisers that can
    match without a digit or @.
    """
    spans = concat(
        *(
            _find_recogniser_spans(text, recogniser, min_score)
            for recogniser in recognisers
        )
    )
    return when(text.rlike(hint), spans).otherwise(_empty_spans())


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the earliest span's placeholder, preferring the longest
    span on ties.
    """

    def build_redacted_text(
        utf32_bytes: Column, sorted_spans: Column, ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            # With starts and ends sorted independently, each gap runs from an end to the next start.
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            gap = slice_text(ends[i], span["start"])
            return when(span["start"] >= ends[i], concat(gap, placeholder))

        tail = slice_text(element_at(ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, render_segment), ""), tail)

    def replace_spans(pii_spans: Column) -> Column:
        sortable_spans = transform(
            pii_spans,
            lambda span: struct(
                span["start"].alias("start"), -span["end"], span["kind"].alias("kind")
            ),
        )
        # UTF-32 is fixed-width, so any substring can be sliced without scanning from the start.
        inputs = struct(
            encode(text, "UTF-32").alias("wide"),
            sort_array(sortable_spans).alias("ordered"),
            sort_array(array_append(pii_spans["end"], 0)).alias("ends"),
        )
        redacted = let(
            inputs, lambda x: build_redacted_text(x["wide"], x["ordered"], x["ends"])
        )
        return when(size(pii_spans) > 0, redacted).otherwise(text)

    return let(spans, replace_spans)


def detect_pii(
    docs: DataFrame, text_col: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add ``pii_spans`` (see ``find_pii_spans``) and ``redacted_text`` (see ``redact``).

    Null or empty text has no spans and is left unchanged. Rows are processed independently, so
    duplicate rows get identical results. Text is scanned in full regardless of length.
    """
    text_struct = struct(col(text_col).alias("redacted_text"))
    spans = find_pii_spans(col(text_col), min_score)
    spans_df = with_struct_fields(docs, text_struct.withField("pii_spans", spans))
    return spans_df.withColumn(
        "redacted_text", redact(F.col("redacted_text"), F.col("pii_spans"))
    )
