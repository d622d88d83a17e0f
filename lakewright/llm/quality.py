"""Text quality metrics and per-host boilerplate removal using built-in Spark functions.

Lines shared by many documents from the same host, such as menus, notices and signatures, are
removed as boilerplate. Documents with too little remaining text are rejected. Boilerplate detection
shuffles only line hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    collect_set,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from lakewright.llm.frames import (
    heavy_step,
    let,
    positions,
    unique_column_name,
    join_results,
)
from lakewright.operators.lookups import join_dimension
from lakewright.scratch import materialize
from lakewright.sqltext import col

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
NON_SYMBOL_PATTERN = "[^#*$%&|<>]+"
WINDOW_WORDS = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    Attributes:
        min_words: Minimum word count for a document to pass.
        max_repeat_percent: Maximum percentage of words covered by repeated word trigrams.
        max_line_documents: A line is removed if it appears in more than this many of a host's
            documents, regardless of the host's total document count.
        min_kept_percent: Minimum percentage of words that must remain after boilerplate removal.
            Documents below it are flagged as ``depleted``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    min_kept_percent: int = 30


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)


def _split_words(text: Column) -> Column:
    for char in WHITE_SPACE.replace(" ", ""):
        text = replace(text, lit(char), lit(" "))
    return array_remove(split(text, " "), "")


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start positions of word windows (n-grams) that occur more than once.

    Sorting integers is much cheaper than sorting strings, so windows are first sorted by a 32-bit
    hash with their position packed into the key's low 32 bits. Only windows with matching hashes
    are then compared by text.
    """

    def get_window(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def find_hash_matches(sorted_keys: Column) -> Column:
        def has_duplicate_hash(key: Column, i: Column) -> Column:
            prev_xor, next_xor = (
                get(sorted_keys, i + offset).bitwiseXOR(key) for offset in (-1, 1)
            )
            return (shiftright(prev_xor, 32) == 0) | (shiftright(next_xor, 32) == 0)

        def key_to_window(key: Column) -> Column:
            start = key.bitwiseAND(2**32 - 1).cast("int")
            return struct(
                concat_ws(" ", *get_window(start)).alias("text"), start.alias("at")
            )

        return sort_array(
            transform(F.filter(sorted_keys, has_duplicate_hash), key_to_window)
        )

    def find_exact_matches(windows: Column) -> Column:
        def has_duplicate_text(window: Column, i: Column) -> Column:
            prev_text, next_text = (
                get(windows, i + offset)["text"] for offset in (-1, 1)
            )
            return (prev_text == window["text"]) | (next_text == window["text"])

        return sort_array(F.filter(windows, has_duplicate_text)["at"])

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    keys = transform(
        starts, lambda start: shiftleft(xxhash64(*get_window(start)), 32) + start
    )
    return let(let(sort_array(keys), find_hash_matches), find_exact_matches)


def _count_repeated_words(words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return _array_sum(increments)

    has_multiple_windows = size(words) > WINDOW_WORDS
    return when(
        has_multiple_windows, let(_repeated_window_starts(words), count_covered_words)
    ).otherwise(0)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of metrics for the full text, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by repeated trigrams). Null text is treated as empty.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": octet_length(regexp_replace(text, NON_SYMBOL_PATTERN, "")),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(_split_words(text), build_metrics)


def normalise_line(line: Column) -> Column:
    """Lowercase a line, collapse and trim whitespace, and replace each run of digits with 0."""
    cleaned = regexp_replace(lower(line), r"[\x09-\x0D]", " ")
    return regexp_replace(trim(regexp_replace(cleaned, "  +", " ")), "[0-9]+", "0")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its index (``at``), per-host hash and word count."""
    line = F.col("line")
    num_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return (
        docs.select("*", posexplode(split("text", "\n")).alias("at", "line"))
        .drop("text")
        .filter(line.rlike(WORD_PATTERN))
        .withColumn("line", normalise_line(line))
        .withColumns({"line": xxhash64("host", line), "words": num_spaces + 1})
    )


def _find_boilerplate_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each document's boilerplate line indices (``lines``) and their word count (``words``).

    Expects the columns ``doc_id``, ``version``, ``host`` and ``text``.
    """
    lines_df = materialize(_hash_lines(docs))
    frequent_lines_df = (
        lines_df.select("line", "doc_id", "version")
        .distinct()
        .groupBy("line")
        .count()
        .filter(F.col("count") > rules.max_line_documents)
    )
    return (
        join_dimension(
            lines_df,
            materialize(frequent_lines_df.select("line")),
            ["line"],
            "left_semi",
        )
        .groupBy("doc_id", "version")
        .agg(collect_set(struct("at", "words")).alias("lines"))
        .withColumns(
            {"lines": sort_array("lines.at"), "words": _array_sum(F.col("lines.words"))}
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Compute text metrics, remove per-host boilerplate and flag the documents to keep.

    Adds the ``compute_text_metrics`` fields and ``base_failed`` (too short or too repetitive), all
    computed on the original text, plus ``n_removed_lines``, ``n_removed_words``, ``clean_text``,
    ``depleted`` and ``kept`` (neither failed nor depleted). Text is shuffled only if ``clean_text``
    or the original text is read from the result.

    Null text is treated as empty, fails the rules and stays null. Documents with a null host are
    grouped as one host. Rows with the same ID (including null), host and text count as one document
    and get identical results. Blank lines are never removed, and values equal to a threshold pass.
    """
    version = xxhash64(col(host_col), col(text_col))
    keyed_df = docs.select(
        col(id_col).alias("doc_id"),
        version.alias("version"),
        xxhash64(col(host_col)).alias("host"),
        col(text_col).alias("text"),
    )
    with heavy_step(docs.sparkSession) as step:
        boilerplate_df = step.keep(
            materialize(_find_boilerplate_lines(keyed_df, rules))
        )

    lines = split(col(text_col), "\n")
    stats_col = unique_column_name(docs, "_measured")
    stats = F.col(stats_col)
    stats_df = docs.withColumn(
        stats_col,
        struct(
            compute_text_metrics(col(text_col)).alias("counts"),
            version.alias("version"),
        ),
    )

    def build_quality_columns(boilerplate: Column) -> dict[str, Column]:
        num_words = stats["counts"]["n_words"]
        num_repeated = stats["counts"]["n_repeat_words"]
        removed_indices = coalesce(boilerplate["lines"], array())
        num_removed_words = zeroifnull(boilerplate["words"])
        remaining_lines = let(
            lines,
            lambda arr: transform(
                array_except(positions(arr), removed_indices), lambda i: arr[i]
            ),
        )
        base_failed = (num_words < rules.min_words) | (
            100 * num_repeated > rules.max_repeat_percent * num_words
        )
        below_min_kept = (
            100 * (num_words - num_removed_words) < rules.min_kept_percent * num_words
        )
        return {
            **{metric: stats["counts"][metric] for metric in METRIC_COLUMNS},
            "base_failed": base_failed,
            "n_removed_lines": size(removed_indices).cast("long"),
            "n_removed_words": num_removed_words.cast("long"),
            "clean_text": when(
                col(text_col).isNotNull(), array_join(remaining_lines, "\n")
            ),
            "depleted": below_min_kept,
            "kept": ~base_failed & ~below_min_kept,
        }

    join_keys = {"doc_id": col(id_col), "version": stats["version"]}
    return join_results(
        stats_df, boilerplate_df, join_keys, build_quality_columns
    ).drop(stats_col)
