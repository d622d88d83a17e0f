"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the output of the previous stage. All
stages except the last preserve the input schema, updating ``n_chars`` when the text changes. Every
stage returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATASETS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, size, struct

from lakewright.llm.frames import heavy_step
from lakewright.llm.language import identify_language, train_language_model
from lakewright.llm.near_duplicates import drop_near_duplicates
from lakewright.llm.packing import pack_documents
from lakewright.llm.pii import detect_pii
from lakewright.llm.queries import WORD_VOCABULARY, get_tokenizer_path
from lakewright.llm.repeated_passages import remove_repeated_passages
from lakewright.llm.word_tokens import WordTokenizer
from lakewright.queries.datasets import dataset
from lakewright.scratch import materialize
from lakewright.session import build_session

MIN_LANGUAGE_SCORE = 0.5
# A language model that needs more bits than the raw bytes to encode a text does not fit that text.
MAX_BITS_PER_BYTE = 8
# Tolerance for one rare character, so that it cannot cause a very short text to be rejected.
BITS_ALLOWANCE = 64


def _to_working_df(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting other columns in a struct so operators can't replace them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _restore_document_columns(
    df: DataFrame, source_df: DataFrame, text_col: str = "text"
) -> DataFrame:
    overrides = {"text": col(text_col)}
    if text_col != "text" and "n_chars" in source_df.columns:
        overrides["n_chars"] = length(text_col).cast(
            source_df.schema["n_chars"].dataType
        )
    return df.select(
        *(overrides.get(c, col("others")[c]).alias(c) for c in source_df.columns)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches no known language.

    The top language must be at least as likely as all others combined, and must encode the text in
    no more bits than its raw bytes, plus ``BITS_ALLOWANCE``.

    The model is trained on the input's ``lang`` column. If no document is labelled, language
    identification is skipped and every text containing a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_language(_to_working_df(docs), model)
    excess_bits = (col("bits_per_byte") - MAX_BITS_PER_BYTE) * octet_length("text")
    is_known = (col("score") >= MIN_LANGUAGE_SCORE) & (excess_bits <= BITS_ALLOWANCE)
    return _restore_document_columns(scored_df.filter(is_known), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (shingle similarity >= 0.8), keeping one lowest-ID row per cluster.

    Rows with a null ID or no words are never matched and are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents left blank as a result.

    Null, empty and short texts pass through unchanged, as do rows with a null ID.
    """
    deduped_df = remove_repeated_passages(_to_working_df(docs))
    became_blank = (size("removed_spans") > 0) & ~col("kept_text").rlike(r"\S")
    return _restore_document_columns(
        deduped_df.filter(~became_blank), docs, "kept_text"
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return _restore_document_columns(
        detect_pii(_to_working_df(docs)), docs, "redacted_text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences, treating null text as empty."""
    return pack_documents(
        docs, WordTokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = dataset(spark, data_dir, "documents")
    previous_df = None
    with heavy_step(spark) as pipeline_scope:
        for _, stage in STAGES:
            with heavy_step(spark) as stage_scope:
                docs = stage_scope.keep(materialize(stage(spark, docs, data_dir)))
            if previous_df is not None:
                pipeline_scope.free(previous_df)
            previous_df = docs
        return pipeline_scope.keep(docs)


def main() -> None:
    """Run the pipeline and write the packed output to a new directory."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where to write the pieces, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
