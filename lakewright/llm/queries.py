"""Predefined queries that run the corpus operators on a directory of Parquet datasets.

Each query returns a compact report, with hashes in place of text and token IDs, so that two runs
can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from lakewright.llm.byte_bpe import BytePairCodec, encode_and_decode
from lakewright.llm.language import identify_language, train_language_model
from lakewright.llm.main_text import extract_main_text
from lakewright.llm.minhash import MinHashConfig
from lakewright.llm.near_duplicates import find_near_duplicates
from lakewright.llm.packing import number_sequences, pack_documents
from lakewright.llm.pii import detect_pii
from lakewright.llm.quality import METRIC_COLUMNS, apply_quality_rules
from lakewright.llm.repeated_passages import remove_repeated_passages
from lakewright.llm.similar_vectors import find_similar_vectors
from lakewright.llm.toxicity import (
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    train_toxicity_model,
)
from lakewright.llm.word_tokens import WordTokenizer
from lakewright.queries.datasets import dataset
from lakewright.scratch import materialize

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
BASIC_PII_KINDS = ("email", "ip", "card", "phone")
TOXICITY_THRESHOLD = 0.3


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = dataset(spark, data_dir, "documents").withColumn("held_out", _in_fold(0, 5))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 on five-word shingles."""
    docs = dataset(spark, data_dir, "documents")
    groups_df = find_near_duplicates(docs, MinHashConfig(percent=85))
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report counts and a hash of the rest."""
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    num_removed = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return remove_repeated_passages(dataset(spark, data_dir, "documents")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        num_removed.cast("long").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's link count and group within its label at cosine similarity 0.93."""
    groups_df = find_similar_vectors(dataset(spark, data_dir, "embeddings"))
    return groups_df.select("vec_id", "n_links", "component_id", "kept")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and hashes of its token IDs and decoded text."""
    codec = BytePairCodec.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    docs = dataset(spark, data_dir, "documents")
    return encode_and_decode(docs, codec).select(
        "doc_id",
        expr("length(token_bytes) DIV 4").alias("n_tokens"),
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles_df = extract_main_text(dataset(spark, data_dir, "pages"))
    return articles_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each chunk."""
    tokenizer = WordTokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY))
    chunks_df = pack_documents(
        dataset(spark, data_dir, "documents"), tokenizer, as_bytes=True
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return number_sequences(
        chunks_df.select(
            "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 25% ``held_out`` split's labels from training.

    ``predicted`` uses a global threshold; ``flagged`` uses a per-language threshold.
    """
    docs = dataset(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels_df = dataset(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train_toxicity_model(docs, labels_df)
    scored_df = materialize(score_toxicity(docs, model).drop("text"))
    thresholds = calibrate_thresholds(scored_df.join(labels_df, "doc_id"))
    return flag_toxic(scored_df, thresholds, default=TOXICITY_THRESHOLD).select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a hash for the four basic kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return detect_pii(dataset(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASIC_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASIC_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, per-source boilerplate counts and pass/fail flags."""
    return apply_quality_rules(dataset(spark, data_dir, "documents")).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )
