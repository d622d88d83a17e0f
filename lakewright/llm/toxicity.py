"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    make_valid_utf8,
    percentile_approx,
    sequence,
    xxhash64,
)

from lakewright.llm.frames import heavy_step, sample_training_data, unique_column_name
from lakewright.llm.text_cnn import CnnConfig, TextCnn, train_cnn
from lakewright.llm.workers import make_arrow_udf
from lakewright.operators.lookups import join_dimension
from lakewright.scratch import materialize
from lakewright.sqltext import col

THRESHOLD_STEPS = 100


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    shape: CnnConfig = CnnConfig(),
    rows_per_class: int = 10_000,
    bytes_per_class: int = 12 << 20,
) -> TextCnn:
    """Train the classifier on a random sample of each class, capped by row count and bytes.

    Ids are sampled first to avoid shuffling the texts. After training, the bias is adjusted to the
    toxic class prior across all labels. Rows without an id, a text or a label of 0 or 1 are ignored,
    and duplicates count once. If either class is missing, the model predicts that prior, with
    add-one smoothing, for every text.
    """
    valid_labels = labels.select(
        col(id_col).alias("doc_id"), col(label_col).cast("int").alias("label")
    )
    with heavy_step(docs.sparkSession):
        valid_labels = materialize(
            valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").distinct()
        )
        class_counts = dict(valid_labels.groupBy("label").count().collect())
        clean_ids, toxic_ids = (
            valid_labels.filter(F.col("label") == value)
            .orderBy(xxhash64("doc_id"))
            .limit(rows_per_class)
            for value in (0, 1)
        )
        texts = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
        sampled_df = materialize(
            texts.join(broadcast(clean_ids.union(toxic_ids)), "doc_id")
        )
        sampled_df = sampled_df.select("label", make_valid_utf8("text").alias("text"))
        sample = sample_training_data(sampled_df, ["label"], bytes_per_class).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    targets = np.asarray(sample["label"])
    model = (
        train_cnn(sample["text"], targets, shape)
        if len(set(targets)) == 2
        else TextCnn(shape)
    )
    model.bias += math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
    return model


def score_toxicity(
    docs: DataFrame, model: TextCnn, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, without a shuffle.

    The score depends only on the text, so duplicates get the same score. Null and empty texts are
    scored as having no words. The size of the broadcast model is fixed by its architecture.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    # Rounding removes floating-point noise that depends on a text's position in the batch.
    score_udf = make_arrow_udf(
        spark,
        lambda texts: pa.array(broadcast_model.value.scores(texts).round(6)),
        "double",
    )
    return docs.withColumn("score", score_udf(make_valid_utf8(col(text_col))))


def calibrate_thresholds(
    scored_df: DataFrame,
    language_col: str = "lang",
    label_col: str = "toxic",
    min_toxic: int = 10,
) -> DataFrame:
    """Return the ``score`` threshold that maximises F1 over all rows of each ``language``.

    The ``threshold`` is searched in steps of 0.01, and ties resolve to the median. Rows with a null
    language or label are excluded, as are languages with fewer than ``min_toxic`` toxic rows.
    """
    score_bin = least(floor(F.col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    histogram = (
        scored_df.select(
            col(language_col).alias("language"),
            score_bin.alias("level"),
            col(label_col).alias("y"),
        )
        .dropna()
        .groupBy("language", "level")
        .agg(
            count("*").alias("flagged"),
            count_if(F.col("y").cast("int") == 1).alias("caught"),
        )
    )
    return (
        histogram.withColumn("level", explode(sequence(lit(0), "level")))
        .groupBy("language", "level")
        .agg(F.sum("flagged").alias("flagged"), F.sum("caught").alias("caught"))
        .withColumn("toxic", F.max("caught").over(Window.partitionBy("language")))
        .filter((F.col("toxic") >= min_toxic) & (F.col("level") > 0))
        .withColumn("f1", expr("2 * caught / (flagged + toxic)"))
        .withColumn("best", F.max("f1").over(Window.partitionBy("language")))
        .filter("f1 = best")
        .groupBy("language")
        .agg((percentile_approx("level", 0.5) / THRESHOLD_STEPS).alias("threshold"))
    )


def flag_toxic(
    scored_df: DataFrame,
    thresholds: DataFrame,
    language_col: str = "lang",
    default: float = 0.3,
) -> DataFrame:
    """Add the ``threshold`` for each row's language and a boolean ``flagged`` column.

    A row is flagged when ``score >= threshold``. Null and uncalibrated languages use ``default``.
    """
    join_key = unique_column_name(scored_df, "_language")
    lookup_df = materialize(
        thresholds.select(F.col("language").alias(join_key), "threshold")
    )
    return (
        join_dimension(
            scored_df.drop("threshold").withColumn(join_key, col(language_col)),
            lookup_df,
            [join_key],
        )
        .drop(join_key)
        .withColumn("threshold", coalesce("threshold", lit(default)))
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )
