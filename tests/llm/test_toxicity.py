from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lakewright.llm import queries
from lakewright.llm.text_cnn import CnnConfig, TextCnn, hash_words
from lakewright.llm.toxicity import (
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.expected import assert_rows
from tests.llm.prose import prose


def train_model(table, rows: list) -> TextCnn:
    indexed_rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    labelled_df = table(
        indexed_rows + indexed_rows[:1], "doc_id long, text string, toxic int"
    )
    return train_toxicity_model(
        labelled_df, labelled_df, shape=CnnConfig(table_bits=16)
    )


def embed_in_prose(seed: int, phrase: str) -> str:
    rng = Random(seed)
    return f"{prose(rng, 15)} {phrase} {prose(rng, 15)}"


def test_gradients_match_finite_differences():
    model = TextCnn(CnnConfig(table_bits=8))
    rng = np.random.default_rng(0)
    model.table, model.filters = rng.normal(size=(256, 8)), model.filters.astype(float)
    model.table[0] = 0
    model.filter_bias += 0.1
    texts = pa.array([prose(Random(n), 12) for n in range(4)])
    labels = np.array([0, 1, 1, 0])
    dense_grads, row_indices, row_grads = model.gradients(
        hash_words(texts, model.shape), labels
    )
    embedding_grad = np.zeros_like(model.table)
    for indices in row_indices:
        np.add.at(embedding_grad, indices, row_grads)

    def compute_loss() -> float:
        return -np.mean(np.log(np.abs(1 - labels - model.scores(texts))))

    for weights, gradient in zip(
        (*model.dense, model.table), (*dense_grads, embedding_grad)
    ):
        delta = 1e-7 * rng.normal(size=weights.shape) * (gradient != 0)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(delta * gradient), rel=1e-3
        )


def test_detects_single_toxic_word_in_long_text_and_scores_edge_case_rows(table):
    # "grub" and its variants are synthetic toxic words.
    rows = [
        (embed_in_prose(n, ("grubber", "Grubbish!", "«grubs»")[n % 3]), 1)
        for n in range(60)
    ]
    rows += [(embed_in_prose(n, ""), 0) for n in range(60, 400)] + [
        (None, 1),
        ("", 0),
        ("x", None),
        ("y", 7),
    ]
    model = train_model(table, rows)
    long_text = prose(Random(1), 200_000)
    texts = [
        None,
        "",
        "?!",
        long_text,
        *[embed_in_prose(999, "")] * 2,
        f"{long_text} GRUBBER",
        embed_in_prose(998, "grubs"),
    ]
    docs_df = table([(text, "old") for text in texts], "text string, score string")
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert [score >= 0.3 for score in scores] == [False] * 6 + [True] * 2
    assert scores[0] == scores[1] == scores[2] and scores[4] == scores[5]
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize("rows, share", [([], 0.5), ([("a", 0), ("b", 0)], 0.25)])
def test_predicts_base_rate_when_training_data_lacks_a_class(table, rows, share):
    model = train_model(table, rows)
    assert model.scores(pa.array(["a", "c d", None])) == pytest.approx([share] * 3)


def test_calibrates_thresholds_per_language(table):
    cases = [
        ("a", 0.105, 0),
        ("a", 0.135, 1),
        ("b", 0.605, 0),
        ("b", 0.915, 1),
        (None, 0.3, 1),
    ]
    rows = [(*case, "x") for case in cases] * 10 + [
        ("rare", 0.2, 1, "x"),
        ("a", 0.12, None, "x"),
    ]
    df = table(rows, "lang string, score double, toxic int, threshold string")
    thresholds_df = calibrate_thresholds(df)
    assert_rows(thresholds_df, [("a", 0.12), ("b", 0.76)])
    flagged_df = (
        flag_toxic(df, thresholds_df)
        .filter("flagged")
        .select("lang", "score")
        .distinct()
    )
    assert_rows(flagged_df, [("a", 0.135), ("a", 0.12), ("b", 0.915), (None, 0.3)])


def test_achieves_high_f1_on_held_out_documents(spark, small_data):
    labels_df = spark.read.parquet(f"{small_data}/labels.parquet")
    eval_df = (
        queries.toxicity_scores(spark, small_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        eval_df.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        > 0.9
    )
