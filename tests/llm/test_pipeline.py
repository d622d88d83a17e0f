from random import Random
from string import ascii_lowercase

import corpus_pipeline
from lakewright.scratch import materialize
from tests.expected import assert_rows
from tests.llm.prose import replace_random_words, prose

SCHEMA = """doc_id long, text string, lang string, source string, n_chars long, score string,
    kept int"""


def run_all_stages(spark, docs) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_processes_previous_stage_output(spark, table):
    rng = Random(1)
    base = prose(rng, 300)
    passage = prose(rng, 60, "north")
    long_text = prose(rng, 50_000)
    texts = {
        1: f"{base}\n{passage}",
        2: None,
        3: "",
        4: "12 345",
        5: f"{replace_random_words(rng, base, 2)}\n{passage}",
        6: f"before|{passage}|after",
        7: passage[:200],
        8: "write to someone@example.com",
        9: long_text,
        None: "no id",
    }
    rows = [
        (doc_id, text, "south" if doc_id else None, None, 0, "x", 5)
        for doc_id, text in texts.items()
    ]
    known_lang_df, deduped_df, passage_deduped_df, redacted_df, packed_df = (
        run_all_stages(spark, table(rows + rows[:1], SCHEMA))
    )
    assert_rows(
        known_lang_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 1, 5, 6, 7, 8, 9, None)],
    )
    assert_rows(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in (1, 6, 7, 8, 9, None)]
    )
    expected_texts = {doc_id: texts[doc_id] for doc_id in (1, 8, 9, None)} | {
        6: "before||after"
    }
    assert_rows(passage_deduped_df.select("doc_id", "text"), expected_texts.items())
    expected_texts[8] = "write to [EMAIL]"
    expected = [
        (doc_id, text, len(text), "x", 5) for doc_id, text in expected_texts.items()
    ]
    assert_rows(
        redacted_df.select("doc_id", "text", "n_chars", "score", "kept"), expected
    )
    assert_rows(
        packed_df.filter("start = 0").select("doc_id"),
        [(doc_id,) for doc_id in expected_texts],
    )


def test_drops_documents_in_unknown_languages(spark, table):
    rng = Random(1)
    training_rows = [
        (prose(rng, 2000, language), language) for language in ("north", "south")
    ]
    known = [
        prose(rng, size, lang)
        for lang in ("north", "south")
        for size in (1, 5, 50, 5000)
    ]
    # Synthetic out-of-distribution samples: an unseen language and random letters.
    unknown = [
        prose(rng, 200, "east"),
        "".join(rng.choices(f"{ascii_lowercase} ", k=1000)),
    ]
    samples = training_rows + [(text, None) for text in [*known, "A.", *unknown]]
    rows = [(doc_id, *sample) for doc_id, sample in enumerate(samples)]
    docs = table(rows, "doc_id long, text string, lang string")
    known_lang_df = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert_rows(known_lang_df.select("doc_id"), zip(range(len(samples) - len(unknown))))


def test_all_stages_handle_empty_input(spark, table):
    assert all(result.isEmpty() for result in run_all_stages(spark, table([], SCHEMA)))


def test_end_to_end_run_packs_most_documents(spark, tiny_data):
    num_packed = (
        corpus_pipeline.run(spark, tiny_data).select("doc_id").distinct().count()
    )
    assert (
        0.8
        < num_packed / spark.read.parquet(f"{tiny_data}/documents.parquet").count()
        < 0.97
    )
