import random
from collections import Counter

import corpus_pipeline
from payerlake.llm.tables import read_table
from payerlake.runtime import materialize
from tests.llm.support import EDGE_CASE_TEXTS, make_df, junk, prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept int, score int, row int"


def test_each_stage_takes_effect_and_preserves_clean_rows(spark, tmp_path):
    rng = random.Random(13)
    clean_texts = [prose(rng, rng.randint(60, 200)) for _ in range(150)]
    duplicates = [clean_texts[0], clean_texts[1] + " tari", clean_texts[1]]
    texts = [
        *clean_texts,
        *duplicates,
        *(junk(rng, 80) for _ in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (i, text, None, ["a", "a", "a", "b", None][i % 5], None, 1, 2, 3)
        for i, text in enumerate(texts)
    ]
    spark.range(70).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = make_df(spark, rows + rows[2:3], SCHEMA)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        outputs[name] = docs.collect()
    assert Counter(map(tuple, outputs["quality_rules"])) == Counter(
        rows[:153] + rows[2:3]
    )
    assert Counter(outputs["quality_classifier"]) == Counter(outputs["quality_rules"])
    assert Counter(map(tuple, outputs["ngram_jaccard_join"])) == Counter(rows[:150])
    counts = Counter(row.source for row in outputs["source_mix"])
    assert (
        set(map(tuple, outputs["source_mix"])) <= set(rows[:150])
        and counts["a"] < counts["b"] < counts[None]
    )
    encoded_ids = Counter(
        row.doc_id
        for row in outputs["sentence_pieces"]
        if row.round_trip and row.piece_ids
    )
    assert encoded_ids == Counter(row.doc_id for row in outputs["source_mix"])


def test_every_stage_handles_empty_input(spark, corpus_dir):
    assert all(
        stage(spark, make_df(spark, [], SCHEMA), corpus_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_end_to_end_run_excludes_low_quality_documents(spark, corpus_dir):
    encoded = corpus_pipeline.run(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    assert encoded.select("quality", "round_trip").distinct().collect() == [(1, True)]
