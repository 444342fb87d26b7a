import random
import re
from collections import Counter

import pytest

from payerlake.llm import queries
from payerlake.llm.quality_classifier import (
    ClassifierSettings,
    fit_quality_model,
    filter_by_predicted_quality,
    score_quality,
    with_quality,
)
from payerlake.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_df, junk, prose
from tests.support.plans import get_query_plan


def make_doc_ids(spark, count):
    return spark.range(count).toDF("doc_id")


@pytest.mark.parametrize("bad", [0, 100, 600])
def test_estimates_class_prior_and_detects_low_quality_without_negative_labels(
    spark, bad
):
    rng = random.Random(3)
    texts = [
        make_text(rng, rng.randint(20, 200))
        for make_text in [prose] * 600 + [junk] * bad
    ]
    settings = ClassifierSettings(max_examples=500)
    rows = (
        score_quality(make_documents(spark, texts), make_doc_ids(spark, 200), settings)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].class_prior == pytest.approx(600 / len(texts), abs=0.04)
    assert [row.predicted for row in rows] == [1] * 600 + [0] * bad


def test_filter_handles_edge_cases_and_duplicate_rows(spark, without_broadcasts):
    rng = random.Random(4)
    clean = [(doc_id, prose(rng, 60), None, "a") for doc_id in [*range(120), None]]
    clean += [clean[0], (500, prose(rng, 1500), 1.5, None)]
    noisy = [
        (doc_id, junk(rng, 60), 0.9, "b") for doc_id in [*range(200, 240), None, 119]
    ]
    docs = make_df(
        spark,
        [*clean, *noisy, (1, None, 1.0, "c")],
        "doc_id bigint, text string, score double, name string",
    )
    assert Counter(
        map(tuple, filter_by_predicted_quality(docs, make_doc_ids(spark, 60)).collect())
    ) == Counter(clean)


def test_non_blank_documents_get_neutral_score_without_trusted_examples(spark):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(5), 300_000)]
    rows = (
        score_quality(make_documents(spark, texts), make_doc_ids(spark, 0))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == [0.0] * 3 + [0.5] * (len(texts) - 3)
    assert score_quality(make_documents(spark, []), make_doc_ids(spark, 5)).isEmpty()


def test_handles_single_trusted_document(spark):
    (row,) = score_quality(
        make_documents(spark, ["a few words"]), make_doc_ids(spark, 1)
    ).collect()
    assert row.predicted == 1


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_query_predicts_held_out_labels(spark, data_folder, folder):
    data_dir = data_folder(folder)
    predictions = queries.quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion = Counter(
        (row.quality, row.predicted) for row in predictions.filter("held_out").collect()
    )
    assert (
        confusion[1, 0] <= 0.02 * confusion[1, 1]
        and confusion[0, 1] <= 0.15 * confusion[0, 0]
    )


def test_filter_scans_and_extracts_features_once(spark, corpus_dir, without_broadcasts):
    plan = get_query_plan(
        filter_by_predicted_quality(
            read_table(spark, corpus_dir, "documents"), make_doc_ids(spark, 50)
        )
    )
    assert (
        not re.search("Exchange|Join", plan)
        and plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
    )


def test_streaming_scores_match_batch_scores(spark, tmp_path):
    rng = random.Random(6)
    docs = make_documents(
        spark,
        [
            *(make_text(rng, 60) for make_text in [prose] * 80 + [junk] * 20),
            *EDGE_CASE_TEXTS,
        ],
    )
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("arrived", "scored", "progress")
    )
    docs.write.parquet(input_dir)
    model = fit_quality_model(docs, make_doc_ids(spark, 40))
    writer = with_quality(
        spark.readStream.schema(docs.schema).parquet(input_dir), model
    ).writeStream
    writer.trigger(availableNow=True).start(
        output_dir, checkpointLocation=checkpoint_dir
    ).awaitTermination()
    expected = dict(
        score_quality(docs, make_doc_ids(spark, 40)).select("doc_id", "score").collect()
    )
    assert dict(
        spark.read.parquet(output_dir).select("doc_id", "score").collect()
    ) == pytest.approx(expected)
