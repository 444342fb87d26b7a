import random
import re
import time
from collections import Counter

import pytest

from payerlake.llm import queries
from payerlake.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityLimits,
    fit_log_ratios,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from payerlake.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    junk,
    reference_words,
    prose,
)


def reference_counts(text, ngram_size):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(ngram_size)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize("width", [8, 3])
def test_counts_match_reference_implementation(spark, width):
    rng = random.Random(1)
    random_texts = [" ".join(rng.choices("ab", k=size)) for size in range(60)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, (prose(rng, 40_000) + " ") * 2]
    result_df = evaluate_quality_rules(
        make_documents(spark, texts), [0], QualityLimits(repeat_window=width)
    )
    assert result_df.orderBy("doc_id").select(*COUNT_COLUMNS).collect() == [
        reference_counts(text, width) for text in texts
    ]


def test_limits_are_inclusive(spark):
    distinct_words = [f"w{i}" for i in range(70)]
    word_lists = [
        distinct_words[:20],
        distinct_words[:19],
        distinct_words + ["a"] * 30,
        distinct_words + ["a"] * 31,
    ]
    result_df = evaluate_quality_rules(
        make_documents(spark, map(" ".join, word_lists)),
        [0],
        QualityLimits(min_log_ratio=0),
    )
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == [
        True,
        False,
        True,
        False,
    ]


def test_filter_drops_low_quality_rows_and_preserves_clean_rows(
    spark, without_broadcasts
):
    rng = random.Random(2)
    clean_rows = [(doc_id, prose(rng, 80), None, 1) for doc_id in [*range(150), None]]
    low_quality_rows = [
        (doc_id, junk(rng, 80), False, 2) for doc_id in range(200, 230)
    ] + [(300, None, True, 3)]
    docs_df = make_df(
        spark,
        clean_rows + clean_rows[:3] + low_quality_rows,
        "doc_id bigint, text string, kept boolean, row int",
    )
    trusted_df = make_df(
        spark, [(doc_id,) for doc_id in [*range(60), 1, None]], "doc_id bigint"
    )
    assert Counter(
        map(tuple, filter_by_quality_rules(docs_df, trusted_df).collect())
    ) == Counter(clean_rows + clean_rows[:3])


def test_in_memory_input_matches_materialized_without_reparsing_weights(spark):
    rng = random.Random(6)
    docs_df = make_documents(spark, [prose(rng, 30_000)])
    log_ratios = rng.choices(range(-999, 999), k=2**15)
    expected = evaluate_quality_rules(
        materialize(docs_df, "docs"), log_ratios
    ).collect()
    start_time = time.monotonic()
    assert evaluate_quality_rules(docs_df, log_ratios).collect() == expected
    # Reparsing the weights for each of the 90,000 n-grams would take minutes.
    assert time.monotonic() - start_time < 30


def test_log_ratios_are_zero_without_trusted_documents(spark):
    empty_df = make_documents(spark, [])
    assert set(fit_log_ratios(make_documents(spark, EDGE_CASE_TEXTS), empty_df)) == {0}
    assert filter_by_quality_rules(empty_df, empty_df).isEmpty()
