import math
import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from payerlake.llm import queries
from payerlake.llm.context_tree import score_with_context_trees
from payerlake.llm.unigram_model import score_with_unigrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    reference_words,
    prose,
)

SCHEMA = "doc_id bigint, text string, learn boolean, score string"


def iter_context_bits(text, depth):
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        yield from (
            (bits[:bit_pos], data[i - depth : i], int(bits[bit_pos]))
            for bit_pos in range(8)
        )


def reference_context_trees(training_texts, depth):
    """Build a reference context tree weighting scorer, using P(training bits + bit) / P(training bits) for each bit."""
    counts = Counter(
        event for text in training_texts for event in iter_context_bits(text, depth)
    )

    def weighted_log_prob(events, level):
        zeros, ones = (
            sum(count for _, bit, count in events if bit == value) for value in (0, 1)
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if level == depth:
            return log_kt
        children = {}
        for event in events:
            children.setdefault(event[0][-1 - level], []).append(event)
        log_split = sum(
            weighted_log_prob(child, level + 1) for child in children.values()
        )
        return max(log_kt, log_split) + math.log(
            (1 + math.exp(-abs(log_kt - log_split))) / 2
        )

    @cache
    def conditional_log_prob(bit_prefix, context, bit):
        events = [
            (history, value, count)
            for (prefix, history, value), count in counts.items()
            if prefix == bit_prefix
        ]
        return weighted_log_prob([*events, (context, bit, 1)], 0) - weighted_log_prob(
            events, 0
        )

    return lambda text: sum(
        conditional_log_prob(*event) for event in iter_context_bits(text, depth)
    ) / math.log(10)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    texts = EDGE_CASE_TEXTS + [prose(rng, 6) for _ in range(5)]
    doc_rows = [
        (doc_id, text, doc_id % 3 > 0, "x") for doc_id, text in enumerate(texts)
    ]
    return [(None, "no id", None, None), *doc_rows, doc_rows[-1]]


@pytest.mark.parametrize("depth, fold, head_keys", [(4, False, 20), (2, True, 10_000)])
def test_context_tree_scores_match_reference(spark, rows, depth, fold, head_keys):
    texts = [
        " ".join(reference_words(row[1], lower=True)) if fold else row[1]
        for row in rows
    ]
    scorer = reference_context_trees(
        [text for text, row in zip(texts, rows) if row[2]], depth
    )
    actual = score_with_context_trees(
        make_df(spark, rows, SCHEMA), col("learn"), depth, fold, head_keys
    )
    assert [row.score for row in actual.orderBy("doc_id").collect()] == pytest.approx(
        list(map(scorer, texts))
    )


@pytest.mark.parametrize("head_keys", [0, 8])
def test_unigram_scores_match_reference_regardless_of_broadcast_size(
    spark, rows, head_keys
):
    tokenized_docs = [[*reference_words(row[1], lower=True), None] for row in rows]
    counts = Counter(
        token for row, tokens in zip(rows, tokenized_docs) if row[2] for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    actual = (
        score_with_unigrams(
            make_df(spark, rows, SCHEMA), col("learn"), head_keys=head_keys
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, tokens in zip(actual, tokenized_docs, strict=True):
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row[1:] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(score),
        )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained = score_with_context_trees(
        make_documents(spark, ["abc", None]), lit(False)
    )
    assert [row.bits_per_byte for row in untrained.collect()] == pytest.approx([8, 8])
    assert score_with_context_trees(make_documents(spark, []), lit(True)).isEmpty()
    assert score_with_unigrams(make_documents(spark, []), lit(True)).isEmpty()
