import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from payerlake.llm import queries
from payerlake.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from tests.llm.support import make_df, reference_words

SCHEMA = "doc_id bigint, text string, source string, size string, key int"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        unit_budget = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        capped = {
            name: 3 * sizes[name]
            for name, weight in uncapped.items()
            if weight * unit_budget > 3 * sizes[name]
        }
        if not capped:
            return targets | {
                source: weight * unit_budget for source, weight in uncapped.items()
            }
        targets |= capped
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in capped
        }


def assert_valid_plan(rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = sampled_sizes[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in rows if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    sources = (
        ["big"] * 600
        + ["Z"] * 90
        + ["é"] * 60
        + ["", "\U0001f600", "\uffee"] * 25
        + [None] * 3
    )
    rows = [
        (doc_id, "w " * rng.randint(1, 40), source, "x", 1)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "a b", "Z", None, None),
        (-1, None, "hollow", "", 2),
        (-2, "w\n" * 20_000, "big", "", 3),
    ]
    return make_df(spark, rows + rows[:5] + edge_cases, SCHEMA)


def test_every_source_is_sampled_to_its_exact_budget(docs):
    rows = plan_mix(docs, assign_cyclic_weights(docs)).collect()
    assert len(rows) == docs.count() and all(
        row.size == len(reference_words(row.text)) for row in rows
    )
    assert_valid_plan(rows)


def test_plan_depends_on_seed_but_not_on_ranges_or_partitioning(docs):
    def collect_plan(df, **settings):
        return Counter(
            plan_mix(df, assign_cyclic_weights(df), MixSettings(**settings)).collect()
        )

    baseline = collect_plan(docs)
    assert baseline == collect_plan(
        docs.repartition(7), range_bits=1
    ) and baseline != collect_plan(docs, seed=1)


def test_upsampling_repeats_whole_rows(spark, docs):
    weights = make_df(
        spark, [("Z", 1), ("é", 1), ("big", 0)], "source string, weight int"
    )
    mixed = mix_documents(docs, weights)
    assert Counter(mixed.collect()) == Counter(
        docs.filter(col("source").isin("Z", "é")).collect() * 3
    )


def test_handles_empty_input_and_blank_documents(spark):
    for rows in ([], [(1, None, None, None, None), (2, " ", "a", None, None)]):
        df = make_df(spark, rows, SCHEMA)
        assert plan_mix(df, assign_cyclic_weights(df)).select(
            "target", "taken"
        ).collect() == [(0.0, 0)] * len(rows)


def test_query_meets_source_targets(spark, corpus_dir):
    assert_valid_plan(queries.source_mix(spark, corpus_dir).collect())
