import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa

from payerlake.llm import queries
from payerlake.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from payerlake.llm.shingles import compute_shingle_sets
from payerlake.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    reference_components,
    reference_words,
    prose,
)


def reference_shingles(text, size):
    words = reference_words(text, lower=True)
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def assert_clusters_match(actual, texts, shingle_size, threshold_pct):
    shingles = {
        key: reference_shingles(text, shingle_size) for key, text in texts.items()
    }
    expected = reference_components(
        shingles,
        lambda a, b: a
        and b
        and 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b)),
    )
    assert sorted(actual.collect()) == [
        (key, len(shingles[key]), *expected[key]) for key in sorted(texts)
    ]


def make_near_duplicates(seed):
    """Generate clusters of edited copies, a chain of sliding-window excerpts, and short texts with a common prefix."""
    rng, texts = random.Random(seed), []

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1)).split()
        return words

    for num_copies in [1] * 20 + [2, 2, 3, 5, 8, 9, 120]:
        original = prose(rng, rng.randint(30, 150)).split()
        texts += [
            " ".join(apply_random_edits(original, rng.randint(0, 4)))
            for _ in range(num_copies)
        ]
    base_words = prose(rng, 300).split()
    texts += [" ".join(base_words[start : start + 80]) for start in range(0, 200, 4)]
    texts += [
        " ".join(base_words[-25:]) + " " + prose(rng, rng.randint(0, 5))
        for _ in range(40)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(60)]
    rng.shuffle(texts)
    return texts + EDGE_CASE_TEXTS * 2


def test_shingle_hashing_preserves_intersection_sizes():
    texts = [
        *EDGE_CASE_TEXTS,
        "a\0 b",
        "a b",
        "b a",
        "abcdefghij klm",
        "ijabcdefgh klm",
        "x a b c d e a b c d",
    ]
    hashes, offsets = compute_shingle_sets(pa.array(texts), 3)
    actual = [set(hashes[a:b]) for a, b in pairwise(offsets)]
    expected = [reference_shingles(text, 3) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_clusters_and_degrees_match_brute_force(spark):
    texts = make_near_duplicates(7)
    assert_clusters_match(
        cluster_by_jaccard(make_documents(spark, texts), JaccardSettings(4, 85)),
        dict(enumerate(texts)),
        4,
        85,
    )


def test_small_tile_and_fragment_sizes_do_not_affect_results(spark, without_broadcasts):
    texts = make_near_duplicates(8)
    settings = JaccardSettings(
        3,
        60,
        small_group=3,
        tile_sets=25,
        task_shingles=2000,
        tile_fragment=16,
        rare_up_to=2,
    )
    assert_clusters_match(
        cluster_by_jaccard(make_documents(spark, texts).repartition(5), settings),
        dict(enumerate(texts)),
        3,
        60,
    )


def test_keeps_one_row_per_cluster_including_at_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    long_text = prose(random.Random(9), 200_000)
    expected = [
        (1, " ".join(words), 0),
        (3, " ".join(words[3:]), None),
        (4, long_text, 1),
        (6, None, 2),
        (7, None, 2),
    ]
    expected += [(None, " ".join(words), 3)] * 2
    duplicates = [
        (2, " ".join(words[:12]), 4),
        (5, long_text.upper() + " end", 5),
        expected[0],
        (3, "shorter", 6),
    ]
    duplicates.append((2, "a b c d e f g h i j k", 7))
    actual = drop_near_duplicates(
        make_df(spark, duplicates + expected, "doc_id bigint, text string, node int")
    )
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def test_handles_empty_input(spark):
    assert cluster_by_jaccard(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir):
    texts = dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    assert_clusters_match(queries.ngram_jaccard_join(spark, corpus_dir), texts, 4, 85)
