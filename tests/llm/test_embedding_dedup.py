import numpy as np
import pyarrow as pa
import pytest

from payerlake.llm import queries
from payerlake.llm.embedding_dedup import (
    cosine_upper_bounds,
    cluster_embeddings,
    quantise,
)
from payerlake.llm.tables import read_table
from tests.llm.support import make_df, reference_components

SCHEMA = "vec_id bigint, embedding array<float>, label int, kept string"


def assert_clusters_match(actual, rows, threshold=0.98):
    def parse_embedding(vector, label):
        values = np.array(vector or [], float)
        return (
            (values, label)
            if label is not None and np.isfinite(values).all() and values.any()
            else None
        )

    def is_near_duplicate(a, b):
        if a is None or b is None or a[1] != b[1] or len(a[0]) != len(b[0]):
            return False
        return a[0] @ b[0] / np.sqrt((a[0] @ a[0]) * (b[0] @ b[0])) >= threshold

    expected = reference_components(
        {row[0]: parse_embedding(row[1], row[2]) for row in rows if row[0] is not None},
        is_near_duplicate,
    )
    assert sorted(actual.collect()) == sorted(
        (key, degree, root, key == root) for key, (root, degree) in expected.items()
    )


@pytest.mark.parametrize("length", [1, 3, 64, 1500])
def test_cosine_upper_bound_is_valid_and_tight(length):
    vectors = np.random.default_rng(length).standard_t(5, (200, length))
    nodes = pa.Table.from_struct_array(quantise(pa.array((vectors * 1e200).tolist())))
    indices = np.arange(200)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = cosine_upper_bounds(nodes, indices, indices) - unit_vectors @ unit_vectors.T
    assert slack.min() >= 0 and np.median(slack) < 0.04


def test_clusters_match_brute_force_near_threshold(spark, without_broadcasts):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 16))[[0] * 120 + list(range(12)) * 12]
    vectors = (
        (centroids + 0.15 * rng.normal(size=centroids.shape))
        .astype(np.float32)
        .tolist()
    )
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0],
        [2.0, 4.0],
        [1.0, 2.0, 0.0],
    ]
    rows = [(vector, int(rng.random() < 0.2)) for vector in vectors + vectors[:1] * 30]
    rows += [(vector, 0) for vector in edge_cases * 2] + [(vectors[0], None)] * 2
    rows = [(vec_id, *row, "x") for vec_id, row in enumerate(rows)]
    rows += [rows[3], (None, vectors[0], 0, None)]
    assert_clusters_match(
        cluster_embeddings(make_df(spark, rows, SCHEMA), tile_rows=40), rows
    )


def test_cosine_threshold_is_inclusive_and_exact(spark):
    rows = [
        (1, [1.0, 0.0], 0, ""),
        (2, [3.0, 4.0], 0, ""),
        (3, [3.0, -4.000001], 0, ""),
    ]
    assert cluster_embeddings(make_df(spark, rows, SCHEMA), 0.6).filter(
        "NOT kept"
    ).select("vec_id").collect() == [(2,)]


def test_handles_empty_input(spark):
    assert cluster_embeddings(make_df(spark, [], SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir):
    rows = read_table(spark, corpus_dir, "embeddings").collect()
    assert_clusters_match(queries.embedding_near_duplicates(spark, corpus_dir), rows)
