"""A word unigram model with additive smoothing, used as a baseline for language model scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, log10

from payerlake.llm.batches import TextBuffer, is_space, sizes_to_offsets, to_word_buffer
from payerlake.llm.tallies import HEAD_KEYS, count_keys, sum_key_values
from payerlake.runtime import materialize


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into lowercased words plus an empty end-of-text token, which cannot collide with a word."""
    data, starts, ends, offsets = to_word_buffer(texts, lower=True)
    sizes = np.insert(ends - starts, offsets[1:], 0)
    tokens = (
        TextBuffer(data[~is_space(data)], sizes_to_offsets(sizes))
        .to_arrow()
        .cast(pa.binary())
    )
    return tokens, offsets + np.arange(len(offsets))


def score_with_unigrams(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    head_keys: int = HEAD_KEYS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 probability ``base_score`` per row.

    Tokens are the words of the full ``text``, with A-Z lowercased, plus an end-of-text token. The model is trained on
    rows where ``is_training`` is true, and ``n_known`` counts a row's in-vocabulary tokens.

    Null or empty text has only the end-of-text token. Duplicate rows are trained on and scored once per occurrence.
    With no training rows, every token is out of vocabulary and scores 0. Empty input yields empty output, and other
    columns are ignored.
    """
    counts = materialize(
        count_keys(
            docs.select("text", is_training.alias("training")), _tokens, "binary"
        ),
        "tokens",
    )
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("n_train"), lit(0)), expr("count_if(n_train > 0)")
    ).first()
    probability = (col("n_train") + smoothing) / (
        train_tokens + smoothing * (vocab_size + 1)
    )
    token_scores = counts.withColumns(
        {"known": expr("double(n_train > 0)"), "base_score": log10(probability)}
    )
    return sum_key_values(
        docs, _tokens, token_scores, ["known", "base_score"], head_keys
    ).select(
        "doc_id",
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )
