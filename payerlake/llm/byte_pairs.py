"""Byte-pair encoding (BPE) using dynamic programming over prefixes, shared by both tokenizers.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of that pair's text
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of all tokens that end at a position, exactly one
is therefore compatible with the last token of the preceding prefix, and it is the last token of the current prefix.
"""

import math
import os
import pickle
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from payerlake.llm.batches import TextBuffer, to_text_buffer

NO_TOKEN = -1

# A worker's caches are cleared once they exceed this many entries.
CACHE_ENTRIES = 500_000
MAX_CACHED_WORD_LENGTH = 64


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_tokenizer(spark: SparkSession, tokenizer: object) -> Broadcast:
    """Broadcast a tokenizer with its code. Its size depends on its vocabulary, and its caches persist across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(tokenizer))


class MergeTable:
    """A BPE vocabulary and its merge ranks. The lowest-ranked pair merges first, with ties going to the leftmost."""

    def __init__(self, tokens: Sequence[str], rank_fn: Callable[[str, str], float]):
        self._tokens, self._rank = tokens, rank_fn
        # The last entry is for `NO_TOKEN`, which represents a single out-of-vocabulary symbol.
        self.lengths = [*map(len, tokens), 1]
        self._histories: dict[int, list[tuple[float, str, str]]] = {}
        self._neighbours: dict[int, bool] = {}

    def _history(self, token_id: int) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first part, last part) for each step of encoding the token's text."""
        if token_id not in self._histories:
            parts, steps = list(self._tokens[token_id]), []
            while True:
                ranks = [*(self._rank(*pair) for pair in pairwise(parts)), math.inf]
                merge_index = ranks.index(min(ranks))
                steps.append((ranks[merge_index], parts[0], parts[-1]))
                if ranks[merge_index] == math.inf:
                    break
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            self._histories[token_id] = steps
        return self._histories[token_id]

    def _may_follow(self, left_id: int, right_id: int) -> bool:
        """Check whether the tokens' concatenated text encodes to the same pair, with no merge across the boundary."""
        if self._history(right_id)[-1][1] != self._tokens[right_id]:
            return False
        if left_id == NO_TOKEN:
            return True
        left_steps = iter(self._history(left_id))
        right_steps = iter(self._history(right_id))
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_rank = self._rank(left_suffix, right_prefix)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, left_suffix = next(left_steps)
            else:
                right_rank, right_prefix, _ = next(right_steps)

    def relax(
        self, edges: Iterable[tuple[int, int]], num_symbols: int
    ) -> tuple[list[int], list[int]]:
        """Return the last token and token count of the prefix ending at each of ``num_symbols`` positions.

        ``edges`` lists every token occurrence as (position of the last symbol, token ID), sorted by position.
        A position where no token ends, such as a separator, keeps `NO_TOKEN`, and a new prefix starts after it.
        """
        if len(self._neighbours) > CACHE_ENTRIES:
            self._neighbours.clear()
        last_tokens = [NO_TOKEN] * (num_symbols + 1)
        token_counts = [0] * (num_symbols + 1)
        lengths = self.lengths
        pair_cache = self._neighbours
        stride = len(self.lengths)
        resolved_end = -1
        for end, token_id in edges:
            if end != resolved_end:
                prev_end = end - lengths[token_id]
                pair_key = last_tokens[prev_end] * stride + token_id
                if (is_compatible := pair_cache.get(pair_key)) is None:
                    is_compatible = pair_cache[pair_key] = self._may_follow(
                        last_tokens[prev_end], token_id
                    )
                if is_compatible:
                    last_tokens[end], token_counts[end], resolved_end = (
                        token_id,
                        token_counts[prev_end] + 1,
                        end,
                    )
        return last_tokens[:num_symbols], token_counts[:num_symbols]


def map_words_cached(
    words: TextBuffer,
    cache: dict[bytes, bytes],
    compute_fn: Callable[[list[bytes]], Iterable[bytes]],
) -> TextBuffer:
    """Map each word to its result as bytes, calling ``compute_fn`` only on distinct uncached words."""
    encoded = words.to_arrow().dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    if len(cache) > CACHE_ENTRIES:
        cache.clear()
    if uncached_words := [word for word in distinct_words if word not in cache]:
        cache.update(zip(uncached_words, compute_fn(uncached_words), strict=True))
    results = pa.array(list(map(cache.get, distinct_words)), pa.large_binary())
    for word in uncached_words:
        if len(word) > MAX_CACHED_WORD_LENGTH:
            del cache[word]
    return to_text_buffer(results.take(encoded.indices))


def slice_bytes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterable[bytes]:
    """Return the bytes of ``values[start:end]`` for each start and end."""
    byte_bounds = (
        (positions * values.itemsize).tolist() for positions in (starts, ends)
    )
    return map(values.tobytes().__getitem__, map(slice, *byte_bounds))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
