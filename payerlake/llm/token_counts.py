"""Exact byte-level BPE token counts for every prefix of a text, computed in a single pass.

`with_prefix_counts` stores the counts in an array column. Totals and truncation to any token budget are then SQL
expressions over that array, with no re-encoding. Counts are not monotonic: they can decrease when a character
completes a longer token.
"""

import json
import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_prepend,
    arrow_udf,
    coalesce,
    get,
    least,
    lit,
    make_valid_utf8,
    reverse,
    transform,
    when,
)

from payerlake.llm.batches import (
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    sum_segments,
    slice_columns,
    to_text_buffer,
)
from payerlake.llm.byte_pairs import (
    MergeTable,
    broadcast_tokenizer,
    to_code_points,
    slice_bytes,
    map_words_cached,
)
from payerlake.llm.frames import pack_row, empty_if_null, unpack_with_results

# Byte-level tokenizers never merge across runs of these character classes, and split off English contractions.
OTHER, LETTER, NUMBER, SPACE = range(4)
_CHAR_CLASS_PATTERNS = {
    LETTER: r"\p{L}+",
    NUMBER: r"\p{N}+",
    SPACE: r"\p{White_Space}+",
}
CONTRACTIONS = ("'s", "'t", "'m", "'d", "'re", "'ve", "'ll")

# Words are matched as Latin-1, so the first code point outside that range cannot appear in a token.
_SEPARATOR = "\u0100"


def _build_char_class_table() -> np.ndarray:
    all_chars = "".join(map(chr, range(0x110000)))
    char_classes = np.full(len(all_chars), OTHER, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for run in regex.finditer(pattern, all_chars):
            char_classes[run.start() : run.end()] = char_class
    return char_classes


def _build_byte_decoder() -> dict[int, int]:
    """Map code points from 256 up back to the non-printable bytes they represent in vocabulary files."""
    return dict(
        enumerate(
            (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()),
            256,
        )
    )


def _require_plain_byte_level(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


class PrefixCounter:
    """Prefix token counter built from a tokenizer JSON file. Raises `ValueError` unless it is plain byte-level BPE."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec, path)
        byte_decoder = _build_byte_decoder()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        ranks = {
            (left.translate(byte_decoder), right.translate(byte_decoder)): rank
            for rank, (left, right) in enumerate(pairs)
        }
        tokens = list(dict.fromkeys([*map(chr, range(256)), *map("".join, ranks)]))
        self._merges = MergeTable(tokens, lambda *pair: ranks.get(pair, math.inf))
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_id, token in enumerate(tokens):
            self._matcher.add_word(token, token_id)
        self._matcher.make_automaton()
        self._specials = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._kinds = _build_char_class_table()
        self._cache: dict[bytes, bytes] = {}

    def _word_steps(self, words: list[bytes]) -> Iterable[bytes]:
        """Return the per-character token count deltas for each word."""
        text = (
            _SEPARATOR
            + _SEPARATOR.join([word.decode("latin-1") for word in words])
            + _SEPARATOR
        )
        _, counts = self._merges.relax(self._matcher.iter(text), len(text))
        is_char_end = np.append(to_code_points(text)[1:] >> 6 != 2, True)
        counts = np.array(counts)[is_char_end]
        separators = np.flatnonzero(counts == 0)
        return slice_bytes(
            np.diff(counts).astype(np.int16), separators[:-1], separators[1:] - 1
        )

    def _steps(self, words: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = map_words_cached(words, self._cache, self._word_steps)
        return data.view(np.int16), offsets // 2

    def _split(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word start offsets and the positions where a prefix pre-tokenizes differently from the full text.

        There are two such cases: the last of several whitespace characters before a word, and mid-contraction.
        """
        char_classes = self._kinds.take(code_points)
        size = len(code_points)
        is_text_start = np.zeros(size + 3, bool)
        is_text_start[offsets] = True
        is_word_start = is_text_start[: size + 1].copy()
        is_space = char_classes == SPACE
        is_word_start[1:size] |= char_classes[1:] != char_classes[:-1]
        pre_word_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_start[1:size]
        )
        run_ends = pre_word_spaces[~is_word_start[pre_word_spaces]]
        is_word_start[pre_word_spaces] = True
        is_word_start[pre_word_spaces[code_points[pre_word_spaces] == ord(" ")] + 1] = (
            False
        )
        apostrophes = np.flatnonzero(is_word_start[:size] & (code_points == ord("'")))
        contraction_midpoints = []
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(contraction[1:], 1):
                matches = matches[
                    ~is_text_start[matches + i]
                    & (code_points.take(matches + i, mode="clip") == ord(letter))
                ]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )
            if len(contraction) > 2:
                contraction_midpoints.append(matches + 1)
        return (
            np.flatnonzero(is_word_start),
            run_ends,
            np.concatenate(contraction_midpoints),
        )

    def _ordinary_counts(self, texts: pa.Array) -> pa.Array:
        data, byte_offsets = to_text_buffer(texts)
        char_to_byte = np.append(np.flatnonzero(data >> 6 != 2), len(data))
        offsets = np.searchsorted(char_to_byte, byte_offsets)
        raw = data.tobytes()
        word_starts, run_ends, contraction_midpoints = self._split(
            to_code_points(raw.decode()), offsets
        )
        # Entry i is the cumulative token count of the first i characters across all texts.
        counts = sizes_to_offsets(
            self._steps(TextBuffer(data, char_to_byte[word_starts]))[0]
        )
        run_starts = word_starts[np.searchsorted(word_starts, run_ends) - 1]
        whitespace_runs = pa.array(
            slice_bytes(data, char_to_byte[run_starts], char_to_byte[run_ends + 1]),
            pa.binary(),
        )
        counts[run_ends + 1] = counts[run_starts] + sum_segments(
            *self._steps(to_text_buffer(whitespace_runs))
        )
        counts[contraction_midpoints + 1] = counts[contraction_midpoints] + 1
        return to_list_array(
            (counts[1:] - np.repeat(counts[offsets[:-1]], np.diff(offsets))).astype(
                np.int32
            ),
            offsets,
        )

    def prefix_counts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of every non-empty character prefix of each text, shortest first."""
        raw = to_text_buffer(texts).data.tobytes()
        if not any(special.encode() in raw for special in self._specials):
            return self._ordinary_counts(texts)
        # A special token is counted as ordinary text while incomplete, and as one token once complete.
        pattern = regex.compile(f"({'|'.join(map(regex.escape, self._specials))})")
        split_texts = [[*pattern.split(text or ""), ""] for text in texts.to_pylist()]
        segments_by_text = [
            list(zip(pieces[0::2], pieces[1::2])) for pieces in split_texts
        ]
        counts_by_segment = self._ordinary_counts(
            pa.array(
                [
                    plain + special
                    for segments in segments_by_text
                    for plain, special in segments
                ]
            )
        )
        counts = counts_by_segment.flatten().to_numpy().copy()
        pos = 0
        offsets = [0]
        for segments in segments_by_text:
            total = 0
            for plain, special in segments:
                segment_counts = counts[pos : pos + len(plain) + len(special)]
                pos = pos + len(plain) + len(special)
                segment_counts += total
                if special:
                    total = segment_counts[-1] = (
                        segment_counts[len(plain) - 1] if plain else total
                    ) + 1
            offsets.append(pos)
        return to_list_array(counts, np.array(offsets))


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_counts``, where element i - 1 is the token count of the first i characters of ``text``.

    Each count matches encoding that prefix alone, with no tokens inserted and each special token counted as one.

    Null or empty text yields an empty array, and long text is not truncated. Rows are processed independently, so
    duplicates get identical results and empty input yields empty output. Other columns pass through, except that an
    existing ``prefix_counts`` column is replaced.
    """
    counter = broadcast_tokenizer(docs.sparkSession, PrefixCounter(tokenizer_path))

    @arrow_udf("array<int>")
    def prefix_counts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (counter.value.prefix_counts(texts) for texts in slice_columns(batches))

    prefix_counts = prefix_counts_udf(make_valid_utf8(empty_if_null("text"))).alias(
        "prefix_counts"
    )
    return unpack_with_results(
        docs.select(pack_row(docs), prefix_counts), "prefix_counts"
    )


def count_prefix_tokens(n_chars: Column | int | None = None) -> Column:
    """Return the token count of the first ``n_chars`` characters (default: all). Requires `with_prefix_counts`."""
    size = F.size("prefix_counts")
    end = size if n_chars is None else least(lit(n_chars), size).cast("int")
    return coalesce(get("prefix_counts", end - 1), lit(0)).cast("long")


def longest_prefix_within_budget(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens. Requires `with_prefix_counts`."""
    size = F.size("prefix_counts")
    within_budget = transform("prefix_counts", lambda count: count <= lit(budget))
    position_from_end = array_position(
        reverse(array_prepend(within_budget, True)), True
    )
    return when(count_prefix_tokens() <= lit(budget), size).otherwise(
        size + 1 - position_from_end
    )
