"""Text shape features: fractions between 0 and 1 that are roughly comparable across space-delimited languages."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from payerlake.llm.batches import (
    offsets_to_segment_ids,
    sum_segments,
    splitmix64_finalise,
    to_word_buffer,
)

BYTE_CLASSES = {
    "small_letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "stops": b".,;:",
    "emphasis": b"!?",
    "quotes_and_dashes": b"\"'()-",
    "separators": b"|/\\\t",
    "symbols": b"#$%&*+<=>@[]^_`{}~",
}

FEATURES = (
    *BYTE_CLASSES,
    "one_byte_words",
    "short_words",
    "long_words",
    "words_starting_with_a_sign",
    "words_ending_in_two_signs",
    "words_like_the_one_before",
    "repeated_words",
    "repeated_word_triples",
)

_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


def _count_duplicate_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the duplicate hashes within each text, excluding first occurrences."""
    id_bits = np.uint64(len(offsets).bit_length())
    sorted_keys = np.sort(
        offsets_to_segment_ids(offsets).astype(np.uint64) << (np.uint64(64) - id_bits)
        | hashes >> id_bits
    )
    return sum_segments(np.diff(sorted_keys, prepend=~sorted_keys[:1]) == 0, offsets)


def extract_shape_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each full text's word count and `FEATURES` row: byte-level fractions, then word-level fractions."""
    words = to_word_buffer(texts)
    data, starts, ends, offsets = words
    n_words = np.diff(offsets)
    word_lengths = ends - starts
    hashes = words.hashes()

    class_masks = np.array(
        [
            np.isin(np.arange(256), list(byte_values))
            for byte_values in BYTE_CLASSES.values()
        ],
        float,
    )
    byte_fractions = np.zeros((len(texts), len(class_masks)))
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        if end > start:
            text = data[starts[start] : ends[end - 1]]
            byte_fractions[row] = (
                class_masks @ np.bincount(text, minlength=256) / len(text)
            )

    def lag_within_text(values: np.ndarray) -> np.ndarray:
        shifted = np.append(np.uint64(0), values)
        shifted[offsets] = 0
        return shifted[:-1]

    prev_hashes = lag_within_text(hashes)
    word_masks = (
        word_lengths == 1,
        word_lengths <= 3,
        word_lengths > 15,
        _IS_PUNCTUATION[data[starts]],
        _IS_PUNCTUATION[data[ends - 1]] & _IS_PUNCTUATION[data[ends - 2]],
        hashes == prev_hashes,
    )
    trigram_hashes = (
        splitmix64_finalise(
            splitmix64_finalise(lag_within_text(prev_hashes)) + prev_hashes
        )
        + hashes
    )
    counts = [
        *(sum_segments(mask, offsets) for mask in word_masks),
        _count_duplicate_hashes(hashes, offsets),
        _count_duplicate_hashes(trigram_hashes, offsets),
    ]
    return n_words, np.c_[
        byte_fractions, np.column_stack(counts) / np.maximum(n_words, 1)[:, None]
    ].astype(np.float32)
