"""NumPy views of Arrow text columns, for the operators that work on bytes inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work arrays are many times the size of their text. Slices this small keep them in cache and bound a task's memory.
SLICE_BYTES = 1 << 20


class TextBuffer(NamedTuple):
    """Text ``i`` is the UTF-8 bytes ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def to_arrow(self, data_type: pa.DataType = pa.large_binary()) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(data_type, len(self.offsets) - 1, buffers)


def to_text_buffer(
    column: pa.Array, before: bytes = b"", after: bytes = b""
) -> TextBuffer:
    """The bytes of a string or binary column, each value between two markers. A null reads as empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    if before or after:
        first, last, nothing = (
            pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
        )
        values = pc.binary_join_element_wise(first, values, last, nothing)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes start, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run, 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column into runs of whole texts of about ``max_bytes``, or of whole lists of as many elements."""
    sizes = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    starts = sizes_to_offsets(sizes.fill_null(0).to_numpy() + 1)[:-1]
    firsts = np.unique(starts // max_bytes, return_index=True)[1].tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def slice_columns(
    columns: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    return (
        column[span] for column in columns for span in iter_slices(column, max_bytes)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[span]
        for batch in batches
        for span in iter_slices(batch["text"], max_bytes)
    )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data - np.uint8(ord("A"))) < 26) * np.uint8(32)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or among tab to carriage return."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection on 64-bit words in which each bit affects all others."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class WordBuffer(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` has words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, read eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def chunk_hashes(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (8 * (8 - np.minimum(remaining, 8))).view(np.uint64)
            return splitmix64_finalise(
                splitmix64_finalise(eights[starts] << unused_bits)
                + remaining.view(np.uint64)
            )

        sizes = self.ends - self.starts
        hashes = chunk_hashes(self.starts, sizes)
        long = np.flatnonzero(sizes > 8)
        further = (sizes[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(np.ones_like(further), further)
        later = chunk_hashes(self.starts[word] + skipped, sizes[word] - skipped)
        hashes[long] += sum_segments(later, sizes_to_offsets(further), np.uint64)
        return hashes


def to_word_buffer(column: pa.Array, lower: bool = False) -> WordBuffer:
    """The runs of bytes between ASCII white space, optionally with A-Z in lower case."""
    data, offsets = to_text_buffer(column, after=b" ")
    changes = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts = changes[0::2].copy()
    ends = changes[1::2].copy()
    return WordBuffer(
        lower_ascii(data) if lower else data,
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )
