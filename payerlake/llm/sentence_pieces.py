"""SentencePiece encoding and decoding, using a suffix array to match pieces.

The distinct words in a batch are concatenated and indexed. Two binary searches per piece find the range of its
occurrences. Each occurrence is a lattice edge. Edges are sorted by position and relaxed from left to right by
`MergeTable.relax`, so the ids match the SentencePiece library. Encoding and decoding each take one scan and no shuffle.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size
from sentencepiece import SentencePieceProcessor

from payerlake.llm.batches import (
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    slice_columns,
    to_text_buffer,
)
from payerlake.llm.byte_pairs import (
    NO_TOKEN,
    MergeTable,
    broadcast_tokenizer,
    to_code_points,
    slice_bytes,
    map_words_cached,
)
from payerlake.llm.frames import pack_row, empty_if_null, unpack_with_results

SPACE_MARK = "\u2581"
BATCH_BYTES = 2 << 20

# Synthetic text for detecting unsupported models: normalisation or a different model type would change its encoding.
_PROBE_TEXT = "  The \ufb01rst  \uff37ide\u00a0unbelievably\ttokenized 12345 \U0001f9ff\u200b stra\u00dfe "


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions sorted by their first ``depth`` symbols, zero-padding the end of the input."""
    keys, prefix_len = symbols.astype(np.int64), 1
    while True:
        # Pack as many ranks as fit into one sort key, which takes fewer rounds than prefix doubling.
        ranks = keys
        bits = max(int(keys.max()).bit_length(), 1)
        ranks_per_key = min(63 // bits, math.ceil(depth / prefix_len))
        padded = np.pad(ranks, (0, ranks_per_key * prefix_len))
        for i in range(1, ranks_per_key):
            keys = keys << bits | padded[i * prefix_len :][: len(ranks)]
        prefix_len *= ranks_per_key
        if prefix_len >= depth:
            return np.argsort(keys)
        keys = np.unique(np.append(keys, 0), return_inverse=True)[1][:-1]


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalisation. Other model types raise `ValueError`."""

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.vocab_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = [
            (
                ""
                if any(check(i) for check in special_checks)
                else processor.id_to_piece(i)
            )
            for i in ids
        ]
        pieces = [piece.replace(SPACE_MARK, " ") for piece in pieces]
        ranks = {
            piece: -processor.get_score(i) for i, piece in enumerate(pieces) if piece
        }
        self._merges = MergeTable(
            pieces, lambda left, right: ranks.get(left + right, math.inf)
        )
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._cache: dict[bytes, bytes] = {}

        self._piece_ids = np.array(
            sorted((i for i in ids if pieces[i]), key=pieces.__getitem__)
        )
        self._lengths = np.array(self._merges.lengths)[self._piece_ids]
        self._depth = int(self._lengths.max())
        self._lowest = np.array([pieces[i] for i in self._piece_ids])
        self._highest = np.strings.ljust(self._lowest, self._depth, "\U0010ffff")

        # A character boundary is a safe split point if the bytes on either side are never adjacent within a piece.
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in pieces), np.uint8
        )
        self._can_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False

        surfaces = [piece.encode() for piece in pieces]
        for byte, i in enumerate(self._byte_ids):
            surfaces[i] = bytes([byte])
        self._unknown = processor.unk_id()
        surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        leading_surfaces = [
            surface.removeprefix(b" ") if piece else surface
            for surface, piece in zip(surfaces, pieces)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.large_binary())
        self._is_visible = np.array([bool(surface) for surface in surfaces])

        if self._unknown in self._byte_ids or self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that keeps text as it is"
            )

    def _edges(self, symbols: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return every piece match as (last symbol position, piece id), ordered by position, then longest first."""
        suffixes = build_suffix_array(symbols, self._depth)
        windows = np.ndarray(
            len(symbols),
            f"<U{self._depth}",
            np.pad(symbols, (0, self._depth)),
            strides=4,
        )[suffixes]
        starts = np.searchsorted(windows, self._lowest, "left")
        counts = np.searchsorted(windows, self._highest, "right") - starts
        labels = (
            (self._lengths - 1) << 32
            | (self._depth - self._lengths) << 22
            | self._piece_ids
        )
        edges = np.sort(
            (suffixes[concat_ranges(starts, counts)] << 32) + np.repeat(labels, counts)
        )
        return zip(memoryview(edges >> 32), memoryview(edges & (2**22 - 1)))

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        decoded = [word.decode() for word in words]
        # No piece contains NUL, so using it as a separator prevents matches across words.
        text = "\0".join(decoded) + "\0"
        last_tokens, _ = self._merges.relax(
            self._edges(to_code_points(text)), len(text)
        )
        reversed_ids, bounds, lengths, pos = (
            [],
            [0],
            self._merges.lengths,
            len(text) - 1,
        )
        for word in reversed(decoded):
            pos, stop = pos - 1, pos - 1 - len(word)
            while pos > stop:
                if (token := last_tokens[pos]) == NO_TOKEN:
                    reversed_ids += [
                        self._byte_ids[byte] for byte in reversed(text[pos].encode())
                    ]
                else:
                    reversed_ids.append(token)
                pos -= lengths[token]
            bounds.append(len(reversed_ids))
        offsets = len(reversed_ids) - np.array(bounds[::-1])
        return slice_bytes(
            np.array(reversed_ids[::-1], np.int32), offsets[:-1], offsets[1:]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids, without BOS or EOS tokens."""
        cleaned = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
        data, offsets = to_text_buffer(
            pc.if_else(
                pc.equal(cleaned, ""),
                cleaned,
                pc.binary_replace_slice(cleaned, 0, 0, " "),
            )
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        ids = map_words_cached(
            TextBuffer(data, bounds), self._cache, self._encode_words
        )
        return to_list_array(
            ids.data.view(np.int32), ids.offsets[np.searchsorted(bounds, offsets)] // 4
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        vocab_size = len(self._is_visible)
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        # Strip the leading space added during encoding from the first visible piece of each text.
        visible = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible[np.searchsorted(visible, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        data, bounds = to_text_buffer(self._surfaces.take(ids))
        # A control piece terminates a byte sequence, so replace a continuation byte right after it with invalid 0xFF.
        control_offsets = bounds[:-1][
            (np.diff(bounds) == 0) & (bounds[:-1] < len(data))
        ]
        data = data.copy()
        data[control_offsets[data[control_offsets] & 0xC0 == 0x80]] = 0xFF
        joined = TextBuffer(data, bounds[offsets]).to_arrow()
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in joined.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped]
            )


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Tokenize the full ``text`` of each row, adding ``piece_ids`` and ``n_tokens``.

    If ``verify`` is set, also add ``round_trip``, which is true if the ids decode to the original text. The round trip
    only fails for text containing U+2581, which SentencePiece cannot distinguish from a space.

    Null or empty texts produce no ids. Out-of-vocabulary characters fall back to byte ids, and tied merges are applied
    leftmost first. Rows are encoded independently, so duplicate rows get identical results and empty input produces
    empty output. Other columns are preserved unless their names collide with an output column.
    """
    model = broadcast_tokenizer(docs.sparkSession, PieceModel(model_path))

    @arrow_udf("piece_ids array<int>, round_trip boolean")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_columns(columns, BATCH_BYTES):
            ids = model.value.encode(texts)
            round_trip = (
                pc.equal(model.value.decode(ids), texts)
                if verify
                else pa.nulls(len(ids), pa.bool_())
            )
            yield pa.StructArray.from_arrays(
                [ids, round_trip], ["piece_ids", "round_trip"]
            )

    encoded = docs.select(
        pack_row(docs), encode(make_valid_utf8(empty_if_null("text"))).alias("encoded")
    )
    with_counts = encoded.select("row", "encoded.*").withColumn(
        "n_tokens", size("piece_ids").cast("long")
    )
    return unpack_with_results(
        with_counts, "piece_ids", "n_tokens", *(["round_trip"] if verify else [])
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, replacing any existing column with that name.

    Null or empty lists decode to an empty string. Control ids produce no output, and null or out-of-vocabulary ids
    decode as the unknown piece. Rows are decoded independently, and other columns are preserved.
    """
    model = broadcast_tokenizer(df.sparkSession, PieceModel(model_path))

    @arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (model.value.decode(id_lists) for id_lists in slice_columns(columns))

    decoded = decode(col("piece_ids").cast("array<bigint>")).alias("text")
    return unpack_with_results(df.select(pack_row(df), decoded), "text")
