import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from payerlake.llm import queries
from payerlake.llm.byte_pairs import to_code_points, resolve_tokenizer_path
from payerlake.llm.sentence_pieces import (
    PieceModel,
    decode_pieces,
    encode_pieces,
    build_suffix_array,
)
from payerlake.llm.tables import read_table
from payerlake.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within_budget,
    count_prefix_tokens,
    with_prefix_counts,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, prose

# Fragments used to generate synthetic edge-case texts.
FRAGMENTS = [
    *"aeinst'rvl  \n\t\r.!=-09é日🙂▁\xa0\u3000\x1c\x85\0",
    *(
        "the",
        "ing",
        "'re",
        "'ll",
        "'s",
        "    ",
        "<|endoftext|>",
        "<|end",
        "<s>",
        "<0x41>",
        "\U0010ffff",
    ),
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)
hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def bpe_file():
    return resolve_tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library_count(bpe_file):
    tokenizer = Tokenizer.from_file(bpe_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(bpe_file):
    return PrefixCounter(bpe_file)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        prose(random.Random(11), 250_000),
        "=" * 3000,
        " " * 100 + "x",
    ]
    return make_df(
        spark,
        [(None, text, 1, 2) for text in texts],
        "doc_id bigint, text string, n_tokens int, row int",
    )


@hypothesis_settings
@given(texts=edge_case_texts)
def test_prefix_counts_match_reference_tokenizer(counter, library_count, texts):
    expected = [
        [library_count(text[: end + 1]) for end in range(len(text))] for text in texts
    ]
    assert counter.prefix_counts(pa.array(texts)).to_pylist() == expected


def test_prefix_counts_for_whitespace_and_contraction_combinations(
    counter, library_count
):
    texts = [
        "".join(parts)
        for parts in product([" ", "\n", "'", "l", "s", "<|endoftext|>"], repeat=4)
    ]
    expected = [
        [library_count(text[: end + 1]) for end in range(len(text))] for text in texts
    ]
    assert counter.prefix_counts(pa.array(texts)).to_pylist() == expected


def test_token_budget_lookups_match_reference_tokenizer(
    odd_docs, bpe_file, library_count
):
    counts_df = with_prefix_counts(odd_docs, bpe_file)
    result_df = counts_df.select(
        "text",
        "row",
        count_prefix_tokens(),
        count_prefix_tokens(7),
        longest_prefix_within_budget(3),
        longest_prefix_within_budget(0),
    )
    for (
        text,
        passthrough,
        total_tokens,
        prefix_tokens,
        prefix_length,
        zero_budget_length,
    ) in result_df.collect():
        text = text or ""
        expected_length = max(
            end
            for end in range(min(len(text), 400) + 1)
            if library_count(text[:end]) <= 3
        )
        assert (
            passthrough,
            total_tokens,
            prefix_tokens,
            prefix_length,
            zero_budget_length,
        ) == (2, library_count(text), library_count(text[:7]), expected_length, 0)
    assert with_prefix_counts(odd_docs.limit(0), bpe_file).collect() == []


@hypothesis_settings
@given(text=st.text("ab\0🙂", min_size=1, max_size=60), depth=st.integers(1, 20))
def test_suffix_array_is_sorted_up_to_depth(text, depth):
    prefixes = [
        text[start : start + depth].ljust(depth, "\0")
        for start in build_suffix_array(to_code_points(text), depth)
    ]
    assert prefixes == sorted(prefixes)


@hypothesis_settings
@given(texts=edge_case_texts)
def test_encode_matches_sentencepiece_and_round_trips(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@hypothesis_settings
@given(
    ids=st.lists(
        st.lists(
            st.integers(0, 300) | st.sampled_from([1, 35, 198, 172, 28705]), max_size=8
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, ids):
    assert model.decode(pa.array(ids, pa.list_(pa.int64()))).to_pylist() == [
        library.decode(sequence) or "" for sequence in ids
    ]


def test_decode_does_not_merge_bytes_across_control_pieces(model, library):
    ids = [[197, 1, 131], [229, 133, 2, 175], [1, 197, 131, 2], [131], [197, 131, 1]]
    assert model.decode(pa.array(ids, pa.list_(pa.int64()))).to_pylist() == [
        library.decode(sequence) for sequence in ids
    ]


def test_edge_case_rows_round_trip(spark, odd_docs, model_file, library):
    encoded_df = encode_pieces(odd_docs, model_file, verify=True).withColumnRenamed(
        "text", "original"
    )
    rows = decode_pieces(encoded_df, model_file).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row.round_trip and row.row == 2 and row.text == (row.original or "")
        assert row.piece_ids == library.encode(row.text) and row.n_tokens == len(
            row.piece_ids
        )
    invalid_df = make_df(spark, [(None,), ([None, -1, 10**6],)], "piece_ids array<int>")
    assert [row.text for row in decode_pieces(invalid_df, model_file).collect()] == [
        "",
        library.decode([0] * 3),
    ]
    assert encode_pieces(odd_docs.limit(0), model_file).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(resolve_tokenizer_path("word_bpe_49k.json"))


def test_queries_match_reference_tokenizers(spark, corpus_dir, library, library_count):
    texts = dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    expected_counts = {
        doc_id: (len(text.encode()), library_count(text), library_count(text) > 1024)
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row[1:4]
        for row in queries.token_counts(spark, corpus_dir).collect()
    } == expected_counts
    piece_ids_df = (
        queries.sentence_piece_ids(spark, corpus_dir)
        .filter("round_trip")
        .select("doc_id", "piece_ids")
    )
    assert dict(piece_ids_df.collect()) == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
