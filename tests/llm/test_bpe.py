"""Tests that BPE encoding matches tiktoken and that decoding is its exact inverse."""

import hashlib
import unicodedata

import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from eventloom.llm.bpe import Vocabulary, decode, encode, merge_pairs
from eventloom.llm.queries import RANK_FILE, token_round_trip
from tests.llm.support import (
    make_documents_df,
    make_numbered_documents,
    make_edge_case_documents,
)
from tests.plans import executed_plans, get_shuffle_keys
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    records,
    settings,
    read_table_records,
    values,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(RANK_FILE)


def make_tiktoken_encoder(vocabulary, pattern=None):
    pattern = pattern or vocabulary.pattern
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_merge_pairs_matches_tiktoken(vocabulary):
    encode_word = make_tiktoken_encoder(vocabulary, "(?s).+")

    @given(st.text("abet é😀", min_size=1) | st.text(min_size=1))
    @search_settings(max_examples=500, deadline=None, database=None)
    def assert_matches_tiktoken(word):
        assert merge_pairs(word.encode(), vocabulary.ranks) == encode_word(word)

    assert_matches_tiktoken()


def test_multi_block_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    extra_texts = [
        "it's <|endoftext|> I'LL  go\n\n  on  ",
        "".join(f"a{char}1 {char}{char} ." for char in characters),
    ]
    rows = [*make_edge_case_documents(), *make_numbered_documents(extra_texts)]
    with settings(spark, LARGE_DATA_CONF):
        encoded_df = encode(
            make_documents_df(spark, rows),
            vocabulary,
            keep=["doc_id", "text"],
            block_bytes=2000,
        )
        reference_encoder = make_tiktoken_encoder(vocabulary)
        assert all(
            row["token_ids"] == reference_encoder(row["text"] or "")
            for row in records(encoded_df)
        )
    expected = [
        {"doc_id": row["doc_id"], "decoded": (row["text"] or "").encode()}
        for row in rows
    ]
    assert_same_rows(records(decode(encoded_df, vocabulary)), expected)


def test_vocabulary_supports_ids_above_16_bits_and_requires_all_bytes(spark):
    large_id_vocabulary = Vocabulary(
        {**{bytes([byte]): byte for byte in range(256)}, b"ab": 70_000}
    )
    assert values(
        encode(
            make_documents_df(spark, make_numbered_documents(["abc ab"])),
            large_id_vocabulary,
        ),
        "token_ids",
    ) == [[70_000, 99, 32, 70_000]]
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_no_ids(
    spark, vocabulary
):
    token_id_lists = [
        [64] * 120,
        None,
        [],
        [64, 99_999],
        [None],
        [*[64] * 70, -1],
        [vocabulary.ranks[b"\xff"]],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    with settings(spark, LARGE_DATA_CONF):
        decoded = values(decode(encoded_df, vocabulary), "doc_id", "decoded")
    assert decoded == list(enumerate([b"a" * 120, b"", b"", None, None, None, b"\xff"]))


def test_decodes_variable_length_arrays_with_broadcast_join_and_no_shuffle(
    spark, vocabulary
):
    tokens_by_id = {token_id: token for token, token_id in vocabulary.ranks.items()}
    token_id_lists = [
        list(range(100 * length, 101 * length)) for length in (*range(34), 400, 400)
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    ).coalesce(2)
    small_batch_conf = {
        **LARGE_DATA_CONF,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, small_batch_conf), executed_plans(spark) as plans:
        decoded = values(decode(encoded_df, vocabulary), "doc_id", "decoded")
    assert decoded == list(
        enumerate(b"".join(map(tokens_by_id.get, ids)) for ids in token_id_lists)
    )
    assert "BroadcastHashJoin" in "".join(plans) and not get_shuffle_keys(plans)


def test_sample_corpus_round_trips_and_shuffles_only_words(
    spark, sample_dir, vocabulary
):
    reference_encoder = make_tiktoken_encoder(vocabulary)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := reference_encoder(row["text"])),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
        for row in read_table_records(sample_dir, "documents")
    ]
    with executed_plans(spark) as plans:
        assert_same_rows(records(token_round_trip(spark, sample_dir)), expected)
    assert sorted(get_shuffle_keys(plans)) == ["home", "word"]
