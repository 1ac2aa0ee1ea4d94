"""Tests for byte-level BPE and token counts, checked against the reference tokenizer libraries."""

import hashlib
import random
from array import array
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    count_rows,
    make_docs_df,
    random_sentence,
    add_edge_case_rows,
)
from tests.support import make_df, collect_as_dict
from visitloom.llm import byte_bpe
from visitloom.llm.prefix_encoder import SPLIT_PATTERN, PrefixEncoder, parse_ranks
from visitloom.llm.queries import (
    BYTE_BPE_RANKS,
    COUNTING_MODEL,
    bpe_round_trip,
    token_counts,
)
from visitloom.llm.tables import read_table, tokenizer_path
from visitloom.llm.token_counts import count_tokens

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "▁",
    "the",
    "ing",
    "'s",
    "'",
    "1",
    "é",
    "я",
    "語",
    "🙂",
    ".",
    "<s>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)
thorough_settings = settings(deadline=None, database=None, max_examples=400)


@pytest.fixture(scope="module")
def ranks_file():
    return tokenizer_path(BYTE_BPE_RANKS)


@pytest.fixture(scope="module")
def ranks(ranks_file):
    return parse_ranks(Path(ranks_file).read_bytes())


@pytest.fixture(scope="module")
def encoder(ranks):
    return PrefixEncoder(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(500)
    ]
    return add_edge_case_rows(
        list(
            enumerate([*texts, random_sentence(1, 50_000), "ab" * 10_000, " " * 3_000])
        )
    )


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_to_ids(encoder, text):
    return array("i", encoder.encode(text)).tolist()


@thorough_settings
@given(TEXT_STRATEGY)
def test_encoding_matches_tiktoken(encoder, expected_ids, text):
    assert encode_to_ids(encoder, text) == expected_ids(text)


@pytest.mark.parametrize("codes", [range(0x10000), range(0x10000, 0x40000)])
def test_split_pattern_character_classes_match_tiktoken(codes):
    # With this vocabulary, the token IDs show whether a character shares a pre-token with a letter, digit or symbol.
    tokens = [
        prefix + bytes([byte])
        for prefix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = [chr(code) for code in codes if not 0xD800 <= code < 0xE000]
    for prefix in "a1!":
        text = "\n".join(prefix + character for character in characters)
        ids_match = encode_to_ids(PrefixEncoder(ranks), text) == make_tiktoken_encoder(
            ranks
        )(text)
        assert ids_match, prefix


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = {
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode(): None
        for _ in range(18)
    }
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }
    text = " ".join(
        "".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200)
    )
    assert encode_to_ids(PrefixEncoder(ranks), text) == make_tiktoken_encoder(ranks)(
        text
    )


def test_prefix_table_extends_incrementally_and_encodes_every_prefix(
    encoder, expected_ids
):
    word = b"antidisestablishmentarianism"
    table = encoder.extend(word, encoder.extend(word[:11], [b""]))
    assert table == encoder.extend(word, [b""])
    assert all(
        encoder.trace(table, end) == expected_ids(word[:end].decode())
        for end in range(len(word) + 1)
    )


@thorough_settings
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_splice_matches_reencoding_edited_text(
    encoder, expected_ids, prefix, old, new, suffix
):
    start = len(prefix.encode())
    end = len((prefix + old).encode())
    assert encoder.splice(
        expected_ids(prefix + old + suffix), start, end, new
    ) == expected_ids(prefix + new + suffix)


def test_dataframe_encode_decode_round_trip(spark, rows, ranks_file, expected_ids):
    docs = make_docs_df(spark, rows, clashing=["token_ids", "a.b"])
    encoded = byte_bpe.encode(docs, ranks_file, keep=["doc_id", "token_ids", "a.b"])
    decoded = byte_bpe.decode(encoded, ranks_file, keep=encoded.columns)
    expected = [
        (doc_id, "extra", expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert count_rows(decoded.collect()) == count_rows(expected)


def test_apply_edits_replaces_and_appends_tokens(spark, ranks_file, expected_ids):
    ids = expected_ids("one two thr")
    edits = [
        (1, ids, None, None, "ee"),
        (2, ids, 4, 7, "2"),
        (3, None, -5, 99, "new"),
        (4, ids, 3, None, None),
    ]
    edits = make_df(
        spark,
        "doc_id long, token_ids array<int>, edit_start int, edit_end int, insert string",
        edits,
    )
    expected_texts = {1: "one two three", 2: "one 2 thr", 3: "new", 4: "one"}
    edited = collect_as_dict(
        byte_bpe.apply_edits(edits, ranks_file), "doc_id", "token_ids"
    )
    assert edited == {
        doc_id: expected_ids(text) for doc_id, text in expected_texts.items()
    }


def test_apply_edits_returns_null_for_unknown_ids_and_replaces_invalid_utf8(
    spark, ranks, ranks_file, expected_ids
):
    id_lists = [[ranks[b"a"]], [ranks[b"a"], 10**6], [-1], [None]]
    encoded = make_df(spark, "doc_id long, token_ids array<int>", enumerate(id_lists))
    # The inserted text is deliberately invalid UTF-8.
    edits = encoded.selectExpr(
        "*", "null AS edit_start", "null AS edit_end", "string(X'62FF') AS insert"
    )
    edited = collect_as_dict(
        byte_bpe.apply_edits(edits, ranks_file), "doc_id", "token_ids"
    )
    assert edited == {0: expected_ids("ab\ufffd"), 1: None, 2: None, 3: None}


def test_unknown_ids_decode_to_null(spark, ranks, ranks_file):
    id_lists = [None, [], [ranks[b"a"]], [ranks[b"a"], 10**6], [-1], [None]]
    decoded = byte_bpe.decode(
        make_df(spark, "doc_id long, token_ids array<int>", enumerate(id_lists)),
        ranks_file,
    )
    assert collect_as_dict(decoded, "doc_id", "decoded") == {
        0: b"",
        1: b"",
        2: b"a",
        3: None,
        4: None,
        5: None,
    }


@pytest.mark.parametrize(
    "name", [COUNTING_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_full_text_counts(spark, rows, name):
    path = tokenizer_path(name)
    texts = [text or "" for _, text in rows]
    if name.endswith(".model"):
        encodings = SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    else:
        tokenizer = Tokenizer.from_file(path)
        encodings = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    expected = [
        (row[0], len(text.encode()), len(ids), len(ids) > 12)
        for row, text, ids in zip(rows, texts, encodings)
    ]
    counts = count_tokens(
        make_docs_df(spark, rows, clashing=["n_tokens"]),
        path,
        limit=12,
        batch_bytes=2_000,
    )
    assert count_rows(counts.collect()) == count_rows(expected)


def test_handles_empty_input(spark, ranks_file):
    docs = make_docs_df(spark, [])
    assert (
        byte_bpe.decode(byte_bpe.encode(docs, ranks_file), ranks_file).collect() == []
    )
    assert count_tokens(docs, tokenizer_path(COUNTING_MODEL)).collect() == []
    assert count_tokens(
        make_docs_df(spark, [(1, "")]), tokenizer_path(COUNTING_MODEL)
    ).collect() == [(1, 0, 0, False)]


def test_sample_corpus_matches_reference(spark, shop_dir, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(COUNTING_MODEL))
    round_trips = collect_as_dict(
        bpe_round_trip(spark, shop_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    counts = collect_as_dict(
        token_counts(spark, shop_dir), "doc_id", "n_tokens", "over_limit"
    )
    for doc_id, text in (
        read_table(spark, shop_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = expected_ids(text)
        n_pieces = len(tokenizer.encode(text))
        assert round_trips[doc_id] == (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        assert counts[doc_id] == (n_pieces, n_pieces > 4096)
