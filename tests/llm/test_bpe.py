import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cleanmart.llm import bpe, jobs
from tests.llm.support import collect_by_id, make_documents
from tests.support import frame

TEXT_FRAGMENTS = [
    *" \t\n\r\x1c\x85\u00a0\u2003\u3000'sdtaeé1٣.!😀中",
    "  ",
    "'ll",
    " the",
    "aaaa",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def assert_like_library(library, vocabulary):
    encoder = bpe.TrieEncoder(vocabulary)

    def assert_same_token_ids(texts):
        actual = [
            ids
            for batch in encoder.encode([pa.array(texts)])
            for ids in batch.to_pylist()
        ]
        assert actual == [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]

    return assert_same_token_ids


def test_trie_stores_each_prefix_once():
    trie = bpe.build_trie([b"car", b"card", b"care", b"cat", b"dog"])
    assert list(trie) == [(0, b"car"), (3, b"d"), (3, b"e"), (2, b"t"), (0, b"dog")]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encoding_matches_reference_for_arbitrary_text(assert_like_library, texts):
    assert_like_library(texts)


def test_pretokenization_matches_reference_across_unicode(assert_like_library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, 0x110000, 97),
    ]
    assert_like_library(
        [
            "".join(
                f"{chr(code_point)}'s{chr(code_point)}  " for code_point in code_points
            )
        ]
    )


def test_encoding_matches_reference_for_all_tokens_and_long_words(
    assert_like_library, vocabulary
):
    tokens = [
        token_bytes.decode(errors="ignore") for token_bytes in vocabulary.spellings
    ]
    long_words = [
        "".join(tokens).replace(" ", ""),
        "a" * 50_001,
        "=" * 9_999,
        " " * 999,
    ]
    assert_like_library(tokens + long_words)


def test_encode_decode_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "TRIE_BYTES", 10)
    texts = ["Grüße 😀<|endoftext|>  two\n", "", None, "\x00"] * 9
    encoded_df = bpe.encode(make_documents(spark, texts), vocabulary)
    assert collect_by_id(bpe.decode(encoded_df, vocabulary), "decoded") == [
        text or "" for text in texts
    ]


def test_decoding_matches_reference_for_invalid_ids(spark, vocabulary, library):
    truncated_ids = library.encode("a😀").ids[:-1]
    id_lists = [truncated_ids, [64, None, 99_999, -1], None]
    df = frame(spark, "doc_id long, token_ids array<int>", enumerate(id_lists))
    assert collect_by_id(bpe.decode(df, vocabulary), "decoded") == [
        library.decode(truncated_ids),
        "a",
        "",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_matches_reference_tokenizer(spark, sample_data, library):
    def build_expected_row(text):
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    texts = collect_by_id(
        spark.read.parquet(f"{sample_data}/documents.parquet"), "text"
    )
    result_df = jobs.tokenize_documents(spark, sample_data)
    assert collect_by_id(result_df, *result_df.columns[1:]) == list(
        map(build_expected_row, texts)
    )
