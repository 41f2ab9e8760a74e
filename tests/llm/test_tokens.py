"""Tests that pre-tokenization, encoding, decoding and token counts match the reference libraries."""

import base64
from hashlib import sha256
from itertools import pairwise
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from placelink.llm import bpe, queries
from placelink.llm.pretokenizer import SPLIT_PATTERN, Pretokenizer
from placelink.llm.token_counts import MergeRules, count_tokens
from placelink.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import executed_plan, collect_sorted_rows

PRETOKENIZER = Pretokenizer()
TEXT_FRAGMENTS = [
    *"'''   \n\t 　\x1cstrevmldé漢09½!.\U0001f600́",
    "'re",
    "'ll",
    "eee",
    "<|endoftext|>",
]


def random_texts(count):
    rng = Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_encoding_vocabulary()


@pytest.fixture(scope="module")
def rules(tokenizer_dir):
    return MergeRules.read(tokenizer_dir / queries.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def packed_ids(tokenizer_dir):
    lines = map(
        bytes.split,
        (tokenizer_dir / queries.ENCODING_VOCABULARY).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def token_count(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.COUNTING_VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_pretokenizer_matches_split_pattern(texts):
    words, offsets = PRETOKENIZER.split(pa.array(texts))
    actual = [
        [word.decode() for word in words[start:stop].to_pylist()]
        for start, stop in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_token_ids_match_tiktoken_under_cache_eviction(
    spark, vocabulary, packed_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 100)
    repetitive_texts = [
        prefix + unit * repeats
        for prefix in ("", " ", "x")
        for unit in "a e . ab 0 漢".split()
        for repeats in range(40)
    ]
    long_word = "".join(Random(2).choices(ascii_lowercase, k=100_000))
    encoded_df = bpe.encode_texts(
        create_documents_df(
            spark, [*random_texts(5000), *repetitive_texts, long_word]
        ).coalesce(1),
        vocabulary,
    )
    for text, token_ids, decoded in collect_sorted_rows(
        bpe.decode_tokens(encoded_df, vocabulary), "text", "token_ids", "decoded"
    ):
        assert (token_ids, decoded) == (packed_ids(text), text.encode())


def test_edge_case_documents_round_trip(odd_docs, vocabulary, packed_ids):
    result_df = bpe.encode_and_decode(odd_docs, vocabulary)
    expected = [
        (packed_ids(text), (text or "").encode(), "mine")
        for _, text, _ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(result_df, "token_ids", "decoded", "row") == sorted(
        expected
    )
    assert bpe.encode_and_decode(odd_docs.limit(0), vocabulary).isEmpty()


def test_invalid_utf8_bytes_become_replacement_characters(spark, vocabulary):
    invalid_utf8_df = spark.sql("SELECT cast(x'61ff62' AS string) AS text")
    assert collect_sorted_rows(
        bpe.encode_and_decode(invalid_utf8_df, vocabulary), "decoded"
    ) == [("a�b".encode(),)]


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, vocabulary):
    def decode(token_ids):
        return collect_sorted_rows(
            bpe.decode_tokens(
                create_local_dataframe(spark, [(token_ids,)], "token_ids binary"),
                vocabulary,
            ),
            "decoded",
        )

    assert decode(None) == [(b"",)]
    with pytest.raises(PythonException, match="do not belong"):
        decode(b"\xff\xff\xff\x00")


def test_rejects_unsupported_vocabularies(tokenizer_dir):
    with pytest.raises(ValueError, match="two earlier tokens"):
        bpe.Vocabulary.from_ranks(
            {**{bytes([byte]): byte for byte in range(256)}, b"abc": 256, b"ab": 257}
        )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        MergeRules.read(tokenizer_dir / "word_bpe_49k.json")


def test_token_counts_match_reference_tokenizer(spark, odd_docs, rules, token_count):
    for docs in (
        odd_docs,
        create_documents_df(spark, random_texts(3000)),
        odd_docs.limit(0),
    ):
        actual = collect_sorted_rows(count_tokens(docs, rules), "text", "n_tokens")
        assert actual == [
            (text, token_count(text)) for (text,) in collect_sorted_rows(docs, "text")
        ]
    assert "Exchange" not in executed_plan(count_tokens(odd_docs, rules))


def test_queries_match_reference_tokenizers_on_sample_data(
    spark, data_dir, packed_ids, token_count
):
    corpus_dir = data_dir / "sf0.001"
    texts = sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, corpus_dir)) == [
        (
            doc_id,
            len(ids := packed_ids(text)) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(queries.document_token_counts(spark, corpus_dir)) == [
        (doc_id, len(text.encode()), token_count(text), token_count(text) > 1024)
        for doc_id, text in texts
    ]
