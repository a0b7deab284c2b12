import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfrank.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec():
    return queries.load_codec()


def build_reference_encoder(ranks):
    pattern = bpe.PRETOKENIZE_PATTERN.pattern
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_document_token_ids_match_tiktoken(spark, sample_data, codec):
    data_dir = str(sample_data / "sf0.01")
    encode = build_reference_encoder(codec.ranks)
    texts = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256_hex(",".join(map(str, encode(text)))),
            sha256_hex(text),
        )
        for doc_id, text in texts
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)


def test_edge_case_and_long_texts_round_trip(spark, codec):
    long_text = prose(random.Random(0), 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        long_text,
        long_text.replace(" ", ""),
        "-" * 9_999,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts * 2))
    encoded = docs.select("text", codec.encode(col("text")).alias("ids"))
    encode = build_reference_encoder(codec.ranks)
    expected = [(text, encode(text or ""), (text or "").encode()) for text in texts * 2]
    assert_same_rows(encoded.withColumn("decoded", codec.decode(col("ids"))), expected)


def encode_texts(codec, texts):
    return pa.chunked_array(codec._encode(pa.array(texts, pa.binary()))).to_pylist()


def test_mixed_whitespace_punctuation_and_letters_match_tiktoken(codec, monkeypatch):
    monkeypatch.setattr(bpe, "BYTES_AT_ONCE", 5_000)
    rng = random.Random(0)
    alphabet = "    \n\t\x1c\x85\xa0\u3000''stlle1².é漢"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(20_000)]
    assert encode_texts(codec, texts) == list(
        map(build_reference_encoder(codec.ranks), texts)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=6), unique=True),
    st.lists(st.text("ab", max_size=30), min_size=1, max_size=4),
)
def test_windowed_encoding_matches_tiktoken_for_arbitrary_ranks(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    texts = [*texts, texts[0] + texts[-1][:3] * 200]
    assert encode_texts(bpe.BytePairCodec(ranks), texts) == list(
        map(build_reference_encoder(ranks), texts)
    )


def test_decode_skips_nulls_and_vocabulary_requires_all_bytes(spark):
    ids = create_df(spark, "ids array<int>", [(None,), ([],), ([104, None, 105],)])
    decoded = ids.select(bpe.BytePairCodec(BYTE_RANKS).decode(col("ids")))
    assert collect_rows(decoded) == [(b"",), (b"",), (b"hi",)]
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BytePairCodec({b"a": 0})
