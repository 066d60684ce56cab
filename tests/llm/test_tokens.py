import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from taxilens.llm import bpe, queries
from tests.llm.rows import documents, odd_texts, stored_documents


@pytest.fixture(scope="module")
def codec():
    return queries.default_codec()


@pytest.fixture(scope="module")
def public_encoding():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = [str(i).encode() for i in range(5000)]
    assert sorted(map(bpe.PerfectHash(keys).slot, keys)) == list(range(5000))


def test_random_texts_encode_as_the_public_library_does(codec, public_encoding):
    random.seed(1)
    parts = ["a", "é", "  ", "\n", "aa", "x", "ab", "日本", "1", "!", "..", "\t", "İ", "😀", "the", "'s", "<|endoftext|>"]
    for _ in range(1500):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 60)))
        assert ids(codec.encode(text)) == public_encoding.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()


def test_long_runs_of_one_character(codec):
    assert codec.decode(codec.encode("b" * 100_000)) == b"b" * 100_000


def test_columns_take_odd_rows(spark, codec):
    texts = odd_texts()
    docs = documents(spark, texts)
    coded = docs.withColumn("ids", bpe.encode_column(docs, codec, "text"))
    rows = coded.withColumn("back", bpe.decode_column(docs, codec, "ids")).collect()
    assert len(rows) == len(texts)
    assert all(bytes(r.back) == (r.text or "").encode() for r in rows)
    assert docs.limit(0).select(bpe.encode_column(docs, codec, "text")).collect() == []


def test_digests_of_stored_documents(spark, sf01, public_encoding):
    rows = {r.doc_id: r for r in queries.token_digests(spark, sf01).collect()}
    stored = stored_documents(sf01)
    assert len(rows) == len(stored)
    for doc in stored:
        tokens, row = public_encoding.encode_ordinary(doc["text"]), rows[doc["doc_id"]]
        assert row.n_tokens == len(tokens)
        assert row.ids_sha256 == hashlib.sha256(np.array(tokens, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(doc["text"].encode()).hexdigest()
