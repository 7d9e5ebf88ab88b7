"""Token counts from the compiled transducer, compared with the tokenizer library itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from scrubline.llm.token_transducer import CHUNK_BYTES, count_tokens, document_token_counts, token_counter


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _library(path: str, texts: list[str]) -> list[int]:
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_random_signs_count_as_in_the_library(path):
    rng = random.Random(5)
    signs = " \n\t'strevlmd  ''\"!.aAeE12é中 ́ñ🙂𝒳٣Ⅷ\r"
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(4000)]
    texts += ["".join(chr(rng.randrange(32, 0x3000)) for _ in range(200)) for _ in range(100)]
    assert token_counter(path).count(texts).tolist() == _library(path, texts)


def test_words_longer_than_chunks(path):
    rng = random.Random(6)
    texts = ["a" * (CHUNK_BYTES * 9), " " * (CHUNK_BYTES * 5) + "x", "ab" * CHUNK_BYTES * 3, "x" * (CHUNK_BYTES - 1) + " y",
             "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=CHUNK_BYTES * 20)), "中文" * CHUNK_BYTES]
    assert token_counter(path).count(texts).tolist() == _library(path, texts)


def test_special_tokens_in_texts(path):
    texts = ["<|endoftext|>", "a  <|endoftext|>'s  ", "<|endoftext|>" * 3, "<|endoftext| >", ""]
    assert token_counter(path).count(texts).tolist() == _library(path, texts)


def test_a_text_of_more_than_100000_words_is_cut(path):
    rng = random.Random(7)
    text = "".join(rng.choice(["river", "don't", "  stone", "12", "\n\n"]) + rng.choice([" ", "\n", ", "]) for _ in range(250_000))
    assert token_counter(path).count([text, "end"]).tolist() == _library(path, [text, "end"])


def test_forgetting_states_changes_nothing(path):
    counter = token_counter(path)
    texts = ["some words to count", "and more"]
    before = counter.count(texts)
    counter._transducer.forget()
    assert np.array_equal(counter.count(texts), before)


def test_odd_rows(spark, path):
    rows = [(1, None, 0), (2, "", 0), (3, "one two", 5), (3, "one two", 5), (None, "no id", 1), (4, "word " * 600, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    found = sorted(map(tuple, count_tokens(docs, path).collect()), key=str)
    assert found == sorted([(1, 0, 0, False), (2, 0, 0, False), (3, 7, 2, False), (3, 7, 2, False), (None, 5, 2, False),
                            (4, 3000, 601, True)], key=str)
    assert count_tokens(docs.limit(0), path).count() == 0


def test_stored_documents(spark, path, sf0001):
    found = {r.doc_id: r for r in document_token_counts(spark, sf0001).collect()}
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()
    assert len(found) == len(docs)
    for (doc_id, text), n_tokens in zip(docs, _library(path, [d.text or "" for d in docs]), strict=True):
        row = found[doc_id]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), n_tokens, n_tokens > 512)
