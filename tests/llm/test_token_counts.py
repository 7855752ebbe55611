"""Token counts equal those of the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from corpuskit.llm.token_counts import TokenCounter, document_token_counts, whole_tokens, with_token_counts

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def definition(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[str | None]:
    """Invented texts of odd words, separators and names of special tokens."""
    r = random.Random(4)
    words = ["The", "the.", "it's", "IT'S,", "É́a", "é", "́", "日本語", "x1y22", "'ll", "|", "İz", "a b", "“q”.", "\x1c", "ß*"]
    words += ["<|endoftext|>", "<|ENDOFTEXT|>", "a<|endoftext|>b", "<|startoftext|><|endoftext|>", "antidisestablishment", "﻿x"]
    some = lambda n: "".join(r.choice(words) + r.choice([" ", "\n", "  ", "\t", "\x0b", "\r\n", ""]) for _ in range(n))
    return [None, "", " \n ", "a" * 5000, "ab " * 30_000, *(some(r.randrange(60)) for _ in range(300))]


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_librarys(spark, name):
    tokenizer = Tokenizer.from_file(definition(name))
    rows = [(k, t, "other") for k, t in enumerate(made_up_texts())] * 2 + [(None, "a b", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string").repartition(3)
    got = sorted(with_token_counts(docs, definition(name)).select("doc_id", "n_tokens").collect(), key=str)
    assert got == sorted(((i, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows), key=str)


@pytest.mark.parametrize("name", FILES)
def test_proved_entries_need_no_merging(name):
    tokenizer = Tokenizer.from_file(definition(name))
    whole = whole_tokens(tokenizer)
    assert len(whole) > 30_000
    with open(definition(name), encoding="utf-8") as f:
        counter = TokenCounter(f.read(), whole)
    counter.model = None  # any merge would fail now
    assert counter.count(b"the house of the people") == 5


def test_sizes_and_limit(spark, scratch):
    long = "word " * 2049
    rows = [(1, None), (2, "é"), (3, long), (4, long[5:])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    got = sorted(map(tuple, document_token_counts(spark, scratch).collect()))
    assert got == [(1, 0, 0, False), (2, 2, 1, False), (3, 10_245, 2049, True), (4, 10_240, 2048, False)]
    assert document_token_counts(spark, f"{scratch}/empty").count() == 0
