"""Blocks and token files come back exactly as they went in."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpuskit.llm import tokens
from corpuskit.llm.range_coder import MAX_ALPHABET, decode_block, encode_block
from corpuskit.llm.tokens import read_tokens, stored_tokens, write_tokens


@pytest.mark.parametrize("alphabet", [1, 2, 300, 49_408, 1 << 17, 1 << 18, 262_145, 1_000_000])
def test_block_round_trip(alphabet):
    r = np.random.default_rng(alphabet)
    for n in (0, 1, 2, 127, 257, 5_000, 60_000):
        for ids in (r.integers(0, alphabet, n), np.minimum(r.geometric(0.1, n) - 1, alphabet - 1), np.full(n, alphabet - 1)):
            assert np.array_equal(decode_block(encode_block(ids, alphabet)), ids)


def test_repetition_is_compressed_and_damage_found():
    ids = np.tile(np.random.default_rng(0).integers(0, 49_408, 500), 400)
    block = encode_block(ids, 49_408)
    assert len(block) < len(ids)
    for at in (0, 5, 13, len(block) // 2):
        damaged = bytearray(block)
        damaged[at] ^= 4
        with pytest.raises(ValueError):
            decode_block(bytes(damaged))


def test_what_cannot_be_coded_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        encode_block(np.array([5]), 5)
    with pytest.raises(ValueError):
        encode_block(np.array([5]), MAX_ALPHABET + 1)
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    with pytest.raises(ValueError):
        write_tokens(docs, f"{scratch}/out", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), MAX_ALPHABET)
    assert not os.path.exists(f"{scratch}/out")


def made_up_texts() -> list[str | None]:
    r = random.Random(2)
    words = ["The", "the.", "THE!!", "it's", "IT'S,", "Éa", "éx", "a b", "日本語", "x1y22", "...'s", "|", "İz", "a.b", "“q”.", "\x1c", "ß*", "don't'd"]
    some = lambda n: "".join(r.choice(words) + r.choice([" ", "\n", "  ", "\t", "\x0b"]) for _ in range(n))
    return [None, "", " ", "<|endoftext|> x", "<|ENDOFTEXT|> x", "a" * 5000, *(some(r.randrange(60)) for _ in range(150))]


def test_files_hold_the_tokenizers_ids(spark, scratch, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_IDS", 500)
    rows = [(None if k == 9 else k * 3, t, "x", k) for k, t in enumerate(made_up_texts())]
    rows += [rows[20], (30, "another text", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part string, first int").repartition(5)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        write_tokens(docs, f"{scratch}/{name}", path)
        tokenizer = Tokenizer.from_file(path)
        ids = lambda t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        got = sorted(read_tokens(spark, f"{scratch}/{name}").collect(), key=lambda r: r.start)
        order = lambda pair: (pair[0] is not None, pair)
        assert sorted([(r.doc_id, bytes(r.tokens)) for r in got], key=order) == sorted([(i, ids(t)) for i, t, *_ in rows], key=order)
        assert [r.doc_id for r in got] == [None, *sorted(i for i, *_ in rows if i is not None)]
        assert [r.start for r in got] == np.cumsum([0, *(len(r.tokens) // 4 for r in got[:-1])]).tolist()


def test_digests_and_empty_table(spark):
    docs = spark.createDataFrame([(7, None), (8, "")], "doc_id bigint, text string")
    end = crc32(np.array([2], "<u4").tobytes())
    assert sorted(map(tuple, stored_tokens(docs).collect())) == [(7, 0, 1, end), (8, 1, 1, end)]
    assert stored_tokens(docs.limit(0)).count() == 0
