"""Scalar column expressions: tokenizer, decoding, keys, alphabetic filter."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpuskit.functions import text as T
from helpers import java_split

# Edge inputs for the tokenizer with the token lists String.split("\\s+") gives.
SPLIT_CASES = [
    ("", [""]),
    (" \t\n", []),
    ("  x y", ["", "x", "y"]),
    ("x \n", ["x"]),
    ("x\x0by\x0cx", ["x", "y", "x"]),
    ("a\u00a0b", ["a\u00a0b"]),
    ("a\u3000b c", ["a\u3000b", "c"]),
    ("\r\nA b\r\n", ["", "A", "b"]),
    ("x  ", ["x"]),
    ("x \u2028", ["x", "\u2028"]),
    ("saw apple saw, a 42\n", ["saw", "apple", "saw,", "a", "42"]),
]


def test_tokenize_matches_java_split(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(SPLIT_CASES)], "i int, t string")
    got = {r.i: r.tok for r in df.select("i", T.tokenize("t").alias("tok")).collect()}
    for i, (s, expected) in enumerate(SPLIT_CASES):
        assert got[i] == expected, (s, got[i])
        assert java_split(s) == expected


def test_tokenize_null_is_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(T.tokenize("t").alias("tok")).first().tok == []


def test_decode_replaces_each_maximal_subpart(spark):
    rnd = random.Random(7)
    cases = [b"a\xffb", b"\xed\xa0\x80", b"\xef\xbb\xbfhi hi", b"\xf0\x9f\x98", b"\xc3", b"", b"\xef\xbf\xbd"]
    for _ in range(500):
        cases.append(bytes(rnd.choice([rnd.randrange(256), 0xE2, 0xF0, 0xED, 0x80, 0xBF]) for _ in range(rnd.randrange(9))))
    df = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(cases)], "i int, b binary")
    got = {r.i: r.s for r in df.select("i", T.decode_utf8("b").alias("s")).collect()}
    for i, c in enumerate(cases):
        assert got[i] == c.decode("utf-8", errors="replace"), c


def test_class_from_key_and_source(spark):
    keys = ["a_b_c", "abc", "_a", "", "_", "sci_med_file:/a/sci_med/9.txt"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", T.class_from_key("k").alias("c"), T.source_from_key("k").alias("s")).collect()
    got = {r.k: (r.c, r.s) for r in rows}
    assert got["a_b_c"] == ("a", "b_c")
    assert got["abc"] == ("abc", None)
    assert got["_a"] == ("", "a")
    assert got[""] == ("", None)
    assert got["_"] == ("", "")
    assert got["sci_med_file:/a/sci_med/9.txt"] == ("sci", "med_file:/a/sci_med/9.txt")


def test_make_doc_key_keeps_full_uri(spark):
    df = spark.createDataFrame([("B b", "file:/c/B b/2 %+.txt")], "c string, p string")
    assert df.select(T.make_doc_key("c", "p").alias("k")).first().k == "B b_file:/c/B b/2 %+.txt"


def test_alpha_filter(spark):
    words = ["ab", "a", "ab,", "a1", "été", "ab\u0085", "ab ", "ab\n", "AbC", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    kept = {r.w for r in df.where(T.is_alpha_word("w")).collect()}
    assert kept == {"ab", "ab\u0085", "ab ", "AbC"}


def test_tsv_line_is_unquoted(spark):
    df = spark.createDataFrame([("sci", "", 2), ("sci", '"orbit"', 1), (None, "x", 3)], "c string, w string, n long")
    lines = [r.l for r in df.select(T.tsv_line("c", "w", "n").alias("l")).collect()]
    assert lines == ["sci\t\t2", 'sci\t"orbit"\t1', "\tx\t3"]


def test_bom_detection(spark):
    df = spark.createDataFrame([(bytearray(b"\xef\xbb\xbfx"),), (bytearray(b"x"),), (bytearray(b""),)], "b binary")
    assert [r.h for r in df.select(T.starts_with_bom("b").alias("h")).collect()] == [True, False, False]
    assert df.select(F.count("*")).first()[0] == 3


def test_tokenize_random_strings(spark):
    # Made-up strings mixing every separator with characters that must not split.
    alphabet = [" ", "\t", "\n", "\x0b", "\x0c", "\r", "\u00a0", "\u3000", "\u2028", "\u0085",
                "a", "B", "\u00e9", "\U0001f600", ",", "\ufffd", "\ufeff"]
    rnd = random.Random(11)
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 14))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: r.tok for r in df.select("i", T.tokenize("t").alias("tok")).collect()}
    for i, s in enumerate(texts):
        assert got[i] == java_split(s), repr(s)


def test_decode_then_tokenize_random_bytes(spark):
    # Made-up byte strings: ASCII whitespace, multi-byte separators that must
    # not split (NEL, LINE SEPARATOR, no-break and ideographic space), letters
    # and malformed sequences next to them.
    pieces = [b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r", b"\xc2\x85", b"\xe2\x80\xa8", b"\xc2\xa0",
              b"\xe3\x80\x80", b"a", b"Z", b"\xc3\xa9", b"\xff", b"\x85", b"\xe2\x80", b"\xed\xa0\x80",
              b"\xef\xbb\xbf"]
    rnd = random.Random(5)
    blobs = [b"".join(rnd.choice(pieces) for _ in range(rnd.randrange(0, 10))) for _ in range(3000)]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "i int, b binary")
    got = {r.i: r.tok for r in df.select("i", T.tokenize(T.decode_utf8("b")).alias("tok")).collect()}
    for i, b in enumerate(blobs):
        assert got[i] == java_split(b.decode("utf-8", errors="replace")), b
