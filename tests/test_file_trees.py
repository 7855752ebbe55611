"""Directory trees, the packed store and text output, on small corpora the
tests write themselves (contents are made up for the tests, including
malformed UTF-8, a byte-order mark and empty and whitespace-only files)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpuskit.functions.text import class_from_key, make_doc_key
from corpuskit.operators import counts
from corpuskit.plans import packing as K
from corpuskit.sinks import store
from corpuskit.sinks.packed_store import write_packed_store
from corpuskit.sinks.text import write_tsv
from corpuskit.sources.packed_store import read_packed_store
from corpuskit.sources.whole_files import scan_class_dirs, scan_whole_files

PLAIN = {
    "fruit/1.txt": b"apple pear apple\n",
    "fruit/2.txt": b"Apple\r\npear\r\n",
    "tool/1.txt": b"saw apple saw, a 42\n",
}

EDGE = {
    "ws/empty.txt": b"",
    "ws/blank.txt": b" \t\n",
    "ws/lead.txt": b"  x y",
    "ws/trail.txt": b"x \n",
    "ws/ctrl.txt": b"x\x0by\x0cx",
    "ws/.hidden": b"no",
    "ws/_meta": b"no",
    "sci_med/1.txt": b"dose",
    "sci_space/1.txt": b'dose "orbit"',
    "enc/nbsp.txt": b"a\xc2\xa0b",
    "enc/bad.txt": b"a\xffb",
    "enc/bom.txt": b"\xef\xbb\xbfhi hi",
    "loose.txt": b"stray",
    "sci_med/old/deep.txt": b"nested",
    "ws/half.txt._COPYING_": b"cut",
    "ws/a b %+=#.txt": b"odd name",
}


def write_tree(base: str, files: dict[str, bytes]) -> str:
    root = os.path.join(base, "corpus")
    for rel, data in files.items():
        p = os.path.join(root, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as f:
            f.write(data)
    return root


def read_lines(directory: str) -> bytes:
    names = sorted(n for n in os.listdir(directory) if n.startswith("part-"))
    return b"".join(open(os.path.join(directory, n), "rb").read() for n in names)


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_plain_corpus_tsv_bytes(spark, scratch):
    root = write_tree(scratch, PLAIN)
    docs = scan_class_dirs(spark, root)
    doc_gen = write_tsv(counts.doc_class_count(docs), f"{scratch}/docs", ["doc_class", "doc_count"], ["doc_class"])
    assert read_lines(local(doc_gen)) == b"fruit\t2\ntool\t1\n"
    words_gen = write_tsv(
        counts.word_class_count(docs), f"{scratch}/words", ["doc_class", "word", "word_count"], ["doc_class", "word"]
    )
    expected = (
        "fruit\tApple\t1\nfruit\tapple\t2\nfruit\tpear\t2\n"
        "tool\t42\t1\ntool\ta\t1\ntool\tapple\t1\ntool\tsaw\t1\ntool\tsaw,\t1\n"
    )
    assert read_lines(local(words_gen)) == expected.encode()
    alpha = counts.word_class_count(docs, alpha_only=True)
    assert {(r.doc_class, r.word) for r in alpha.collect()} == {
        ("fruit", "Apple"), ("fruit", "apple"), ("fruit", "pear"), ("tool", "apple"), ("tool", "saw")
    }


def test_whole_file_scan_restores_empty_files(spark, scratch):
    root = write_tree(scratch, EDGE)
    files = {os.path.relpath(local(r.path), root): bytes(r.content) for r in scan_whole_files(spark, root).collect()}
    assert files["ws/empty.txt"] == b""
    assert files["ws/a b %+=#.txt"] == b"odd name"
    assert ".hidden" not in " ".join(files) and "_meta" not in " ".join(files)
    assert not any(k.endswith("._COPYING_") for k in files)


def test_edge_corpus_through_the_packed_store(spark, scratch):
    root = write_tree(scratch, EDGE)
    docs = scan_class_dirs(spark, root)
    direct = {r.doc_class: r.doc_count for r in counts.doc_class_count(docs).collect()}
    assert direct == {"corpus": 1, "enc": 3, "sci_med": 1, "sci_space": 1, "ws": 6}

    records = docs.select(make_doc_key("doc_class", "path").alias("doc_key"), "content")
    write_packed_store(records, f"{scratch}/store")
    packed = read_packed_store(spark, f"{scratch}/store")
    by_class = packed.select(class_from_key("doc_key").alias("doc_class"), "content")
    doc_counts = {r.doc_class: r.doc_count for r in counts.doc_class_count(by_class).collect()}
    assert doc_counts == {"corpus": 1, "enc": 3, "sci": 2, "ws": 6}
    word_counts = {(r.doc_class, r.word): r.word_count for r in counts.word_class_count(by_class).collect()}
    assert word_counts == {
        ("corpus", "stray"): 1,
        ("enc", "a\xa0b"): 1,
        ("enc", "a\ufffdb"): 1,
        ("enc", "hi"): 1,
        ("enc", "\ufeffhi"): 1,
        ("sci", '"orbit"'): 1,
        ("sci", "dose"): 2,
        ("ws", ""): 2,
        ("ws", "x"): 4,
        ("ws", "y"): 2,
        ("ws", "odd"): 1,
        ("ws", "name"): 1,
    }


def test_sequence_file_round_trip(spark, scratch):
    rows = [("A_1", bytearray(b"long content")), ("A_2", bytearray(b"")), ("B_1", bytearray(b"\x00\xff"))]
    df = spark.createDataFrame(rows, "doc_key string, content binary")
    gen = write_packed_store(df, f"{scratch}/seq")
    back = sorted((r.doc_key, bytes(r.content)) for r in read_packed_store(spark, f"{scratch}/seq").collect())
    assert back == [("A_1", b"long content"), ("A_2", b""), ("B_1", b"\x00\xff")]
    part = [n for n in os.listdir(local(gen)) if n.startswith("part-")][0]
    head = open(os.path.join(local(gen), part), "rb").read(200)
    assert head.startswith(b"SEQ\x06")
    assert b"org.apache.hadoop.io.Text" in head and b"org.apache.hadoop.io.BytesWritable" in head
    empty = spark.createDataFrame([], "doc_key string, content binary")
    write_packed_store(empty, f"{scratch}/seq_empty")
    assert read_packed_store(spark, f"{scratch}/seq_empty").count() == 0


def test_rerun_replaces_output_without_stale_rows(spark, scratch):
    root = write_tree(scratch, PLAIN)
    docs = scan_class_dirs(spark, root)
    loc = f"{scratch}/out"
    write_tsv(counts.word_class_count(docs), loc, ["doc_class", "word", "word_count"], ["doc_class", "word"])
    gen = write_tsv(counts.doc_class_count(docs), loc, ["doc_class", "doc_count"], ["doc_class"])
    assert store.latest_generation(spark, loc) == gen
    assert read_lines(local(gen)) == b"fruit\t2\ntool\t1\n"


def test_multi_file_output_is_range_ordered(spark, scratch):
    df = spark.range(1000).select(F.format_string("w%04d", (F.col("id") * 7919) % 1000).alias("doc_class"), F.lit(1).alias("n"))
    gen = write_tsv(df, f"{scratch}/multi", ["doc_class", "n"], ["doc_class"], num_files=4)
    lines = read_lines(local(gen)).decode().splitlines()
    assert lines == sorted(lines) and len(lines) == 1000


def test_refuses_output_inside_root(spark, scratch):
    root = write_tree(scratch, PLAIN)
    with pytest.raises(ValueError):
        store.refuse_inside(spark, os.path.join(root, "out"), [root])
    with pytest.raises(ValueError):
        K.pack(spark.createDataFrame([], "path string, modified timestamp, length long, content binary"),
               "file:/data/corpus/train/packed")


def test_parquet_store_round_trip_and_chain(spark, scratch):
    rows = [("B_1", bytearray(b"\x00\xff")), ("A_1", bytearray(b"long content")), ("A_2", bytearray(b""))]
    df = spark.createDataFrame(rows, "doc_key string, content binary")
    write_packed_store(df, f"{scratch}/pq", num_files=2, fmt="parquet")
    back = read_packed_store(spark, f"{scratch}/pq", fmt="parquet")
    assert sorted((r.doc_key, bytes(r.content)) for r in back.collect()) == [
        ("A_1", b"long content"), ("A_2", b""), ("B_1", b"\x00\xff")
    ]
    with pytest.raises(ValueError):
        write_packed_store(df, f"{scratch}/bad", fmt="zip")


def test_whole_file_scan_can_skip_empty_files(spark, scratch):
    root = write_tree(scratch, EDGE)
    names = {os.path.relpath(local(r.path), root) for r in scan_whole_files(spark, root, keep_empty=False).collect()}
    assert "ws/empty.txt" not in names and "ws/blank.txt" in names


def test_many_small_files_share_a_task(spark, scratch):
    root = write_tree(scratch, {f"c/{k}.txt": b"word" for k in range(400)})
    files = scan_whole_files(spark, root, keep_empty=False)
    assert files.count() == 400 and files.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert files.sparkSession is spark
