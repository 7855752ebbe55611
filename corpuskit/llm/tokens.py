"""Token ids of whole documents in compressed, independently readable blocks.

Documents are put in order of doc_id, tokenized and written as a Parquet table. Each
of its rows is one block: the ids of some consecutive documents, range-coded with a
checksum, next to the documents' ids and lengths. Reading needs nothing but the table.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpuskit.llm.range_coder import MAX_ALPHABET, decode_block, encode_block
from corpuskit.llm.texts import LOWER, each_text
from corpuskit.sinks.store import scratch_root
from corpuskit.sources.tables import read_table

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
#: Ids after which a block is closed, and words whose ids a worker remembers.
BLOCK_IDS, REMEMBERED_WORDS = 1 << 20, 400_000
BLOCKS = "part int, first bigint, doc_ids array<bigint>, lengths array<bigint>, payload binary"
#: A lower-cased word: letters up to U+00FF, then ASCII punctuation; both parts are tokenized alike alone.
PLAIN_WORD = re.compile("([a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*)([!-&(-/:-@\\[-`{-~]*)")


def byte_letters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself where it
    is printable in Latin-1, else the next one from U+0100 on."""
    hidden = [*range(33), *range(127, 161), 173]
    return {b: 256 + k for k, b in enumerate(hidden)}


BYTE_LETTERS = byte_letters()


class WordIds(dict):
    """Token ids by lower-cased word, as little-endian 32-bit integers. The first
    REMEMBERED_WORDS words are kept, among them nearly all frequent ones."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.plain = all(self.direct(w) == self.whole(w) for w in ("hello", "\u00e9t\u00e9", "...", "a", "|"))

    def __missing__(self, word: bytes) -> bytes:
        match = PLAIN_WORD.fullmatch(word.decode()) if self.plain else None
        if not match:
            ids = self.whole(word.decode())
        elif match.start(2) and match[2]:
            cut = len(word) - len(match[2])
            ids = (self.get(word[:cut]) or self.direct(match[1].lower())) + self[word[cut:]]
        else:
            ids = self.direct(match[0].lower())
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def direct(self, word: str) -> bytes:
        """Straight from the vocabulary, for words that need no normalising or splitting."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class TextEncoder:
    """Token ids of texts, as little-endian 32-bit integers.

    Many tokenizers drop white space, ignore case and never look past a word. Then
    texts are tokenized word by word, and frequent words are looked up. Whether a
    tokenizer is of that kind is tried out first; others get every text whole, and so
    does a text that may name a special token.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = WordIds(self.tokenizer)
        whole, *parts = map(self.words.whole, ["It's  OK,\n\t\u00c9t\u00e9's 12x ...", "it's", "ok", ",", "\u00c9t\u00e9's", "12x", "..."])
        self.by_word = whole == b"".join(parts)

    def encode(self, text: bytes) -> bytes:
        if not self.by_word or b"<|" in text:
            return self.words.whole(text.decode())
        return b"".join(map(self.words.__getitem__, text.translate(LOWER).split()))


@lru_cache(maxsize=1)
def encoder(definition: str) -> TextEncoder:
    """A worker keeps its encoder, with the words it remembers, for the next tasks."""
    return TextEncoder(definition)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = END_ID, keep_order: bool = False) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to ``path``.

    ``tokenizer`` is the path of a tokenizer definition; ``end_id`` follows every
    document. Ids from MAX_ALPHABET on are refused. A null text is empty. Documents are in
    ascending order of doc_id, null first, over all parts; rows with the same id are
    ordered by a hash of the text. With ``keep_order`` they stay in the order of the rows.
    """
    with open(tokenizer, encoding="utf-8") as f:
        text = f.read()
    alphabet = max(Tokenizer.from_str(text).get_vocab().values(), default=0) + 1
    alphabet = max(alphabet, (end_id or 0) + 1)
    if alphabet > MAX_ALPHABET:
        raise ValueError(f"token ids up to {alphabet - 1} can't be coded; the largest is {MAX_ALPHABET - 1}")
    definition = docs.sparkSession.sparkContext.broadcast(text)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition.value)
        part, first = TaskContext.get().partitionId(), 0
        for ids, found in gathered(batches, own, end):
            row = {
                "part": pa.array([part], pa.int32()),
                "first": pa.array([first], pa.int64()),
                "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "lengths": pa.array([[len(f) // 4 for f in found]], pa.list_(pa.int64())),
                "payload": [encode_block(tokens := np.frombuffer(b"".join(found), "<u4"), alphabet)],
            }
            yield pa.RecordBatch.from_pydict(row)
            first += len(tokens)

    placed, order = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), ["doc_id", F.xxhash64("text")]
    if not keep_order:
        placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(path)


def gathered(batches: Iterable[pa.RecordBatch], own: TextEncoder, end: bytes) -> Iterator[tuple[list, list[bytes]]]:
    """Document ids and encoded documents, enough for a block at a time."""
    ids, found, size = [], [], 0
    for b in batches:
        for doc_id, text in zip(b["doc_id"].to_pylist(), each_text(b["text"]), strict=True):
            ids.append(doc_id)
            found.append(own.encode(text) + end)
            size += len(found[-1]) // 4
            if size >= BLOCK_IDS:
                yield ids, found
                ids, found, size = [], [], 0
    if ids:
        yield ids, found


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a written table: doc_id, start (token ids of all documents
    before it) and tokens (little-endian 32-bit integers).

    Only the number of ids in each part reaches the driver, to find where the parts start.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.max(F.col("first") + size).alias("n")).orderBy("part").collect()
    starts = dict(zip([r.part for r in parts], np.cumsum([0, *(r.n for r in parts)]).tolist(), strict=False))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, first, ids, lengths, payload in zip(*b.columns, strict=True):
                tokens, ends = decode_block(payload.as_buffer()), np.cumsum([0, *lengths.as_py()])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values,
                        pa.array(ends[:-1] + (starts[part.as_py()] + first.as_py())),
                        pa.array([tokens[i:j].tobytes() for i, j in zip(ends, ends[1:], strict=False)], pa.binary()),
                    ],
                    ["doc_id", "start", "tokens"],
                )

    return blocks.mapInArrow(decode, "doc_id bigint, start bigint, tokens binary")


def stored_tokens(docs: DataFrame, tokenizer: str | None = None, keep_order: bool = False) -> DataFrame:
    """``docs`` written as token ids to the shared folder and read back: doc_id, start,
    n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers).

    The tokenizer's default lies in the folder that TOKENIZER_DIR names.
    """
    path = f"{scratch_root(docs.sparkSession)}/corpuskit-llm/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), keep_order=keep_order)
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all ``documents``, as read back from their file."""
    return stored_tokens(read_table(spark, sf_dir, "documents"))
