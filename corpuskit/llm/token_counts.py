"""Token counts of whole texts, mostly without running the tokenizer's merges.

A tokenizer first cuts a text into pieces, then merges the letters of each piece into
tokens. Most pieces are frequent words that end as one token. Which vocabulary entries
do so is proved once, by merging every entry alone. Pieces found among them count as
one; only the others are merged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpuskit.llm.texts import per_text
from corpuskit.sources.tables import read_table

TOKENIZER_FILE, MAX_TOKENS = "word_bpe_49k.json", 2048
#: Words whose counts a worker remembers, and the longest of them in bytes.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 400_000, 64
WHITE_SPACE = " \t\n\x0b\x0c\r"


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The pieces of text that the merges turn into exactly one token.

    Entries that no merge reaches, or that are a token only inside a longer piece,
    fail the proof and are left to the merges.
    """
    model = tokenizer.model
    ending = getattr(model, "end_of_word_suffix", None) or ""
    entries = {entry.removesuffix(ending) for entry in tokenizer.get_vocab(with_added_tokens=False)} - {""}
    return sorted(entry for entry in entries if len(model.tokenize(entry)) == 1)


class TokenCounter(dict):
    """Counts the tokens of texts; as a dictionary, holds the counts of frequent words.

    Texts are counted word by word if the tokenizer drops all white space, else whole.
    Strings of special tokens inside a text count as one token, as the tokenizers
    library has it by default.
    """

    def __init__(self, definition: str, whole: Iterable[str]):
        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.cutter, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self.whole = frozenset(whole)
        added = tokenizer.get_added_tokens_decoder().values()
        if any(t.normalized or t.single_word or t.lstrip or t.rstrip for t in added):
            raise ValueError("special tokens that depend on the text around them are not supported")
        names = sorted((t.content for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names)) or "(?!)")
        self.by_word = all(self.pieces(f"a{c}b") == self.pieces("a") + self.pieces("b") for c in WHITE_SPACE)

    def pieces(self, text: str) -> list[str]:
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return [piece for piece, _ in self.cutter.pre_tokenize_str(text)]

    def count_pieces(self, text: str) -> int:
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            for piece in self.pieces(part) if part else ():
                total += 1 if piece in self.whole else len(self.model.tokenize(piece))
        return total

    def __missing__(self, word: bytes) -> int:
        total = self.count_pieces(word.decode())
        if len(word) <= LONGEST_REMEMBERED and len(self) < REMEMBERED_WORDS:
            self[word] = total
        return total

    def count(self, text: bytes) -> int:
        if self.by_word:
            return sum(map(self.__getitem__, text.split()))
        return self.count_pieces(text.decode())


@lru_cache(maxsize=1)
def counter(definition: str, whole: str) -> TokenCounter:
    """A worker keeps its counter for the next tasks."""
    return TokenCounter(definition, whole.split("\n"))


def with_token_counts(docs: DataFrame, tokenizer: str | None = None, column: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of their whole ``text``, without begin or end
    tokens, as ``column``, which replaces an earlier one of that name.

    ``tokenizer`` is the path of a BPE definition of the tokenizers library; the default
    lies in the folder that TOKENIZER_DIR names. A null or empty text has no tokens.
    The definition and the proved entries are sent to the tasks; both are bounded by
    the vocabulary.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        definition = f.read()
    proved = "\n".join(whole_tokens(Tokenizer.from_str(definition)))
    shipped = docs.sparkSession.sparkContext.broadcast((definition, proved))

    def run(texts: Iterator[bytes]) -> pa.Array:
        return pa.array(map(counter(*shipped.value).count, texts), pa.int64())

    return docs.withColumn(column, per_text(run, "bigint")(F.col("text")))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every text of ``documents``: doc_id, n_bytes (UTF-8), n_tokens, and
    over_limit if a context of MAX_TOKENS can't hold it."""
    counted = with_token_counts(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
