"""Near-duplicate documents by SimHash, found through a Gray-order index.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles. Fingerprints are grouped first, so exact copies cost one entry.
The distinct ones are sorted by Gray rank and cut into leaves; the leaves' agreed
bits form the upper tree, which every task holds. Each fingerprint walks down that
tree and is sent only to the leaves it may match, where a lower tree over the
leaf's members finishes the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from corpuskit.llm.components import component_roots
from corpuskit.llm.gray_index import GrayTree, gray_rank, local_roots
from corpuskit.llm.storage import saved
from corpuskit.llm.texts import LOWER, free_name, per_text
from corpuskit.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS, HASH_SEED = 3, 2, 42
#: Fingerprints in a leaf, until the upper tree would have more than MAX_LEAVES.
LEAF_SIZE, MAX_LEAVES = 4096, 1 << 16
#: Tasks that share the queries of one leaf, each with a copy of its members.
SLICES = 4


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a lower-cased text; 0 if it has no words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    starts = [0, *(ends + 1).tolist()]
    shingles = [joined[i:j] for i, j in zip(starts, last, strict=False)]
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8)
    ones = np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed longs."""

    def run(texts: Iterator[bytes]) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())

    return per_text(run, "bigint")(text)


def gray_order(code: Column) -> Column:
    """The Gray rank of a fingerprint, as a long that sorts like the unsigned rank."""
    rank = reduce(lambda a, b: a.bitwiseXOR(b), (F.shiftrightunsigned(code, k) for k in range(64)))
    return rank.bitwiseXOR(F.lit(-(1 << 63)))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one distinct fingerprint per row in column fp. Within a task,
    fingerprints that reach one another are all linked to their smallest, so the
    links stay in proportion to the fingerprints while their components are those
    of all close pairs. Returns (node, link) with link < node.
    """
    leaf_size = max(LEAF_SIZE, -(-prints.count() // MAX_LEAVES))
    row = F.monotonically_increasing_id()
    within = row.bitwiseAND(F.lit((1 << 33) - 1))
    leaf = (row - within + F.floor(within / leaf_size)).alias("leaf")
    members = saved(
        prints.repartitionByRange(gray_order(F.col("fp"))).sortWithinPartitions(gray_order(F.col("fp"))).select("fp", leaf),
        "leaves",
    )
    upper = members.groupBy("leaf").agg(F.bit_and("fp").alias("all"), F.bit_or("fp").alias("any")).orderBy("leaf").toArrow()
    if not upper.num_rows:
        return prints.select(F.col("fp").alias("node"), F.col("fp").alias("link"))
    leaves = upper["leaf"].to_numpy()
    tree = GrayTree(*(upper[c].to_numpy().view(np.uint64) for c in ("all", "any")))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp, home = b["fp"].to_numpy(), np.searchsorted(leaves, b["leaf"].to_numpy())
            for at in range(0, len(fp), 4096):
                q, to = tree.search(fp[at : at + 4096].view(np.uint64), max_bits)
                q += at
                later = to > home[q]
                q, to = q[later], to[later]
                own = np.arange(at, min(at + 4096, len(fp)))
                copies = np.repeat(own, SLICES)
                yield pa.RecordBatch.from_pydict(
                    {
                        "leaf": leaves[np.concatenate([home[copies], to])],
                        "slice": np.concatenate([np.tile(np.arange(SLICES), len(own)), (fp[q] ^ fp[q] >> 32) % SLICES]).astype(np.int32),
                        "fp": fp[np.concatenate([copies, q])],
                        "member": np.repeat([True, False], [len(copies), len(q)]),
                    }
                )

    def search(table: pa.Table) -> pa.Table:
        fp, member, part = table["fp"].to_numpy(), table["member"].to_numpy(), table["slice"][0].as_py()
        own = fp[member].view(np.uint64)
        own = own[np.argsort(gray_rank(own))]
        mine = own.view(np.int64)
        codes = np.concatenate([own, fp[~member].view(np.uint64)])
        asked = np.concatenate([np.flatnonzero((mine ^ mine >> 32) % SLICES == part), np.arange(len(own), len(codes))])
        q, found = GrayTree(own, own).search(codes[asked], max_bits)
        codes = codes.view(np.int64)
        order = np.argsort(codes)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        root = local_roots(len(codes), place[asked[q]], place[found])
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"node": codes[order[linked]], "link": codes[order[root[linked]]]})

    routed = members.mapInArrow(route, "leaf bigint, slice int, fp bigint, member boolean")
    return routed.groupBy("leaf", "slice").applyInArrow(search, "node bigint, link bigint")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Identifies a row by id and text; never null, and ids that are null sort last."""
    return F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def near_duplicate_groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint and near-duplicate group.

    ``docs`` has doc_id and text. Returns one row per input row: its row_key, fp
    and keeper, the smallest row_key reachable over close fingerprints, which
    stands for the group. Documents without words share the fingerprint 0.
    """
    prints = saved(docs.select(row_key().alias("row_key"), simhash(F.col("text")).alias("fp")), "fingerprints")
    distinct = saved(prints.groupBy("fp").agg(F.min("row_key").alias("first")), "distinct")
    roots = component_roots(near_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = saved(distinct.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root")), "rooted")
    keepers = rooted.groupBy("root").agg(F.min("first").alias("keeper"))
    groups = saved(rooted.join(keepers, "root").select("fp", "keeper"), "groups")
    return prints.join(groups, "fp")


def document_near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: one row per document with doc_id,
    fingerprint (16 hex digits) and component_id, the smallest doc_id of its group
    (null only if no member has an id)."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents")).select(
        F.col("row_key.doc_id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; columns unchanged.

    The document with the smallest id stays. Rows that repeat both id and text
    count as one document.
    """
    key = free_name(docs, "row_key")
    groups = near_duplicate_groups(docs, max_bits)
    kept = groups.where(F.col("row_key") == F.col("keeper")).select(F.col("row_key").alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
