"""Documents that share most of their word sequences: an exact set-similarity join.

Two sets that overlap enough share a token among their rarest ones, so only these
*prefixes* are compared. Where a document's prefix would bring many candidates it is made
longer, and its candidates must then share correspondingly more of it.

Shuffling every token of a large corpus is dear. Tokens are hashes, and most documents
are settled by the tokens in the lowest part of the hash range alone; only documents with
too few rare tokens there look at the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.llm.components import connected_components
from barledger.session import checkpointed

SHINGLE_WORDS = 4
PERCENT = 85

# Tokens below this hash (a quarter of them) are looked at first.
LOW_HASHES = 1 << 62
# Tokens in more documents than this come last in every prefix.
COMMON = 32
# Work of comparing two whole documents, in units of reading one entry of a token's list.
COMPARE_COST = 16
MAX_MATCHES = 8
# Each round compares this many times more members of a list with all others.
GROWTH = 32
SKETCH_BITS = 1024
BROADCAST_ROWS = 1_000_000
BYTES_AT_ONCE = 1 << 17

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=None)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    power = lambda base: np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size, base, np.uint64))))
    return power(_BASE), power(pow(_BASE, -1, 1 << 64))


def word_hashes(text: bytes) -> np.ndarray:
    """One number per word of a text, in order. Words are parted by ASCII white space; A-Z equal a-z."""
    text = text.translate(_LOWER)
    found, at = [], 0
    while at < len(text):
        end = len(text)
        if end - at > BYTES_AT_ONCE:
            end = text.rfind(b" ", at, at + BYTES_AT_ONCE) + 1 or text.find(b" ", at + BYTES_AT_ONCE) + 1 or end
        data = np.frombuffer(text, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], data == 32, [True]))))
        starts, ends = edges[::2], edges[1::2]
        size = 1 << max(12, int(len(data)).bit_length())
        power, inverse = _powers(size)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * power[:len(data)])))
        found.append(_mixed((sums[ends] - sums[starts]) * inverse[starts]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole text if it has fewer."""
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    last = len(hashes) - size + 1
    found = hashes[:last]
    for k in range(1, size):
        found = _mixed(found * np.uint64(_BASE) + hashes[k:k + last])
    return np.unique(found) ^ np.uint64(1 << 63)  # as a signed number, the lowest hash comes first


def _arrays(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def sketch(tokens: np.ndarray) -> np.ndarray:
    """Bits that say whether a set has an odd number of tokens in each of ``SKETCH_BITS`` classes.

    Two sets differ in at least as many tokens as their sketches differ in bits.
    """
    odd = np.bincount((tokens & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _read_sets(words: int, whole: bool):
    """Reads (id, text) into id, digest of the set, its size, its tokens and sketch; or only its low tokens."""
    low = np.int64(LOW_HASHES - (1 << 63))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(t.as_py(), words) for t in part.column(1)]
                sizes = [len(s) for s in sets]
                digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
                kept = sets if whole else [s[:np.searchsorted(s.view(np.int64), low)] for s in sets]
                found = {"doc_id": part.column(0), "digest": pa.array(digests, pa.binary()), "n": pa.array(sizes, pa.int64()),
                         "tokens": _arrays(kept)}
                if whole:
                    found["sketch"] = _arrays([sketch(s) for s in sets])
                yield pa.RecordBatch.from_pydict(found)
    return read


LOW_SETS = "doc_id long, digest binary, n long, tokens array<long>"
SETS = LOW_SETS + ", sketch array<long>"


def least_overlap(size: int, percent: int = PERCENT) -> int:
    """Tokens that a set of this size shares at least with any set similar to it."""
    return -(-percent * size // 100)


def choose_prefix(size: int, levels: list[tuple[int, list[tuple[int, int]]]], complete: bool,
                  percent: int = PERCENT) -> tuple[list[int], list[int], int] | None:
    """Prefix of a document, a longer one, and how many tokens candidates must share in the longer one.

    ``levels`` describes the document's tokens by part of the hash range: how many no other
    document has, and (documents, token) of the others. All documents order their tokens
    alike: by level, rarest first, with the common ones of all levels at the end. None
    means that the levels given don't hold enough tokens; ``complete`` levels always do.
    """
    order, common = [], []
    for alone, shared in levels:
        order += [(1, None)] * alone + sorted(x for x in shared if x[0] <= COMMON)
        common += [x for x in shared if x[0] > COMMON]
    if complete:
        order += sorted(common)
    short = size - least_overlap(size, percent) + 1
    if len(order) < short:
        return None
    reads = sum(n - 1 for n, _ in order[:short])
    best, matches = reads * (1 + COMPARE_COST), 1
    for more in range(2, min(MAX_MATCHES, len(order) - short + 1, size - short + 1) + 1):
        reads += order[short + more - 2][0] - 1
        if reads * (1 + COMPARE_COST / more) < best:
            best, matches = reads * (1 + COMPARE_COST / more), more
    tokens = lambda count: [t for _, t in order[:count] if t is not None]
    return tokens(short), tokens(short + matches - 1), matches


def _shared_tokens(column: pa.ListArray) -> Iterator[list[tuple[int, int]]]:
    """Each row's (documents, token) pairs; none for null.

    Only one row at a time becomes Python objects, which take many times the room of the column.
    """
    docs, tokens = (column.values.field(name).to_numpy() for name in ("docs", "token"))
    offsets = column.offsets.to_numpy()
    for start, end, valid in zip(offsets, offsets[1:], column.is_valid().to_numpy(zero_copy_only=False)):
        yield list(zip(docs[start:end].tolist(), tokens[start:end].tolist())) if valid else []


def _prefixes(percent: int, complete: bool):
    """Applies ``choose_prefix`` to rows of one or two levels; documents without candidates have an empty prefix."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            node, n, seen = (batch.column(name).to_pylist() for name in ("node", "n", "seen"))
            for node, n, seen, shared, rest in zip(node, n, seen, *[_shared_tokens(batch.column(c)) for c in ("shared", "rest")]):
                levels = [(count - len(found), found) for count, found in ((seen, shared), (n - seen, rest))[:1 + complete]]
                prefix, longer, matches = choose_prefix(n, levels, complete, percent) or (None, None, 0)
                rows.append((node, n, n - sum(alone for alone, _ in levels),
                             *[None if p is None else np.array(p, np.int64) for p in (prefix, longer)], matches))
            if rows:
                tokens = pa.list_(pa.int64())
                kinds = {"node": pa.int64(), "n": pa.int64(), "most": pa.int64(), "prefix": tokens, "longer": tokens,
                         "matches": pa.int32()}
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds.values())], names=list(kinds))
    return choose


# most: tokens that the node can share with others at best
PREFIXES = "node long, n long, most long, prefix array<long>, longer array<long>, matches int"


def _with_counts(tokens: DataFrame, name: str) -> DataFrame:
    """For each node, the tokens that other nodes have too, with the number of nodes."""
    repeated = checkpointed(tokens.groupBy("token").agg(F.count("*").alias("docs")).where("docs > 1"))
    return tokens.join(repeated, "token").groupBy("node").agg(F.collect_list(F.struct("docs", "token")).alias(name))


def _bounded(small: DataFrame) -> DataFrame:
    """Marks a table for broadcast if it is small enough; otherwise Spark shuffles both sides."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def _close(n_a: Column, n_b: Column, sketch_a: Column, sketch_b: Column, percent: int) -> Column:
    """Whether two sets can be similar, judging by their sizes and sketches."""
    apart = sum(F.bit_count(sketch_a[i].bitwiseXOR(sketch_b[i])) for i in range(SKETCH_BITS // 64))
    return (100 + percent) * (n_a + n_b - apart) >= 2 * percent * (n_a + n_b)


def _similar(pairs: DataFrame, prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) that are similar: by sketches, by shared prefix tokens, then by all tokens."""
    def attach(pairs, table, *columns):
        for side in "ab":
            pairs = pairs.join(table.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return pairs
    common = lambda name: F.size(F.array_intersect(f"{name}_a", f"{name}_b"))
    close = attach(pairs, sets, "n", "sketch").where(
        _close(*[F.col(c) for c in ("n_a", "n_b", "sketch_a", "sketch_b")], percent)).select("a", "b")
    near = attach(close, prefixes, "n", "longer", "matches").where(
        common("longer") >= F.least("matches_a", "matches_b")).select("a", "b", "n_a", "n_b")
    return attach(near, sets, "tokens").withColumn("both", common("tokens")).where(
        100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def _classes(prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``component`` of all nodes that are similar to another, directly or through others.

    Every token has a list of the nodes with it in their prefix. In each round some
    members of each list, its leaders, are compared with all others and then leave it. A
    list is done when all that are left belong together. A family of near copies is
    joined after few leaders, so its pairs are never all made. Nor are pairs that can't be
    similar, given their sizes and how many of their tokens are in no other document. Long
    lists carry sketches too, as most of their pairs are ruled out only by these.
    """
    traits = ["node", "label", "n", "most", "sketch"]
    lists = checkpointed(prefixes.withColumn("label", F.col("node")).select(*traits[:4], F.explode("prefix").alias("token")))
    long = lists.groupBy("token").agg(F.count("*").alias("members")).where(F.col("members") > COMMON).select("token")
    long = checkpointed(lists.join(long, "token").join(sets.select("node", "sketch"), "node").select("token", "node", "sketch"))
    lists = lists.join(long, ["token", "node"], "left")
    possible = ((100 + percent) * F.least("most", "leader.most") >= percent * (F.col("n") + F.col("leader.n"))) & F.coalesce(
        _close(*[F.col(c) for c in ("n", "leader.n", "sketch", "leader.sketch")], percent), F.lit(True))
    links, number = None, 0
    classes = sets.select("node", F.col("node").alias("component")).limit(0)
    while True:
        open_lists = lists.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        lists = checkpointed(lists.join(open_lists.select("token"), "token", "left_semi"))
        if lists.isEmpty():
            return classes
        slot = F.pmod(F.xxhash64("node"), F.lit(GROWTH ** number))
        leaders = checkpointed(lists.groupBy("token", slot.alias("slot")).agg(
            F.min(F.struct(*traits)).alias("leader")).select("token", "leader"))
        pairs = lists.join(leaders, "token").where((F.col("label") != F.col("leader.label")) & possible).select(
            F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct()
        found = checkpointed(_similar(pairs, prefixes, sets, percent))
        lists = lists.join(leaders.select("token", "leader.node"), ["token", "node"], "left_anti")
        if not found.isEmpty():
            links = found if links is None else links.unionAll(found)
            classes = checkpointed(connected_components(links))
            lists = lists.drop("label").join(classes, "node", "left").select(
                "token", "node", F.coalesce("component", "node").alias("label"), *traits[2:])
        number += 1


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked when the distinct runs of ``words`` words that both have are at
    least ``percent`` % of those that either has. ``component_id`` is the smallest id reachable
    over links, the document's own included. A text with fewer words is one run; a null
    text, or one without words, has no runs and no links. Repeated rows repeat
    their result. Rows without an id link like others; their ``component_id`` is null where
    no linked row has an id. An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    read = checkpointed(rows.mapInArrow(_read_sets(words, False), LOW_SETS).withColumn("row", F.monotonically_increasing_id()))
    # Equal sets are one node, named after one of their rows.
    nodes = checkpointed(read.where("n > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")))

    own = read.join(_bounded(nodes.select(F.col("node").alias("row"))), "row", "left_semi").select(
        F.col("row").alias("node"), "doc_id", "digest", "n", "tokens")
    shared = _with_counts(own.select("node", F.explode("tokens").alias("token")), "shared")
    short = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    level = own.select("node", "doc_id", "digest", "n", F.size("tokens").cast("long").alias("seen")).join(shared, "node", "left")
    # A prefix of tokens that no other document has brings no candidates.
    level = checkpointed(level.where(F.col("seen") - F.greatest(F.coalesce(F.size("shared"), F.lit(0)), F.lit(0)) < short))
    first = checkpointed(level.withColumn("rest", F.lit(None).cast("array<struct<docs:long,token:long>>")).select(
        "node", "n", "seen", "shared", "rest").mapInArrow(_prefixes(percent, False), PREFIXES))

    wanted = checkpointed(level.select("node", "doc_id", "digest"))
    ids = _bounded(checkpointed(wanted.select(F.col("doc_id").alias("wanted_id")).distinct()))
    texts = rows.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    sets = checkpointed(texts.mapInArrow(_read_sets(words, True), SETS).select("digest", "n", "tokens", "sketch")
                        .join(_bounded(wanted.select("digest", "node")), "digest").dropDuplicates(["node"]).drop("digest"))

    undecided = level.join(first.where("prefix is null").select("node"), "node", "left_semi")
    high = sets.join(undecided.select("node"), "node", "left_semi").select("node", F.explode("tokens").alias("token")).where(
        F.col("token") >= LOW_HASHES - (1 << 63))
    second = undecided.join(_with_counts(high, "rest"), "node", "left").select("node", "n", "seen", "shared", "rest").mapInArrow(
        _prefixes(percent, True), PREFIXES)
    prefixes = checkpointed(first.where("prefix is not null").unionAll(second).where(F.size("prefix") > 0))

    roots = nodes.join(_classes(prefixes, sets, percent), "node", "left").select(
        "digest", "first_id", F.coalesce("component", "node").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = roots.join(smallest, "root").select("digest", "component_id")
    return read.join(found, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
