"""Near-duplicate detection with SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.llm.components import connected_components
from barledger.llm.rows import without
from barledger.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
LEAF = 16
PAIRS_AT_ONCE = 1 << 14


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 when it is set in over half the shingle hashes.

    Words are split at ASCII white space after lower-casing A-Z; shingles are
    ``words`` words joined by a space, repeats included. A shorter text is one
    shingle; a text without words (or null) has fingerprint zero.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()
    last = min(words, len(parts)) - 1
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, np.int64)
    n = len(parts) - last
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in
                           zip(starts[at:min(n, at + (1 << 16))], ends[at + last:])], dtype=">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of ``text`` as a signed 64-bit number."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))
    return fingerprints(text)


def block_masks(max_bits: int) -> list[int]:
    """Bit masks such that two fingerprints within ``max_bits`` agree on all bits of at least one.

    The 64 bits are cut into ``max_bits + 2`` blocks. That many differing bits
    leave two blocks untouched, so each mask covers two blocks.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def gray_rank(fp: Column) -> Column:
    """Place of a fingerprint in the reflected Gray sequence, as a number that sorts like it."""
    for shift in (1, 2, 4, 8, 16, 32):
        fp = fp.bitwiseXOR(F.shiftrightunsigned(fp, shift))
    return fp.bitwiseXOR(F.lit(-(1 << 63)))


def _union(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the classes of each pair; a label is the smallest position of its class."""
    while len(a):
        ra, rb = labels[a], labels[b]
        apart = ra != rb
        if not apart.any():
            break
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(labels, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels = up
    return labels


class GrayIndex:
    """A tree over fingerprints in Gray order.

    Neighbours in Gray order share most bits. Each node keeps the mask of bits
    that all its fingerprints share and their values; bits shared higher up are
    counted there once, and the differences add up on the way down.
    """

    def __init__(self, fps: np.ndarray):
        self.fps = fps
        self.levels = []
        both, either = fps, fps
        while len(both) > 1 or not self.levels:
            at = np.arange(0, len(both), LEAF)
            both, either = np.bitwise_and.reduceat(both, at), np.bitwise_or.reduceat(either, at)
            self.levels.append((both | ~either, both))

    def classes(self, max_bits: int) -> np.ndarray:
        """For each fingerprint the smallest position it is linked to, directly or through others."""
        labels = np.arange(len(self.fps))
        top = len(self.levels) - 1
        none = np.zeros(1, np.int64)
        stack = [(top, none, none, none.copy(), np.zeros(1, np.uint64))]
        while stack:
            level, a, b, apart, seen = stack.pop()
            if len(a) > PAIRS_AT_ONCE:
                stack += [(level, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE], apart[i:i + PAIRS_AT_ONCE],
                           seen[i:i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
                continue
            masks, values = self.levels[level]
            shared = masks[a] & masks[b]
            apart = apart + np.bitwise_count((values[a] ^ values[b]) & shared & ~seen)
            near = apart <= max_bits
            size = LEAF ** (level + 1)
            if top:
                # Groups that are one class already have no link to add.
                near &= ~self._joined(labels, a, b, size)
            a, b, apart, shared = a[near], b[near], apart[near], shared[near]
            if not len(a):
                continue
            below = len(self.levels[level - 1][0]) if level else len(self.fps)
            i, j = np.divmod(np.arange(LEAF * LEAF), LEAF)
            left, right = (a[:, None] * LEAF + i).ravel(), (b[:, None] * LEAF + j).ravel()
            real = (left < below) & (right < below) & ((left < right) if not level else (left <= right))
            left, right = left[real], right[real]
            if level:
                stack.append((level - 1, left, right, np.repeat(apart, LEAF * LEAF)[real],
                              np.repeat(shared, LEAF * LEAF)[real]))
            else:
                hit = np.bitwise_count(self.fps[left] ^ self.fps[right]) <= max_bits
                labels = _union(labels, left[hit], right[hit])
        return labels

    def _joined(self, labels: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        at = np.arange(0, len(labels), size)
        low, high = np.minimum.reduceat(labels, at), np.maximum.reduceat(labels, at)
        return (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])


def _bucket_links(keys: np.ndarray, fps: np.ndarray, nodes: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links that join each class of near fingerprints within each bucket, one per member but the first."""
    labels = np.arange(len(fps))
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(fps)))
    bucket = np.repeat(np.arange(len(starts)), sizes)
    small = sizes <= LEAF
    for step in range(1, LEAF):  # buckets of one leaf, all at once
        a = np.flatnonzero((bucket[step:] == bucket[:-step]) & small[bucket[step:]]) if step < len(fps) else []
        if not len(a):
            break
        a = a[np.bitwise_count(fps[a] ^ fps[a + step]) <= max_bits]
        labels = _union(labels, a, a + step)
    for at, n in zip(starts[~small], sizes[~small]):
        labels[at:at + n] = at + GrayIndex(fps[at:at + n]).classes(max_bits)
    linked = labels != np.arange(len(fps))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]})


def near_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``fps`` holds each distinct fingerprint once, with its ``node``. Every
    fingerprint goes to one bucket per mask of ``block_masks``; each bucket is
    searched through its own tree. Links join classes and aren't all pairs, so a
    family of n near copies gives about n links per mask.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(max_bits)]
    keyed = fps.select("fp", "node", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(masks)])).alias("at")).select("at.mask", "at.key", "fp", "node")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for pdf in batches:
            rest = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
            ids = rest["key"].to_numpy() * 31 + rest["mask"].to_numpy()
            done = np.flatnonzero(ids != ids[-1])
            if len(done):
                yield links(rest.iloc[:done[-1] + 1])
                rest = rest.iloc[done[-1] + 1:]
        if rest is not None and len(rest):
            yield links(rest)

    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["key"].to_numpy() * 31 + pdf["mask"].to_numpy()
        return _bucket_links(ids, pdf["fp"].to_numpy().view(np.uint64), pdf["node"].to_numpy(), max_bits)

    return (keyed.repartition("mask", "key").sortWithinPartitions("mask", "key", gray_rank(F.col("fp")))
            .mapInPandas(search, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` (signed 64-bit fingerprint), ``component_id``, ``text_hash``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, also over
    rows without an id, or null where no linked row has an id. Null and empty
    texts have fingerprint zero and link like any other. Repeated rows repeat
    their result, and rows that share an id but not the text are linked apart;
    ``text_hash`` tells them apart. Other columns are ignored.
    """
    prints = checkpointed(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                      F.xxhash64(text_col).alias("text_hash"),
                                      fingerprint_column(F.col(text_col), words).alias("fp")))
    # Fingerprints are the nodes: an id may stand on several texts, or on none.
    nodes = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(nodes.select("fp", F.col("fp").alias("node")), max_bits))
    classes = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root"))
    first = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(classes.join(first, "root"), "fp").select("doc_id", "fp", "component_id", "text_hash")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the one with the smallest id.

    All columns are unchanged. Rows that share an id but not the text are judged
    apart. Rows without an id stay, and so do near copies that share the smallest id.
    """
    found = near_duplicates(docs, id_col, text_col, words, max_bits).where("doc_id <> component_id")
    return without(docs, found, doc_id=F.col(id_col).cast("long"), text_hash=F.xxhash64(text_col))
