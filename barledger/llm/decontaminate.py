"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in segments of some thousand documents. A segment holds,
for each of its terms, the positions of the term in all its documents. Test
passages are found by intersecting the position lists of their terms, each
shifted by the term's place in the passage, starting with the rarest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barledger.llm.rows import without
from barledger.session import work_dir

WINDOW_WORDS = 13
MIN_SHARE = 0.05
SLOP = 1
SEGMENT_BYTES = 6_000_000
BLOCK_WORDS = 200_000
CANDIDATES_AT_ONCE = 1 << 20
# Positions left free between documents, so that no passage spans two.
GAP = 16

POSTINGS = "segment long, term string, gaps array<int>, doc_ids array<long>, doc_words array<int>"
_POSTINGS_ARROW = pa.schema([("segment", pa.int64()), ("term", pa.string()), ("gaps", pa.list_(pa.int32())),
                             ("doc_ids", pa.list_(pa.int64())), ("doc_words", pa.list_(pa.int32()))])

# Lower-cases A-Z; every other ASCII character that is no letter or digit separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8: runs of ASCII letters (lower-cased), digits and all non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _doc_starts(doc_words: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(doc_words.astype(np.int64) + GAP)[:-1]))


def _segment(number: int, ids: list, words: list[bytes], counts: list[int]) -> Iterator[pa.RecordBatch]:
    doc_words = np.array(counts, np.int32)
    directory = [pa.array([number], pa.int64()), pa.array([None], pa.string()), pa.array([None], pa.list_(pa.int32())),
                 pa.array([ids], pa.list_(pa.int64())), pa.array([doc_words], pa.list_(pa.int32()))]
    yield pa.RecordBatch.from_arrays(directory, schema=_POSTINGS_ARROW)
    if not words:
        return
    coded = pa.array(words, pa.binary()).dictionary_encode()
    codes = coded.indices.to_numpy()
    places = np.arange(len(words)) + np.repeat(np.arange(len(counts)) * GAP, doc_words)
    order = np.argsort(codes, kind="stable")
    places = places[order]
    ends = np.cumsum(np.bincount(codes))
    starts = np.concatenate(([0], ends[:-1]))
    gaps = np.diff(places, prepend=0)
    gaps[starts] = places[starts]
    n = len(starts)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.full(n, number)), coded.dictionary.cast(pa.string()),
        pa.ListArray.from_arrays(pa.array(np.append(starts, len(words)), pa.int32()), pa.array(gaps, pa.int32())),
        pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int32()))], schema=_POSTINGS_ARROW)


def build_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes the positional index of all whole texts to ``folder`` (shared by the cluster) and returns it.

    A row per segment and term holds the term's first position and the gaps to
    the next ones. A row without a term lists the segment's documents and their
    word counts. Null texts have no words.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, words, counts, size = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                found = words_of(text.as_py())
                ids.append(doc.as_py())
                counts.append(len(found))
                words += found
                size += sum(map(len, found)) + 64
                if size >= SEGMENT_BYTES:
                    yield from _segment(number, ids, words, counts)
                    number, ids, words, counts, size = number + 1, [], [], [], 0
        if ids:
            yield from _segment(number, ids, words, counts)

    docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(index, POSTINGS).write.parquet(folder)
    return docs.sparkSession.read.schema(POSTINGS).parquet(folder)


class Passages:
    """Windows of consecutive words of test items, coded by a vocabulary of their terms."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.terms: dict[bytes, int] = {}
        by_length: dict[int, tuple[list, list]] = {}
        for item, text in items:
            codes = [self.terms.setdefault(w, len(self.terms)) for w in words_of(text)]
            if codes:
                size = min(window, len(codes))
                owners, rows = by_length.setdefault(size, ([], []))
                for at in range(len(codes) - size + 1):
                    owners.append(item)
                    rows.append(codes[at:at + size])
        self.groups = [(np.array(owners, object), np.array(rows, np.int64)) for owners, rows in by_length.values()]

    def find(self, keys: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
        """Owners, start positions, length and exactness of all windows found in one segment.

        ``keys`` are sorted numbers of term and position (term in the high half).
        A window is found where every term is within ``slop`` positions of its
        place; it is exact where all are in place.
        """
        edges = np.searchsorted(keys, np.arange(len(self.terms) + 1) << 32)
        counts = np.diff(edges)
        for owners, rows in self.groups:
            order = np.argsort(counts[rows], axis=1, kind="stable")  # rarest first
            terms = np.take_along_axis(rows, order, axis=1)
            present = np.flatnonzero(counts[terms[:, 0]])
            amounts = np.cumsum(counts[terms[present, 0]])
            cuts = np.searchsorted(amounts, np.arange(0, amounts[-1] if len(amounts) else 0, CANDIDATES_AT_ONCE))
            for some in np.split(present, np.unique(cuts)[1:]):
                many = counts[terms[some, 0]]
                window = np.repeat(some, many)
                within = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
                start = (keys[edges[terms[window, 0]] + within] & 0xFFFFFFFF) - order[window, 0]
                exact = np.ones(len(window), bool)
                for k in range(1, rows.shape[1]):
                    wanted = (terms[window, k] << 32) + np.maximum(start + order[window, k], 0)
                    low = np.minimum(np.searchsorted(keys, wanted - slop), len(keys) - 1)
                    near = np.abs(keys[low] - wanted) <= slop
                    hit = keys[low] == wanted
                    if slop:
                        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                        hit = keys[at] == wanted
                    window, start, exact = window[near], start[near], (exact & hit)[near]
                yield owners[window], start, rows.shape[1], exact


MATCHES = "segment long, place int, item string, first long, last long, exact boolean"


def search_index(index: DataFrame, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS,
                 slop: int = SLOP) -> DataFrame:
    """All phrase and proximity matches of a block of test items, one row per run of matching windows.

    ``place`` numbers the document in its segment; ``first`` and ``last`` are the
    run's first and last word in it. ``exact`` marks phrase matches; the others
    have every word within ``slop`` positions of its place.
    """
    spark = index.sparkSession
    passages = Passages(items, window)
    shared = spark.sparkContext.broadcast(passages)
    vocabulary = spark.createDataFrame([(w.decode("utf-8", "replace"), i) for w, i in passages.terms.items()],
                                       "term string, code int")
    listed = index.where("term is not null").join(F.broadcast(vocabulary), "term").select(
        "segment", "code", "gaps", F.lit(None).cast("array<int>").alias("doc_words"))
    directory = index.where("term is null").select("segment", F.lit(-1).alias("code"), "gaps", "doc_words")

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("code")
        doc_words = np.asarray(pdf["doc_words"].iloc[0])
        starts = _doc_starts(doc_words)
        keys = [(int(code) << 32) + np.cumsum(gaps, dtype=np.int64)
                for code, gaps in zip(pdf["code"].iloc[1:], pdf["gaps"].iloc[1:])]
        found = []
        for owners, start, size, exact in shared.value.find(np.concatenate(keys), slop) if keys else ():
            place = np.searchsorted(starts, start, side="right") - 1
            first = start - starts[place]
            inside = (place >= 0) & (first >= 0) & (first + size <= doc_words[place])
            found.append(pd.DataFrame({"place": place, "item": owners, "first": first, "last": first + size - 1,
                                       "exact": exact})[inside])
        out = pd.concat(found) if found else pd.DataFrame(columns=["place", "item", "first", "last", "exact"])
        out = out.sort_values(["exact", "place", "item", "first"], ignore_index=True)
        same = (out[["exact", "place", "item"]].eq(out[["exact", "place", "item"]].shift())
                | out[["exact", "place", "item"]].isna()).all(axis=1) & (out["first"] <= out["last"].shift() + 1)
        runs = out.groupby((~same).cumsum()).agg(
            {"place": "first", "item": "first", "first": "min", "last": "max", "exact": "first"})
        return runs.assign(segment=pdf["segment"].iloc[0])[["segment", "place", "item", "first", "last", "exact"]]

    return listed.unionByName(directory).groupBy("segment").applyInPandas(search, MATCHES)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_words: int) -> Iterator[list]:
    """The test items in lists of at most ``block_words`` words (or one item)."""
    block, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), text_col).distinct()
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(words_of(text))
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                       min_share: float = MIN_SHARE, slop: int = SLOP, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document is benchmark text.

    One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside an exact
    match of a window), ``items`` (ids of items with exact matches, sorted as
    text), ``near_items`` (items with proximity matches only) and
    ``contaminated`` (some word hit, and at least ``min_share`` of all words).

    A window is ``window`` consecutive words of an item; a shorter item is one
    window. Texts that are null or have no words hit nothing. Items without an
    id count towards ``n_hit`` only. Repeated documents repeat their row. The
    benchmark is searched in blocks of bounded size, each against all segments.
    """
    spark: SparkSession = docs.sparkSession
    index = build_index(docs, work_dir(spark, "postings"), id_col, text_col)
    listing = index.where("term is null").select(
        "segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("place", "doc")).select(
        "segment", "place", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.doc_words").cast("long").alias("n_words"))
    found = None
    for block in _blocks(benchmark, item_col, item_text_col, block_words):
        part = search_index(index, block, window, slop)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], MATCHES)
    # Words covered by several runs count once: each adds what lies past all runs before it.
    before = Window.partitionBy("segment", "place").orderBy("first", "last").rowsBetween(
        Window.unboundedPreceding, -1)
    past = F.coalesce(F.max(F.when(F.col("exact"), F.col("last"))).over(before), F.lit(-1))
    hits = found.withColumn("new", F.when(F.col("exact"), F.greatest(
        F.lit(0), F.col("last") - F.greatest(past + 1, F.col("first")) + 1)).otherwise(0))
    per_doc = hits.groupBy("segment", "place").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.collect_set(F.when(~F.col("exact"), F.col("item"))).alias("near"))
    none = F.array().cast("array<string>")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return listing.join(per_doc, ["segment", "place"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.array_sort(F.coalesce(F.array_except("near", "items"), none)).alias("near_items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(min_share).cast("decimal(9,6)"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the contaminated ones, all columns unchanged.

    Rows are told apart by id and text, so a clean text stays where its id
    repeats, and a contaminated one goes where it has no id.
    """
    row = F.xxhash64(id_col, text_col)
    keyed = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    found = find_contamination(keyed, benchmark, "row", **options).where("contaminated")
    return without(docs, found, doc_id=row)
