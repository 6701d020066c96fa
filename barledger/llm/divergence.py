"""Where the vocabulary of a source departs from that of its language.

Terms are counted once per source and language; everything after that works on
the counts alone, and only on terms that occur.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.session import checkpointed

# ASCII control characters, digits and punctuation part terms; A-Z become a-z; all other bytes stay.
_SEPARATORS = bytes(b for b in range(128) if chr(b) not in string.ascii_letters)
TERM_TABLE = bytes.maketrans(_SEPARATORS + string.ascii_uppercase.encode(),
                             b" " * len(_SEPARATORS) + string.ascii_lowercase.encode())

SCALE = 1_000_000_000
ENTRIES_AT_ONCE = 200_000

COUNTS = "lang string, source string, term binary, docs long, n long"


def terms_of(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    return Counter(text.translate(TERM_TABLE).split())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the terms of a task's documents; passes sums on whenever they grow large."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)

    def flush():
        for (lang, source), found in counts.items():
            terms = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.binary()), pa.array([docs[lang, source][t] for t in terms], pa.int64()),
                 pa.array(found.values(), pa.int64())], names=["lang", "source", "term", "docs", "n"])
        docs.clear()
        counts.clear()

    entries = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            found = terms_of(text)
            key = lang, source
            entries -= len(counts[key])
            docs[key].update(found.keys())
            counts[key].update(found)
            entries += len(counts[key])
            if entries > ENTRIES_AT_ONCE:
                yield from flush()
                entries = 0
    yield from flush()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, at least 1; exact for any count."""
    whole = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * whole(n + 1), whole(total + terms)) + 1


def _excess(p: Column, q: Column) -> Column:
    """Squared difference of two shares relative to the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compares each source with the other sources of its language, and with the language as a whole.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` the
    item is another source of the language and the value their distance, summed over the
    terms that at least ``min_docs`` documents of the language hold. In part ``term`` the
    items are the ``top_terms`` terms that the source uses more than its language does. Ranks
    start at 1 with the highest value; ties go by item.

    Null texts, languages and sources count as empty. Repeated rows count each time. A
    source without terms is compared like any other; one alone in its language has no
    pairs. An empty table gives an empty result; other columns are ignored.
    """
    text_of = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(text_of(lang_col).alias("lang"), text_of(source_col).alias("source"),
                       text_of(text_col).cast("binary").alias("text"))
    found = checkpointed(rows.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n")))
    kept = checkpointed(found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
                        .where(F.col("docs") >= min_docs).drop("docs"))
    counts = checkpointed(found.drop("docs").join(kept, ["lang", "term"]))

    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = checkpointed(
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .na.fill(0, ["terms", "lang_total", "total"])
        .withColumn("unseen", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))))
    shares = counts.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, found: found.withColumn("rank", F.row_number().over(by_value)).select(
        "lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), "rank")

    typical = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = shares.withColumn("q", typical).where("p > q").select(
        "lang", "source", F.col("term").cast("string").alias("item"), _excess(F.col("p"), F.col("q")).alias("value"))
    return ranked("pair", _pair_distances(sources, shares)).unionByName(
        ranked("term", terms).where(F.col("rank") <= top_terms))


def _pair_distances(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """``value`` of every source and other source (``item``) of a language, summed over all its terms.

    Most terms are missing from most sources, and a missing term has the same share
    throughout a source. So every pair starts as if both lacked all terms, and is then
    corrected for the terms of either source, grouped by count, and for those in both.
    """
    one = sources.select("lang", "source", "terms", F.col("unseen").alias("p0"))
    other = sources.select("lang", F.col("source").alias("item"), F.col("unseen").alias("q0"))
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "p0", "q0"))
    differ = F.col("source") != F.col("item")

    pairs = one.join(other, "lang").where(differ)
    neither = pairs.select("lang", "source", "item", F.when(F.col("terms") > 0, F.col("terms") * _excess(p0, q0))
                           .otherwise(0).alias("value"))

    alike = checkpointed(shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"), F.first("unseen").alias("own")))
    first = alike.withColumnRenamed("own", "p0").join(other, "lang").where(differ).select(
        "lang", "source", "item", (F.col("times") * (_excess(p, q0) - _excess(p0, q0))).alias("value"))
    second = alike.select("lang", F.col("source").alias("item"), p.alias("q"), "times", F.col("own").alias("q0")).join(
        one, "lang").where(differ).select(
        "lang", "source", "item", (F.col("times") * (_excess(p0, q) - _excess(p0, q0))).alias("value"))

    mine = shares.select("lang", "term", "source", "p", F.col("unseen").alias("p0"))
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("unseen").alias("q0"))
    both = mine.join(theirs, ["lang", "term"]).where(differ).select(
        "lang", "source", "item", (_excess(p, q) - _excess(p, q0) - _excess(p0, q) + _excess(p0, q0)).alias("value"))
    parts = neither.unionByName(first).unionByName(second).unionByName(both)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
