"""Text quality as perplexity under a modified Kneser-Ney model of trusted text.

The model has letter n-grams up to four per language, with interpolated
probabilities. Counts, probabilities and back-off weights are tables that Spark
aggregates and joins. To score, documents are dealt into blocks; each block asks
for its own distinct n-grams, gets them by a join, and scores its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barledger.session import checkpointed

ORDER = 4
SYMBOLS = 1 << 16
DOCUMENTS_PER_BLOCK = 4000
FILTER_BITS = 1 << 26
QUANTILE = 0.98
UNKNOWN = "und"


@F.pandas_udf(T.BinaryType())
def packed(text: pd.Series) -> pd.Series:
    """Texts compressed one by one, which takes a good deal less of a shuffle than its own compression."""
    pack = zstandard.ZstdCompressor().compress
    return text.map(lambda t: pack(t.encode("utf-8", "surrogatepass")))


def unpacked(texts: pd.Series) -> Iterator[str]:
    """The texts that ``packed`` compressed, one at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(t).decode("utf-8", "surrogatepass") for t in texts)


def ngrams(text: str | None) -> np.ndarray:
    """Four-letter sequences of a text as 64-bit numbers, 16 bits a letter.

    The text is lower-cased, runs of white space are one space, and three spaces
    stand before it. Characters beyond the basic plane are one symbol.
    """
    letters = " ".join((text or "").lower().split())
    if not letters:
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(("   " + letters).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.minimum(codes, SYMBOLS - 1).astype(np.uint64)
    return codes[:-3] << np.uint64(48) | codes[1:-2] << np.uint64(32) | codes[2:-1] << np.uint64(16) | codes[3:]


def _suffix(size: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 16 * (size - 1)) - 1))


def deal(docs: DataFrame, documents: int) -> DataFrame:
    """Deals documents, their texts packed, into blocks; asking for n-grams and scoring share this one shuffle."""
    blocks = max(1, -(-documents // DOCUMENTS_PER_BLOCK))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))
    return docs.select("doc_id", "lang", packed("text").alias("text"), block.alias("block")).repartition(blocks, "block")


def select_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``lang`` and packed ``text`` of the documents whose ``doc_id`` is in ``ids``, which has each id once.

    The join shuffles texts, so a filter drops most others where they are read.
    It hashes ids to FILTER_BITS bits, at most 8 MB to broadcast however many ids
    there are; the more ids, the more other texts reach the join, which is exact.
    An inner join keeps this order: Spark would move a semi join below the filter.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    byte = F.expr("cast(conv(hex(substring(bits, cast(position div 8 as int) + 1, 1)), 16, 10) as int)")
    likely = docs.withColumns({"bucket": F.bitmap_bucket_number(place), "position": F.bitmap_bit_position(place)}).join(
        F.broadcast(bits), "bucket").where(F.getbit(byte, F.expr("cast(position % 8 as int)")) == 1)
    return likely.select("doc_id", "lang", packed("text").alias("text")).join(ids.hint("merge"), "doc_id").select("lang", "text")


def count_ngrams(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n`` over all whole texts whose ``doc_id`` is in ``trusted``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lang, texts in pdf.groupby("lang")["text"]:
                codes, distinct = pd.factorize(np.concatenate([ngrams(t) for t in unpacked(texts)]))
                yield pd.DataFrame({"lang": lang, "gram": distinct.view(np.int64), "n": np.bincount(codes, minlength=len(distinct))})

    return select_documents(docs, trusted).mapInPandas(
        count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``lang``, ``size``, ``gram``, ``p`` and ``backoff`` for all n-grams of 1 to ``order`` letters.

    ``p`` is interpolated with all shorter n-grams. ``backoff`` weighs the next
    shorter n-gram where this one is the context of an unseen one. Shorter
    n-grams count the distinct letters before them, as the method asks.
    """
    tables = {order: counts}
    for size in range(order - 1, 0, -1):
        tables[size] = tables[size + 1].groupBy("lang", _suffix(size + 1).alias("gram")).agg(F.count("*").alias("n"))
    out, lower = None, None
    for size in range(1, order + 1):
        table = tables[size]
        few = [F.sum((F.col("n") == k).cast("double")).alias(f"n{k}") for k in (1, 2, 3, 4)]
        # Discounts for counts of one, two and more; half a count where there are too few to tell.
        y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
        drop = lambda k: F.coalesce(F.when((F.col(f"n{k}") > 0) & (F.col(f"n{k + 1}") > 0), F.greatest(
            F.lit(0.05), k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}"))), F.lit(0.5))
        discounts = table.groupBy("lang").agg(*few).select("lang", *[drop(k).alias(f"d{k}") for k in (1, 2, 3)])
        off = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        table = table.join(discounts, "lang").select(
            "lang", "gram", "n", off.alias("off"), F.shiftrightunsigned("gram", 16).alias("context"))
        contexts = table.groupBy("lang", "context").agg(
            F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("backoff"))
        table = table.join(contexts, ["lang", "context"]).select(
            "lang", "gram", _suffix(size).alias("suffix"), ((F.col("n") - F.col("off")) / F.col("total")).alias("own"), "backoff")
        if lower is None:
            table = table.select("lang", "gram", (F.col("own") + F.col("backoff") / SYMBOLS).alias("p"))
        else:
            table = table.join(lower.withColumnRenamed("gram", "suffix"), ["lang", "suffix"]).select(
                "lang", "gram", (F.col("own") + F.col("backoff") * F.col("p")).alias("p"))
        lower = checkpointed(table)  # read twice below; else each level would repeat all those before it
        rows = lower.select("lang", F.lit(size).alias("size"), "gram", "p", F.lit(None).cast("double").alias("backoff")).unionByName(
            contexts.select("lang", F.lit(size - 1).alias("size"), F.col("context").alias("gram"),
                            F.lit(None).cast("double").alias("p"), "backoff"))
        out = rows if out is None else out.unionByName(rows)
    return out.groupBy("lang", "size", "gram").agg(F.max("p").alias("p"), F.max("backoff").alias("backoff"))


def _needed(grams: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """All n-grams that may be looked up for some distinct four-letter ones, sorted, as that compresses better."""
    yield ORDER, grams
    for size in range(ORDER - 1, -1, -1):
        mask = np.uint64((1 << 16 * (size + 1)) - 1)
        tail = pd.unique(grams & mask)  # one letter more than size
        yield size, np.unique(np.concatenate([tail >> np.uint64(16), tail & np.uint64((1 << 16 * size) - 1)]))


def log_probabilities(grams: np.ndarray, model: pd.DataFrame) -> np.ndarray:
    """Natural logarithm of each n-gram's probability, backing off where it is unseen."""
    p, weight, done = np.full(len(grams), 1.0 / SYMBOLS), np.ones(len(grams)), np.zeros(len(grams), bool)
    tables = {size: t.drop_duplicates("gram").set_index("gram") for size, t in model.groupby("size")}
    for size in range(ORDER, 0, -1):
        keys = (grams & np.uint64((1 << 16 * size) - 1)).view(np.int64)
        if size in tables:
            found = tables[size]["p"].reindex(keys).to_numpy()
            hit = ~done & ~np.isnan(found)
            p[hit], done = found[hit], done | hit
        if size - 1 in tables:
            context = (keys.view(np.uint64) >> np.uint64(16)).view(np.int64)
            off = tables[size - 1]["backoff"].reindex(context).to_numpy()
            weight[~done] *= np.nan_to_num(off, nan=1.0)[~done]
    return np.log(p * weight)


def perplexity(dealt: DataFrame, model: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``n_letters`` and ``perplexity`` per letter (null for a text without any)."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for (block, lang), texts in pdf.groupby(["block", "lang"])["text"]:
                grams = np.unique(np.concatenate([pd.unique(ngrams(t)) for t in unpacked(texts)]))
                for size, some in _needed(grams):
                    yield pd.DataFrame({"block": block, "lang": lang, "size": size, "gram": some.view(np.int64)})

    def score(pdf: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = []
        for lang, own in pdf.groupby("lang"):
            model = known[known["lang"] == lang]
            grams = [ngrams(t) for t in unpacked(own["text"])]
            sizes = np.array([len(g) for g in grams])
            codes, distinct = pd.factorize(np.concatenate(grams))
            logs = log_probabilities(distinct, model)[codes]
            total = np.bincount(np.repeat(np.arange(len(own)), sizes), logs, len(own))
            value = np.where(sizes > 0, np.exp(-total / np.maximum(sizes, 1)), np.nan)
            out.append(pd.DataFrame({"doc_id": own["doc_id"].astype("Int64"), "lang": lang, "n_letters": sizes,
                                     "perplexity": pd.array(value, "Float64")}))
        out = pd.concat(out) if out else pd.DataFrame(columns=["doc_id", "lang", "n_letters", "perplexity"])
        return out.astype({"lang": object})

    known = dealt.mapInPandas(ask, "block long, lang string, size int, gram long").join(
        model, ["lang", "size", "gram"]).select("block", "lang", "size", "gram", "p", "backoff")
    scored = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        score, "doc_id long, lang string, n_letters long, perplexity double")
    return scored.withColumn("perplexity", F.nanvl("perplexity", F.lit(None).cast("double")))


def text_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 quantile: float = QUANTILE) -> DataFrame:
    """Which documents read like trusted text of their language.

    One row per document: ``doc_id``, ``lang``, ``n_letters``, ``perplexity``,
    ``threshold`` (the ``quantile`` of all documents' perplexities in ``trusted``
    ids' language) and ``kept``. ``trusted`` has the ids of trusted documents; the
    model counts every one of them. Null languages are one language of their own.
    Texts without letters aren't kept. A language without trusted text has no
    threshold, and its documents are kept. Repeated rows repeat their result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"))
    ids = trusted.select(F.col(id_col).cast("long").alias("doc_id")).distinct()
    model = checkpointed(kneser_ney(checkpointed(count_ngrams(rows, ids))))
    scored = checkpointed(perplexity(deal(rows, docs.count()), model))
    limits = scored.join(ids, "doc_id", "left_semi").groupBy("lang").agg(
        F.percentile_approx("perplexity", quantile, 10_000).alias("threshold"))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return scored.join(limits, "lang", "left").select(
        "doc_id", "lang", "n_letters", "perplexity", "threshold", kept.alias("kept"))
