"""Exact de-duplication by progressive refinement.

Documents are grouped by length, then by a hash of their first characters, and
only documents that still share a group have their whole text hashed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.llm.rows import without
from barledger.session import checkpointed

PREFIX_CHARS = 256


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    The hash is null where length or prefix already told a text from all others.
    Texts are equal when every byte is; a null text counts as empty. Of equal
    texts the largest id stays. Rows that repeat an id and its text stay or go
    together. Rows without an id go when an equal text has an id, and stay
    otherwise. An empty table gives an empty result; other columns are ignored.

    A length or prefix that occurs once settles its document without another
    look at it: the group's only id is already in the aggregate. The aggregates
    combine on the map side, so a text that holds a third of all rows shuffles
    one row per task. Joins back to such groups are left to adaptive execution,
    which splits them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"), F.octet_length(text).alias("_length"))

    by_length = rows.groupBy("_length").agg(F.count("*").alias("_n"), F.max("doc_id").alias("doc_id"))
    shared_length = by_length.where("_n > 1").select("_length")

    prefix = F.xxhash64(F.substring("_text", 1, prefix_chars)).alias("_prefix")
    # An inner join with distinct lengths: a semi-join would be moved below the hash and shuffle the texts.
    by_prefix = (rows.select("doc_id", "_length", prefix).join(shared_length, "_length")
                 .groupBy("_length", "_prefix").agg(F.count("*").alias("_n"), F.max("doc_id").alias("doc_id")))
    shared_prefix = by_prefix.where("_n > 1").select("_length", "_prefix")

    # Ids and hashes are stored, so that the texts are shuffled once for both uses below.
    hashed = checkpointed(rows.select("doc_id", "_length", prefix, "_text")
                          .join(shared_prefix, ["_length", "_prefix"], "left_semi")
                          .select("doc_id", F.sha2("_text", 256).alias("text_sha256")))
    groups = hashed.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    compared = hashed.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

    settled = by_length.where("_n = 1").select("doc_id").unionAll(by_prefix.where("_n = 1").select("doc_id")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        F.lit(None).cast("string").alias("text_sha256"))
    return settled.unionByName(compared)


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``exact_duplicates`` with the SHA-256 of every text, also of those that have no copy.

    Each row of ``docs`` gives one row, also where ids repeat or are missing.
    """
    copies = exact_duplicates(docs, id_col, text_col).where("group_size > 1").select(
        "text_sha256", "keep_id", "group_size").distinct()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(copies, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``exact_duplicates`` drops, all columns unchanged.

    Rows that share an id but not the text are judged apart. Rows without an id stay.
    """
    return without(docs, exact_duplicates(docs, id_col, text_col).where("not kept"),
                   doc_id=F.col(id_col), text_sha256=F.sha2(F.coalesce(text_col, F.lit("")), 256))
