"""Choosing labelled rows to learn from, the same rows on every run and cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(id_col: str | Column) -> Column:
    """Fold 0 to 4 of a row: CRC-32 of its id as text, modulo 5. A null id is in fold 0."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % FOLDS, F.lit(0))


def bounded_sample(rows: DataFrame, class_col: str, id_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, chosen by a hash of the id.

    Classes are counted first, then each class is thinned by one threshold on the
    hash, so no class is gathered or sorted. Classes with fewer rows are kept whole.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(class_col).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(class_col) == F.lit(value), F.lit(min(1.0, per_class / n))).otherwise(share)
    return rows.where(place < share)
