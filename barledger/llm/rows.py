"""Removing chosen rows from a table whose ids may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without(docs: DataFrame, dropped: DataFrame, **keys: Column) -> DataFrame:
    """``docs`` without the rows whose ``keys`` all equal those of a row of ``dropped``, all columns unchanged.

    Each key is an expression over ``docs`` and the name of a column of
    ``dropped``. Rows in which a key is null stay.
    """
    mark = "_" * (1 + max(map(len, docs.columns)))  # longer than every column name, so it clashes with none
    gone = dropped.select(*[F.col(k).alias(mark + k) for k in keys]).distinct()
    return (docs.withColumns({mark + k: key for k, key in keys.items()})
            .join(gone, [mark + k for k in keys], "left_anti").select(*docs.columns))
