"""Bounded samples of labelled documents for training, and the held-out folds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document, from its id alone."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``text``, ``label`` (0 or 1) of at most ``per_class`` labelled documents of either class.

    The ids with the smallest hashes are taken, so the same tables always give the same sample.  Labels other than 0
    and 1, and labels without a document, are left out.
    """
    chosen = reduce(DataFrame.union, [
        labels.where((F.col(label) == value) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.lit(value).alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(per_class)
        for value in (0, 1)
    ])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id"  # at most 2 * per_class rows
    ).select("text", "label")
