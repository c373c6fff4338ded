"""Exact duplicates by merging runs of text digests in a tree.

Each input partition is a run of (digest, kept id, count), sorted by digest.  Runs are merged ``FAN_IN`` at a time, round by
round, until one is left.  Merging reads sorted entries one after the other: neighbours whose digest and length agree become
one entry that keeps the winning id and the count.  A text with many copies thus costs one entry per run, not one per copy,
and a run of any size needs only the memory of a sort that can spill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planflow.llm.cuts import Cuts

FAN_IN = 16
ROUNDS = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def merge_runs(digests: DataFrame, keep: str = "smallest") -> DataFrame:
    """``digest``, ``n_bytes``, ``keep_id``, ``group_size`` of each distinct text.

    Entries count as equal only if both the SHA-256 digest and the length agree.
    """
    winner = {"smallest": F.min, "largest": F.max}[keep]
    runs = digests.select(
        "digest", "n_bytes", F.lit(1).cast("long").alias("group_size"),
        F.when(F.col("id").isNotNull(), F.struct("id")).alias("kept"),  # Spark merges structs by sorting, not by hashing
        (F.spark_partition_id() % FAN_IN ** ROUNDS).alias("run"),
    )
    for _ in range(ROUNDS):
        runs = runs.groupBy((F.col("run") / FAN_IN).cast("int").alias("run"), "digest", "n_bytes").agg(
            winner("kept").alias("kept"), F.sum("group_size").alias("group_size")
        )
    return runs.select("digest", "n_bytes", F.col("kept.id").alias("keep_id"), "group_size")


def exact_duplicates(
    docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty.  Of equal texts the
    ``smallest`` or ``largest`` id stays.  Repeated rows count as members of their group, and all rows with the id
    that stays are kept; a row without an id is kept only if no row of its group has one.  Other columns are not read.
    """
    text = normalised(F.col(text_col))
    digests = Cuts(docs.sparkSession, "exact-duplicates").save(docs.select(
        F.col(id_col).alias("id"), text.alias("text"),
    ).select("id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes")))
    return digests.join(merge_runs(digests, keep), ["digest", "n_bytes"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates_query(spark, sf_dir: str) -> DataFrame:
    """Exact duplicates of all documents; the largest id of equal texts stays."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep="largest")
