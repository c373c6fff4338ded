"""Fixity audit of web archive replicas with Merkle trees.

Each record is hashed where it is stored.  The hashes of an archive file are combined over ordered ranges of offsets, the
ranges again in groups, up to one root per file.  Two replicas are compared root by root; only below differing nodes are
the children looked at, so an audit of intact files moves one hash per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planflow.llm.cuts import Cuts

RANGE_BYTES = 1 << 18
FAN_OUT = 16
PAGES_PER_FILE = 500


def archive_records(pages: DataFrame) -> DataFrame:
    """Pages as archive records: ``file``, ``offset``, ``record_id``, ``content`` (header and page, as bytes).

    Consecutive page ids share a file.  Null pages have an empty body; rows without an id are left out.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce("url", F.lit(""))),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)), F.lit("\r\n"),
    )
    records = pages.where("page_id is not null").select(
        F.format_string("pages-%08d.warc", F.floor(F.col("page_id") / PAGES_PER_FILE)).alias("file"),
        F.col("page_id").alias("record_id"),
        F.concat(F.encode(header, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("content"),
    )
    before = Window.partitionBy("file").orderBy("record_id").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum(F.octet_length("content")).over(before), F.lit(0)))


def _combined(*ordered: str) -> Column:
    """One hash over a node's children in their order."""
    children = F.array_sort(F.collect_list(F.struct(*ordered)))
    return F.sha2(F.to_json(children), 256)


def _levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Nodes (``file``, ``node``, ``hash``) of each level, from offset ranges up to one root per file."""
    levels = [leaves.groupBy("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(
        _combined("offset", "hash").alias("hash"))]
    for _ in range(height):
        levels.append(levels[-1].groupBy("file", F.floor(F.col("node") / FAN_OUT).alias("up")).agg(
            _combined("node", "hash").alias("hash")).withColumnRenamed("up", "node"))
    return levels


def _differing(ours: DataFrame, theirs: DataFrame, key: str) -> DataFrame:
    """``file``, ``key`` and both hashes where the replicas differ or one has nothing."""
    return ours.select("file", key, F.col("hash").alias("ours")).join(
        theirs.select("file", key, F.col("hash").alias("theirs")), ["file", key], "full"
    ).where("not (ours <=> theirs)")


def audit_replicas(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records that differ between two replicas: ``file``, ``offset``, ``finding`` (altered, missing or extra in theirs).

    Both have the columns ``file``, ``offset`` and ``content`` (bytes; null counts as empty); others are not read.  Records
    that repeat a file and offset with the same content count once.  Equal replicas, empty ones included, give no rows.
    """
    cuts = Cuts(ours.sparkSession, "fixity")
    leaves = [
        cuts.save(side.select("file", "offset", F.sha2(F.coalesce("content", F.lit(b"")), 256).alias("hash")).distinct())
        for side in (ours, theirs)
    ]
    last = leaves[0].union(leaves[1]).agg(F.max("offset")).first()[0] or 0
    height = 0
    while last // RANGE_BYTES // FAN_OUT ** height:
        height += 1
    trees = [_levels(side, height) for side in leaves]
    wrong = cuts.save(_differing(trees[0][height], trees[1][height], "node").select("file", "node"))
    for level in range(height - 1, -1, -1):
        below = [
            tree[level].withColumn("up", F.floor(F.col("node") / FAN_OUT)).join(
                wrong.select("file", F.col("node").alias("up")), ["file", "up"], "left_semi")
            for tree in trees
        ]
        wrong = cuts.save(_differing(*below, "node").select("file", "node"))
    records = [
        side.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(wrong, ["file", "node"], "left_semi")
        for side in leaves
    ]
    return _differing(*records, "offset").select(
        "file", "offset",
        F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("altered").alias("finding"),
    )
