"""Document fingerprints: sketches of the shingle hashes below a fixed threshold.

A sketch keeps every shingle hash in the lowest ``1 / KEPT_ONE_OF`` of the hash range, so sketches of documents of any
size can be merged and compared hash by hash.  Short texts would be left with next to nothing; a sketch therefore holds
at least the ``LEAST_KEPT`` smallest hashes.  Two sketches are compared below the bound up to which both are complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planflow.llm.cuts import Cuts

SHINGLE_WORDS = 5
KEPT_ONE_OF = 16
LEAST_KEPT = 48
THRESHOLD = -(1 << 63) + (1 << 64) // KEPT_ONE_OF


def with_sketch(texts: DataFrame, text_col: str, name: str) -> DataFrame:
    """``texts`` with the sketch of a text column: ascending hashes of its distinct runs of five words.

    A shorter text is one run.  Words and hashes are columns of their own on the way, so that each is computed once and
    not again for every element.
    """
    at = F.sequence(F.lit(1), F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.lit(1)))
    below = F.filter("_hashes", lambda h: h < THRESHOLD)
    return (
        texts.withColumn("_words", F.split(text_col, r"\s+"))
        .withColumn("_hashes", F.array_distinct(F.transform(at, lambda i: F.xxhash64(F.slice("_words", i, SHINGLE_WORDS)))))
        .withColumn("_below", below)
        .withColumn(name, F.when(F.size("_below") >= LEAST_KEPT, F.array_sort("_below")).otherwise(
            F.slice(F.array_sort("_hashes"), 1, LEAST_KEPT)))
        .drop("_words", "_hashes", "_below")
    )


def _complete_to(kept: Column) -> Column:
    """The greatest value up to which a sketch has every hash of its text."""
    return F.when(F.size(kept) < LEAST_KEPT, F.lit((1 << 63) - 1)).otherwise(
        F.greatest(F.element_at(kept, -1), F.lit(THRESHOLD - 1))
    )


def _comparable(a: Column, b: Column) -> tuple[Column, Column]:
    bound = F.least(_complete_to(a), _complete_to(b))
    return F.filter(a, lambda h: h <= bound), F.filter(b, lambda h: h <= bound)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the two texts' shingles that both have (0 to 1)."""
    a, b = _comparable(a, b)
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; null if the sketches have none to compare."""
    a, b = _comparable(a, b)
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles together: what both sketches have of them up to the bound that both are complete to."""
    bound = F.least(_complete_to(a), _complete_to(b))
    return F.array_sort(F.filter(F.array_union(a, b), lambda h: h <= bound))


def as_text(kept: Column) -> Column:
    """A sketch as 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Document id and ``sketch`` (array of hashes) of every row; null texts count as empty, and all empty texts are alike."""
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return with_sketch(texts, "_text", "sketch").drop("_text")


def next_ids(ids: DataFrame, cuts: Cuts) -> DataFrame:
    """Each row of ``ids`` (column ``id``) with ``next_id``, the next greater id; the first id follows the last.

    Rows are sorted in ranges; only the first id of each range crosses from one to the next.
    """
    ranges = cuts.save(ids.repartitionByRange("id").withColumn("range", F.spark_partition_id()))
    every = Window.orderBy("range")  # one row per range
    firsts = ranges.groupBy("range").agg(F.min("id").alias("first")).select(
        "range",
        F.coalesce(F.lead("first").over(every), F.first("first").over(every)).alias("following"),
    )
    inside = Window.partitionBy("range").orderBy("id")
    return ranges.withColumn("within", F.lead("id").over(inside)).join(firsts, "range").select(
        *ids.columns, F.coalesce("within", "following").alias("next_id")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness.

    In the edited text the last quarter of the characters gives way to as many from the start of the next document by
    ``doc_id``.  Null texts count as empty.  Rows that repeat an id each get a row of their own and have the same next
    document, the smallest text of those with the next id.  A row without an id has no next document: its last quarter
    goes, and nothing is near.  Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    known = texts.where("id is not null")
    sizes = texts.where("id is not null").groupBy("id").agg(F.max(F.char_length("text")).alias("longest"))
    order = next_ids(sizes, Cuts(docs.sparkSession, "fingerprints"))
    # The texts are joined as they are, here and below, so that both joins share one shuffle of them.
    follows = with_sketch(known.join(order.select(
        F.col("next_id").alias("id"), F.col("id").alias("before"), "longest"), "id"), "text", "next")
    start = F.substring("text", F.lit(1), F.floor(F.col("longest") / 4).cast("int")).alias("start")
    follows = follows.groupBy(F.col("before").alias("id")).agg(F.min(F.struct(start, "next")).alias("after"))
    followed = known.join(follows, "id").select("id", "text", "after.*")
    alone = texts.where("id is null").select("id", "text", F.lit("").alias("start"), F.array().cast("array<long>").alias("next"))
    return _compared(followed).unionByName(_compared(alone))


def _compared(texts: DataFrame) -> DataFrame:
    """Each text (with the ``start`` and the sketch ``next`` of the one after it) against its edited form and the next one."""
    n_chars = F.char_length("text")
    edited = texts.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), n_chars - F.floor(n_chars / 4).cast("int")),
        F.substring("start", F.lit(1), F.floor(n_chars / 4).cast("int")),
    )).withColumn("edited_sha256", F.sha2("edited", 256))
    sketched = with_sketch(with_sketch(edited, "text", "own"), "edited", "changed")
    return sketched.select(
        F.col("id").alias("doc_id"), n_chars.cast("long").alias("n_chars"), "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def fingerprints_query(spark, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, beside those of edited copies."""
    return edited_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet"))
