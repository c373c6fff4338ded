"""From raw documents to packed training sequences: each stage reads what the one before it wrote.

The first stage gives every row a key of its own, and all stages decide by it: document ids may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planflow.llm.cuts import Cuts
from planflow.llm.exact_duplicates import exact_duplicates
from planflow.llm.mixing import Mix, mix_sources
from planflow.llm.near_duplicates import near_duplicate_groups
from planflow.llm.packing import default_ranks_file, pack_documents, packing_digest
from planflow.llm.quality import quality_scores

REJECTED_BELOW = 0.5
KEY = "row_key"


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose keys are in ``dropped``."""
    return docs.join(dropped.select(KEY), KEY, "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject, with the key of their row.

    Keys depend on how the table is read, so they are written before anything is decided by them.
    """
    docs = Cuts(spark, "corpus-rows").save(docs.withColumn(KEY, F.monotonically_increasing_id()))
    return _without(docs, quality_scores(spark, docs, sf_dir, KEY).where(F.col("score") < REJECTED_BELOW))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_duplicates(docs, id_col=KEY).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs, id_col=KEY).where(F.col(KEY) != F.col("component_id")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, those of small sources up to twice."""
    uses = mix_sources(docs, Mix(repetition=2.0), id_col=KEY).select(KEY, "block", "place")
    whole = docs.select(KEY, F.struct(*docs.columns).alias("document"))  # its columns may be called like those of the uses
    return whole.join(uses, KEY).repartition("block").sortWithinPartitions("block", "place").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of at most 1024 tokens, with document id and row key."""
    named = docs.select(F.struct("doc_id", KEY).alias("doc_id"), "text")
    pieces = packing_digest(pack_documents(named, default_ranks_file()))
    return pieces.select("doc_id.*", *pieces.columns[1:])


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    cuts = Cuts(spark, "corpus")
    for _, stage in STAGES:
        following = cuts.save(stage(spark, docs, sf_dir))
        cuts.drop(docs)
        docs = following
    return docs
