"""Mixing of sources by temperature.

Source weights are token shares raised to an exponent between 1 (as they are) and 0 (all sources alike).  The exponent is
bisected until the mix has the wanted entropy, or is as even as a limit on repetition allows.  The weights are then
realised as a stream of blocks of equal token budget: each source is dealt out in a random order, epoch after epoch, and
every block takes its weight's share of each source and shuffles it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planflow.llm.cuts import Cuts

BLOCK_TOKENS = 4 << 20
STRETCH_TOKENS = 16 << 20
TRIED = 33
PASSES = 6


def estimated_tokens(text: Column) -> Column:
    """About one token for four bytes, and one that ends the document."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4) + 1


@dataclass(frozen=True)
class Mix:
    """What to aim for: an entropy in nats, or the most often any document may be repeated."""

    entropy: float | None = None
    repetition: float | None = None

    def __post_init__(self):
        if (self.entropy is None) == (self.repetition is None):
            raise ValueError("give either an entropy or a repetition limit")


def _exponent(shares: DataFrame, mix: Mix) -> float:
    """Smallest exponent within the limit, or the one whose weights have the wanted entropy.

    Both measures fall as the exponent rises.  Each pass tries evenly spaced exponents in one aggregation over the
    source table, which halves the interval five times.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / (TRIED - 1) for i in range(TRIED)]
        log_share = F.log("share")
        if mix.entropy is None:
            measured = [F.max(F.exp(log_share * (a - 1))) / F.min(F.exp(log_share * (a - 1))) for a in tried]
            most = mix.repetition
        else:
            weight = [F.exp(log_share * a) for a in tried]
            measured = [F.log(F.sum(w)) - F.sum(w * log_share) * a / F.sum(w) for w, a in zip(weight, tried)]
            most = mix.entropy
        values = shares.agg(*[m.alias(f"m{i}") for i, m in enumerate(measured)]).first()
        within = next((i for i, v in enumerate(values) if v is None or v <= most), TRIED - 1)
        if within == 0:
            return low
        low, high = tried[within - 1], tried[within]
    return high


def source_weights(tokens: DataFrame, mix: Mix, cuts: Cuts) -> DataFrame:
    """Per source: ``total`` tokens, ``share``, ``weight`` and ``epochs``, how often its documents are dealt out.

    The budget is the smallest that uses every document at least once.
    """
    totals = tokens.groupBy("source").agg(F.sum("tokens").alias("total"))
    shares = cuts.save(totals.crossJoin(totals.agg(F.sum("total").alias("all"))).select(  # one row on the right
        "source", "total", (F.col("total") / F.col("all")).alias("share")
    ))
    exponent = _exponent(shares, mix)
    scale = shares.agg(
        F.sum(F.pow("share", F.lit(exponent))).alias("norm"), F.min(F.pow("share", F.lit(exponent - 1))).alias("least")
    ).first()
    return shares.select(
        "source", "total", "share", (F.pow("share", F.lit(exponent)) / F.lit(scale.norm)).alias("weight"),
        F.greatest(F.lit(1.0), F.pow("share", F.lit(exponent - 1)) / F.lit(scale.least)).alias("epochs"),
    )


def _before(value: str, within: Window) -> Column:
    """Running total of ``value`` over the rows before the current one."""
    return F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def mix_sources(
    docs: DataFrame, mix: Mix, tokens: Column | None = None, seed: int = 0, block_tokens: int = BLOCK_TOKENS,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """One row per use of a document: its id, ``source``, ``tokens``, ``copy``, ``block`` and ``place`` in the block.

    Every document is used at least once (``copy`` 0), and none more often than the sources' epochs, rounded up.  Null
    sources form a source of their own; null and empty texts count one token.  ``tokens`` is a column of ``docs`` with
    positive token counts; by default they are estimated from the text.  Rows that share an id are dealt out separately.
    An empty table gives an empty result.
    """
    cuts = Cuts(docs.sparkSession, "mix")
    counted = cuts.save(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        (estimated_tokens(F.col(text_col)) if tokens is None else tokens).cast("long").alias("tokens"),
    ))
    if counted.isEmpty():
        sources = counted.select("source", F.lit(0).alias("total"), F.lit(1.0).alias("weight"), F.lit(1.0).alias("epochs"))
    else:
        sources = cuts.save(source_weights(counted, mix, cuts))
    blocks = F.ceil(F.sum(F.col("total") * F.col("epochs")).over(Window.partitionBy()) / block_tokens)
    sources = sources.withColumn("blocks", blocks)  # a window over one row per source
    uses = counted.join(
        sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil("epochs").cast("int") - 1))).withColumn(
        "deal", F.xxhash64("id", "copy", F.lit(seed))
    ).withColumn(
        "stretch", F.pmod(F.shiftright("deal", 20), F.greatest(F.ceil(F.col("total") / STRETCH_TOKENS), F.lit(1)))
    )
    # the running total over a source's random order: over its stretches, then inside each stretch
    stretches = uses.groupBy("source", "copy", "stretch").agg(F.sum("tokens").alias("stretch_tokens"))
    stretches = stretches.select(
        F.col("source").alias("of"), F.col("copy").alias("of_copy"), F.col("stretch").alias("of_stretch"),
        _before("stretch_tokens", Window.partitionBy("source", "copy").orderBy("stretch")).alias("stretch_start"),
    )
    inside = Window.partitionBy("source", "copy", "stretch").orderBy("deal", "id", "tokens")
    dealt = uses.drop("of").withColumn("inside", _before("tokens", inside)).join(
        stretches,
        F.col("source").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("of_copy"))
        & (F.col("stretch") == F.col("of_stretch")),
    ).withColumn("start", F.col("copy") * F.col("total") + F.col("stretch_start") + F.col("inside"))
    length = F.col("total") * F.col("epochs")
    placed = dealt.where((F.col("copy") == 0) | (F.col("start") < length)).withColumn(
        "block", F.least(F.floor(F.col("start") / length * F.col("blocks")), F.col("blocks") - 1).cast("long")
    )
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("deal", "block"), "id", "copy")
    return placed.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "tokens", "copy", "block",
        F.row_number().over(shuffled).alias("place"),
    )


def mixing_query(spark, sf_dir: str) -> DataFrame:
    """All documents, smaller sources repeated up to twice for a more even mix, in the order of training."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), Mix(repetition=2.0))
