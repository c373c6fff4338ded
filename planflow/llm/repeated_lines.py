"""Removal of passages that repeat across documents, line by line, by prefix doubling.

Every line gets a name (a digest of its text).  Names of runs of 2, 4, 8... lines are made from those of the two halves,
as in the construction of a suffix array, and only for runs whose halves both repeat.  Runs with the same name form an
interval of suffixes with a common prefix of that length.  A repeated run of any length is covered by two overlapping
runs of the greatest power of two within it, so the later members of the intervals cover all later copies.  Passages
put together in this way go if they have at least ``LEAST_WORDS`` words; the first copy stays.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planflow.llm.cuts import Cuts

LEAST_WORDS = 50
FILLED = re.compile(r"[^ \t\n\r\f\x0b]")


def _repeated(runs: DataFrame) -> DataFrame:
    """Runs (``id``, ``line``, ``name``) whose name occurs again, with ``later``: it occurred before."""
    names = runs.groupBy("name").agg(F.count("*").alias("n"), F.min(F.struct("id", "line")).alias("first")).where("n > 1")
    return runs.join(names, "name").select("id", "line", "name", (F.struct("id", "line") > F.col("first")).alias("later"))


def later_copies(docs: DataFrame, cuts: Cuts) -> DataFrame:
    """``id``, ``line`` (from 0) and ``length`` of the longest run of 1, 2, 4... lines there that occurred before.

    Blank lines are not counted, so runs go on across them.
    """
    filled = F.filter(F.split("text", "\n"), lambda line: line.rlike(FILLED.pattern))
    lines = docs.select("id", F.posexplode(filled).alias("line", "content"))
    level = cuts.save(_repeated(lines.select("id", "line", F.unhex(F.md5("content")).alias("name"))))
    found, length = level.where("later").select("id", "line", F.lit(1).alias("length")), 1
    while not level.isEmpty():
        halves = level.select("id", (F.col("line") - length).alias("line"), F.col("name").alias("second"))
        doubled = level.join(halves, ["id", "line"]).select(
            "id", "line", F.unhex(F.md5(F.concat("name", "second"))).alias("name")
        )
        level, length = cuts.save(_repeated(doubled)), 2 * length
        found = found.union(level.where("later").select("id", "line", F.lit(length).alias("length")))
    return found.groupBy("id", "line").agg(F.max("length").alias("length"))


def without_runs(text: str, runs: list[tuple[int, int]], least_words: int) -> tuple[str, int]:
    """The text less the stretches that overlapping runs (line, length) cover, if they have enough words; lines removed.

    Runs count the lines that are not blank.  Blank lines inside and right after a stretch go with it.
    """
    if not runs:
        return text, 0
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if FILLED.search(line)] + [len(lines)]
    stretches: list[list[int]] = []
    for start, length in sorted(runs):
        if stretches and start < stretches[-1][1]:
            stretches[-1][1] = max(stretches[-1][1], start + length)
        else:
            stretches.append([start, start + length])
    spans = [(filled[start], filled[end]) for start, end in stretches]
    gone = {
        i for start, end in spans if sum(len(line.split()) for line in lines[start:end]) >= least_words
        for i in range(start, end)
    }
    if gone.issuperset(filled[:-1]):
        return "", len(gone)
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def remove_repeated_lines(
    docs: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Document id, ``text`` without later copies of repeated passages, and ``removed_lines``, for every row.

    Copies are told apart by document id and line, the smallest being the first.  Blank lines do not end a passage; null
    texts become empty.  A text that is a later copy as a whole becomes empty.  Rows that repeat an id, or have none, are
    documents of their own; those without an id come first.  Other columns are not read.
    """
    cuts = Cuts(docs.sparkSession, "repeated-lines")
    row = F.struct(F.col(id_col).alias("doc"), F.monotonically_increasing_id().alias("row"))
    texts = cuts.save(docs.select(row.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    copies = later_copies(texts, cuts).groupBy("id").agg(
        F.collect_list(F.struct("line", "length")).alias("runs")
    )

    @F.pandas_udf("text string, removed_lines int")
    def cleaned(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [without_runs(t, [(r["line"], r["length"]) for r in found], least_words) for t, found in zip(texts, runs)],
            columns=["text", "removed_lines"],
        )

    none = F.expr("cast(array() as array<struct<line:int,length:int>>)")
    return texts.join(copies, "id", "left").select(
        F.col("id.doc").alias(id_col), cleaned("text", F.coalesce("runs", none)).alias("c")
    ).select(id_col, "c.*")


def repeated_lines_query(spark, sf_dir: str) -> DataFrame:
    """All documents without later copies of passages of 50 words or more."""
    return remove_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
