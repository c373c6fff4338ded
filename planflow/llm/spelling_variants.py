"""Groups of spelling variants: words that differ in one character, led by the much more frequent one.

One edit leaves either the first or the last half of a word as it was.  Words are therefore dealt into cells by length and
half, and the cells into tiles of bounded size.  In a tile the words stand as padded matrices of code points, once from
their starts and once from their ends.  A block of rows is compared with the block some rows further on: where the common
prefix and the common suffix together reach the longer length less one, the two words are a single edit apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planflow.llm.cuts import Cuts

MORE_FREQUENT = 10
TILE_ROWS = 50_000
CELL_WORDS = 4096  # cells with more words are split


def _cells(words: DataFrame) -> DataFrame:
    """Each word in the cells of its halves, as the longer word of a pair and as the shorter one.

    ``cell`` numbers the half, ``longer`` is the longer word's length, and ``half`` how much of it the first half is.
    """
    length = F.char_length("word")
    longer = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer")).withColumn(
        "half", (F.col("longer") / 2).cast("int"))
    return longer.select("*", F.inline(F.array(
        F.struct(F.lit(False).alias("ends"), F.expr("left(word, half)").alias("same")),
        F.struct(F.lit(True).alias("ends"), F.expr("right(word, longer - half)").alias("same")),
    ))).withColumn("cell", F.xxhash64("longer", "ends", "same")).drop("same")


def _tiles(words: DataFrame, cuts: Cuts, cell_words: int) -> DataFrame:
    """The cells' words with the ``tile`` they are compared in.

    The words of a large cell are dealt into blocks, and every two blocks meet in a cell of their own; ``block`` is then
    not null, and only words of different blocks are to be compared.
    """
    cells = cuts.save(_cells(words))
    large = cells.groupBy("cell").count().where(F.col("count") > cell_words).select(
        "cell", F.ceil(F.col("count") / cell_words).cast("int").alias("blocks"))
    split = cells.join(F.broadcast(large), "cell", "left")  # one row for cell_words words and more
    own, other = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"), F.col("other")
    whole = split.where("blocks is null").withColumn("block", F.lit(None).cast("int")).drop("blocks")
    met = split.where("blocks is not null").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).withColumn("cell", F.xxhash64("cell", F.least("own", other), F.greatest("own", other))).withColumn(
        "block", F.when(F.col("own") != other, F.col("own"))).select(whole.columns)
    tiles = cells.count() // TILE_ROWS + 1
    return whole.unionByName(met).withColumn("tile", F.pmod("cell", F.lit(tiles)))


def _codes(words: list[str]) -> np.ndarray:
    """Code points, a word in each row, filled up with zeros."""
    codes = np.array(words, dtype=np.str_)
    codes = codes.view(np.uint32).reshape(len(words), -1)
    return codes.astype(np.min_scalar_type(codes.max(initial=0)))


def _common(codes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of rows a and b, which differ."""
    return (codes[a] != codes[b]).argmax(axis=1)


def near_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """For each word of a tile with near words in its cells: their number and the most frequent one (ties: the smallest)."""
    tile = tile.sort_values("cell", kind="stable")
    words = tile["word"].tolist()
    starts, ends = _codes(words), _codes([word[::-1] for word in words])
    lengths = np.array([len(word) for word in words])
    cell, longer, half, at_end, n = (tile[name].to_numpy() for name in ("cell", "longer", "half", "ends", "n"))
    block = tile["block"].fillna(-1).to_numpy()
    rank = np.empty(len(tile), np.int64)
    rank[np.lexsort((-np.unique(np.array(words), return_inverse=True)[1], n))] = np.arange(len(tile))
    count, best = np.zeros(len(tile), np.int64), np.full(len(tile), -1)

    first, step = np.arange(len(tile)), 0
    while len(first):
        step += 1
        first = first[:np.searchsorted(first, len(tile) - step)]
        first = first[cell[first] == cell[first + step]]
        a, b = first, first + step
        fits = (np.maximum(lengths[a], lengths[b]) == longer[a]) & (longer[a] == longer[b]) & (at_end[a] == at_end[b]) & (
            (block[a] != block[b]) | (block[a] < 0))
        a, b = a[fits], b[fits]
        prefix = _common(starts, a, b)
        # a pair that shares both halves counts in the cell of the first
        near = (prefix + _common(ends, a, b) >= longer[a] - 1) & ((prefix >= half[a]) != at_end[a])
        for one, other in ((a[near], b[near]), (b[near], a[near])):
            np.add.at(count, one, 1)
            np.maximum.at(best, one, rank[other])
    found = np.flatnonzero(count)
    by_rank = np.argsort(rank)
    chosen = by_rank[best[found]]
    return pd.DataFrame({"word": tile["word"].to_numpy()[found], "n_near": count[found],
                         "form_n": n[chosen], "form": tile["word"].to_numpy()[chosen]})


def _roots(forms: DataFrame, cuts: Cuts) -> DataFrame:
    """``word`` and ``root``, the last of its forms, for every word with a form; ways are doubled until all are at their end.

    Every form is much more frequent than the word before it, so no way is long or leads back.
    """
    now = cuts.save(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        doubled = cuts.save(now.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        now = doubled.drop("moved")
        if doubled.where("moved").isEmpty():
            return now


def spelling_variants(words: DataFrame, more_frequent: int = MORE_FREQUENT, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n`` of every word of a table ``word``, ``n`` (its frequency).

    Two words are near if one inserted, deleted or replaced code point turns one into the other.  A word's form is its most
    frequent near word (ties: the smallest in code-point order) if that occurs at least ``more_frequent`` times as often,
    else null; the root is the last word on the way over forms, the word itself if it has none.  Null words and frequencies
    are left out, and frequencies of repeated words are added up.  Other columns are not read.
    """
    if more_frequent < 2:
        raise ValueError(f"more_frequent must be at least 2, not {more_frequent}")
    cuts = Cuts(words.sparkSession, "spelling-variants")
    words = cuts.save(words.where("word is not null and n is not null").groupBy("word").agg(
        F.sum("n").cast("long").alias("n")))
    near = _tiles(words, cuts, cell_words).groupBy("tile").applyInPandas(
        near_in_tile, "word string, n_near long, form_n long, form string")
    near = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    enough = -F.col("best.less") >= more_frequent * F.col("n")
    graded = cuts.save(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")))
    roots = _roots(graded.where("form is not null"), cuts)
    return graded.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
