"""Document quality by nearest-neighbour voting in a latent-semantic space.

Texts become counts of hashed byte trigrams and repeated words.  A bounded sample of labelled documents gives term
weights and, by singular value decomposition, a small latent space.  Its labelled vectors are broadcast; every document
is compared with all of them in blocks of exact cosine products, and the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planflow.llm.labelled import fold, labelled_sample

TERMS = 1024
REPEATS = TERMS  # the term after the trigrams counts words that repeat the word before
PER_CLASS = 1500
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK_ROWS = 512
SLICE = 1 << 20


def term_counts(text: str | None) -> np.ndarray:
    """Counts of the text's terms: hashed byte trigrams, then repeated words."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.zeros(TERMS + 1, dtype=np.float32)
    for at in range(0, max(len(data) - 2, 0), SLICE):
        codes = np.frombuffer(data[at:at + SLICE + 2], dtype=np.uint8).astype(np.uint32)
        mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (
            codes[2:] * np.uint32(0xC2B2AE3D))
        counts[:TERMS] += np.bincount(mixed >> np.uint32(22), minlength=TERMS)
    words = data.split()
    counts[REPEATS] = sum(map(bytes.__eq__, words, words[1:]))
    return counts


@dataclass
class QualityModel:
    """Term weights, latent axes and labelled vectors; ``prior`` is the score of texts without any known term."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; zero for texts without known terms."""
        latent = _damped(counts) * self.weights @ self.axes
        norms = np.linalg.norm(latent, axis=1, keepdims=True)
        return np.divide(latent, norms, out=np.zeros_like(latent), where=norms > 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled vectors."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        near = min(NEIGHBOURS, len(self.labels))
        cosines = self.embed(counts) @ self.vectors.T
        best = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        votes = np.clip(np.take_along_axis(cosines, best, axis=1), 0, None).astype(np.float64) ** 4
        total = votes.sum(axis=1)
        share = (votes * self.labels[best]).sum(axis=1)
        return np.clip(np.where(total > 0, share / np.where(total > 0, total, 1), self.prior), 0, 1)


def _damped(counts: np.ndarray) -> np.ndarray:
    """Term frequencies relative to the text's length, square-rooted so that frequent terms do not drown the rest."""
    lengths = np.maximum(counts[:, :TERMS].sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts / lengths)


def fit_quality(counts: np.ndarray, labels: np.ndarray) -> QualityModel:
    """A model from the term counts of labelled texts; without labels every score is one half."""
    if not len(labels):
        empty = np.zeros((TERMS + 1, 1), dtype=np.float32)
        return QualityModel(empty[:, 0], empty, np.zeros((0, 1), np.float32), labels, 0.5)
    seen = (counts > 0).sum(axis=0)
    weights = np.log((1 + len(counts)) / (1 + seen)).astype(np.float32) + 1
    weighted = _damped(counts) * weights
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    axes = np.ascontiguousarray(vectors[:, ::-1][:, :DIMENSIONS], dtype=np.float32)
    model = QualityModel(weights, axes, np.zeros((0, DIMENSIONS), np.float32), labels, float(labels.mean()))
    model.vectors = model.embed(counts)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of either class; terms are counted on the executors."""

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([term_counts(t).tobytes() for t in texts])

    rows = labelled_sample(docs, labels, label, per_class).select(counted("text").alias("counts"), "label").collect()
    counts = np.frombuffer(b"".join(r.counts for r in rows), dtype=np.float32).reshape(len(rows), TERMS + 1)
    return fit_quality(counts, np.array([r.label for r in rows], dtype=np.float64))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Document id and ``score`` (0 to 1) of every row; null texts count as empty.  Other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the sample and the dimensions

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.iloc[at:at + BLOCK_ROWS]
                counts = np.stack([term_counts(t) for t in block["text"]])
                yield pd.DataFrame({id_col: block["id"], "score": shared.value.score(counts)})

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(scored, schema)


HELD_OUT_OF, HELD_OUT = 4, 2
ACCEPTED = 0.7


def quality_scores(spark, docs: DataFrame, sf_dir: str, id_col: str = "doc_id") -> DataFrame:
    """Id and ``score`` of ``docs``, learnt from the labels outside the held-out fold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold(F.col("doc_id"), HELD_OUT_OF) != HELD_OUT)
    labelled = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_quality(docs, train_quality(labelled, labels), id_col)


def quality_query(spark, sf_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks the fold whose labels were not used."""
    return quality_scores(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), sf_dir).select(
        "doc_id", (fold(F.col("doc_id"), HELD_OUT_OF) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
