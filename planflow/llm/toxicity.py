"""Toxicity by subword embeddings averaged into a linear softmax.

A word is the mean of the vectors of its character n-grams, so a misspelt or newly formed insult shares most of its
vectors with the known ones.  A window of words is the mean of its words; vectors and softmax are trained jointly in
numpy on windows of a bounded sample of labelled documents.  A document is as toxic as its worst window, since a few
insults in a long text would vanish in an average over all of it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planflow.llm.labelled import fold, labelled_sample

BUCKETS = 1 << 17
NGRAMS = (3, 4, 5)
LONGEST_WORD = 40
DIMENSIONS = 4
WINDOW = 16
PER_CLASS = 2000
DOC_WINDOWS = 64
ROUNDS = 4
EPOCHS = 3
LEAST_STEPS = 60  # a round, so that small samples are learnt as well
BATCH = 1024
RATE = 0.2
SHRINK = 1e-4  # pulls subwords back that only tell single documents apart
CACHED_WORDS = 300_000
CALIBRATE_ONE_OF = 5
EDGES = re.compile(r"^\W+|\W+$")


def subwords(token: str) -> list[int]:
    """Buckets of a token's character n-grams, its ends marked; of the token itself if it is shorter than those."""
    word: str | bytes = f"<{EDGES.sub('', token.lower())}>"
    if word.isascii():  # one byte a character: encode once, then cut
        word = word.encode()
        grams = [word[i:i + n] for n in NGRAMS for i in range(len(word) - n + 1)] or [word]
    else:
        grams = [g.encode("utf-8", "replace") for g in
                 [word[i:i + n] for n in NGRAMS for i in range(len(word) - n + 1)] or [word]]
    return [zlib.crc32(g) % BUCKETS for g in grams]


@dataclass
class ToxicityModel:
    """Log-odds each subword adds, and the line from a document's worst window to its log-odds."""

    subword_odds: np.ndarray
    slope: float
    level: float


class WordOdds(dict):
    """Log-odds of tokens; those of the first ``CACHED_WORDS`` tokens seen are remembered."""

    def __init__(self, subword_odds: np.ndarray):
        super().__init__()
        self.subword_odds = subword_odds.tolist()

    def __missing__(self, token: str) -> float:
        buckets = subwords(token)
        odds = sum(map(self.subword_odds.__getitem__, buckets)) / len(buckets)
        if len(self) < CACHED_WORDS:
            self[token] = odds
        return odds


def pieces(token: str) -> list[str]:
    """Successive parts of at most ``LONGEST_WORD`` characters, overlapping so that no n-gram is lost between two."""
    shared = max(NGRAMS) - 1
    return [token[at:at + LONGEST_WORD] for at in range(0, max(len(token) - shared, 1), LONGEST_WORD - shared)]


def spoken(text: str | None) -> list[str]:
    """The words of a text without immediate repeats, so that a word said ten times in a row counts once.

    Texts in scripts without spaces, and words joined by signs, come as long tokens; each of their pieces is a word.
    """
    tokens = (text or "").split()
    if max(map(len, tokens), default=0) > LONGEST_WORD:
        tokens = list(chain.from_iterable(map(pieces, tokens)))
    return [word for word, _ in groupby(tokens)]


def worst_window(text: str | None, odds: WordOdds) -> float:
    """Greatest mean log-odds of any ``WINDOW`` consecutive words; zero for a text without words."""
    words = spoken(text)
    if not words:
        return 0.0
    sums = np.concatenate(([0.0], np.cumsum(np.fromiter((odds[w] for w in words), dtype=np.float64, count=len(words)))))
    return float((sums[WINDOW:] - sums[:-WINDOW]).max() / WINDOW) if len(words) > WINDOW else float(sums[-1] / WINDOW)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summed(values: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Row sums of ``values`` by group number."""
    return np.stack([np.bincount(groups, weights=column, minlength=count) for column in values.T], axis=1)


class _Trainer:
    """Joint training of subword vectors and a two-class softmax by AdaGrad."""

    def __init__(self, windows: list[list[str]]):
        known: dict[str, int] = {}
        self.words = np.full((len(windows), WINDOW), -1, dtype=np.int64)
        for row, window in zip(self.words, windows):
            row[:len(window)] = [known.setdefault(w, len(known)) for w in window]
        grams = [subwords(w) for w in known]
        self.grams = np.fromiter(chain.from_iterable(grams), dtype=np.int64)
        self.sizes = np.array([len(g) for g in grams])
        self.starts = np.cumsum(self.sizes) - self.sizes
        rng = np.random.default_rng(0)
        self.vectors = np.zeros((BUCKETS, DIMENSIONS))  # subwords never seen in training add nothing
        self.softmax = rng.normal(0, 0.1, (DIMENSIONS, 2))
        self.bias = np.zeros(2)
        self.squares = [np.full_like(x, 1e-6) for x in (self.vectors, self.softmax, self.bias)]
        self.rng = rng

    def _step(self, rows: np.ndarray, target: np.ndarray) -> None:
        tokens = self.words[rows]
        at, _ = np.nonzero(tokens >= 0)
        words, where = np.unique(tokens[tokens >= 0], return_inverse=True)
        sizes = self.sizes[words]
        starts = np.cumsum(sizes) - sizes
        grams = self.grams[np.repeat(self.starts[words] - starts, sizes) + np.arange(sizes.sum())]
        word_vectors = np.add.reduceat(self.vectors[grams], starts) / sizes[:, None]
        mean = _summed(word_vectors[where], at, len(rows)) / WINDOW
        logits = mean @ self.softmax + self.bias
        odds = _sigmoid(logits[:, 1] - logits[:, 0])
        error = np.stack([target - odds, odds - target], axis=1) / len(rows)
        to_word = _summed((error @ self.softmax.T)[at] / WINDOW, where, len(words)) / sizes[:, None]
        to_gram = _summed(np.repeat(to_word, sizes, axis=0), grams, BUCKETS)
        slopes = (to_gram + SHRINK * self.vectors, mean.T @ error, error.sum(axis=0))
        for weights, square, slope in zip((self.vectors, self.softmax, self.bias), self.squares, slopes):
            square += slope ** 2
            weights -= RATE * slope / np.sqrt(square)

    def train(self, rows: np.ndarray, target: np.ndarray) -> None:
        for _ in range(max(EPOCHS, LEAST_STEPS * BATCH // len(rows))):
            order = self.rng.permutation(len(rows))
            for at in range(0, len(order), BATCH):
                part = order[at:at + BATCH]
                self._step(rows[part], target[part])

    def subword_odds(self) -> np.ndarray:
        return self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])

    def window_odds(self) -> np.ndarray:
        grams = self.subword_odds()[self.grams]
        words = np.add.reduceat(grams, self.starts) / self.sizes if len(grams) else np.zeros(1)
        return np.where(self.words >= 0, words[self.words], 0).sum(axis=1) / WINDOW


def _calibrated(worst: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic line from worst windows to labels, by Newton steps with a small penalty."""
    scale = max(float(np.abs(worst).max()), 1e-9)
    x = np.stack([worst / scale, np.ones_like(worst)], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ line)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        line -= np.linalg.solve(hessian, x.T @ (p - labels) + 1e-2 * line)
    return float(line[0] / scale), float(line[1])


def fit_toxicity(docs: list[tuple[int, list[list[str]]]]) -> ToxicityModel:
    """A model from (label, windows of words) of labelled documents.

    At first every window has the label of its document.  Later rounds use only the windows whose odds lie in the upper
    half of their document's range: the harmless parts of toxic documents stop misleading the model, and harmless
    documents teach it what looks worst in them.  Every ``CALIBRATE_ONE_OF``-th document is kept out of this and sets the
    scale of the scores.  Without both labels every score is one half.
    """
    docs = [(label, windows) for label, windows in docs if windows]
    labels = np.array([label for label, _ in docs], dtype=np.float64)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0)
    trainer = _Trainer([w for _, windows in docs for w in windows])
    owner = np.repeat(np.arange(len(docs)), [len(windows) for _, windows in docs])
    starts = np.searchsorted(owner, np.arange(len(docs)))
    target = labels[owner]
    spared = np.arange(len(docs)) % CALIBRATE_ONE_OF == 0
    if len(set(labels[spared])) < 2 or len(set(labels[~spared])) < 2:
        spared[:] = False
    used = np.nonzero(~spared[owner])[0]
    for _ in range(ROUNDS):
        trainer.train(used, target[used])
        odds = trainer.window_odds()
        top = np.maximum.reduceat(odds, starts)[owner]
        low = np.minimum.reduceat(odds, starts)[owner]
        used = np.nonzero((odds >= (top + low) / 2) & ~spared[owner])[0]
    judged = spared if spared.any() else ~spared
    slope, level = _calibrated(np.maximum.reduceat(trainer.window_odds(), starts)[judged], labels[judged])
    return ToxicityModel(trainer.subword_odds().astype(np.float32), slope, level)


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of either class and ``DOC_WINDOWS`` windows of each.

    The windows of longer documents are taken at even distances over the whole text.
    """

    @F.pandas_udf("array<string>")
    def windows(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = spoken(text)
            starts = range(0, len(words), WINDOW)
            step = -(-len(starts) // DOC_WINDOWS) or 1
            out.append([" ".join(words[at:at + WINDOW]) for at in starts[::step]])
        return pd.Series(out)

    rows = labelled_sample(docs, labels, label, per_class).select("label", windows("text").alias("windows")).collect()
    return fit_toxicity([(r.label, [w.split() for w in r.windows]) for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Document id and ``score`` (0 to 1) of every row; null texts count as empty.  Other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per subword bucket

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        odds = WordOdds(model.subword_odds)
        for batch in batches:
            worst = np.array([worst_window(t, odds) for t in batch["text"]])
            yield pd.DataFrame({id_col: batch["id"], "score": _sigmoid(model.slope * worst + model.level)})

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(scored, schema)


HELD_OUT_OF, HELD_OUT = 3, 1
TOXIC = 0.7


def toxicity_query(spark, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks the fold whose labels were not used."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold(F.col("doc_id"), HELD_OUT_OF) != HELD_OUT)
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id", (fold(F.col("doc_id"), HELD_OUT_OF) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )
