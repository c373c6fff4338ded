"""Alignment of two tokenizers over the same texts, and how often their tokens meet in the corpus.

Both tokenizers encode every text in full.  Where a token of each starts with a space at the same byte, both had a token
end just before: these shared ends are anchors, and between two of them lies a window of a few token ids of each side.
Words recur, so windows do too: the alignment of a window is worked out once and remembered by its ids.  Inside a window,
every byte where tokens of both sides end closes a group, and the tokens of a group are linked with each other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planflow.llm.cuts import Cuts
from planflow.llm.packing import Encoder

ID = np.dtype("<u4")
SPACE_MARK = "▁"
CACHED_WINDOWS = 600_000
CACHED_TOKENS = 64  # longer windows are hardly ever met again
BLOCK = 1 << 15  # windows of a text that are held at once
CROWD = 1 << 10  # links of a group from which repeated ids are counted before they are paired
TEXTS = 64  # aligned at a time
SHARED_PAIRS = 1 << 20


@dataclass(frozen=True)
class Files:
    """Vocabulary files, readable on every executor: a rank file of byte-level tokens and a piece model."""

    ranks: str
    pieces: str


def default_files() -> Files:
    folder = os.environ["TOKENIZER_DIR"]
    return Files(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))


def _piece_bytes(model, token: int) -> bytes:
    if model.is_byte(token):
        return bytes([int(model.id_to_piece(token)[3:-1], 16)])
    return model.id_to_piece(token).replace(SPACE_MARK, " ").encode()


class Window(NamedTuple):
    """Aligned tokens: groups as text, each after its separator, and the id pairs linked in them.

    An id pair is a * 2^32 + b.  ``pairs`` packs one for each link, but for groups of more than ``CROWD`` links: those
    are in ``crowds`` as pairs and times.  ``spelt`` tells whether both sides have the same bytes.
    """

    spelt: bool
    text: str
    pairs: bytes
    crowds: tuple[tuple[np.ndarray, np.ndarray], ...]


def _crowd(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id pairs of a large group and their times; repeated ids are counted first."""
    (a, times_a), (b, times_b) = (np.unique(side, return_counts=True) for side in (a, b))
    return ((a[:, None] << 32) + b).ravel(), (times_a[:, None] * times_b).ravel()


class Alignment:
    """What the tokens of one text have to do with each other, put together from its windows in their order.

    The result is in ``groups_sha256``, and in ``pairs`` with the number of ``times`` each is linked.
    """

    def __init__(self, n_a: int = 0, n_b: int = 0, n_groups: int = 0):
        self.counts = n_a, n_b, n_groups
        self.digest = hashlib.sha256()
        self.started = False
        self.found: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, windows: list[Window]) -> None:
        if not all([w.spelt for w in windows]):
            self.counts = 0, 0, 0
        self.digest.update("".join([w.text for w in windows])[not self.started:].encode())
        self.started = True
        self.found.append(np.unique(np.frombuffer(b"".join([w.pairs for w in windows]), np.int64), return_counts=True))
        self.found += [crowd for w in windows for crowd in w.crowds]

    def close(self) -> Alignment:
        if not self.counts[0]:
            self.found = []
        self.groups_sha256 = self.digest.hexdigest() if self.found else ""
        if len(self.found) == 1:
            self.pairs, self.times = self.found[0]
        else:
            pairs, times = (np.concatenate([np.empty(0, np.int64), *side]) for side in zip(*self.found)) if self.found else (
                np.empty(0, np.int64), np.empty(0, np.int64))
            self.pairs, place = np.unique(pairs, return_inverse=True)
            self.times = np.zeros(len(self.pairs), np.int64)
            np.add.at(self.times, place, times)
        return self


class Aligner:
    """Encodes texts on both sides and aligns the tokens; the first ``CACHED_WINDOWS`` short windows are remembered."""

    def __init__(self, files: Files):
        import sentencepiece

        self.ranks = Encoder(files.ranks).words.encoding
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=files.pieces)
        tokens_a = [self.ranks.decode_single_token_bytes(i) for i in range(self.ranks.n_vocab)]
        tokens_b = [_piece_bytes(self.pieces, i) for i in range(self.pieces.get_piece_size())]
        self.first_b = len(tokens_a)  # ids of b follow on those of a where both stand together
        self.tokens = tokens_a + tokens_b
        self.sizes = np.array([len(t) for t in self.tokens])
        self.spaced = np.array([t.startswith(b" ") for t in self.tokens])
        self.names = [f"{mark}{i}" for side, first in ((tokens_a, ";"), (tokens_b, "|")) for i in range(len(side))
                      for mark in (",", first)]
        self.known: dict[bytes, Window] = {}

    def _shared(self, ids: list[np.ndarray]) -> list[np.ndarray]:
        """How many tokens of either side lie before each byte where tokens of both sides end, 0 first."""
        ends = [np.cumsum(self.sizes[side]) for side in ids]
        marked = np.zeros((2, ends[0][-1] + 1), dtype=bool)
        marked[0][ends[0]] = marked[1][ends[1]] = True
        return [np.concatenate(([0], np.flatnonzero(marked[other][ends[side]]) + 1)) for side, other in ((0, 1), (1, 0))]

    def _cut(self, text: str | None) -> tuple[Alignment, bytes, list[int]]:
        """An alignment still to be filled, and the text's packed ids with the ends of its windows.

        In a window all ids of a come first.  There are none if the text is null or empty, or its pieces are too short or long.
        """
        ids = [
            np.array(self.ranks.encode_ordinary(" " + text), ID),
            np.array(self.pieces.encode(text, num_threads=1), ID) + ID.type(self.first_b),
        ] if text else [np.empty(0, ID)] * 2
        if not text or self.sizes[ids[0]].sum() != self.sizes[ids[1]].sum():
            return Alignment(), b"", [0]
        shared = self._shared(ids)
        spaced = [self.spaced[side[cuts[:-1]]] for side, cuts in zip(ids, shared)]
        anchors = np.flatnonzero(spaced[0] & spaced[1])
        starts = [np.append(cuts[anchors], len(side)) for cuts, side in zip(shared, ids)]
        row = np.empty(len(ids[0]) + len(ids[1]), ID)
        for side, before, own in ((ids[0], starts[1][:-1], starts[0]), (ids[1], starts[0][1:], starts[1])):
            row[np.arange(len(side)) + np.repeat(before, np.diff(own))] = side
        return (Alignment(len(ids[0]), len(ids[1]), len(shared[0]) - 1), row.tobytes(),
                (ID.itemsize * (starts[0] + starts[1])).tolist())

    def align(self, texts: list[str | None]) -> list[Alignment]:
        """The alignment of each text; nothing for one that is null, empty or not spelt by its pieces.

        Byte-level tokens spell every text.
        """
        alignments, waiting, held = [], [], 0
        for text in texts:
            alignment, row, cuts = self._cut(text)
            alignments.append(alignment)
            for at in range(0, len(cuts) - 1, BLOCK):
                keys = [row[i:j] for i, j in zip(cuts[at:at + BLOCK], cuts[at + 1:])]
                waiting.append((alignment, keys))
                held += len(keys)
                if held >= BLOCK:
                    self._fill(waiting)
                    waiting, held = [], 0
        self._fill(waiting)
        return [alignment.close() for alignment in alignments]

    def _fill(self, waiting: list[tuple[Alignment, list[bytes]]]) -> None:
        """Give alignments the windows with these packed ids, from memory or aligned now."""
        known = self.known
        found = [list(map(known.get, keys)) for _, keys in waiting]
        unknown = list({key for (_, keys), windows in zip(waiting, found) if None in windows
                        for key, window in zip(keys, windows) if window is None})
        now = dict(zip(unknown, self._aligned(unknown))) if unknown else {}
        for (alignment, keys), windows in zip(waiting, found):
            alignment.add([window or now[key] for key, window in zip(keys, windows)])
        if len(known) < CACHED_WINDOWS:
            known |= {key: window for key, window in now.items() if len(key) <= CACHED_TOKENS * ID.itemsize}

    def _aligned(self, windows: list[bytes]) -> list[Window]:
        """Align windows, all in one go: both sides of each have the same number of bytes, so they can stand in a row."""
        row = np.frombuffer(b"".join(windows), ID).astype(np.int64)
        of_a = row < self.first_b
        ids = [row[of_a], row[~of_a]]
        cuts = self._shared(ids)
        sizes = [np.diff(side) for side in cuts]
        group = [np.repeat(np.arange(len(size)), size) for size in sizes]

        names = [2 * side for side in ids]
        for side, cut in zip(names, cuts):
            side[cut[:-1]] += 1  # the first of a group has its own separator
        order = np.argsort(np.concatenate((2 * group[0], 2 * group[1] + 1)), kind="stable")
        words = list(map(self.names.__getitem__, np.concatenate(names)[order].tolist()))

        crowded = sizes[0] * sizes[1] > CROWD
        partners = np.where(crowded, 0, sizes[1])[group[0]]
        before = np.concatenate(([0], np.cumsum(partners)))
        other = np.arange(before[-1]) + np.repeat(cuts[1][group[0]] - before[:-1], partners)
        pairs = (np.repeat(ids[0] << 32, partners) + ids[1][other] - self.first_b).tobytes()

        ends = np.cumsum([0] + [len(window) // ID.itemsize for window in windows])
        ends_a = np.concatenate(([0], np.cumsum(of_a)))[ends]
        first = np.searchsorted(cuts[0], ends_a).tolist()
        at_byte = np.concatenate(([0], np.cumsum(self.sizes[ids[0]])))[ends_a].tolist()
        at_word, at_pair = ends.tolist(), (8 * before[ends_a]).tolist()
        spelt = [b"".join(map(self.tokens.__getitem__, side.tolist())) for side in ids]
        crowds: dict[int, list] = {}
        for i in np.flatnonzero(crowded).tolist():
            crowds.setdefault(int(np.searchsorted(first, i, side="right")) - 1, []).append(_crowd(
                ids[0][cuts[0][i]:cuts[0][i + 1]], ids[1][cuts[1][i]:cuts[1][i + 1]] - self.first_b))
        return [
            Window(spelt[0][a:b] == spelt[1][a:b], "".join(words[c:d]), pairs[e:f], tuple(crowds.get(i, ())))
            for i, (a, b, c, d, e, f) in enumerate(
                zip(at_byte, at_byte[1:], at_word, at_word[1:], at_pair, at_pair[1:]))
        ]


COUNTS = ("n_a", "n_b", "n_groups")
PAIR_TYPE = pa.struct([("pair", pa.int64()), ("times", pa.int64())])
PAIRS = T.ArrayType(T.StructType([T.StructField("pair", T.LongType()), T.StructField("times", T.LongType())]))


def _links(alignments: list[Alignment]) -> pa.Array:
    ends = np.cumsum([0] + [len(a.pairs) for a in alignments])
    flat = [pa.array(np.concatenate([getattr(a, name) for a in alignments])) for name in ("pairs", "times")]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(flat, fields=list(PAIR_TYPE)))


def align_texts(docs: DataFrame, files: Files, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links``: distinct id pairs and their times."""
    schema = T.StructType([
        docs.schema[id_col], *[T.StructField(name, T.LongType()) for name in COUNTS],
        T.StructField("groups_sha256", T.StringType()), T.StructField("links", PAIRS),
    ])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(files)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                found = aligner.align(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), *map(pa.array, np.array([a.counts for a in found], np.int64).T),
                    pa.array([a.groups_sha256 for a in found]), _links(found),
                ], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(aligned, schema)


def _weighed(links: DataFrame, counts: DataFrame, shared_pairs: int) -> DataFrame:
    """``links`` with the columns of ``counts`` of their pair, whichever of both is large.

    The most frequent pairs go to every task: at most ``shared_pairs``, as each has more than that part of all links.  The
    others are joined by shuffle; what is left there is spread over many pairs.
    """
    pairs, total = counts.agg(F.count("*"), F.sum("n")).first()
    least = total // shared_pairs if pairs > shared_pairs else 0
    found = links.join(F.broadcast(counts.where(F.col("n") > least)), "pair", "left")
    if not least:
        return found
    others = found.where("n is null").select(links.columns).join(counts.where(F.col("n") <= least), "pair")
    return found.where("n is not null").unionByName(others)


def tokenizer_agreement(
    docs: DataFrame, files: Files, id_col: str = "doc_id", text_col: str = "text", shared_pairs: int = SHARED_PAIRS
) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, weighed by how many documents of the corpus link them.

    One row per row of ``docs``: its id; numbers of tokens ``n_a`` and ``n_b``, of groups and of links; ``n_best``, the
    links whose pair is the most frequent one of its a-token (ties included); ``count_sum``, the document counts summed
    over all links; ``groups_sha256`` of the groups' ids.  Null and empty texts, and those that the piece vocabulary does
    not spell byte by byte, have zeros and an empty digest.  Repeated rows count as documents of their own, and rows
    without an id are kept.  Other columns are not read.
    """
    cuts = Cuts(docs.sparkSession, "token-alignment")
    rows = cuts.save(align_texts(docs, files, id_col, text_col).withColumn("_row", F.monotonically_increasing_id()))
    links = rows.select("_row", F.inline("links"))
    counts = cuts.save(links.groupBy("pair").agg(F.count("*").alias("n")))
    token = F.shiftright("pair", 32)
    most = counts.groupBy(token.alias("a")).agg(F.max("n").alias("most"))  # one row per token of the vocabulary
    graded = counts.join(F.broadcast(most), token == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    sums = _weighed(links, graded, shared_pairs).groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
    zero = F.lit(0).cast("long")
    return rows.drop("links").join(sums, "_row", "left").select(
        id_col, *COUNTS, *[F.coalesce(name, zero).alias(name) for name in ("n_links", "n_best", "count_sum")], "groups_sha256"
    )


def tokenizer_agreement_query(spark, sf_dir: str) -> DataFrame:
    """Byte-level and piece tokens of all documents, aligned and weighed."""
    return tokenizer_agreement(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_files())
