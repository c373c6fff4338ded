"""Benchmark passages in training documents, by Wu-Manber search over words.

Every window of ten words of a benchmark item is a pattern.  The search looks at the last two words under the window: a
shift table tells how far the window can move on without passing an occurrence, nine words for most pairs.  Pairs that
end a pattern open a bucket of patterns, and only those are compared with the document in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planflow.llm.cuts import Cuts

WINDOW = 10
BLOCK = 2
PASSAGE_WORDS = 1000
PART_BYTES = 1 << 22  # about as much text of a benchmark is searched for at a time
#: ASCII letters in lower case and digits stay, other ASCII characters become spaces.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in (ord(chr(i).lower()) if i < 0x80 else i for i in range(256))
)
SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII; A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Patterns:
    """Patterns of one length, numbered by what they stand for."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], int]):
        self.length = length
        self.block = min(BLOCK, length)
        self.furthest = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], int]] = defaultdict(dict)
        for pattern, number in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(length - end, self.shifts.get(block, self.furthest))
            self.buckets[pattern[-self.block:]][pattern] = number

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Start and number of every occurrence, in order."""
        at, length, block, furthest, shifts = self.length, self.length, self.block, self.furthest, self.shifts
        while at <= len(words):
            last = tuple(words[at - block:at])
            shift = shifts.get(last, furthest)
            if shift:
                at += shift
                continue
            number = self.buckets[last].get(tuple(words[at - length:at]))
            if number is not None:
                yield at - length, number
            at += 1


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions in spans that do not touch each other."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


class Benchmark:
    """Search tables for the windows of benchmark passages, given as (item id, words joined by spaces)."""

    def __init__(self, passages: list[tuple[str, str]], window: int):
        owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, passage in passages:
            words = passage.encode().split()
            for start in range(max(len(words) - window, 0) + 1):
                owners[tuple(words[start:start + window])].add(item)
        numbers: dict[frozenset[str], int] = {}
        by_length: dict[int, dict[tuple[bytes, ...], int]] = defaultdict(dict)
        for pattern, items in owners.items():
            by_length[len(pattern)][pattern] = numbers.setdefault(frozenset(items), len(numbers))
        self.items = list(numbers)
        self.patterns = [Patterns(length, patterns) for length, patterns in by_length.items()]

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside any occurrence, and the items that occur."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for patterns in self.patterns:
            for start, number in patterns.search(words):
                found.add(number)
                if spans and spans[-1][0] <= start <= spans[-1][1]:
                    spans[-1] = spans[-1][0], max(start + patterns.length, spans[-1][1])
                else:
                    spans.append((start, start + patterns.length))
        return merged(spans), set().union(*[self.items[number] for number in found])


def _passages(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``item``, ``passage`` and its ``bytes``: the items' words, long texts in passages that overlap so that no window is lost."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                starts = range(0, max(len(words) - window + 1, 1), PASSAGE_WORDS) if words else ()
                passages = [b" ".join(words[at:at + PASSAGE_WORDS + window - 1]).decode() for at in starts]
                yield pa.RecordBatch.from_pydict({"item": pa.array([item] * len(passages), pa.string()),
                                                  "passage": pa.array(passages, pa.string())})

    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), text_col)
    return items.mapInArrow(cut, "item string, passage string").distinct().withColumn("bytes", F.octet_length("passage"))


def _searched(docs: DataFrame, passages: list[tuple[str, str]], window: int) -> DataFrame:
    """``docs`` (id, text, n_words, hits, items) with what these passages add to the last three columns."""
    shared = docs.sparkSession.sparkContext.broadcast(passages)  # about PART_BYTES of text
    names = docs.columns

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(shared.value, window)
        for batch in batches:
            counts, hits, items = [], [], []
            for text, before, known in zip(batch.column(1), batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                words = words_of(text.as_py())
                spans, found = benchmark.search(words)
                counts.append(len(words))
                hits.append([{"start": a, "stop": b} for a, b in merged(spans + [(s["start"], s["stop"]) for s in before])])
                items.append(sorted(found.union(known)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(SPAN)),
                pa.array(items, pa.list_(pa.string())),
            ], names=names)

    return docs.mapInArrow(searched, docs.schema)


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Each document's id, ``n_words``, ``hits`` (spans of word numbers, stop excluded) and ``items`` (sorted ids as strings).

    A word is hit if it lies inside an occurrence of ``window`` consecutive words of a benchmark item; an item with fewer
    words counts as a whole, one without words never.  Null texts have no words.  Repeated rows are searched as often as
    they come, rows without an id are kept, and items without an id share an empty one.  Other columns are not read.

    A large benchmark is searched for in parts, one pass over the documents each, so a task never holds more than one.
    """
    cuts = Cuts(docs.sparkSession, "decontamination")
    passages = cuts.save(_passages(benchmark, item_col, item_text_col, window))
    parts = (passages.agg(F.sum("bytes")).first()[0] or 0) // part_bytes + 1
    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
    found = docs.select(
        F.col(id_col), F.col(text_col).alias("_text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast(spans).alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    for part in range(parts):
        if part:
            found = cuts.save(found)
        rows = passages.where(F.pmod(F.xxhash64("item", "passage"), F.lit(parts)) == part).collect()
        found = _searched(found, [(row.item, row.passage) for row in rows], window)
    return found.drop("_text")


def benchmark_hits_query(spark, sf_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
