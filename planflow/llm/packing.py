"""Packing of tokenized documents into training sequences of a fixed length, best-fit decreasing.

Every task packs the documents of its own input partition, so packing needs no shuffle.  Documents of a window or more
are first cut into full windows.  What is left of each document is held until about ``BLOCK_TOKENS`` tokens have
come together; then the pieces are placed longest first, each into the tightest open window that has room for it, found
with a segment tree over the remaining capacities.  A task holds one block at a time, whatever the size of its input.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 1024
END_ID = 0
BLOCK_TOKENS = 1 << 22
OUT_BYTES = 1 << 24
CACHED_WORDS = 300_000
ID_BYTES = 4
SPACES = re.compile(r"\s\s")
#: How byte-level vocabularies of this kind split text into words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordCache(dict):
    """Token ids, as bytes, of words that follow a single space; the first ``CACHED_WORDS`` words seen are remembered."""

    def __init__(self, encoding):
        super().__init__()
        self.encoding = encoding

    def encode(self, text: str) -> bytes:
        ids = self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    A byte-level vocabulary splits text before every single space, so words are encoded one by one and remembered.
    Texts with two white-space characters in a row are encoded whole, as the split depends on what surrounds them.
    Names of special tokens in a text are ordinary text.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = WordCache(tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}))

    def __call__(self, text: str) -> bytes:
        if SPACES.search(text):
            return self.words.encode(text)
        first, *rest = text.split(" ")
        words = self.words
        return words.encode(first) + b"".join([words[word] for word in rest])


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree of how many there are in each range of capacities."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(self.size)]

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        self.windows[capacity].append(window)
        self._add(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least remaining capacity of at least ``length``, and that capacity."""
        node = length + self.size
        while not self.count[node]:
            while node & 1:  # a right child: what follows lies right of an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._add(capacity, -1)
        return self.windows[capacity].pop(), capacity


def place(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """(window number, offset) of each piece, best fit decreasing; windows are numbered from 0."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    tree, opened = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = (opened, window)
            opened += 1
        number, capacity = found
        placed[i] = (number, window - capacity)
        if capacity > lengths[i]:
            tree.put(number, capacity - lengths[i])
    return placed


def _packed(batches: Iterator[pa.RecordBatch], schema: pa.Schema, ranks_file: str, window: int):
    encode = Encoder(ranks_file)
    end = END_ID.to_bytes(ID_BYTES, "little")
    sequence = TaskContext.get().partitionId() << 40
    rows: list[tuple] = []
    rest: list[tuple] = []
    out_bytes = rest_tokens = 0

    def flush() -> pa.RecordBatch:
        nonlocal rows, out_bytes
        batch = pa.RecordBatch.from_arrays(
            [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)], schema=schema
        )
        rows, out_bytes = [], 0
        return batch

    def place_rest() -> None:
        nonlocal rest, rest_tokens, sequence, out_bytes
        places = place([len(ids) // ID_BYTES for _, _, ids, _ in rest], window)
        for (doc, start, ids, total), (number, offset) in zip(rest, places):
            rows.append((doc, start, len(ids) // ID_BYTES, ids, total, sequence + number, offset))
            out_bytes += len(ids)
        sequence += max((number for number, _ in places), default=-1) + 1
        rest, rest_tokens = [], 0

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py() or "") + end
            total = len(ids) // ID_BYTES
            whole = total - total % window
            for start in range(0, whole, window):
                piece = ids[start * ID_BYTES:(start + window) * ID_BYTES]
                rows.append((doc, start, window, piece, total, sequence, 0))
                sequence += 1
                out_bytes += len(piece)
                if out_bytes >= OUT_BYTES:
                    yield flush()
            if whole < total:
                rest.append((doc, whole, ids[whole * ID_BYTES:], total))
                rest_tokens += total - whole
            if rest_tokens >= BLOCK_TOKENS:
                place_rest()
            if out_bytes >= OUT_BYTES:
                yield flush()
    place_rest()
    if rows:
        yield flush()


def pack_documents(
    docs: DataFrame, ranks_file: str, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``window`` tokens.

    One row per piece: document id, ``start`` (tokens of the document before it), ``length``, ``ids`` (token ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A
    document is the ids of its text and an end id; a null or empty text is the end id alone.  Each token lies in
    exactly one piece, and the pieces of a sequence leave no gap.  Repeated rows are packed as often as they come.
    Other columns are not read.  ``ranks_file`` lists the vocabulary, a base64
    token and its rank on each line, and must be readable on every executor.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        return _packed(batches, to_arrow_schema(schema), ranks_file, window)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(packed, schema)


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packing_digest(packed: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their token ids."""
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packing_query(spark, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing_digest(pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_ranks_file()))
