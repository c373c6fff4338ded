"""Results kept over many runs as snapshots: every change is written as a new folder beside the older ones.

A snapshot counts from the moment its last table is complete, so a run that stops half way leaves the one before it in
force, and DataFrames read from older snapshots stay valid.  The library never deletes them.
"""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from planflow.sinks.tables import child_folders, path_exists

FOLDER = re.compile(r"snapshot-(\d+)-\w+")


class Snapshots:
    """Snapshots of some tables at ``path``; the tables are written in the order of ``names``."""

    def __init__(self, spark: SparkSession, path: str, names: tuple[str, ...]):
        self.spark = spark
        self.path = path
        self.names = names

    def _complete(self) -> list[tuple[int, str]]:
        """Number and folder of every complete snapshot."""
        found = [(FOLDER.fullmatch(posixpath.basename(name)), name) for name in child_folders(self.spark, self.path)]
        return [
            (int(match[1]), name) for match, name in found
            if match and path_exists(self.spark, posixpath.join(name, self.names[-1], "_SUCCESS"))
        ]

    def read(self) -> dict[str, DataFrame] | None:
        """The tables of the newest snapshot by name; None before the first."""
        newest = max(self._complete(), default=None)
        return newest and {name: self.spark.read.parquet(posixpath.join(newest[1], name)) for name in self.names}

    def write(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Store a new snapshot and return its tables as read back."""
        number = max(self._complete(), default=(0, ""))[0] + 1
        folder = posixpath.join(self.path, f"snapshot-{number:08d}-{uuid.uuid4().hex}")
        for name in self.names:
            tables[name].write.parquet(posixpath.join(folder, name))
        return {name: self.spark.read.schema(tables[name].schema).parquet(posixpath.join(folder, name)) for name in self.names}
