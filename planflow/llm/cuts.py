"""Written tables between the steps of a long job.

Each cut is a fresh Parquet folder under the session's checkpoint folder, so a lost executor costs only the running
step, and the steps after a cut do not repeat the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from planflow.sinks.tables import lineage_cut_path, remove_own_folder


class Cuts:
    """Cuts of one job; ``drop`` removes one that no later step reads."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.name = name
        self._saved: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        path = lineage_cut_path(self.spark, self.name)
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._saved.append((saved, path))
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete the folder of a cut made by this object; any other DataFrame is left alone."""
        for entry in [e for e in self._saved if e[0] is saved]:
            self._saved.remove(entry)
            remove_own_folder(self.spark, entry[1])
