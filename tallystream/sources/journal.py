"""Job metadata, stored as one small JSON file per entry."""

import json
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from tallystream.schemas import Columns, to_ddl
from tallystream.sources.files import HadoopFileSystem


class Journal:
    """A directory of numbered JSON entries. Writing an entry does not trigger a Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)

    def record(self, series: str, sequence_number: int, entry: dict) -> bool:
        """Write an entry unless its sequence number exists, and return whether it was written."""
        path = f"{self.path}/{series}-{sequence_number:010d}.json"
        is_new = not self._files.exists(path)
        if is_new:
            self._files.write_text(path, json.dumps(entry))
        return is_new

    def recent(self, series: str, limit: int) -> list[dict]:
        """Return up to ``limit`` entries with the highest sequence numbers, oldest first."""
        paths = islice(
            self._files.glob_descending(f"{self.path}/{series}-*.json"), limit
        )
        return [json.loads(self._files.read_text(path)) for path in paths][::-1]

    def latest(self, series: str) -> dict | None:
        """Return the entry with the highest sequence number, or None if the series is empty."""
        return next(iter(self.recent(series, 1)), None)

    def read(self, columns: Columns) -> DataFrame:
        """Read the entries of all series as a DataFrame."""
        self._files.make_folder(self.path)
        return self.spark.read.schema(to_ddl(columns)).json(self.path)
