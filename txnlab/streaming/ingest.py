"""Streaming ingestion and validation of raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from txnlab.sources.csv_lines import Feed
from txnlab.streaming.job import StreamJob


class FeedIngest(StreamJob):
    """Append a feed's valid records to the typed table ``records`` and the rest to ``quarantine``.

    Spark's file sink logs the files of each committed batch, so every line is stored exactly once.
    """

    def __init__(self, lines_df: DataFrame, feed: Feed, out_dir: str) -> None:
        super().__init__(lines_df.sparkSession, out_dir)
        self._streams = {
            "records": feed.good_records(lines_df),
            "quarantine": feed.bad_records(lines_df),
        }

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            name: stream.writeStream.format("parquet").option(
                "path", f"{self.out_dir}/{name}"
            )
            for name, stream in self._streams.items()
        }

    def result(self) -> DataFrame:
        return self._read("records")

    def quarantine(self) -> DataFrame:
        """Return the invalid lines with their source file, line number and rejection reason."""
        return self._read("quarantine")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._streams[name].schema).parquet(
            f"{self.out_dir}/{name}"
        )
