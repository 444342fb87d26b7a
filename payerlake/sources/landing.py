"""Landing zone layouts and the lists of files that a load expects to find in them.

An *expected file* has a ``file_id`` that increases in arrival order, a ``batch_date``, an ``entity``, the sender's
file name (``source_file``), and the ``path`` where it is stored if it arrived. Two layouts provide these lists:

- `LandingZone` accepts any number of files per day, listed in manifests;
- `DropFolder` is a plain folder with one fixed-name file per entity.

A file may use any compression codec that Spark recognises by its suffix, such as ``.gz``.
"""

import uuid
from collections.abc import Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from payerlake.runtime import create_literal_df
from payerlake.sources.files import write_files
from payerlake.sources.folders import Folder

EXPECTED_FILES = (
    "file_id bigint, batch_date date, entity string, source_file string, path string"
)


class Landing(Protocol):
    def expected_files(self, batch_date: date) -> DataFrame: ...


class LandingZone:
    """Stores files under ``files/``, with Parquet manifests under ``manifests/`` listing them by relative path.

    A manifest is committed only after its files are fully written, and also lists files that never arrived.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.folder.create("manifests")
        self._manifests = f"{self.folder.uri}/manifests"

    def deliver(self, deliveries: DataFrame, suffix: str = ".csv") -> None:
        """Write each non-null ``file_text`` to a file, and add every delivery to the manifests."""
        path = concat(
            lit(f"files/{uuid.uuid4().hex}/"),
            "batch_date",
            lit("/"),
            "file_id",
            lit(suffix),
        )
        files_df = deliveries.select(
            "file_id",
            "batch_date",
            "entity",
            "source_file",
            path.alias("path"),
            "file_text",
        )
        write_files(files_df, self._absolute_path(), "file_text").write.mode(
            "append"
        ).parquet(self._manifests)

    def expected_files(self, batch_date: date | None = None) -> DataFrame:
        """Return the manifest entries for one batch date, or for all dates if none is given."""
        manifest_df = self.spark.read.schema(EXPECTED_FILES).parquet(self._manifests)
        if batch_date is not None:
            manifest_df = manifest_df.filter(col("batch_date") == batch_date)
        return manifest_df.withColumn("path", self._absolute_path())

    def arrivals(self, manifests_per_trigger: int = 1_000) -> DataFrame:
        """Stream the expected files. Reading the manifests also surfaces empty files, which Spark would skip."""
        reader = self.spark.readStream.schema(EXPECTED_FILES).option(
            "maxFilesPerTrigger", manifests_per_trigger
        )
        return reader.parquet(self._manifests).withColumn("path", self._absolute_path())

    def batch_dates(self) -> list[date]:
        """Return the batch dates that have expected files, in ascending order."""
        return sorted(
            row.batch_date
            for row in self.expected_files().select("batch_date").distinct().collect()
        )

    def _absolute_path(self) -> Column:
        return concat(lit(f"{self.folder.uri}/"), "path")


class DropFolder:
    """A folder where senders overwrite ``<entity>.csv`` on each delivery. A newer file gets a higher ``file_id``."""

    def __init__(self, spark: SparkSession, path: str, entities: Sequence[str]):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.entities = entities

    def expected_files(self, batch_date: date) -> DataFrame:
        files = []
        for index, entity in enumerate(self.entities):
            name = f"{entity}.csv"
            modified_ms = (
                self.folder.modified_millis(name) if self.folder.has(name) else 0
            )
            files.append(
                {
                    "file_id": modified_ms * len(self.entities) + index,
                    "batch_date": batch_date,
                    "entity": entity,
                    "source_file": name,
                    "path": f"{self.folder.uri}/{name}",
                }
            )
        return create_literal_df(self.spark, files, EXPECTED_FILES)
