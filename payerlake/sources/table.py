"""Table storage. Both table types are plain Parquet and need no special reader.

A `Log` is a single partitioned folder that Spark appends to. A `Table` is updated by key. Parquet cannot be updated
in place, so each write creates a full new version in a numbered folder; the current version is the highest with a
``_SUCCESS`` marker. An interrupted write therefore leaves the table unchanged.

Only one application may write to a table at a time. This module never deletes files.
"""

import re
import threading
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, trunc
from pyspark.sql.types import StructType

from payerlake.operators.merge import INCOMING, anti_join, upsert
from payerlake.runtime import materialize_counted
from payerlake.sources.buckets import bucket_count, read_bucketed, save_bucketed
from payerlake.sources.folders import Folder

# Each task writes one file per partition value. Above this many periods, rebalance first to avoid many small files.
MAX_PERIODS_PER_TASK = 7

# A hash table cannot spill, so a merge uses a sort-merge join above this many incoming rows per bucket.
MAX_HASHED_ROWS = 300_000

_VERSION_NAME = re.compile(r"version-(\d+)-buckets-(\d+)")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage options. ``key`` lists the non-null columns used to upsert or deduplicate rows.

    A large table with few rows per key should be ``bucketed`` by the key. Input rows may omit ``optional`` columns.
    ``varied`` lists high-cardinality columns, for which a `Table` disables Parquet dictionary encoding because the
    dictionary would be slow to build and exceed its size limit.
    """

    columns: str
    key: Sequence[str] = ()
    bucketed: bool = False
    optional: Sequence[str] = ()
    varied: Sequence[str] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def typed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(*self._casts(as_null=set(self.optional) - set(df.columns)))

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.sql(
            f"SELECT {', '.join(self._casts(as_null=self.schema.names))} WHERE false"
        )

    def _casts(self, as_null: Collection[str]) -> list[str]:
        return [
            f"CAST({'NULL' if name in as_null else name} AS {self.schema[name].dataType.simpleString()}) AS {name}"
            for name in self.schema.names
        ]


@dataclass(frozen=True)
class LogSpec(TableSpec):
    """Spec for a log partitioned by ``batch_date`` month (or day, if ``daily``), then by the ``split_by`` columns."""

    daily: bool = False
    split_by: Sequence[str] = ()


class Version(NamedTuple):
    number: int = 0
    buckets: int = 0

    @property
    def name(self) -> str:
        return f"version-{self.number:08d}-buckets-{self.buckets}"


class WriteResult(NamedTuple):
    """Row counts for a write: the total ``rows`` in the table afterwards and the number of ``incoming`` rows."""

    rows: int
    incoming: int


class Table:
    """A versioned Parquet table that is updated by key.

    ``on_write`` is called after every write. Merging into a bucketed table does not shuffle its existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        on_write: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)
        self._on_write = on_write
        # Versions are immutable, so their file listings and row counts can be cached.
        self._scan = lru_cache(maxsize=1)(self._plan_scan)
        self._sizes: dict[Version, int] = {}

    @property
    def current(self) -> Version:
        """The latest committed version, or version 0 if the table has never been written."""
        return max(self._versions("version-*/_SUCCESS"), default=Version())

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes. An unwritten table is empty."""
        return self._scan(self.current)

    def count(self) -> int:
        return self._sizes.get(self.current) or self.read().count()

    def aligned(self, df: DataFrame, at_most: int | None = None) -> DataFrame:
        """Repartition ``df`` to match the table's buckets, so that a join on the key shuffles only ``df``.

        ``at_most`` is an upper bound on the row count of ``df``. If it is small enough per bucket, hint a shuffle
        hash join to avoid sorting the existing rows.
        """
        buckets = self.current.buckets
        if not buckets:
            return df
        df = df.repartition(buckets, *self.spec.key)
        return (
            df.hint("shuffle_hash")
            if at_most is not None and at_most <= buckets * MAX_HASHED_ROWS
            else df
        )

    def upsert(
        self, df: DataFrame, order: Sequence[str] = (), at_most: int | None = None
    ) -> WriteResult:
        """Upsert ``df`` (one row per key). See `payerlake.operators.merge.upsert`, and `aligned` for ``at_most``."""
        if not self.current.number:
            return self.replace(df)
        existing = self.read()
        incoming = self.spec.typed(df)
        merged = upsert(existing, self.aligned(incoming, at_most), self.spec.key, order)
        # The two sides may share keys. Sizing by their sum would give the table more buckets than its source.
        return self._write(merged, True, [existing, incoming])

    def refresh(self, df: DataFrame) -> WriteResult:
        """Upsert rows that replace nearly the whole table and whose keys are cheap to read a second time.

        Only the keys of both sides are sorted, to find the existing rows to retain. The incoming rows need no join.
        """
        if not self.current.number:
            return self.replace(df)
        existing = self.read()
        incoming = self.spec.typed(df)
        key = list(self.spec.key)
        aligned = self.aligned(incoming)
        retained_keys, count = materialize_counted(
            anti_join(existing.select(*key), aligned, key), "staying"
        )
        null_key_rows = existing.filter(" OR ".join(f"{name} IS NULL" for name in key))
        retained = existing.join(
            self.aligned(retained_keys, count), key, "left_semi"
        ).unionByName(null_key_rows)
        merged = aligned.withColumn(INCOMING, lit(True)).unionByName(
            retained.withColumn(INCOMING, lit(False))
        )
        return self._write(merged, True, [existing, incoming])

    def replace(self, df: DataFrame, is_aligned: bool = False) -> WriteResult:
        """Overwrite the table. Set ``is_aligned`` to skip the shuffle when ``df`` already matches its buckets."""
        return self._write(
            self.spec.typed(df).withColumn(INCOMING, lit(True)), is_aligned, [df]
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders of earlier versions. They may be deleted once no running query reads them."""
        current = self.current
        return [
            f"{self.folder.uri}/{old.name}"
            for old in sorted(self._versions("version-*"))
            if old < current
        ]

    def _versions(self, pattern: str) -> list[Version]:
        return [
            Version(*map(int, _VERSION_NAME.match(path).groups()))
            for path in self.folder.find(pattern)
        ]

    def _plan_scan(self, version: Version) -> DataFrame:
        path = f"{self.folder.uri}/{version.name}"
        if version.buckets:
            return read_bucketed(
                self.spark, path, self.spec.columns, self.spec.key, version.buckets
            )
        return (
            self.spark.read.schema(self.spec.schema).parquet(path)
            if version.number
            else self.spec.empty(self.spark)
        )

    def _write(
        self, df: DataFrame, is_aligned: bool, sizing_dfs: Sequence[DataFrame]
    ) -> WriteResult:
        current_buckets = self.current.buckets
        buckets = (
            max(*map(bucket_count, sizing_dfs), current_buckets)
            if self.spec.bucketed
            else 0
        )
        if buckets and not (is_aligned and buckets == current_buckets):
            df = df.repartition(buckets, *self.spec.key)
        # Version numbers of incomplete writes are never reused.
        version = Version(
            max(self._versions("version-*"), default=Version()).number + 1, buckets
        )
        observation = Observation()
        path = f"{self.folder.uri}/{version.name}"
        observed = df.observe(
            observation,
            F.count("*").alias("rows"),
            count_if(INCOMING).alias("incoming"),
        )
        writer = observed.drop(INCOMING).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.options(
            **{
                f"parquet.enable.dictionary#{name}": "false"
                for name in self.spec.varied
            }
        )
        if buckets:
            save_bucketed(self.spark, writer, path, self.spec.key, buckets)
        else:
            writer.parquet(path)
        result = WriteResult(**observation.get)
        self._sizes = {version: result.rows}
        self._on_write()
        return result


class Log:
    """A partitioned Parquet log. Writers append only missing rows, so retrying an interrupted write completes it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: LogSpec,
        on_write: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)
        self._on_write = on_write
        self._period = "batch_date" if spec.daily else "batch_month"
        # Concurrent Spark jobs appending to the same folder would share its staging directory.
        self._appending = threading.Lock()

    @property
    def is_written(self) -> bool:
        return bool(self.folder.find(f"{self._period}=*"))

    def read(self) -> DataFrame:
        return self._scan([self.folder.uri] if self.folder.has() else [])

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given batch dates without listing any other partition."""
        paths = [
            f"{self.folder.uri}/{name}"
            for name in self._partitions(days)
            if self.folder.has(name)
        ]
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        return self._scan(paths).filter(
            f"batch_date IN ({date_literals})" if paths else "false"
        )

    def append(self, df: DataFrame, days: Collection[date] = ()) -> int:
        """Append rows and return the row count. Pass their ``days`` to limit the file count for long date ranges."""
        with self._appending:
            count = self._write(df, self.folder.uri, days)
        self._on_write()
        return count

    def append_new(self, df: DataFrame, days: Collection[date]) -> int:
        """Deduplicate by key and append the rows whose keys are not already stored for the given batch dates."""
        deduplicated = df.dropDuplicates(list(self.spec.key))
        return self.append(
            anti_join(deduplicated, self.read_days(days), self.spec.key), days
        )

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite a daily log's partitions for the given days, moving the old ones under ``_replaced``."""
        attempt_dir = f"_replaced/{uuid.uuid4().hex}"
        self._write(df, f"{self.folder.uri}/{attempt_dir}/new", days)
        with self._appending:
            for name in self._partitions(days):
                for source, target in (
                    (name, f"{attempt_dir}/{name}"),
                    (f"{attempt_dir}/new/{name}", name),
                ):
                    if self.folder.has(source):
                        self.folder.move(source, target)
        self._on_write()

    def _partitions(self, days: Collection[date]) -> list[str]:
        return sorted(
            {
                f"{self._period}={day if self.spec.daily else day.replace(day=1)}"
                for day in days
            }
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spec.empty(self.spark)
        reader = self.spark.read.schema(self.spec.schema).option(
            "basePath", self.folder.uri
        )
        return reader.parquet(*paths).selectExpr(*self.spec.schema.names)

    def _write(self, df: DataFrame, path: str, days: Collection[date]) -> int:
        df = self.spec.typed(df)
        partition_by = [self._period, *self.spec.split_by]
        observation = Observation()
        if not self.spec.daily:
            df = df.withColumn(self._period, trunc("batch_date", "month"))
        if len(self._partitions(days)) > MAX_PERIODS_PER_TASK:
            df = df.hint("rebalance", *partition_by)
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            path, mode="append", partitionBy=partition_by
        )
        return observation.get["rows"]
