"""Parquet directories bucketed by key, so Spark can join and aggregate on that key without a shuffle.

Spark reads bucketing metadata only from its catalog, so a directory is registered as an external table just
long enough to write it or plan its scan. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from payerlake.sources.folders import Folder

BUCKETS_SETTING = "spark.payerlake.buckets"
BUCKET_BYTES = 512 * 1024 * 1024

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

# Maximum number of files sampled to estimate a DataFrame's total input size.
MAX_SAMPLED_FILES = 16


def bucket_count(rows: DataFrame) -> int:
    """Return the configured bucket count, or the default parallelism doubled until buckets fit `BUCKET_BYTES`."""
    spark = rows.sparkSession
    if configured_buckets := spark.conf.get(BUCKETS_SETTING, None):
        return int(configured_buckets)
    num_buckets = spark.sparkContext.defaultParallelism
    min_buckets = _estimate_input_bytes(rows) / BUCKET_BYTES
    while num_buckets < min_buckets:
        num_buckets *= 2
    return min(num_buckets, MAX_BUCKETS)


def save_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
) -> None:
    with _temporary_catalog_table(spark) as table_name:
        writer.bucketBy(num_buckets, *keys).saveAsTable(
            table_name, format="parquet", path=path
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as table_name:
        bucket_clause = f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


def _estimate_input_bytes(rows: DataFrame) -> float:
    files = rows.inputFiles()
    sampled_files = [
        unquote(uri).rsplit("/", 1)
        for uri in files[:: len(files) // MAX_SAMPLED_FILES + 1]
    ]
    sizes = [
        Folder(rows.sparkSession, folder).size_bytes(name)
        for folder, name in sampled_files
    ]
    return len(files) * sum(sizes) / max(len(sizes), 1)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"payerlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
