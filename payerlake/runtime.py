"""Runtime utilities for Spark jobs: shared scratch space, caching and concurrent writes."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payerlake.sources.folders import Folder

T = TypeVar("T")


@lru_cache(maxsize=16)
def _app_scratch_folder(spark: SparkSession, root: str) -> str:
    return Folder(spark, root).create_temporary("payerlake")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access for the lifetime of the application.

    The path is under ``spark.checkpoint.dir``, or ``spark.sql.warehouse.dir`` if no checkpoint directory is set.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{_app_scratch_folder(spark, root)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, to avoid recomputation after executor loss."""
    spark = rows.sparkSession
    path = scratch_folder(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counted(rows: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Call `materialize` and also return the row count observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count("*").alias("rows")), prefix),
        observation.get["rows"],
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep a DataFrame cached for the duration of a block that runs multiple actions on it."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that no Python worker is needed. Missing columns are null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if max_workers <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
