"""Readers for the corpus tables in a data directory.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id and quality (0 or 1) for some of them.
``pages`` has page_id, url and html. ``embeddings`` has vec_id, embedding and label.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return a predicate for the holdout set, which is one of ``n_folds`` folds assigned by hashing ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
