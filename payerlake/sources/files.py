"""Read files, write files and look up file sizes from a list of paths."""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import NamedTuple, TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    collect_list,
    expr,
    is_valid_utf8,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from payerlake.runtime import create_literal_df, run_concurrently
from payerlake.sources.folders import Folder

T = TypeVar("T")

# Maximum number of files per folder to look up individually. Above this, Spark lists the whole folder.
FILE_COUNT_THRESHOLD = 32

# Spark estimates the cost of opening a file at several megabytes, so it would create too many tasks for small files.
FILES_PER_TASK = 2_000
BYTES_PER_TASK = 16 * 1024 * 1024

# Setting up Spark's line reader costs far more than reading a small file, so small uncompressed files are read whole.
SMALL_FILE_BYTES = 1024 * 1024
UNCOMPRESSED_SUFFIXES = (".csv", ".tsv", ".txt")

_GLOB_METACHARS = re.compile(r"[\\*?\[\]{}]")
_URI = "url_decode(replace(_metadata.file_path, '+', '%2B'))"


class Listing(NamedTuple):
    """Spark's listing of a ``folder``: a binary file ``scan`` and the file ``sizes`` keyed by name."""

    folder: str
    scan: DataFrame
    sizes: dict[str, int]

    @classmethod
    def of(cls, spark: SparkSession, folder: str, num_files: int) -> "Listing":
        """List a folder without opening any files. Empty and hidden files are excluded."""
        scan = _scan(spark, "binaryFile", [folder])
        stats = _coalesce_scan(
            scan.selectExpr(f"{_relative_path_sql(folder)} AS name", "length"),
            num_files,
        ).toArrow()
        return cls(
            folder,
            scan,
            dict(
                zip(stats["name"].to_pylist(), stats["length"].to_pylist(), strict=True)
            ),
        )

    def only(self, names: set[str]) -> str:
        """Return a SQL predicate selecting the named files, which Spark applies before opening any file.

        Names are hex-encoded to avoid escaping.
        """
        excluded = self.sizes.keys() - names
        operator, filter_names = (
            ("IN", names) if len(names) < len(excluded) else ("NOT IN", excluded)
        )
        literals = ", ".join(
            f"'{name.encode().hex().upper()}'" for name in sorted(filter_names)
        )
        return (
            f"hex({_relative_path_sql(self.folder)}) {operator} ({literals})"
            if excluded
            else "true"
        )


@dataclass(frozen=True)
class FileList:
    """Metadata for a list of files. Like Spark's file sources, it stores file names but not their contents.

    Each entry has the input columns, a ``uri``, ``file_size_bytes`` (null for a missing file), and an ``error``
    if its folder could not be listed. ``listings`` covers the folders that contain many of the requested files.
    """

    spark: SparkSession
    columns: str
    entries: list[dict]
    listings: Mapping[str, Listing]

    @classmethod
    def of(cls, files: DataFrame) -> "FileList":
        """Look up every ``path``, listing each folder at most once."""
        spark = files.sparkSession
        entries = files.toArrow().to_pylist()
        by_parent, listings = defaultdict(list), {}
        for entry in entries:
            parent, name = entry["path"].rsplit("/", 1)
            by_parent[parent].append((name, entry))

        def get_file_sizes(folder: Folder, names: set[str]) -> dict[str, int]:
            if not folder.has():
                return {}
            if len(names) <= FILE_COUNT_THRESHOLD:
                return folder.file_sizes(names)
            listing = listings[folder.uri] = Listing.of(spark, folder.uri, len(names))
            return listing.sizes | folder.file_sizes(names - listing.sizes.keys())

        def populate_metadata(parent: str) -> None:
            try:
                folder = Folder(spark, parent)
                uri, sizes, error = (
                    folder.uri,
                    get_file_sizes(folder, {name for name, _ in by_parent[parent]}),
                    None,
                )
            except Py4JJavaError as exc:
                uri, sizes, error = parent, {}, _format_read_error(exc.java_exception)
            for name, entry in by_parent[parent]:
                entry.update(
                    uri=f"{uri}/{name}", file_size_bytes=sizes.get(name), error=error
                )

        run_concurrently(
            spark, [partial(populate_metadata, parent) for parent in by_parent]
        )
        return cls(spark, files.schema.toNullable().toDDL(), entries, listings)

    def to_frame(self, errors: Mapping[str, str] | None = None) -> DataFrame:
        """Return the entries as a DataFrame, including any additional ``errors`` keyed by URI."""
        rows = [
            entry | {"error": (errors or {}).get(entry["uri"], entry["error"])}
            for entry in self.entries
        ]
        return create_literal_df(
            self.spark,
            rows,
            f"{self.columns}, uri string, file_size_bytes bigint, error string",
        )

    def read_lines(
        self, action: Callable[[DataFrame], T], lines_per_row: int = 1
    ) -> tuple[T, dict[str, str]]:
        """Run an action on the lines of all readable files, and return its result and any read errors keyed by URI.

        Each row has the file's ``uri``, the ``text`` of up to ``lines_per_row`` lines without the trailing line feed,
        and the ordering columns ``block`` and ``number``. If a file still fails after Spark exhausts its retries, the
        action is rerun without that file.
        """
        errors: dict[str, str] = {}
        while True:
            uris = {
                entry["uri"] for entry in self.entries if entry["file_size_bytes"]
            } - errors.keys()
            try:
                return action(self._lines(uris, lines_per_row)), errors
            except Py4JJavaError as exc:
                uri, cause = _find_unreadable_file(exc)
                if uri not in uris:
                    raise
                errors[uri] = cause

    def _lines(self, uris: set[str], lines_per_row: int) -> DataFrame:
        if not uris:
            return create_literal_df(
                self.spark, [], "uri string, block bigint, number bigint, text string"
            )
        binary_scans, text_scans, small_uris, remaining_uris = [], [], set(), set(uris)
        for folder, listing in sorted(self.listings.items()):
            sizes = {
                name: size
                for name, size in listing.sizes.items()
                if f"{folder}/{name}" in remaining_uris
            }
            selected = {
                name
                for name, size in sizes.items()
                if size <= SMALL_FILE_BYTES and name.endswith(UNCOMPRESSED_SUFFIXES)
            }
            if selected:
                binary_scans.append(
                    _lines_from_whole_files(
                        listing.scan.filter(listing.only(selected)), lines_per_row
                    )
                )
                small_uris |= {f"{folder}/{name}" for name in selected}
            # Spark starts a task to look up each path, so scan the folder instead when there are many files.
            if len(others := sizes.keys() - selected) > FILE_COUNT_THRESHOLD:
                text_scans.append(
                    _lines_from_text_scan(
                        _scan(self.spark, "text", [folder]).filter(listing.only(others))
                    )
                )
                selected |= others
            remaining_uris -= {f"{folder}/{name}" for name in selected}
        if remaining_uris:
            text_scans.append(
                _lines_from_text_scan(_scan(self.spark, "text", sorted(remaining_uris)))
            )
        dfs = []
        if binary_scans:
            df = self._as_one(binary_scans, small_uris)
            # Spark assigns files to partitions by size, which would skew all the longest rows into one task.
            dfs.append(df.repartition("uri", "number") if lines_per_row > 1 else df)
        if text_scans:
            dfs.append(
                _concat_lines(
                    self._as_one(text_scans, uris - small_uris), lines_per_row
                )
            )
        return reduce(DataFrame.union, dfs)

    def _as_one(self, scans: list[DataFrame], uris: set[str]) -> DataFrame:
        total_bytes = sum(
            entry["file_size_bytes"] for entry in self.entries if entry["uri"] in uris
        )
        return _coalesce_scan(reduce(DataFrame.union, scans), len(uris), total_bytes)


def _scan(spark: SparkSession, file_format: str, paths: Collection[str]) -> DataFrame:
    escaped_paths = [_GLOB_METACHARS.sub(r"\\\g<0>", path) for path in paths]
    # Recursive lookup disables partition discovery, under which a key=value subfolder would hide its sibling files.
    return spark.read.load(
        escaped_paths, file_format, lineSep="\n", recursiveFileLookup=True
    )


def _relative_path_sql(folder: str) -> str:
    """Return a SQL expression for a scanned file's path relative to ``folder``."""
    return f"substr({_URI}, {len(folder) + 2})"


def _lines_from_text_scan(scan: DataFrame) -> DataFrame:
    order_exprs = [
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS number",
    ]
    return scan.selectExpr(f"{_URI} AS uri", *order_exprs, "value AS text")


def _concat_lines(lines: DataFrame, lines_per_row: int) -> DataFrame:
    if lines_per_row == 1:
        return lines
    text = array_join(sort_array(collect_list(struct("number", "text")))["text"], "\n")
    chunks = lines.groupBy(
        "uri", "block", expr(f"number div {lines_per_row} AS part")
    ).agg(text.alias("text"))
    return chunks.withColumnRenamed("part", "number")


def _lines_from_whole_files(scan: DataFrame, lines_per_row: int) -> DataFrame:
    """Split whole files into lines as Spark's text source would, stripping any byte order mark.

    A file with invalid UTF-8 is kept as one line, because splitting would replace the invalid bytes.
    """
    text_sql = "string(if(substr(content, 1, 3) = X'EFBBBF', substr(content, 4), content)) AS text"
    lines = when(is_valid_utf8("text"), split("text", "\n")).otherwise(array("text"))
    concat_sql = f"first -> array_join(slice(lines, first, {lines_per_row}), chr(10))"
    chunks_sql = f"if(size(lines) = 0, lines, transform(sequence(1, size(lines), {lines_per_row}), {concat_sql}))"
    return (
        scan.selectExpr(f"{_URI} AS uri", text_sql)
        .select("uri", lines.alias("lines"))
        .selectExpr(
            "uri",
            "slice(lines, 1, size(lines) - int(element_at(lines, -1) = '')) AS lines",
        )
        .selectExpr("uri", f"posexplode({chunks_sql})")
        .selectExpr("uri", "0L AS block", "bigint(pos) AS number", "col AS text")
    )


def _coalesce_scan(scan: DataFrame, num_files: int, total_bytes: int = 0) -> DataFrame:
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return scan.coalesce(
        max(parallelism, num_files // FILES_PER_TASK + total_bytes // BYTES_PER_TASK)
    )


def _format_read_error(exception) -> str:
    return f"the file could not be read: {exception.toString()}"


def _find_unreadable_file(error: Py4JJavaError) -> tuple[str | None, str | None]:
    """Return the URI and error message of the file that failed a job, or ``(None, None)`` for other failures."""
    cause = error.java_exception
    while cause is not None:
        if (cause.getMessage() or "").startswith("[FAILED_READ_FILE"):
            uri = unquote(cause.getMessageParameters()["path"]).replace(":///", ":/", 1)
            return uri, _format_read_error(cause.getCause() or cause)
        cause = cause.getCause()
    return None, None


def probe_files(files: DataFrame) -> DataFrame:
    """Add ``file_size_bytes`` for each ``path``; null if the file does not exist."""
    return FileList.of(files).to_frame().drop("uri", "error")


def write_files(df: DataFrame, path: Column, content_col: str) -> DataFrame:
    """Return ``df`` without ``content_col``, writing each non-null value to ``path`` when the result is evaluated.

    Spark's writers choose their own file names, so this uses Arrow's file systems. Writes are idempotent: a retried
    task writes the same bytes to the same paths.
    """

    def write_batches(batches):
        @cache
        def ensure_folder(uri):
            fs, folder = FileSystem.from_uri(uri)
            fs.create_dir(folder)
            return fs, folder

        for batch in batches:
            for uri, value in zip(
                batch["_uri"].to_pylist(), batch[content_col], strict=True
            ):
                if value.is_valid:
                    parent, name = uri.rsplit("/", 1)
                    fs, folder = ensure_folder(parent)
                    with fs.open_output_stream(
                        f"{folder}/{name}", compression=None
                    ) as stream:
                        stream.write(value.as_buffer())
            yield batch.drop_columns(["_uri", content_col])

    # Normalize URIs for Arrow: local paths have no scheme, and S3 paths use only the s3 scheme.
    uri = regexp_replace(regexp_replace(path, "^file:/+", "/"), "^s3[an]:", "s3:")
    return df.withColumn("_uri", uri).mapInArrow(
        write_batches, df.drop(content_col).schema
    )
