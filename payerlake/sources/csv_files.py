"""Read many CSV files as text, parsing each with its own header and accepting or rejecting it as a whole.

Spark's CSV source applies one schema to every file by position and cannot detect truncated files. Files are
therefore read as plain text and parsed with regular expressions in the JVM.

Commas separate cells, and LF, CRLF or CR ends a record. A cell that starts with a double quote may contain
commas, line breaks and doubled quotes up to its closing quote; any other quote is a literal character.
A leading byte order mark and empty lines are skipped.

Spark's file sources read each file once, using splits for large files. Regardless of file size, lines are then
concatenated into *chunks*, identified by the ``piece`` column. If a chunk ends inside a quoted cell, the rest of
that record is moved into it. Each chunk is then parsed, and per-chunk statistics are used to validate its file.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    expr,
    first,
    get,
    is_valid_utf8,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    row_number,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from payerlake.functions.numbers import zero_if_null
from payerlake.functions.text import NULL_TOKENS, null_if_token
from payerlake.runtime import materialize
from payerlake.sources.files import FileList

LINES_PER_CHUNK = 20_000

_CHUNK_KEY = ["uri", "piece"]

_QUOTED = r'(?:[^"]++|"")*+'
_UNQUOTED = r"[^,\r\n]*+"
_CELL = f'(?:"{_QUOTED}"?+)?+{_UNQUOTED}'
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"
_ENDS_IN_QUOTES = rf'\A(?:{_CELL}[,\r\n])*+"{_QUOTED}\z'


class CsvScan(NamedTuple):
    """Parsed records and per-file results. Both DataFrames retain the columns of the input file list.

    ``records`` has a 1-based ``record_no`` and a ``payload`` that maps the sorted header names to cell values.
    Null tokens and cells missing from a short record are null. For duplicate header names, the first is used.

    ``files`` has ``file_size_bytes`` (null for missing files) and either ``rows_read`` or, for files that exist but
    are unreadable or invalid, an ``error``. Files with an error produce no records.
    """

    records: DataFrame
    files: DataFrame


def read_csv_files(
    files: FileList,
    null_tokens: Sequence[str] = NULL_TOKENS,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> CsvScan:
    """Read the listed files, which must have distinct paths. An error in one file never affects another."""
    (chunks, has_open_quotes), errors = files.read_lines(_write_chunks, lines_per_chunk)
    parsed = materialize(
        _parse_chunks(_align_chunk_boundaries(chunks) if has_open_quotes else chunks),
        "csv-records",
    )
    files_df = files.to_frame(errors)
    validated = materialize(
        _validate_files(files_df.join(parsed.drop("records"), "uri", "left")),
        "csv-verdicts",
    )
    file_columns = files_df.drop("uri", "file_size_bytes", "error").columns
    cells = transform("positions", lambda position: get("cells", position))
    payload = map_from_arrays(
        "names", transform(cells, lambda cell: null_if_token(cell, null_tokens))
    )
    records = (
        parsed.select("uri", "piece", "records")
        .join(validated.filter("error IS NULL"), _CHUNK_KEY)
        .selectExpr("*", "posexplode(records) AS (place, cells)")
        .withColumn("record_no", col("records_before") + col("place"))
        .filter("record_no > 0")
        .select(*file_columns, "record_no", payload.alias("payload"))
    )
    return CsvScan(
        records,
        validated.filter("is_first").select(
            *file_columns, "file_size_bytes", "error", "rows_read"
        ),
    )


def header_names(text: Column) -> Column:
    """Return the distinct header names of a CSV text in order, or null if the header is missing or incomplete."""
    header = _first_record(_strip_bom(text))
    return when(~_ends_in_quotes(header), array_distinct(_cells(header)))


def _strip_bom(text: Column) -> Column:
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def _first_record(text: Column) -> Column:
    return regexp_substr(text, lit(_RECORD))


def _ends_in_quotes(text: Column) -> Column:
    return text.rlike(_ENDS_IN_QUOTES)


def _cells(record: Column) -> Column:
    def unquote_cell(cell: Column) -> Column:
        quoted, tail = (
            regexp_extract(cell, f'(?s)"({_QUOTED})"(.*)', group) for group in (1, 2)
        )
        return when(
            cell.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), tail)
        ).otherwise(cell)

    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CELL}),"), 1)
    return when(record.contains('"'), transform(raw_cells, unquote_cell)).otherwise(
        split(record, ",")
    )


def _write_chunks(lines: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized chunks and whether any has an unclosed quote (the ``opens`` column)."""
    observation = Observation()
    chunks = (
        lines.selectExpr(
            "uri",
            "struct(block, number AS part) AS piece",
            "concat(text, chr(10)) AS text",
        )
        .withColumns(
            {"is_text": is_valid_utf8("text"), "opens": _ends_in_quotes(col("text"))}
        )
        .observe(observation, count_if("opens").alias("open"))
    )
    return materialize(chunks, "csv-pieces"), observation.get["open"] > 0


def _align_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Move each chunk boundary that falls inside a quoted cell to the end of its record.

    Each chunk is scanned twice, assuming it starts outside and then inside quotes. If both scans end in the same
    quote state, the chunk resets the state; otherwise it preserves or toggles it. The state at a boundary is thus
    the parity of the chunks that open a quote since the last reset. The windows process only a few flags per chunk.
    """
    quoted_text = concat(lit('"'), "text")
    record_tail = _first_record(quoted_text)
    preceding = (
        Window.partitionBy("uri")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    openings_at_reset = zero_if_null(
        F.max(expr("if(opens = stays_open, openings, NULL)")).over(preceding)
    )
    boundaries = materialize(
        chunks.select(
            "uri",
            "piece",
            "opens",
            _ends_in_quotes(quoted_text).alias("stays_open"),
            _ends_in_quotes(record_tail).alias("runs_on"),
            (length(record_tail) - 1).alias("moved"),
        )
        .withColumn("openings", zero_if_null(F.sum(expr("int(opens)")).over(preceding)))
        .withColumn("starts_inside", (col("openings") - openings_at_reset) % 2 == 1)
        .withColumn(
            "owner",
            F.max(expr("if(starts_inside AND runs_on, NULL, piece)")).over(preceding),
        )
        .filter("starts_inside")
        .selectExpr(
            "uri",
            "piece",
            "moved",
            "owner",
            "bool_or(NOT runs_on) OVER (PARTITION BY uri, owner) AS ends",
        ),
        "csv-cuts",
    )
    # An unterminated record is not reassembled. Its first chunk keeps an unclosed quote, which fails the file.
    remainders = (
        chunks.join(boundaries.filter("ends"), _CHUNK_KEY)
        .groupBy("uri", col("owner").alias("piece"))
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(piece, left(text, moved) AS part))).part, '') AS rest"
            )
        )
    )
    aligned_text = expr("concat_ws('', substr(text, coalesce(moved, 0) + 1), rest)")
    joined = chunks.join(boundaries, _CHUNK_KEY, "left").join(
        materialize(remainders, "csv-rests"), _CHUNK_KEY, "left"
    )
    return joined.withColumn("text", aligned_text)


@cache
def _error_and_record_columns() -> list[Column]:
    """Build the ``fault`` and ``records`` expressions. Cached because this takes hundreds of JVM calls."""
    is_truncated = _ends_in_quotes(try_element_at("lines", lit(-1)))
    parse_error = when(~col("is_text"), "the file is not UTF-8 text").when(
        is_truncated, "a quote is never closed; the file may be cut off"
    )
    return [parse_error.alias("fault"), transform("lines", _cells).alias("records")]


def _parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse each chunk into ``records`` (arrays of cells), with record statistics and any parse error in ``fault``."""
    return (
        chunks.withColumn("lines", regexp_extract_all("text", lit(_RECORD), 0))
        .select("uri", "piece", *_error_and_record_columns())
        .selectExpr(
            "*",
            "get(records, 0) AS header",
            "array_max(transform(records, record -> size(record))) AS widest",
            "bigint(size(records)) AS record_count",
        )
    )


def _validate_files(chunk_stats: DataFrame) -> DataFrame:
    """Add each file's ``error`` or ``rows_read``, sorted column ``names`` and their ``positions`` to its chunks."""
    by_file = Window.partitionBy("uri").orderBy("piece")
    whole_file = by_file.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    file_stats = {
        "is_first": row_number().over(by_file) == 1,
        "records_before": zero_if_null(
            F.sum("record_count").over(
                by_file.rowsBetween(Window.unboundedPreceding, -1)
            )
        ),
        "record_count": F.sum("record_count").over(whole_file),
        "fault": first("fault", ignorenulls=True).over(whole_file),
        "header": first("header", ignorenulls=True).over(whole_file),
        "widest": F.max("widest").over(whole_file),
    }
    error_sql = """
        CASE WHEN error IS NOT NULL OR file_size_bytes IS NULL THEN error
             WHEN file_size_bytes = 0 THEN 'the file is empty'
             WHEN fault IS NOT NULL THEN fault
             WHEN header IS NULL THEN 'the file has no header'
             WHEN widest > size(header) THEN concat('a record has ', widest, ' cells but the header ', size(header))
        END"""
    return (
        chunk_stats.withColumns(file_stats)
        .withColumns(
            {
                "error": expr(error_sql),
                "names": expr("sort_array(array_distinct(header))"),
            }
        )
        .selectExpr(
            "*",
            "if(error IS NULL, record_count - 1, NULL) AS rows_read",
            "transform(names, name -> int(array_position(header, name)) - 1) AS positions",
        )
        .drop("fault", "header", "widest", "record_count")
    )
