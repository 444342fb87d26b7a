"""Extract the main text of web pages using per-host voting on the content path.

Scoring a page in isolation can pick the wrong container, such as a comment thread that is longer than the article.
Because a site's pages share templates, each page votes for the generalised tag-class path of its best container. Votes
are counted per host, and each page is then extracted from the highest-ranked path it contains.

Only votes are shuffled, after map-side aggregation, so even a host with a third of all pages is not a bottleneck.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    crc32,
    desc,
    first,
    length,
    make_valid_utf8,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from payerlake.llm.batches import slice_batches, iter_slices
from payerlake.llm.frames import (
    join_lookup,
    pack_row,
    empty_if_null,
    unpack_with_results,
)
from payerlake.llm.page_outline import Outline
from payerlake.llm.url_filter import url_host


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"host": pa.string(), "path": pa.string(), "digest": pa.binary()}
    )
    for batch in slice_batches(batches):
        votes = []
        for page in batch.to_pylist():
            outline = Outline(page["text"])
            if text := outline.text(best := outline.best()):
                votes.append(
                    {
                        "host": page["host"],
                        "path": best.path,
                        "digest": xxhash.xxh3_64_digest(text.encode()),
                    }
                )
        yield pa.RecordBatch.from_pylist(votes, schema)


def select_top_paths(
    pages: DataFrame, min_votes: int = 2, max_paths: int = 8
) -> DataFrame:
    """Return ``host``, ``path``, ``votes`` and ``rank`` for up to ``max_paths`` content paths per host.

    ``pages`` needs ``url`` and ``html``. Votes count distinct texts per host and path, so duplicate pages and site-wide
    notices cannot inflate them. A path needs at least ``min_votes`` votes and 10% of the top path's votes. Pages
    without a host or without text do not vote.
    """
    html_by_host = pages.select(
        url_host("url").alias("host"),
        make_valid_utf8(empty_if_null("html")).alias("text"),
    )
    rank_window = Window.partitionBy("host").orderBy(desc("votes"), "path")
    return (
        html_by_host.filter("host <> ''")
        .mapInArrow(_emit_path_votes, "host string, path string, digest binary")
        .groupBy("host", "path")
        .agg(count_distinct("digest").alias("votes"))
        .filter(col("votes") >= min_votes)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= max_paths)
        .withColumn("leader", first("votes").over(rank_window))
        .filter("10 * votes >= leader")
        .drop("leader")
    )


def extract_main_text(
    pages: DataFrame, top_paths: DataFrame | None = None
) -> DataFrame:
    """Extract the article from each row's full ``html``, adding its ``text``, ``n_chars`` and the ``path`` used.

    ``top_paths`` defaults to `select_top_paths` on ``pages``. A page that matches none of its host's paths, or has no
    host in its ``url``, falls back to its own best container, with ties going to the innermost and last. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with newlines.

    Null, empty and boilerplate-only pages give an empty string. Duplicate rows get identical results, and empty input
    gives empty output. Other columns pass through unless they share a name with a result column.
    """

    @arrow_udf("text string, path string")
    def extract_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for markup, path_hashes in batches:
            for batch_slice in iter_slices(markup):
                results = []
                for page, hashes in zip(
                    markup[batch_slice].to_pylist(),
                    path_hashes[batch_slice].to_pylist(),
                ):
                    outline = Outline(page)
                    container = outline.best(hashes or ())
                    results.append(
                        {"text": outline.text(container), "path": container.path}
                    )
                yield pa.array(
                    results, pa.struct({"text": pa.string(), "path": pa.string()})
                )

    top_paths = select_top_paths(pages) if top_paths is None else top_paths
    ranked_hashes = sort_array(
        collect_list(struct("rank", crc32("path").alias("code")))
    )["code"]
    paths_by_site = top_paths.groupBy(xxhash64("host").alias("site")).agg(
        ranked_hashes.alias("codes")
    )
    keyed_pages = pages.select(
        pack_row(pages), "url", xxhash64(url_host("url")).alias("site")
    )
    extracted = join_lookup(keyed_pages, paths_by_site, "site", spread_by="url").select(
        "row",
        extract_udf(make_valid_utf8(empty_if_null("row.html")), "codes").alias("found"),
    )
    with_lengths = extracted.select("row", "found.*").withColumn(
        "n_chars", length("text").cast("long")
    )
    return unpack_with_results(with_lengths, "text", "n_chars", "path")
