"""Extract the main text of web pages, choosing content containers by per-host consensus.

Scoring a page in isolation is unreliable: comments or teasers may outscore a short article. Pages
on the same host share templates, so each page votes for the path of its best container, and the
winning paths are then used to extract all of the host's pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.arrays import slice_batches
from dayloom.llm.html_blocks import Page
from dayloom.llm.tables import repartition_small_input
from dayloom.llm.urls import url_host
from dayloom.operators.joins import lookup_join
from dayloom.sources import materialize


def extract_main_text(pages: DataFrame, *, min_votes: int = 3) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text`, container `path` and `by_consensus` flag.

    The text excludes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and
    user comments. Character entities are decoded, whitespace within a block is collapsed to one
    space, and blocks are joined by newlines in page order.

    A page with no host, or with none of its host's consensus paths, falls back to its own best
    container. Null or textless HTML yields an empty text and a null path. Each input row produces
    one output row and one vote, even if it is a duplicate or has a null id. Other columns are ignored.
    """
    html = F.expr("coalesce(html, '') AS html")
    pages = repartition_small_input(
        pages.select("page_id", "url", url_host("url").alias("host"), html)
    )
    # Ids may be null or duplicated, so key each page by the host and HTML that determine its path.
    pages = pages.withColumn(
        "digest", F.expr("unhex(sha2(concat(host, '/', html), 256))")
    )
    votes = materialize(
        pages.filter("host != ''")
        .select("digest", "host", "html")
        .mapInArrow(
            _emit_path_votes,
            "digest binary, host string, paths array<string>, best array<string>",
        ),
        "page-paths",
    )
    candidates = votes.select(
        "digest", "host", "best", F.explode("paths").alias("path")
    )
    consensus_paths = materialize(
        select_content_paths(candidates, min_votes), "host-paths"
    )
    unconfirmed = materialize(
        _find_unconfirmed_pages(candidates, consensus_paths), "unconfirmed-pages"
    )
    schema = pages.selectExpr(
        "page_id", "url", "'' AS text", "string(NULL) AS path", "true AS by_consensus"
    ).schema
    return lookup_join(pages, unconfirmed, ["digest"]).mapInArrow(
        _extract_batches, schema
    )


def select_content_paths(candidates: DataFrame, min_votes: int) -> DataFrame:
    """Return each `host` and `path` that wins a majority of the pages containing it, with its `place`.

    `candidates` has one row per page and path, with that page's `best` paths. The lowest `place`
    takes priority: exact paths precede wildcard paths, then vote share, vote count and path break
    ties. It is a sort key rather than a numeric rank, so no task has to rank an entire host.
    """
    sort_key = (
        "struct(contains(path, '#'), -votes / (pages + 1), -votes, path) AS place"
    )
    return (
        candidates.groupBy("host", "path")
        .agg(
            F.expr("count_if(array_contains(best, path)) AS votes"),
            F.count("*").alias("pages"),
        )
        .filter((F.col("votes") >= min_votes) & F.expr("2 * votes > pages"))
        .selectExpr("host", "path", sort_key)
    )


def _find_unconfirmed_pages(
    candidates: DataFrame, consensus_paths: DataFrame
) -> DataFrame:
    """Return pages whose top consensus path (`winner`, null if none) differs from their own best path.

    Excluding pages that match the host consensus usually keeps the result small enough to broadcast.
    """
    return (
        lookup_join(candidates, consensus_paths, ["host", "path"])
        .groupBy("digest", F.get("best", 0).alias("own"))
        .agg(F.min("place")["path"].alias("winner"))
        .filter("winner IS DISTINCT FROM own")
        .selectExpr("digest", "winner", "true AS unconfirmed")
    )


def _emit_path_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        paths, best_paths = [], []
        for page in map(Page, batch["html"].to_pylist()):
            paths.append(list(page.best_at))
            best_paths.append(page.best_paths())
        path_arrays = [
            pa.array(column, pa.list_(pa.string())) for column in (paths, best_paths)
        ]
        yield pa.record_batch(
            [batch["digest"], batch["host"], *path_arrays],
            ["digest", "host", "paths", "best"],
        )


def _extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        texts, paths, by_consensus = [], [], []
        for row in batch.select(["host", "html", "winner", "unconfirmed"]).to_pylist():
            page = Page(row["html"])
            path = row["winner"] or next(iter(page.best_paths()), None)
            paths.append(path)
            texts.append(page.text_at(path) if path else "")
            by_consensus.append(
                bool(row["winner"] if row["unconfirmed"] else row["host"] and path)
            )
        yield pa.record_batch(
            [
                batch["page_id"],
                batch["url"],
                texts,
                pa.array(paths, pa.string()),
                by_consensus,
            ],
            ["page_id", "url", "text", "path", "by_consensus"],
        )
