"""Extract the main text of web pages using templates learned per host.

Scoring a page in isolation is unreliable: a long sidebar can outscore a short article. Pages on
the same host share templates, so each page first votes for the DOM path of its best container.
A second pass then extracts the text using the host's top-voted paths.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooktally.llm.html_layout import PageLayout
from rooktally.llm.tasks import make_text_udf, unpack_row_struct
from rooktally.operators.ordering import top_n_per_group
from rooktally.operators.skew import look_up
from rooktally.sources.scratch import materialize

_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "n_chars": pa.int64(), "path": pa.string()}
)


def extract_main_text(
    pages: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Add ``text``, its length ``n_chars`` and its container's ``path`` to ``(url, html)`` rows.

    The text contains the article's blocks in document order, one per line, with character
    references decoded and whitespace collapsed to single spaces. Menus, headers, footers, sidebars,
    notices, ads, forms, scripts and comments are excluded.

    A page with no host, or matching none of its host's paths, falls back to its own best container.
    Null or empty HTML and pages without prose produce an empty text and a null path. Pages of any
    length are parsed in full, and truncated HTML is parsed as far as it goes. Pages are not
    deduplicated, so each duplicate votes and is extracted. Existing columns with the added names
    are overwritten. Empty input produces empty output.

    Args:
        templates_df: the output of :func:`learn_host_templates`. Learned from ``pages`` by default.
    """
    if templates_df is None:
        templates_df = materialize(learn_host_templates(pages))
    with_host_df = pages.select(
        F.struct("*").alias("row"), "url", _extract_host("url").alias("host")
    )
    extract_udf = make_text_udf(pages.sparkSession, _extract_batch, _EXTRACTION_TYPE)
    with_paths_df = look_up(with_host_df, "host", templates_df, "left")
    return unpack_row_struct(
        with_paths_df.select("row", extract_udf("row.html", "paths").alias("added"))
    )


def learn_host_templates(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.25, max_paths: int = 4
) -> DataFrame:
    """Return ``(host, paths)`` with each host's top paths, by descending votes, then alphabetically.

    A path needs at least ``min_votes`` votes and at least ``min_share`` of the votes of its host's
    top path. Votes are partially aggregated before the shuffle, so large hosts do not cause skew.
    """
    best_path_udf = make_text_udf(pages.sparkSession, _find_best_paths, pa.string())
    votes_df = pages.select(_extract_host("url").alias("host"), "html").where(
        F.col("host").isNotNull()
    )
    votes_df = votes_df.select("host", best_path_udf("html").alias("path"))
    vote_counts_df = votes_df.groupBy("host", "path").agg(
        F.count("path").alias("votes")
    )
    candidates_df = vote_counts_df.where(F.col("votes") >= min_votes)
    top_paths_df = top_n_per_group(
        candidates_df, ["host"], [F.desc("votes"), "path"], max_paths
    )
    vote_share = F.col("votes") / F.max("votes").over(Window.partitionBy("host"))
    selected_df = top_paths_df.withColumn("share", vote_share).where(
        F.col("share") >= min_share
    )
    ranked_paths = F.sort_array(F.collect_list(F.struct("position", "path")))["path"]
    return selected_df.groupBy("host").agg(ranked_paths.alias("paths"))


def _extract_host(url_col: str) -> Column:
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
    return F.nullif(F.regexp_extract(F.lower(url_col), pattern, 1), F.lit(""))


def _find_best_paths(pages: pa.Array) -> pa.Array:
    return pa.array(
        [PageLayout(html or "").best_path() for html in pages.to_pylist()], pa.string()
    )


def _extract_batch(pages: pa.Array, paths: pa.Array) -> pa.Array:
    pages_with_paths = zip(pages.to_pylist(), paths.to_pylist())
    extracted = (
        PageLayout(html or "").main_text(preferred_paths or ())
        for html, preferred_paths in pages_with_paths
    )
    return pa.array(
        [(text, len(text), path) for text, path in extracted], _EXTRACTION_TYPE
    )
