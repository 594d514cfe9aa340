"""Filter URLs with allow/block rules, falling back to boosted trees on lexical features.

Uses only built-in Spark expressions, so no rows are serialized to Python.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.boosting import BoostedTrees, fit_boosted_trees
from dayloom.operators.columns import with_columns_once
from dayloom.operators.joins import lookup_join
from dayloom.sources import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_depth": "regexp_count(path, '/[^/]')",
    "host_depth": "regexp_count(host, '[.]')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "try_divide(regexp_count(url, '[0-9]'), length(url))",
    "host_digit_ratio": "try_divide(regexp_count(host, '[0-9]'), length(host))",
    "parameters": "regexp_count(query, '[^&]+')",
    "entropy": """
        aggregate(
            transform(
                array_distinct(regexp_extract_all(url, '(?s).', 0)),
                letter -> 1 - length(replace(url, letter)) / length(url)),
            0D,
            (bits, share) -> bits - share * log2(share))""",
}
_SUFFIX_FEATURES = ["suffix_urls", "suffix_block_rate"]
# The top-level domain concatenated with the file extension.
_SUFFIX_SQL = """
    concat(
        regexp_extract(host, '[.]([a-z]{1,24})(:[0-9]*)?$'),
        regexp_extract(path, '[.][A-Za-z0-9]{1,8}$', 0))"""
# Pseudocount that smooths each suffix's block rate towards the overall rate.
_PRIOR_URL_COUNT = 20


class UrlRule(NamedTuple):
    """Allows or blocks a host and its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""


class UrlModel(NamedTuple):
    """Boosted trees, labelled and blocked URL counts per suffix, and the overall block rate."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float


def url_host(url: Column | str) -> Column:
    """Extract the host with A-Z lowercased, or an empty string if there is none.

    The host runs from the first `://` up to the next `/`, `?` or `#`.
    """
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def match_url_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Block wins ties."""
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict, r), reverse=True
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(
                f"a verdict must be 'allow' or 'block', not {rule.verdict!r}"
            )
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name.alias("name"), verdict.alias("verdict"))
        best_match = best_match.when(
            host_matches & path.startswith(rule.path), rule_struct
        )
    return best_match


def fit_url_model(labelled_df: DataFrame, **boosting_params: float) -> UrlModel:
    """Fit a model on all rows of `url` and boolean `blocked`, ignoring null labels.

    `boosting_params` are passed to `fit_boosted_trees`. With no labels, every URL scores 0.5.
    """
    train_df = _with_url_parts(
        labelled_df.filter("blocked IS NOT NULL").select("url", "blocked")
    )
    counts = F.count("*").alias("urls"), F.count_if("blocked").alias("blocked_urls")
    suffixes = materialize(train_df.groupBy("suffix").agg(*counts), "url-suffixes")
    block_rate = (
        suffixes.selectExpr("try_divide(sum(blocked_urls), sum(urls))").first()[0]
        or 0.0
    )
    features = [*_LEXICAL_FEATURES, *_SUFFIX_FEATURES]
    trees = fit_boosted_trees(
        _with_features(train_df, suffixes, block_rate),
        features,
        "blocked",
        **boosting_params,
    )
    return UrlModel(trees, suffixes, block_rate)


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, matching `rule`, `verdict` and `block_probability` per page.

    A matching rule determines the verdict (allow or block). Otherwise the URL is blocked if the
    model's probability exceeds `threshold`. Null URLs are treated as empty. Returns one row per
    input row, including duplicates and null ids. Other columns are ignored.
    """
    features_df = _with_features(
        _with_url_parts(pages.select("page_id", "url")), *model[1:]
    )
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        model.trees.predict(features_df, "block_probability")
        .withColumn("fitting", match_url_rule(F.col("host"), F.col("path"), rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("fitting.name").alias("rule"),
            F.coalesce("fitting.verdict", model_verdict).alias("verdict"),
            "block_probability",
        )
    )


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))


def _with_url_parts(df: DataFrame) -> DataFrame:
    parts = {
        "host": url_host("url"),
        "path": url_path("url"),
        "query": _extract_url_part("url", 3),
    }
    return with_columns_once(df.fillna({"url": ""}), parts).withColumn(
        "suffix", F.expr(_SUFFIX_SQL)
    )


def _with_features(df: DataFrame, suffixes: DataFrame, block_rate: float) -> DataFrame:
    url_count, blocked_count = (
        F.coalesce(name, F.lit(0)) for name in ("urls", "blocked_urls")
    )
    return lookup_join(df, suffixes, ["suffix"]).withColumns(
        {
            **{name: F.expr(sql) for name, sql in _LEXICAL_FEATURES.items()},
            "suffix_urls": url_count,
            "suffix_block_rate": (blocked_count + _PRIOR_URL_COUNT * block_rate)
            / (url_count + _PRIOR_URL_COUNT),
        }
    )
