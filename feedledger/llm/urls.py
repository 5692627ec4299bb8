"""URL filtering with manual rules and a tree of path templates learned for each host.

The tree is built one path level at a time. A segment becomes the wildcard `*` if it looks like an
id, is rare, or has a bad-page rate that does not differ significantly from that of its siblings.
Significant siblings with similar rates are merged into a branch like `{news,...}`, along with
their subtrees. A template is blocked when its smoothed bad-page rate exceeds a threshold, so URLs
that were never fetched can be classified too.

Only built-in Spark functions are used. The tree is learned from counts per path pattern, so even a
skewed host with a third of all pages is partially aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions.binding import let
from feedledger.llm.columns import ascii_lower
from feedledger.llm.frames import stage, stage_with_metrics
from feedledger.plans.joins import lookup_join

# Words that mark a page as spam.
SPAM_TERMS = (
    "bets",
    "casino",
    "lottery",
    "payday",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# A number or long hexadecimal id with an optional extension, or any four consecutive digits.
_VARIABLE_SEGMENT = r"^(?:[0-9]+|[0-9a-fA-F-]{16,})(?:\.\w+)?\z|[0-9]{4}"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
_BRANCH_KEY = ["host", "template", "segment"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for building a template tree and classifying URLs with it.

    A segment is significant with at least `min_urls` URLs and an absolute z-score of at least
    `min_z` against its siblings. Significant segments merge if their bad-page rates round to the
    same multiple of `merge_step`. Levels deeper than `max_depth` are matched by a single `**`.

    A template's bad-page rate is smoothed towards its host's with a pseudo-count of `prior_pages`,
    and the host's likewise towards the global rate. Templates above `max_bad_share` are blocked.
    """

    min_urls: int = 5
    min_z: float = 3.0
    merge_step: float = 0.2
    max_depth: int = 6
    prior_pages: float = 4.0
    max_bad_share: float = 0.7


@dataclass(frozen=True)
class TemplateTree:
    """The fitted model returned by `learn_templates`.

    `branches` maps each significant segment to its branch, per level. `templates` and `hosts` hold
    the counts and smoothed bad-page rates, and `bad_share` is the global rate for the crawl.
    """

    settings: TreeSettings
    branches: Sequence[DataFrame]
    templates: DataFrame
    hosts: DataFrame
    bad_share: float

    def judge(self, pages: DataFrame, rules: Sequence[UrlRule] = ()) -> DataFrame:
        """Classify rows with `page_id` and `url` as allowed or blocked. See `filter_urls`.

        An unseen template falls back to its host's rate, and an unseen host to the global rate.
        """
        urls = pages.select("page_id", *split_url(F.col("url")))
        urls = urls.withColumns(
            {"segments": _path_segments(self.settings), "template": F.lit("")}
        )
        for level, branches in enumerate(self.branches):
            urls = _extend_templates(urls, level, branches)
        urls = _finalize_templates(urls, len(self.branches)).drop("segments")
        template_rates = self.templates.select("host", "template", "bad_share")
        urls = lookup_join(urls, template_rates, ["host", "template"], "left")
        urls = lookup_join(
            urls, self.hosts.select("host", "host_share"), ["host"], "left"
        )

        rule = _longest_matching_rule(rules)
        bad_rate = F.coalesce("bad_share", "host_share", F.lit(self.bad_share))
        tree_verdict = F.when(
            bad_rate > self.settings.max_bad_share, "block"
        ).otherwise("allow")
        return urls.select(
            "page_id",
            "host",
            "path",
            rule["rule"].alias("rule"),
            F.coalesce(rule["verdict"], tree_verdict).alias("verdict"),
            "template",
            bad_rate.alias("bad_share"),
        )


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Learn templates from the page labels, then classify each page's URL.

    `is_bad` is the label: true, false, or null for an unlabelled page. Returns `page_id`, `host`,
    `path`, the longest matching `rule`, the `verdict`, the `template` and its `bad_share`. Rules
    override the tree, and ties between rules of equal length go to the first one listed.

    A null URL, or one without `://`, has an empty host and path. Every row is counted and
    classified regardless of its id. Without any labels the tree allows everything.
    """
    labelled = stage(
        pages.select("page_id", "url", is_bad.cast("boolean").alias("is_bad"))
    )
    return learn_templates(labelled, settings).judge(labelled, rules)


def learn_templates(
    labelled: DataFrame, settings: TreeSettings = TreeSettings()
) -> TemplateTree:
    """Fit each host's template tree from rows with `url` and the nullable label `is_bad`."""
    patterns, metrics = stage_with_metrics(
        labelled.select(*split_url(F.col("url")), "is_bad")
        .groupBy(
            "host",
            _path_segments(settings).alias("segments"),
            F.lit("").alias("template"),
        )
        .agg(
            F.count("*").alias("n_urls"),
            F.count("is_bad").alias("n_labelled"),
            F.count_if("is_bad").alias("n_bad"),
        ),
        depth=F.max(F.size("segments")),
        bad_share=F.try_divide(
            F.sum("n_bad"), F.sum("n_labelled") + settings.prior_pages
        ),
    )
    branches = []
    for level in range(min(metrics["depth"] or 0, settings.max_depth)):
        branches.append(stage(_find_significant_branches(patterns, level, settings)))
        patterns = stage(_extend_templates(patterns, level, branches[-1]))

    def smooth_rate(prior: Column) -> Column:
        pseudo_count = settings.prior_pages
        return F.try_divide(
            F.col("n_bad") + pseudo_count * prior, F.col("n_labelled") + pseudo_count
        )

    global_rate = metrics["bad_share"] or 0.0
    hosts = stage(
        _sum_counts(patterns, "host").withColumn(
            "host_share", smooth_rate(F.lit(global_rate))
        )
    )
    templates = _sum_counts(
        _finalize_templates(patterns, len(branches)), "host", "template"
    )
    templates = lookup_join(
        templates, hosts.select("host", "host_share"), ["host"], like=patterns
    )
    templates = templates.withColumn(
        "bad_share", smooth_rate(F.col("host_share"))
    ).drop("host_share")
    return TemplateTree(settings, branches, stage(templates), hosts, global_rate)


def split_url(url: Column) -> list[Column]:
    """Extract the ASCII-lowercased `host` and the `path`, without query or fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def looks_like_junk(
    html: Column, spam_terms: Sequence[str] = SPAM_TERMS, max_symbol_ratio: float = 0.04
) -> Column:
    """Flag pages whose visible text contains spam terms or too many symbols.

    This is a heuristic label for unlabelled crawls. It is null for pages without visible text.
    """
    markup_pattern = (
        r"(?is)<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<[^<>]*>"
    )
    spam_pattern = "|".join(rf"\Q{term}\E" for term in spam_terms) or "(?!)"

    def is_junk(text: Column) -> Column:
        n_symbols = F.length(F.regexp_replace(text, "[^#*$%|!]+", ""))
        is_noise = F.try_divide(n_symbols, F.length(text)) > max_symbol_ratio
        return is_noise | text.rlike(rf"(?i)\b(?:{spam_pattern})\b")

    return let(F.trim(F.regexp_replace(html, markup_pattern, " ")), is_junk)


def _path_segments(settings: TreeSettings) -> Column:
    """Split the path, replacing ids with `*`. One segment past `max_depth` marks deeper paths."""
    segments = F.slice(
        F.array_remove(F.split("path", "/"), ""), 1, settings.max_depth + 1
    )
    return F.transform(
        segments,
        lambda segment: F.when(segment.rlike(_VARIABLE_SEGMENT), "*").otherwise(
            segment
        ),
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _find_significant_branches(
    patterns: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Assign a `branch` to segments that differ from their siblings in a two-proportion z-test."""
    segments = patterns.withColumn("segment", F.get("segments", level)).filter(
        "segment IS NOT NULL"
    )
    parents = _sum_counts(segments, "host", "template").select(
        "host",
        "template",
        F.col("n_labelled").alias("n_all"),
        F.col("n_bad").alias("n_all_bad"),
    )
    children = _sum_counts(segments, *_BRANCH_KEY)
    candidates = children.filter(
        (F.col("segment") != "*") & (F.col("n_urls") >= settings.min_urls)
    )

    pooled_rate = F.try_divide("n_all_bad", "n_all")
    n_labelled = F.col("n_labelled")
    variance = (
        n_labelled
        * pooled_rate
        * (1 - pooled_rate)
        * (1 - F.try_divide(n_labelled, F.col("n_all")))
    )
    z_score = F.try_divide(
        F.abs(F.col("n_bad") - n_labelled * pooled_rate), F.sqrt(variance)
    )
    joined = lookup_join(candidates, parents, ["host", "template"], like=patterns)
    rate_bucket = (
        F.rint(F.try_divide("n_bad", n_labelled) / settings.merge_step)
        .cast("int")
        .alias("kind")
    )
    significant = stage(
        joined.filter(z_score >= settings.min_z).select(*_BRANCH_KEY, rate_bucket)
    )

    first_segment = F.min("segment")
    merge_keys = ["host", "template", "kind"]
    branch_name = F.when(
        F.count("*") > 1, F.format_string("{%s,...}", first_segment)
    ).otherwise(first_segment)
    merged = significant.groupBy(*merge_keys).agg(branch_name.alias("branch"))
    return lookup_join(significant, merged, merge_keys).select(*_BRANCH_KEY, "branch")


def _extend_templates(df: DataFrame, level: int, branches: DataFrame) -> DataFrame:
    """Append to each template the branch for its segment at `level`, or `*` if none matches."""
    with_segment = df.withColumn("segment", F.get("segments", level))
    joined = lookup_join(with_segment, branches, _BRANCH_KEY, "left")
    next_segment = F.when(F.isnotnull("segment"), F.coalesce("branch", F.lit("*")))
    return joined.withColumn(
        "template", F.concat_ws("/", "template", next_segment)
    ).select(*df.columns)


def _finalize_templates(df: DataFrame, depth: int) -> DataFrame:
    suffix = F.when(F.size("segments") > depth, "**")
    return df.withColumn("template", F.concat_ws("/", "template", suffix))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching `rule` and its `verdict`, or null if none matches."""
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
