"""URL filtering by explicit rules, falling back to a tree of path templates learned per host.

Uses only built-in Spark expressions, joins and aggregates.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.corpus import checkpoint_pass
from nightledger.operators.rows import unique_column_name
from nightledger.operators.skew import skew_join

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Path parts that are always replaced with a wildcard: long hexadecimal ids and numbers.
_IDENTIFIERS = r"[0-9a-fA-F][0-9a-fA-F-]{15,}|[0-9]+"
_COUNTS = ("pages", "labelled", "bad")
# Significant branches are merged if their bad-page rates round to the same multiple of 0.25.
_SHARE_STEPS = 4


@dataclass(frozen=True)
class Rule:
    """Allows or blocks paths that start with ``path`` on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for building and scoring path templates.

    A path segment gets its own branch if it has at least ``min_pages`` pages and its bad-page rate
    differs from its siblings' by more than ``min_z`` standard errors. Other segments become the
    wildcard ``*``. Merged branches pool the counts of their subtrees, and segments beyond
    ``max_depth`` use their ancestor's template. A template's bad-page rate is smoothed towards the
    host rate, and the host rate towards the global rate, with a pseudocount of ``smoothing`` pages.
    """

    min_pages: int = 5
    min_z: float = 3.0
    max_depth: int = 6
    smoothing: float = 2.0
    reject_purity: float = 0.6


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Classify each row's ``url``. ``is_bad`` is the row's label, or null if it is unlabelled.

    Returns all input rows with the following columns added, replacing any of the same name:

    - ``host`` (ASCII lowercased) and ``path``: both empty if the URL is null or has no ``://``;
    - ``rule``: host and path of the longest matching rule, or null if none; block rules win ties;
    - ``template`` and ``purity``, the smoothed bad-page rate of the template's labelled pages;
    - ``verdict``: the matching rule's verdict if there is one, otherwise ``block`` when
      ``purity >= reject_purity`` and ``allow`` when it is lower.

    Duplicate rows are counted separately. Purity is 0 if there are no labels, and empty input
    produces empty output.
    """
    host, path = (
        F.regexp_extract(F.nvl("url", F.lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    shape = F.btrim(F.regexp_replace(path, _IDENTIFIERS, "*"), F.lit("/"))
    labelled = pages.select(
        host.alias("host"), shape.alias("shape"), is_bad.alias("is_bad")
    )

    temp_col = unique_column_name(pages, "learned")
    template = F.col(temp_col)
    templates = _build_templates(labelled, tree).select(F.struct("*").alias(temp_col))
    joined = skew_join(
        pages,
        templates,
        (host == template["host"]) & (shape == template["shape"]),
        "left",
    )
    rule = _match_longest_rule(template["host"], path, rules)
    fallback_verdict = F.when(
        template["purity"] >= tree.reject_purity, "block"
    ).otherwise("allow")
    return joined.withColumns(
        {
            "host": template["host"],
            "path": path,
            "rule": rule["rule"],
            "verdict": F.coalesce(rule["verdict"], fallback_verdict),
            "template": template["template"],
            "purity": template["purity"],
        }
    ).drop(temp_col)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), host)
    cases = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block")
    ):
        result = F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        cases.append(
            F.when(
                dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
                result,
            )
        )
    return F.coalesce(*cases, F.lit(None)).cast("struct<rule: string, verdict: string>")


def _build_templates(labelled: DataFrame, tree: TemplateTree) -> DataFrame:
    """Compute the template and purity per host and normalised path, shuffling only counts."""
    leaves = labelled.groupBy("host", "shape").agg(
        F.expr("count(*) AS pages"),
        F.expr("count(is_bad) AS labelled"),
        F.expr("count_if(is_bad) AS bad"),
    )
    leaves = checkpoint_pass(
        leaves.selectExpr("*", "'' AS node", "'' AS template"), "paths"
    )
    depth, global_rate = leaves.selectExpr(
        "max(size(split(shape, '/')))", "try_divide(sum(bad), sum(labelled))"
    ).first()
    for level in range(1, min(depth or 0, tree.max_depth) + 1):
        leaves = checkpoint_pass(_expand_tree_level(leaves, level, tree), "paths")

    def smooth_rate(prior: Column) -> Column:
        weight = F.col("labelled") + tree.smoothing
        return F.nvl(F.try_divide(F.col("bad") + prior * tree.smoothing, weight), prior)

    nodes = _sum_counts(leaves, "host", "node")
    hosts = _sum_counts(nodes, "host").select(
        "host", smooth_rate(F.lit(global_rate or 0.0)).alias("prior")
    )
    nodes = skew_join(nodes, hosts, "host").withColumn(
        "purity", smooth_rate(F.col("prior"))
    )
    scored = skew_join(leaves, nodes, ["host", "node"])
    return scored.select("host", "shape", "template", "purity")


def _expand_tree_level(leaves: DataFrame, level: int, tree: TemplateTree) -> DataFrame:
    """Assign each path that has a segment at ``level`` to a child of its current ``node``."""
    leaves = leaves.withColumn("segment", F.expr(f"split_part(shape, '/', {level})"))
    children = _sum_counts(leaves.filter("segment != ''"), "host", "node", "segment")
    parents = _sum_counts(children, "host", "node").selectExpr(
        "host", "node", "labelled AS family", "try_divide(bad, labelled) AS share"
    )
    # Two-proportion z-test of a child against its siblings, rearranged to avoid division by zero.
    squared_deviation = F.expr("pow(bad - labelled * share, 2) * family")
    variance = F.expr("share * (1 - share) * labelled * (family - labelled)")
    is_significant = (variance > 0) & (squared_deviation > variance * tree.min_z**2)
    candidates = children.filter(F.col("pages") >= tree.min_pages)
    significant = skew_join(candidates, parents, ["host", "node"]).filter(
        is_significant
    )
    branches = significant.selectExpr(
        "host",
        "node",
        "segment",
        f"string(int(round({_SHARE_STEPS} * bad / labelled))) AS branch",
    )
    joined = skew_join(leaves, branches, ["host", "node", "segment"], "left")
    suffixes = {"node": "nvl(branch, '*')", "template": "nvl2(branch, segment, '*')"}
    return joined.withColumns(
        {
            column: F.expr(
                f"IF(segment = '', {column}, concat({column}, '/', {suffix}))"
            )
            for column, suffix in suffixes.items()
        }
    ).drop("segment", "branch")


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNTS))
