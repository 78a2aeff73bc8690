"""Rule-based URL filtering that propagates blocks through redirects and canonical links.

A blocked site is often reachable through an alias. Redirects and canonical links identify URLs for
the same resource, so they are treated as graph edges and each block propagates to its whole
connected component. A URL that a rule explicitly allows always stays allowed.

Rules are stored in a table and joined on host suffixes, which scales to millions of rules. Page
HTML is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, expr

from ringrank.functions.columns import named
from ringrank.llm import urls
from ringrank.operators.components import connected_components
from ringrank.operators.joins import skew_join
from ringrank.sources.literals import create_literal_df
from ringrank.storage.scratch import ScratchFolder, materialize


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a table of ``(verdict, host, path)`` rules.

    An example rule is ``("block", "example.com", "/ads/")``.
    """
    return create_literal_df(spark, rules, "verdict string, host string, path string")


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate the URL rules for each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` (such as ``net/``, or null), the
    ``verdict``, and ``blocked_alias``: the lexicographically smallest blocked URL that the block
    was inherited from. A matching rule determines the verdict. Without one, the verdict is
    ``block`` if a rule blocks any alias, crawled or not, and ``allow`` otherwise.

    A URL that is null or has no ``://`` has an empty host and path and no aliases, and is allowed.
    Null HTML contributes no links. Rows are evaluated by URL, so ids may be null or duplicated.

    Args:
        rules: Rows of ``verdict`` (``allow`` or ``block``), lowercase ``host`` and ``path``. A rule
            matches URLs on its host or any subdomain whose path starts with the rule's ``path``.
            The longest rule wins, and ``allow`` wins ties. Rules with a null field never match.
        redirects: The ``url`` and ``target`` of redirects that the crawler followed.
    """
    links = pages.select("url", explode_outer(expr(urls.extract_alias_urls("html"))))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = links.toDF("url", "target").filter("url IS NOT NULL")

    with ScratchFolder(pages.sparkSession) as scratch:
        links = scratch.keep(
            links.select("url", *named(target=urls.resolve("url", "target")))
        )
        all_urls = links.selectExpr("explode(array_compact(array(url, target))) AS url")
        rule_matches = materialize(_match_longest_rules(all_urls, rules))
        blocks = materialize(_propagate_blocks(rule_matches, links))

    result = pages.select("page_id", "url", *named(node=_node_id_sql("url")))
    result = skew_join(
        skew_join(result, rule_matches, "url", "left"), blocks, "node", "left"
    )
    return result.select(
        "page_id",
        *named(
            host=urls.extract_host("url"),
            path=urls.path("url"),
            rule="rule",
            verdict="coalesce(verdict, if(blocked_alias IS NULL, 'allow', 'block'))",
            blocked_alias="if(rule IS NULL, blocked_alias, NULL)",
        ),
    )


def _match_longest_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` per distinct matched ``url``."""
    rules = rules.filter("verdict IN ('allow', 'block') AND host != ''")
    rules = rules.selectExpr("host AS domain", "path AS prefix", "verdict")
    max_labels = rules.selectExpr(
        r"coalesce(max(size(split(domain, r'\.'))), 1)"
    ).first()[0]
    suffixes = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    parsed = df.select(
        "url", *named(host=urls.extract_host("url"), path=urls.path("url"))
    )
    parsed = parsed.selectExpr(
        "url", "path", f"explode(array_distinct({suffixes})) AS domain"
    )
    return (
        skew_join(parsed, rules, "domain")
        .filter("startswith(path, prefix)")
        .selectExpr("url", "verdict", "concat(domain, prefix) AS rule")
        .groupBy("url")
        .agg(*named(best="max(struct(length(rule), verdict = 'allow', rule, verdict))"))
        .select("url", "best.rule", "best.verdict")
    )


def _propagate_blocks(rule_matches: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``blocked_alias`` of every ``node`` whose component contains a blocked URL."""
    components = connected_components(
        links.select(*named(a=_node_id_sql("url"), b=_node_id_sql("target")))
    )
    blocked = rule_matches.filter("verdict = 'block'").select(
        "url", *named(node=_node_id_sql("url"))
    )
    blocked_roots = (
        skew_join(blocked, components, "node", "left")
        .groupBy(*named(root="coalesce(root, node)"))
        .agg(*named(blocked_alias="min(url)"))
    )
    inherited = skew_join(components, blocked_roots, "root").select(
        "node", "blocked_alias"
    )
    return inherited.union(blocked_roots)


def _node_id_sql(url: str) -> str:
    """Return SQL that hashes the normalized URL into a graph node id.

    Unlike sequential page ids, hashes avoid worst-case node ordering along a chain of links.
    """
    return f"unhex(sha2({urls.normalize_url(url)}, 256))"
