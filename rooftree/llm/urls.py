"""URL filtering by explicit rules, falling back to host reputation in the link graph.

Trust propagates from trusted seeds along links via personalised PageRank (TrustRank; Gyöngyi,
Garcia-Molina and Pedersen, 2004). Distrust propagates from blocked seeds along reversed links
(Anti-TrustRank; Krishnan and Raj, 2006). A host is blocked if its distrust reaches a threshold and
exceeds its trust.

Pages are reduced to distinct hosts and host pairs before any shuffle, and the graph stays on the
executors. The pages themselves are joined only to a lookup table with one row per host.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.binding import bind
from rooftree.llm.columns import unique_column_name, with_fields, with_lookup
from rooftree.llm.words import ascii_lower, null_to_empty
from rooftree.operators.joins import broadcast_if_small, clear_partitioning
from rooftree.workspace import materialize, scratch_tables

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Comments and scripts are matched only to skip them. Nofollow, sponsored and ugc links are ignored.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?![^<>]*?\srel\s*=\s*["']?[\w ]*?\b(?:nofollow|sponsored|ugc)\b)"""
    r"""(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+))"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """Reputation propagation settings and the threshold for blocking a host.

    Each seed contributes a mass of 1, so scores do not shrink as the graph grows. `damping` is the
    fraction that a host propagates. Iteration stops once all remaining iterations together could
    add at most `tolerance` times `min_distrust` to the scores, regardless of the number of seeds.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.05

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError("damping must lie in [0, 1) and tolerance above 0")

    def is_settled(self, residual_mass: float) -> bool:
        """Return whether the total mass that later iterations could add is within tolerance."""
        threshold = self.min_distrust if 0 < self.min_distrust < 1 else 1
        return (
            residual_mass * self.damping / (1 - self.damping)
            <= self.tolerance * threshold
        )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if absent."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if there is no host."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: str | None = None,
    propagation: PropagationConfig = PropagationConfig(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a `verdict` to every page from its matching rule, falling back to host reputation.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains by path
    prefix. The longest rule takes precedence, then the longer host, then block over allow. A host
    is a blocked seed if rules block most of its pages or it matches the regular expression
    `blocked_hosts`; otherwise it is a trusted seed if rules allow most of its pages. A host that
    appears only as a link target is evaluated on its root path.

    Also adds or overwrites `host`, `path`, `rule` (the matching rule's host and path, or null), and
    the host's `trust` and `distrust`. A null or hostless URL gets an empty host and path and is
    allowed. Null HTML yields no links, rules with nulls are ignored, and duplicate rows are kept.
    """
    spark = pages.sparkSession
    rules_col = unique_column_name(pages, "rules")
    with scratch_tables(spark, "hosts") as store:
        links = store(extract_host_links(pages, url, html))
        host_paths = pages.select(
            extract_host(url).alias("host"), extract_path(url).alias("path")
        )
        crawled = store(host_paths.select("host").where(F.col("host") != "").distinct())
        uncrawled = links.select(F.col("target").alias("host")).distinct()
        uncrawled = uncrawled.join(crawled, "host", "left_anti")
        hosts = store(_with_rules(crawled.unionByName(uncrawled), rules.dropna()))

        host_paths = host_paths.unionByName(uncrawled.withColumn("path", F.lit("/")))
        seeds = store(_select_seed_hosts(host_paths.join(hosts, "host"), blocked_hosts))
        reputation = compute_host_reputation(links, seeds, propagation).drop("verdict")
        host_lookup = hosts.join(reputation, "host", "left").select(
            F.col("host").alias("key"),
            F.col("rules").alias(rules_col),
            "trust",
            "distrust",
        )
        host_lookup = broadcast_if_small(host_lookup)

    def build_verdict_struct(rule: Column) -> Column:
        return F.struct(
            F.concat(rule["host"], rule["path"]).alias("rule"),
            F.coalesce(rule["verdict"], _host_verdict(propagation)).alias("verdict"),
            F.zeroifnull("trust").alias("trust"),
            F.zeroifnull("distrust").alias("distrust"),
        )

    enriched = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    enriched = with_lookup(enriched, F.col("host"), host_lookup)
    return with_fields(
        enriched, bind(_best_rule(rules_col), build_verdict_struct)
    ).drop(rules_col)


def extract_host_links(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return the distinct links from `source` host to `target` host, excluding self-links."""
    targets = F.array_distinct(F.regexp_extract_all(html, F.lit(_LINKED_HOST), 1))
    links = pages.select(
        extract_host(url).alias("source"), F.explode(targets).alias("target")
    )
    links = links.withColumn("target", ascii_lower("target"))
    return links.where("source != '' and target != '' and source != target").distinct()


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute `trust`, `distrust` and `verdict` for each `host` reachable from a seed.

    `links` must be unique on (`source`, `target`). `seeds` must have one row per `host`, with its
    `verdict`.
    """
    reversed_links = links.select(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    walks = {"trust": (links, ALLOW), "distrust": (reversed_links, BLOCK)}
    trust, distrust = (
        personalised_pagerank(
            edges, seeds.where(F.col("verdict") == verdict), propagation
        ).withColumnRenamed("rank", name)
        for name, (edges, verdict) in walks.items()
    )
    scores = trust.join(distrust, "host", "full").fillna(0.0, list(walks))
    return scores.withColumn("verdict", _host_verdict(propagation))


def personalised_pagerank(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute the `rank` of each `host` reachable from `seeds`. Ranks sum to the number of seeds.

    Each iteration propagates only the previous iteration's rank deltas, so it touches only hosts
    that the walk has reached. At a dangling host (no outgoing links) the walk restarts from the
    seeds, which is equivalent to rescaling the ranks at the end.
    """
    with scratch_tables(links.sparkSession, "pagerank") as store:
        deltas = [seeds.select("host", F.lit(1.0).alias("rank"))]
        masses = [float(seeds.count())]
        if masses[0] and not links.isEmpty():
            out_degrees = clear_partitioning(links.groupBy("source").count())
            weight = (propagation.damping / F.col("count")).alias("share")
            edges = store(
                links.join(out_degrees, "source").select("source", "target", weight)
            )
            while not propagation.is_settled(masses[-1]):
                contributions = deltas[-1].join(edges, F.col("host") == F.col("source"))
                delta = contributions.groupBy(F.col("target").alias("host")).agg(
                    F.sum(F.col("rank") * F.col("share")).alias("rank")
                )
                deltas.append(store(delta))
                masses.append(deltas[-1].agg(F.sum("rank")).first()[0] or 0.0)
        scale = masses[0] / (sum(masses) or 1.0)
        deltas_by_host = reduce(DataFrame.unionByName, deltas).groupBy("host")
        return materialize(deltas_by_host.agg((F.sum("rank") * scale).alias("rank")))


def _host_verdict(propagation: PropagationConfig) -> Column:
    distrust = F.col("distrust")
    is_blocked = (distrust >= propagation.min_distrust) & (distrust > F.col("trust"))
    return F.when(is_blocked, BLOCK).otherwise(ALLOW)


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the `rules` for each `host` and its parent domains, highest precedence first."""
    rules = rules.withColumn("host", ascii_lower("host"))
    labels = F.split("host", r"\.")
    max_labels = rules.agg(F.max(F.size(labels))).first()[0] or 1
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    domains = hosts.withColumn("depth", F.explode(depths)).select(
        "host", F.expr("substring_index(host, '.', -depth)").alias("domain")
    )
    priority = [
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("reach"),
    ]
    domain_rules = rules.select(
        F.col("host").alias("domain"),
        F.struct(*priority, "verdict", "host", "path").alias("rule"),
    )
    sorted_rules = F.sort_array(F.collect_set("rule"), asc=False).alias("rules")
    return (
        domains.join(domain_rules, "domain", "left").groupBy("host").agg(sorted_rules)
    )


def _best_rule(rules_col: str) -> Column:
    return F.get(
        F.filter(rules_col, lambda rule: F.startswith("path", rule["path"])), 0
    )


def _select_seed_hosts(host_paths: DataFrame, blocked_hosts: str | None) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("ruled") == verdict) > F.count("*")

    is_blocklisted = (
        F.col("host").rlike(blocked_hosts) if blocked_hosts else F.lit(False)
    )
    verdict = F.when(is_blocklisted | has_majority(BLOCK), BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    rule_verdicts = host_paths.select(
        "host", _best_rule("rules")["verdict"].alias("ruled")
    )
    return rule_verdicts.groupBy("host").agg(verdict.alias("verdict")).dropna()
