"""URL filter: explicit rules, and trust spread over the links between hosts.

Pages name other hosts in links and addresses, which gives a weighted graph: a
surfer takes a page of a host at random and follows one of the hosts it names.
Two personalised PageRank vectors are spread over this graph. Trust starts at
allowed pages and follows the edges. Distrust starts at blocked pages and follows
them backwards: it is the chance that a surfer from the host ends at a blocked
page. Both are taken per page of a host, so that a few blocked pages or links do
not condemn a large one. Where no rule decides, a host is blocked if its distrust
exceeds its trust by more than a threshold. Column expressions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import ensure_checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A host after the slashes of a link or the sign of an e-mail address.
_NAMED_HOST = r"(?:://|@)([A-Za-z0-9](?:[A-Za-z0-9-]*\.)+[A-Za-z]{2,})"


@dataclass(frozen=True)
class Rule:
    """A verdict for the pages of a host and its subdomains below a path."""

    host: str
    path: str
    verdict: str  # allow or block

    @property
    def name(self) -> str:
        return self.host + self.path


#: The house list; the longest fitting rule decides.
RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for a null or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict, or null."""
    tests = []
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        tests.append(F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*tests) if tests else F.lit(None).cast("struct<rule: string, verdict: string>")


def host_edges(pages: DataFrame) -> DataFrame:
    """Edges (source, target, weight) between hosts, from ``host`` and ``html``.

    The weight is the chance to get from a random page of the source to the
    target; the weights of a source add up to its share of pages with links.
    """
    known = pages.where("host <> ''")
    named = F.array_distinct(F.regexp_extract_all(F.translate(F.col("html").cast("string"), _UPPER, _LOWER), F.lit(_NAMED_HOST), F.lit(1)))
    linked = known.select("host", F.array_remove(named, F.col("host")).alias("named")).select("host", F.explode("named").alias("target"), (1 / F.size("named")).alias("part"))
    sizes = known.groupBy(F.col("host").alias("source")).agg(F.count(F.lit(1)).alias("pages"))
    edges = linked.groupBy(F.col("host").alias("source"), "target").agg(F.sum("part").alias("part"))
    return edges.join(sizes, "source").select("source", "target", (F.col("part") / F.col("pages")).alias("weight"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Spread trust along the edges and distrust against them.

    ``seeds`` has every host once: host, pages, and trust and distrust, the shares
    of its pages that are allowed and blocked. With ``1 - damping`` a surfer stops
    at every step. Returns (host, trust, distrust) per page; trust is the number
    of visits by surfers who started at an allowed page. Rounds end when no
    host changes by more than ``tolerance``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    leaving = edges.groupBy(F.col("source").alias("host")).agg(F.sum("weight").alias("leaving"))
    # A surfer who stops, or finds no link, meets what the host itself holds.
    stays = 1 - damping * F.coalesce("leaving", F.lit(0.0))
    start = seeds.join(leaving, "host", "left").select("host", "pages", F.col("trust"), (F.col("distrust") * stays).alias("distrust")).checkpoint()
    sizes = start.select("host", "pages")
    weighted = edges.join(sizes.withColumnsRenamed({"host": "source", "pages": "from"}), "source").join(sizes.withColumnsRenamed({"host": "target", "pages": "to"}), "target")
    ahead = weighted.select(F.col("source").alias("host"), F.col("target").alias("next"), (damping * F.col("weight") * F.col("from") / F.col("to")).alias("trusting"), F.lit(0.0).alias("doubting"))
    back = weighted.select(F.col("target").alias("host"), F.col("source").alias("next"), F.lit(0.0).alias("trusting"), (damping * F.col("weight")).alias("doubting"))
    steps = ahead.unionByName(back).checkpoint()
    own = start.select("host", "trust", "distrust")
    ranks = own
    while True:
        moved = ranks.join(steps, "host").select(F.col("next").alias("host"), (F.col("trust") * F.col("trusting")).alias("trust"), (F.col("distrust") * F.col("doubting")).alias("distrust"))
        after = moved.unionByName(own).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).checkpoint()
        change = (
            after.unionByName(ranks.select("host", (-F.col("trust")).alias("trust"), (-F.col("distrust")).alias("distrust")))
            .groupBy("host").agg(F.greatest(F.abs(F.sum("trust")), F.abs(F.sum("distrust"))).alias("change"))
            .agg(F.max("change")).first()[0]
        )
        ranks = after
        if (change or 0.0) < tolerance:
            return ranks


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` needs page_id, url and html. Returns page_id, host, path, rule
    (the longest that fits, or null), verdict (that rule's; otherwise block if
    the distrust of its host exceeds the trust by more than ``threshold``), trust
    and distrust (null without a host). Hosts that are only named by others count
    as one page with the path ``/``. Null and odd URLs have an empty host and
    path and are allowed. Repeated pages are judged one by one.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = split.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    ensure_checkpoint_dir(pages.sparkSession)
    edges = host_edges(split).checkpoint()
    share = lambda verdict: F.avg(F.coalesce(F.col("fit.verdict") == verdict, F.lit(False)).cast("double")).alias({"allow": "trust", "block": "distrust"}[verdict])
    seen = ruled.where("host <> ''").groupBy("host").agg(F.count(F.lit(1)).alias("pages"), share("allow"), share("block")).checkpoint()
    named = edges.select(F.col("target").alias("host")).distinct().join(seen, "host", "left_anti")
    named = named.withColumn("fit", fitting_rule(F.col("host"), F.lit("/"), rules)).groupBy("host").agg(F.count(F.lit(1)).alias("pages"), share("allow"), share("block"))
    scores = propagate(edges, seen.unionByName(named))
    distrusted = F.coalesce(F.col("distrust") - F.col("trust") > threshold, F.lit(False))
    return ruled.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.when(distrusted, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"
    )


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the pages table."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
