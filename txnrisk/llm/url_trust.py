"""URL filtering by rules and by trust that flows over the links between hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import load, stored

BUSY_HOSTS = 1000

DEFAULT_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_of(url: str) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower())


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _domains(host: str) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)``: for each host the rules of its own name and of the domains above it."""
    named = rules.select(
        F.col("host").alias("domain"), F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "path", "verdict").alias("r")
    )
    return hosts.select("host", F.explode(_domains("host")).alias("domain")).join(named, "domain").groupBy("host").agg(F.collect_set("r").alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, links)``: absolute links between different hosts, and a host's link with the domain above it.

    The second kind lets the hosts of one site vouch for each other where pages
    link within their own site only.
    """
    hrefs = F.regexp_extract_all(F.coalesce(F.col("html"), F.lit("")), F.lit(r"""(?i)href\s*=\s*["']?(\w+://[^\s"'>]+)"""), 1)
    linked = pages.select("host", F.explode(hrefs).alias("url")).select(F.col("host").alias("source"), host_of("url").alias("target"))
    counted = linked.where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("links"))
    hosts = pages.select("host").where("host like '%.%.%'").distinct()
    above = hosts.select("host", F.explode(F.slice(_domains("host"), 1, F.size(F.split("host", r"\.")) - 1)).alias("lower"))
    steps = above.select(F.col("lower").alias("source"), F.expr("substring(lower, instr(lower, '.') + 1)").alias("target")).where("target like '%.%'").distinct()
    both = steps.unionByName(steps.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return counted.unionByName(both.withColumn("links", F.lit(1).cast("long"))).groupBy("source", "target").agg(F.sum("links").alias("links"))


def propagate(links: DataFrame, seeds: DataFrame, rounds: int = 12, follow: float = 0.85) -> DataFrame:
    """``(host, trust, distrust, baseline)`` by personalised PageRank.

    ``seeds(host, trust, distrust, baseline)`` holds the starting weights, all in the
    same unit.  Trust follows the links from good hosts; distrust runs against them,
    from blocked hosts to those that link to them.  The baseline takes the same way
    as distrust, so both can be compared wherever they arrive.  Each round is one join on hosts with sums
    pre-aggregated; every fourth round is written, which cuts the lineage.
    """
    turned = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links", F.lit("distrust").alias("kind"))
    edges = links.withColumn("kind", F.lit("trust")).unionByName(turned).unionByName(turned.withColumn("kind", F.lit("baseline")))
    degree = edges.groupBy("kind", "source").agg(F.sum("links").alias("degree"))
    edges = stored(edges.join(degree, ["kind", "source"]).select("kind", "source", "target", (F.col("links") / F.col("degree")).alias("share")), "host_links")
    kinds = ("trust", "distrust", "baseline")
    parts = F.create_map(*[c for kind in kinds for c in (F.lit(kind), F.col(kind))])
    start = seeds.select("host", F.explode(parts).alias("kind", "score"))
    start = stored(start.where("score > 0"), "seeds")
    ranks = start
    for number in range(1, rounds + 1):
        moved = ranks.withColumnRenamed("host", "source").join(edges, ["kind", "source"])
        moved = moved.select(F.col("target").alias("host"), "kind", (F.col("score") * F.col("share") * follow).alias("score"))
        again = start.withColumn("score", F.col("score") * (1 - follow))
        ranks = moved.unionByName(again).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if number % 4 == 0:
            ranks = stored(ranks, "ranks")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(*[of(kind) for kind in kinds])


def join_hosts(rows: DataFrame, facts: DataFrame, busy: DataFrame) -> DataFrame:
    """``rows`` left-joined with ``facts`` (one row a host) on ``host``.

    The facts of the few ``busy`` hosts are broadcast, so that their rows stay where
    they are; only the rows of other hosts are shuffled.
    """
    named = F.broadcast(busy.select("host"))
    spread = rows.join(F.broadcast(busy.select("host").join(facts, "host", "left")), "host")
    return spread.unionByName(rows.join(named, "host", "left_anti").join(facts, "host", "left"))


def judge_urls(pages: DataFrame, rules: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Allow or block each row of ``pages(page_id, url, html)``.

    A rule ``(host, path, verdict)`` fits its host and all subdomains where the
    url's path starts with the rule's; the longest fitting rule decides.  Where
    none fits, hosts are judged by the link graph: pages that rules allow or block
    are the seeds of trust and distrust.  Every page that no rule blocks also counts
    by half as a baseline, so a few blocked pages do not condemn a large host or its
    neighbours.  A host is blocked if distrust is more than ``threshold`` of all that
    reached it.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict``, ``trust`` and ``distrust`` (both in pages).  A null url, or one without ``://``,
    has an empty host and path, fits no rule and is allowed.  Repeated rows count
    as further pages of their host.
    """
    text = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    named = text.select("page_id", "html", host_of("url").alias("host"), path_of("url").alias("path"))
    urls = named.select("page_id", "host", "path")
    hosts = stored(urls.groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    total = hosts.agg(F.sum("pages")).first()[0] or 0
    busy = hosts.where(F.col("pages") > total / BUSY_HOSTS)  # so there are fewer than BUSY_HOSTS of them
    fitting = host_rules(hosts, rules)
    best = F.array_max(F.filter(F.coalesce("rules", F.array().cast(fitting.schema["rules"].dataType)), lambda r: F.startswith(F.col("path"), r["path"])))
    ruled = stored(join_hosts(urls, fitting, busy).select("page_id", "host", "path", best.alias("best")), "urls")
    count = lambda verdict: F.count(F.when(F.col("best.verdict") == verdict, 1)).cast("double")
    seeds = ruled.groupBy("host").agg(count("allow").alias("trust"), count("block").alias("distrust"), F.count("*").alias("pages"))
    ranks = propagate(host_links(named), seeds.withColumn("baseline", (F.col("pages") - F.col("distrust")) / 2))
    reached = F.col("trust") + F.col("distrust") + F.col("baseline")
    blocked = F.coalesce(F.col("distrust") > threshold * reached, F.lit(False))
    return join_hosts(ruled, stored(ranks, "host_ranks"), busy).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A short list of ``(host, path, verdict)`` as a table."""
    rows = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule, strict=True)]) for rule in rules])
    return spark.range(1).select(F.inline(rows))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the urls of all pages under the default rules."""
    return judge_urls(load(spark, data_dir, "pages"), rule_table(spark, DEFAULT_RULES))
