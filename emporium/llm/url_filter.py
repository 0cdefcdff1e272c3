"""Allow or block web pages by URL rules, and by link-graph trust where no rule fits.

Trust starts at hosts with pages that a rule allows and follows links forward (personalised
PageRank). Distrust starts at hosts with blocked pages and follows links backward, because a page
that links to a blocked one is itself suspect. Hosts also exchange both with their parent domain.
Everything is built-in DataFrame functions; the graph has one row per pair of linked hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.workspace import Workspace

LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
#: Rounds between two stored tables of scores.
STORED_ROUNDS = 8
#: Scores are settled when they change by less than this part of one page's share in all.
SETTLED = 0.001


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], damping: float = 0.85,
               threshold: float = 1.0) -> DataFrame:
    """Verdict for every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` holds (verdict, "host/path") with verdict ``allow`` or ``block``. A rule fits its
    host and all subdomains where the URL's path starts with the rule's path; the longest wins.
    Pages without a fitting rule are blocked when their host gathered more than ``threshold``
    times the distrust that its share of all pages would bring, and more distrust than trust.
    Both are followed until they settle, which needs a ``damping`` below 1.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none), ``verdict``, ``trust`` and
    ``distrust``. A null URL, or one without ``://``, has empty host and path and no rule. Rows
    are judged one by one, so repeated rows repeat; an empty table gives an empty result.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    work = Workspace(pages.sparkSession, "urls")
    judged = pages.select("page_id", "html", host_of("url").alias("host"), path_of("url").alias("path"))
    judged = judged.withColumn("fit", _longest_rule(rules, F.col("host"), F.col("path")))

    hosts = judged.groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("fit.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("fit.verdict") == "block").alias("blocked"))
    hosts = work.write(hosts, "hosts")
    total = hosts.agg(F.sum("pages").alias("all_pages")).first().all_pages or 1
    scores = _propagate(hosts, work.write(_host_links(judged, hosts), "links"), damping, SETTLED / total, work)

    share = F.col("pages") / F.lit(total)
    suspect = (F.col("distrust") > threshold * share) & (F.col("distrust") > F.col("trust"))
    by_host = (hosts.join(scores, "host", "left").na.fill(0.0, ["trust", "distrust"])
               .select("host", "trust", "distrust", suspect.alias("suspect")))
    return judged.drop("html").join(by_host, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("suspect"), "block").otherwise("allow")).alias("verdict"),
        "trust", "distrust")


def host_of(url: str) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    found = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: str) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """Struct of rule and verdict of the longest fitting rule, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _host_links(judged: DataFrame, hosts: DataFrame) -> DataFrame:
    """Weighted links between different hosts, with each host tied to its parent domain."""
    linked = (judged.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))).alias("to"))
              .select("host", F.translate("to", ascii_uppercase, ascii_lowercase).alias("to"))
              .groupBy("host", "to").agg(F.count("*").cast("double").alias("weight")))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    up = hosts.select("host", parent.alias("to"), F.lit(1.0).alias("weight")).where("to != ''")
    down = up.select(F.col("to").alias("host"), F.col("host").alias("to"), "weight")
    return (linked.unionAll(up).unionAll(down).where("host != to and host != ''")
            .groupBy("host", "to").agg(F.sum("weight").alias("weight")))


def _propagate(hosts: DataFrame, links: DataFrame, damping: float, least: float, work: Workspace) -> DataFrame:
    """Trust along the links and distrust against them, each starting from its own seeds.

    Ends when a few rounds together change all scores by no more than ``least`` in sum.
    """
    ways = links.select(F.lit("trust").alias("kind"), "host", "to", "weight").unionAll(
        links.select(F.lit("distrust"), F.col("to"), F.col("host"), "weight"))
    out = ways.groupBy("kind", "host").agg(F.sum("weight").alias("out"))
    ways = work.write(ways.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("weight") / F.col("out")).alias("part")), "ways")

    seeds = hosts.select("host", F.explode(F.create_map(F.lit("trust"), "allowed", F.lit("distrust"), "blocked")).alias("kind", "pages"))
    sums = seeds.groupBy("kind").agg(F.sum("pages").alias("seeded"))
    seeds = work.write(seeds.where("pages > 0").join(F.broadcast(sums), "kind").select("kind", "host", (F.col("pages") / F.col("seeded")).alias("score")), "seeds")
    restart = seeds.withColumn("score", F.col("score") * (1 - damping))
    scores, change, stored = seeds, 1.0, 0
    while change > least:
        before = scores
        for _ in range(STORED_ROUNDS):
            moved = scores.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("part") * damping).alias("score"))
            scores = restart.unionAll(moved).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        # A stored table keeps the plan short and gives a lost executor something to restart from.
        stored += 1
        scores = work.write(scores, f"scores{stored}")
        moves = scores.unionAll(before.select("kind", "host", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("move"))
        change = moves.agg(F.sum(F.abs("move")).alias("change")).first().change or 0.0
        if stored > 1:
            work.drop(f"scores{stored - 1}")
    return scores.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "trust", F.col("score"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("kind") == "distrust", F.col("score"))), F.lit(0.0)).alias("distrust"))
