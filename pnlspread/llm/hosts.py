"""URL filtering by rules and by trust and distrust that spread over links between hosts.

A rule names a host and the beginning of a path.  It fits that host and its
subdomains; the longest fitting rule decides a page.  Pages that no rule fits
get the verdict of their host: trust flows from the hosts of allowed pages
along links, distrust flows from the hosts of blocked pages against them
(whoever links to a blocked host shares its distrust), each as a personalised
PageRank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspread.llm.exact import LOWER, UPPER
from pnlspread.llm.tables import stored

#: (verdict, host, path)
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
LINK = r"""(?i)href\s*=\s*["']?\s*[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of verdict and rule; null where none does."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links between hosts (``src``, ``dst``, ``weight``).

    They are the absolute links in the pages' HTML.  A subdomain and its parent
    domain also link to each other once, since one owner runs both.
    """
    found = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("dst"))
    found = found.groupBy(F.col("host").alias("src"), F.translate("dst", UPPER, LOWER).alias("dst")).agg(F.count("*").cast("double").alias("weight"))
    child = pages.select("host").distinct().filter(r"host rlike '^[^.]+\\.[^.]+\\.'")
    parent = F.regexp_replace("host", r"^[^.]+\.", "")
    family = child.select(F.explode(F.array(F.struct(F.col("host").alias("src"), parent.alias("dst")), F.struct(parent.alias("src"), F.col("host").alias("dst")))).alias("e"))
    links = found.unionByName(family.select("e.*", F.lit(1.0).alias("weight")))
    return links.filter("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.7, rounds: int = 12, stored_every: int = 4) -> DataFrame:
    """Personalised PageRank of every host for each topic: ``topic``, ``host``, ``rank``.

    ``links`` (``topic``, ``src``, ``dst``, ``weight``) and ``seeds`` (``topic``,
    ``host``, ``seed``).  After 12 rounds what is still on its way is under 2 %.
    Ranks are summed per host before they are shuffled.
    """
    out = links.groupBy("topic", "src").agg(F.sum("weight").alias("out"))
    steps = stored(links.join(out, ["topic", "src"]).select("topic", F.col("src").alias("host"), "dst", (damping * F.col("weight") / F.col("out")).alias("share")), "links")
    total = seeds.groupBy("topic").agg(F.sum("seed").alias("total"))
    start = stored(seeds.join(total, "topic").select("topic", "host", ((1 - damping) * F.col("seed") / F.col("total")).alias("rank")), "seeds")
    ranks = start
    for k in range(1, rounds + 1):
        moved = ranks.join(steps, ["topic", "host"]).select("topic", F.col("dst").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
        ranks = moved.unionByName(start).groupBy("topic", "host").agg(F.sum("rank").alias("rank"))
        if k % stored_every == 0:
            ranks = stored(ranks, "ranks")
    return ranks


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, threshold: float = 0.5) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Columns: ``page_id``, ``host``, ``path``, ``rule`` (the deciding rule or
    null), ``verdict``, ``distrust`` (the host's distrust as a share of its
    trust and distrust).  Without a rule, a page is blocked if that share is
    above ``threshold``; hosts that neither reaches have share 0.  A null url,
    or one without ``://``, has empty host and path and is allowed.
    """
    rules = RULES if rules is None else rules
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.filter("fit is not null").groupBy(F.when(F.col("fit.verdict") == "allow", "trust").otherwise("distrust").alias("topic"), "host").agg(F.count("*").cast("double").alias("seed"))
    links = stored(host_links(judged), "hosts")
    both = links.select(F.lit("trust").alias("topic"), "src", "dst", "weight").unionByName(
        links.select(F.lit("distrust").alias("topic"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    ranks = spread(both, seeds).groupBy("host").agg(
        F.sum(F.when(F.col("topic") == "distrust", F.col("rank")).otherwise(0.0)).alias("bad"), F.sum("rank").alias("all")
    )
    scores = ranks.select("host", F.try_divide("bad", "all").alias("share"))
    distrust = F.coalesce("share", F.lit(0.0))
    return judged.drop("html").join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(distrust > threshold, "block").otherwise("allow")).alias("verdict"),
        distrust.alias("distrust"),
    )
