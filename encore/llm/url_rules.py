"""Allow and block rules for web addresses, matched by hashed expressions.

A rule names a host, which stands for its subdomains too, and the start of a path.  Each address is
expanded into the expressions that a rule could have for it: first the last labels of its host, and where
rules name such a host, these with the beginnings of its path, in the lengths that its rules have.  Expressions
and rules meet in equi-joins on a short prefix of their digests; the whole digest then confirms a match, and
the longest matching rule decides.  Everything runs as built-in DataFrame functions, in a plan that is the same
for five rules and for a million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import ascii_lower, broadcast_if_small, stage_table

DIGEST_PREFIX = 8  # hex digits, four bytes


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or number sign."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict on every page's address.

    Takes ``pages`` (page_id, url) and ``rules`` (host, path, verdict), where ``path`` begins with a
    slash or is empty; other columns are ignored.  A rule fits its host and all subdomains if the
    address's path starts with the rule's.  Of several the longest wins, a block rule before an allow
    rule of equal length.  Returns one row per input row: page_id, host, path, rule (host and path, null
    if none fits) and verdict, which is ``default`` where no rule fits.  Null addresses and those without
    ``://`` have an empty host and path.
    """
    known = stage_table(rules.where("host is not null").select(
        F.lower("host").alias("name"), F.coalesce("path", F.lit("")).alias("start"), "verdict")
        .withColumn("rule", F.concat("name", "start")).withColumn("digest", F.sha2("rule", 256)), "url-rules")
    short = lambda column: F.substring(column, 1, DIGEST_PREFIX)
    hosts = known.groupBy("name").agg(F.collect_set(F.char_length("start")).alias("lengths"))
    hosts = stage_table(hosts.select(F.sha2("name", 256).alias("whole"), "lengths").withColumn("prefix", short("whole")), "rule-hosts")
    most_labels = known.agg(F.max(F.size(F.split("name", r"\.")))).first()[0] or 1
    urls = stage_table(pages.select("url").distinct().select("url", host_of(F.col("url")).alias("host"),
                                                             path_of(F.col("url")).alias("path")), "urls")
    names = F.expr(f"transform(sequence(1, least(size(split(host, '[.]')), {most_labels})), n -> substring_index(host, '.', -n))")
    named = urls.select("url", "path", F.explode(names).alias("name")).withColumn("digest", F.sha2("name", 256)) \
        .withColumn("prefix", short("digest")).join(broadcast_if_small(hosts, 4 * F.size("lengths") + 160), "prefix").where("digest = whole")
    starts = F.transform(F.filter("lengths", lambda n: n <= F.char_length("path")),
                         lambda n: F.sha2(F.concat("name", F.substring(F.col("path"), F.lit(1), n)), 256))
    expanded = named.select("url", F.explode(starts).alias("digest"))
    listed = broadcast_if_small(known.select(
        short("digest").alias("prefix"), F.col("digest").alias("whole"), "rule", "verdict"), 2 * F.octet_length("rule") + 160)
    matched = (expanded.withColumn("prefix", short("digest")).join(listed, "prefix").where("digest = whole")
               .groupBy("url").agg(F.max(F.struct(F.char_length("rule").alias("n"), F.col("verdict") == "block", "verdict", "rule"))
                                   .alias("best")))
    found = stage_table(matched.select(F.col("url").alias("_url"), F.col("best.rule").alias("rule"),
                                       F.col("best.verdict").alias("verdict")), "url-verdicts")
    return (pages.select("page_id", "url").join(
                broadcast_if_small(found, F.octet_length("_url") + 96), F.col("url") == F.col("_url"), "left")
            .select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", F.lit(default)).alias("verdict")))
