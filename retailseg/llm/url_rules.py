"""Allow and block rules for web addresses, by host and path prefix.

An address is expanded into the expressions that a rule could be written as:
each suffix of its host at a label boundary with each prefix of its path. A
short hash prefix finds candidate rules by an equality join, the full digest
confirms them, and the longest confirmed rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_HASH_CHARS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part between the first '://' and the next '/', '?' or '#', with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to '?' or '#'."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row of `pages`.

    `rules` has the columns host, path and verdict. A rule fits its host and
    all subdomains when the address's path starts with the rule's path. The
    longest rule (host and path together) wins; of equally long ones the longer
    host; of one rule listed with two verdicts, 'block'. An address that no rule
    fits gets a null rule and the default verdict, as does a null address or
    one without '://'. Rows keep their number and their other columns, except
    that columns named like the added ones are replaced.
    """
    rules = (
        rules.where("host is not null and path is not null")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            F.concat("host", "path").alias("rule"),
            "verdict",
            F.length("host").alias("host_chars"),
            F.length("path").alias("path_chars"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"),
        )
        .withColumn("short", F.substring("digest", 1, SHORT_HASH_CHARS))
    )
    # Distinct lengths only, so these stay short however many rules there are.
    shape = rules.agg(F.collect_set("path_chars").alias("p"), F.collect_set("labels").alias("n")).first()
    lengths, labels = sorted(shape["p"]), sorted(shape["n"])
    added = pages.drop("host", "path", "rule", "verdict")
    added = added.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    if not lengths:
        return added.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    # Addresses that agree up to the longest rule path are judged once.
    added = added.withColumn("head", F.substring("path", 1, max(lengths)))
    addresses = added.select("host", "head").distinct()
    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter(F.array(*map(F.lit, labels)), lambda n: n <= F.size(parts)),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("head")),
        lambda n: F.substring(F.col("head"), F.lit(1), n),
    )
    expressions = (
        addresses.select("host", "head", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "head", "suffix", F.explode("prefixes").alias("prefix"))
        .select("host", "head", F.sha2(F.concat_ws("\n", "suffix", "prefix"), 256).alias("full"))
        .withColumn("short", F.substring("full", 1, SHORT_HASH_CHARS))
    )
    rank = F.struct(F.length("rule"), "host_chars", "rule", "verdict")
    best = (
        expressions.join(rules, "short")
        .where("full = digest")
        .groupBy("host", "head")
        .agg(F.max(rank).alias("best"))
        .select("host", "head", "best.rule", "best.verdict")
    )
    judged = added.join(best, ["host", "head"], "left")
    kept = [c for c in added.columns if c not in ("host", "path", "head")]
    return judged.select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
