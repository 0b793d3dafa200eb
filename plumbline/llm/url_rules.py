"""URL rules found through their rarest literal token.

Each rule is a regular expression with the literal tokens that every URL it fits must contain. The
rule is filed under the one of them that is rarest among the judged URLs; a URL looks up its own
tokens and runs only the rules it finds there. Rules come as a table of any size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators.joins import materialize, small_side


@dataclass(frozen=True)
class Rule:
    """`pattern` is searched in host + path. Of the fitting rules, the highest `rank` decides."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int
    by_prefix: bool = True


def prefix_rule(verdict: str, rule: str) -> Rule:
    """Rule `host/path`: fits the host and its subdomains where the path starts with the rule's.

    Longer rules rank higher. The last path token is no index token unless a delimiter closes it,
    since a longer token of the URL may start with it.
    """
    host, slash, path = rule.partition("/")
    closed = re.sub(r"[a-z0-9]+$", "", path.lower())
    return Rule(rule, verdict, rf"^(?:[^/]*\.)?{_quoted(host + slash + path)}",
                tuple(dict.fromkeys(re.findall("[a-z0-9]+", f"{host.lower()}/{closed}"))), 1000 + len(rule))


def word_rule(verdict: str, words: str) -> Rule:
    """Rule for hosts that contain the hyphenated `words` as whole words; ranks below prefix rules."""
    return Rule(words, verdict, rf"^[^/]*(?<![a-z0-9]){_quoted(words)}(?![a-z0-9])",
                tuple(re.findall("[a-z0-9]+", words)), len(words), False)


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


PREFIX_RULES = (
    prefix_rule("allow", "org/"),
    prefix_rule("block", "example.org/es/"),
    prefix_rule("block", "example.org/en/1"),
    prefix_rule("allow", "com/fr/"),
    prefix_rule("block", "com/de/"),
)
# Host words of gambling, pharmacy, link-farm and tracking sites.
SPAM_RULES = tuple(word_rule("block", w) for w in (
    "ads", "bets", "casino", "cheap-pills", "payday", "poker", "spam", "track", "viagra"))


def host(url: Column) -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """From the end of the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """A table of rules (rule, verdict, pattern, tokens, rank, by_prefix), to be kept and extended like any other."""
    return spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.tokens), r.rank, r.by_prefix) for r in rules],
                                 "rule string, verdict string, pattern string, tokens array<string>, rank int, by_prefix boolean")


def judge(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Distinct (`host`, `path`) addresses that a rule fits, with the deciding `rule`, its `verdict` and `by_prefix`.

    Ties of rank go to the smaller rule name. Addresses that no rule fits are not returned. Repeated
    addresses are judged once, as are repeated rules; an empty table gives no rows. Rules without tokens are run on
    every address.
    """
    table = materialize(rules.dropDuplicates(["rule", "pattern"]).withColumn("_no", F.monotonically_increasing_id()).withColumn(
        "tokens", F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))))
    addresses = pages.select(host(F.col(url)).alias("host"), path(F.col(url)).alias("path")).distinct()
    target = F.concat("host", "path")
    tokens = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(F.lower(target), F.lit("([a-z0-9]+)"), 1)))
    literals = table.select(F.explode("tokens").alias("token"), "_no")
    used = literals.select("token").distinct()
    looked_up = addresses.select("host", "path", F.explode(tokens).alias("token"))
    counts = looked_up.join(small_side(used), "token").groupBy("token").count()
    filed = (
        literals.join(counts, "token", "left")
        .groupBy("_no").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("token"))
        .join(table.drop("tokens"), "_no")
    )
    fits = looked_up.join(small_side(materialize(filed)), "token").where(F.regexp_like(target, F.col("pattern")))
    best = F.min(F.struct((-F.col("rank")).alias("rank"), "rule", "verdict", "by_prefix")).alias("best")
    return fits.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict", "best.by_prefix")


def judge_pages(pages: DataFrame, rules: DataFrame | None = None, key: str = "page_id", url: str = "url") -> DataFrame:
    """Key, host, path, rule and verdict (allow or block) of every page.

    `rules` is a table as `rule_table` makes it, by default with the prefix and spam rules of this module. A page that a
    prefix rule decides has its name in `rule`; one that another rule decides has null there and that rule's name in
    `pattern_rule`; all others are allowed. A null url or one without `://` has empty host and path.
    """
    if rules is None:
        rules = rule_table(pages.sparkSession, [*PREFIX_RULES, *SPAM_RULES])
    verdicts = judge(pages, rules, url).select(
        F.col("host").alias("_h"), F.col("path").alias("_p"), F.col("rule").alias("_r"), F.col("verdict").alias("_v"), "by_prefix")
    own = pages.select(F.col(key), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    return own.join(verdicts, (F.col("host") == F.col("_h")) & (F.col("path") == F.col("_p")), "left").select(
        key, "host", "path", F.when(F.col("by_prefix"), F.col("_r")).alias("rule"),
        F.coalesce("_v", F.lit("allow")).alias("verdict"),
        F.when(~F.col("by_prefix"), F.col("_r")).alias("pattern_rule"))
