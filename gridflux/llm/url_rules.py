"""Allow and block rules over the hosts and paths of URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rule tables up to this many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_RULES = 100_000


def judge_urls(pages: DataFrame, rules: DataFrame, *, id_column: str = "page_id", url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    `rules` has columns (verdict, host, path). A rule fits its host and all
    subdomains where the URL's path starts with the rule's path. Of equally long
    fitting rules the longer host wins, then block. Returns one row per page: the
    id, `host`, `path`, `rule` (host and path joined, null where none fits) and
    `verdict`, `default` where no rule fits. The host ends at the first `/`, `?`
    or `#` after `://` and its A-Z are lower-cased; a URL without `://` and a null
    have an empty host and path. Repeated rows are judged one by one.

    Each distinct (host, path) is expanded into the expressions that a rule could
    have: every suffix of its host after a dot, with every prefix of its path as
    long as some rule's. Their four-byte hashes are joined to those of the rules.
    Each hash comes with the list of its rules, and the full digest then decides.
    """
    host = F.translate(F.regexp_extract(url_column, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url_column, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    urls = pages.select(F.col(id_column).alias("id"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    rules = rules.where("host is not null and path is not null and verdict is not null").select("verdict", "host", "path").distinct()
    rules = rules.select(F.col("verdict"), _digest("host", "path").alias("digest"), F.concat("host", "path").alias("rule"),
                         F.length("host").alias("host_length"), F.length("path").alias("path_length"))
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect())  # at most the longest path's characters
    few = rules.count() <= BROADCAST_RULES
    rules = rules.groupBy(F.substring("digest", 1, 4).alias("short")).agg(F.collect_list(F.struct(*rules.columns)).alias("alike"))
    rules = F.broadcast(rules) if few else rules
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    possible = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    prefixes = F.transform(possible, lambda n: F.substring(F.col("path"), F.lit(1), n))
    tried = (urls.select("host", "path").distinct()
             .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
             .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
             .select("host", "path", _digest("suffix", "prefix").alias("tried")))
    found = tried.withColumn("short", F.substring("tried", 1, 4)).join(rules, "short")
    fits = found.select("host", "path", F.inline(F.filter("alike", lambda rule: rule["digest"] == F.col("tried"))))
    best = fits.groupBy("host", "path").agg(F.max(F.struct(
        F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def _digest(host: str, path: str):
    return F.unhex(F.sha2(F.concat_ws("\n", host, path), 256))
