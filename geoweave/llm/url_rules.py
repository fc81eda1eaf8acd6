"""Filter URLs by listed rules, and the rest by association rules mined from the listed verdicts.

FP-growth finds combinations of URL tokens that go with a verdict. Rules of enough support and
confidence are indexed by their rarest token, so a URL meets only rules that could fit it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.session import save

VERDICT = "verdict:"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct labels of the host and words of the path, marked by where they stand; numbers are left out."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}-]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, parts), lambda x: ~x.rlike(r":\d*$")))


def mined_rules(labelled: DataFrame, tokens: str, verdict: str, support: float, confidence: float) -> DataFrame:
    """(tokens, verdict, confidence, key) of association rules from tokens to a verdict; ``key`` is the
    token of the rule that the fewest labelled URLs hold."""
    baskets = labelled.select(F.concat(F.col(tokens), F.array(F.concat(F.lit(VERDICT), F.col(verdict)))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.filter(F.element_at("consequent", 1).startswith(VERDICT)).select(
        F.array_sort("antecedent").alias("rule_tokens"), F.substring(F.element_at("consequent", 1), len(VERDICT) + 1, 100).alias("rule_verdict"), "confidence"
    )
    counts = model.freqItemsets.filter(F.size("items") == 1).select(F.element_at("items", 1).alias("key"), "freq")
    keyed = rules.withColumn("key", F.explode("rule_tokens")).join(counts, "key")
    return keyed.groupBy("rule_tokens", "rule_verdict", "confidence").agg(F.min_by("key", F.struct("freq", "key")).alias("key"))


def filter_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    page_id: str = "page_id",
    url: str = "url",
    support: float = 0.01,
    confidence: float = 0.8,
    default: str = "allow",
) -> DataFrame:
    """(``page_id``, host, path, rule, verdict, mined_rule) for each row of ``pages``.

    ``rules`` lists (host, path, verdict). A rule fits its host and all subdomains if the URL's path
    starts with the rule's; the longest that fits wins and is named in ``rule``. URLs that no listed
    rule fits get the verdict of the most confident mined rule that fits (of equals the longest, then
    the first by its tokens), named in ``mined_rule``, or ``default`` without one. A null URL has an
    empty host and path and gets ``default``.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.col(page_id).alias("page"), host.alias("host"), path.alias("path"))
    listed = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for h, p, v in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + h) & F.col("path").startswith(p)
        listed, verdict = F.when(fits, h + p).otherwise(listed), F.when(fits, v).otherwise(verdict)
    judged = parsed.withColumns({"rule": listed, "listed": verdict, "tokens": url_tokens(F.col("host"), F.col("path"))})
    mined = mined_rules(judged.filter("listed is not null"), "tokens", "listed", support, confidence)

    # Each set of tokens is judged once, however many URLs have it.
    kinds = judged.filter("listed is null").select(F.array_sort("tokens").alias("tokens")).distinct()
    met = kinds.withColumn("key", F.explode("tokens")).join(mined, "key").filter(F.size(F.array_except("rule_tokens", "tokens")) == 0)
    best = met.groupBy(F.col("tokens").alias("kind")).agg(
        F.min(F.struct((-F.col("confidence")).alias("c"), (-F.size("rule_tokens")).alias("n"), "rule_tokens", "rule_verdict")).alias("best")
    )
    # As a table its size is known: Spark sends a small one to each task, and splits the most common kinds of a large one.
    best, _ = save(best, "url-verdicts")
    known = judged.withColumn("kind", F.when(F.col("listed").isNull(), F.array_sort("tokens"))).join(best, "kind", "left")
    return known.select(
        F.col("page").alias(page_id), "host", "path", "rule",
        F.coalesce("listed", "best.rule_verdict", F.lit(default)).alias("verdict"),
        F.col("best.rule_tokens").alias("mined_rule"),
    )
