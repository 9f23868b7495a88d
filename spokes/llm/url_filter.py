"""URL filter: host and path rules, and a character model for all other URLs.

The URLs that a rule allows and those that one blocks train a smoothed
variable-order Markov model each, on their whole text. A URL that no rule fits is judged by the
difference of its two log-likelihoods per character, against a threshold
calibrated on the URLs with a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spokes.llm.text import broadcast_if_small
from spokes.session import staged

#: (host, path start, verdict). A rule holds for its host and all subdomains.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Characters of context, the weight of the shorter context, and the size of the base alphabet.
ORDER, BACKOFF, ALPHABET = 3, 2.0, 100
#: Most distinct character runs that are sent to every task; beyond that the join shuffles.
BROADCAST_ROWS = 500_000
START, END = "\x02", "\x03"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def address(url: Column) -> Column:
    """The whole URL, scheme and host in lower case; empty for null."""
    url = F.coalesce(url, F.lit(""))
    parts = r"(?s)^((?:.*?://)?[^/?#]*)(.*)$"
    return F.concat(F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for rule_host, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def gram_scores(grams: DataFrame) -> DataFrame:
    """Log-likelihood difference (allowed minus blocked) of each run's last character after the others.

    ``grams`` has each distinct ``gram`` of ``ORDER + 1`` characters with its
    counts in ``allow`` and ``block`` URLs. The estimate for a context is
    blended with that for the context shortened by one character.
    """
    scored = grams
    for label in ("allow", "block"):
        chance = F.lit(1.0 / ALPHABET)
        for k in range(1, ORDER + 1):
            run, context = F.substring("gram", ORDER + 1 - k, k + 1), F.substring("gram", ORDER + 1 - k, k)
            seen = F.sum(label).over(Window.partitionBy(run))
            after = F.sum(label).over(Window.partitionBy(context))
            chance = (seen + BACKOFF * chance) / (after + BACKOFF)
        scored = scored.withColumn(f"p_{label}", chance)
    return scored.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("gain"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page.

    The score is the mean log-likelihood difference per character of the whole
    URL. Null URLs and those without ``://`` have an empty host and path, and
    the model judges them. Repeated rows are judged alike, further columns are ignored, and if
    rules allow or block nothing the threshold is 0.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), address(F.col("url")).alias("address"))
    parsed = parsed.withColumn("ruling", longest_rule(F.col("host"), F.col("path"), rules))
    addresses = staged(parsed.groupBy("address").agg(
        F.count_if(F.col("ruling.verdict") == "allow").alias("allow"),
        F.count_if(F.col("ruling.verdict") == "block").alias("block")), "addresses")
    padded = F.concat(F.lit(START * ORDER), F.col("address"), F.lit(END))
    runs = addresses.select("address", "allow", "block", F.explode(F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))"), F.lit(1))).alias("gram"))
    gains = staged(gram_scores(runs.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))), "url-model")
    scores = staged(runs.join(broadcast_if_small(gains, BROADCAST_ROWS), "gram")
                    .groupBy("address").agg(F.avg("gain").alias("score"), F.max("allow").alias("allow"),
                                            F.max("block").alias("block")), "url-scores")
    threshold = calibrate(scores)
    model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return parsed.join(scores.select("address", "score"), "address").select(
        "page_id", "host", "path", F.col("ruling.rule").alias("rule"),
        F.coalesce(F.col("ruling.verdict"), model).alias("verdict"), "score")


def calibrate(scores: DataFrame) -> float:
    """The score that lies as many standard deviations from the blocked URLs' mean as from the allowed ones'."""
    def moments(label: str) -> list[Column]:
        n, total = F.sum(label), F.sum(F.col(label) * F.col("score"))
        return [total / n, F.sqrt(F.greatest(F.sum(F.col(label) * F.col("score") ** 2) / n - (total / n) ** 2, F.lit(0.0)))]
    allowed, allowed_sd, blocked, blocked_sd = scores.agg(*moments("allow"), *moments("block")).head()
    if allowed is None or blocked is None:
        return 0.0
    spread = (allowed_sd + blocked_sd) or 1.0
    return (allowed * blocked_sd + blocked * allowed_sd) / spread if allowed_sd + blocked_sd else (allowed + blocked) / 2
