"""Secrets in texts: three fixed patterns, and random strings told by a character model.

Two Markov models over characters are trained on labelled samples. Random
strings are the values that stand where a secret is assigned, access keys, and
strings drawn at random. Ordinary ones are the long words of the texts, dates,
numbers and rulers. Any other long token is a secret if the first model explains
it enough better than the second; how much is measured on newly drawn strings.
"""

from __future__ import annotations

import math
import random
import statistics
import string
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with one start are listed: pattern, group measured, least length.
KINDS = {"assign": (ASSIGNED, 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]{16,}", 0, 16),
         "random": (r"[A-Za-z0-9+/_=-]{16,}", 0, 16)}
#: Finds every two neighbouring characters.
PAIRS = "(?=(..))"
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
#: What random strings are made of: letters of one case, of both, or all of base 64. Each kind has its own limit.
DRAWN_FROM = (string.ascii_lowercase, string.ascii_letters, string.ascii_letters + string.digits + "+/")
#: Strings drawn from each, to train with and again to set the limits.
DRAWN = 1000
#: Standard deviations below the mean of random strings that still count as random: about 98 in 100 do.
DEVIATIONS = 2.0
#: How many observations the overall frequency of a character counts for, and the share of surprises in any string.
LEAN, SURPRISE = 5.0, 0.02


def spans(text: Column, kind: str) -> Column:
    """All leftmost matches of a kind: ``start``, ``kind_no``, ``end`` (code points) and ``found``.

    Positions come from the lengths of the matches and of the text between them.
    """
    pattern, group, least = KINDS[kind]
    number = list(KINDS).index(kind)
    regex = F.lit(pattern)
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("found"),
                          F.regexp_extract_all(text, regex, F.lit(group)).alias("measured"))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,kind_no:int,end:int,found:string>>")

    def step(acc: Column, piece: Column) -> Column:
        start = acc["at"] + F.length(piece["gap"])
        end = start + F.length(F.coalesce(piece["found"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind_no"), end.alias("end"), piece["measured"].alias("found"))
        return F.struct(end.alias("at"), F.when(F.length(piece["measured"]) >= least, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


class Model(NamedTuple):
    """Log-likelihood ratio of each pair of characters, and its mean and deviation per pair in each kind of random string."""

    ratios: list[float]
    limits: list[tuple[float, float]]


def pairs(samples: Iterable[str]) -> Counter:
    """How often each two characters stand side by side."""
    return Counter(a + b for s in samples for a, b in zip(s, s[1:]))


def drawn(rng: random.Random, letters: str) -> list[str]:
    """Random strings of the least length that is judged."""
    n = KINDS["random"][2]
    return ["".join(rng.choices(letters, k=n)) for _ in range(DRAWN)]


def figures(rng: random.Random) -> list[str]:
    """Ordinary strings that aren't words: dates, times, numbers, versions and rulers."""
    number = lambda: str(rng.randrange(10 ** rng.randint(1, 16)))
    dates = [f"{rng.choice('_/-=')}20{rng.randrange(100):02}{s}{rng.randint(1, 12):02}{s}{rng.randint(1, 31):02}{rng.choice('T_-/')}"
             f"{rng.randrange(24):02}{s}{rng.randrange(60):02}{s}{rng.randrange(60):02}"
             for s in ("-", "_", "/", "") for _ in range(DRAWN // 4)]
    numbers = [rng.choice("_/-=v") + number() + rng.choice("_/-=") for _ in range(DRAWN)]
    return dates + numbers + [40 * sign for sign in "+/_=-"] + 10 * ["+" + 3 * "-------+"]


def train(docs: DataFrame) -> Model:
    """Learn to tell random strings from ordinary ones by the labelled samples in ``docs``.

    Words are read between the signs that join them in paths and names. The
    result has ``len(ALPHABET) ** 2`` ratios, whatever the size of the corpus.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    taken = F.concat(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2)), F.regexp_extract_all(text, F.lit(KINDS["access"][0]), F.lit(0)))
    words = F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9+/_=-]{12,}"), F.lit(0))

    def joined(word: Column) -> Column:
        sign = F.substring(F.lit("/_-"), F.pmod(F.length(word), F.lit(3)) + 1, F.lit(1))
        return F.concat(sign, word, sign)

    samples = docs.select(F.explode(F.concat(
        F.transform(F.filter(taken, lambda x: F.length(x) >= 12), lambda x: F.struct(F.lit(True).alias("random"), x.alias("sample"))),
        F.transform(F.filter(words, lambda x: ~x.rlike("[0-9]")), lambda x: F.struct(F.lit(False).alias("random"), joined(x).alias("sample"))),
    )).alias("s")).select("s.*")
    found = samples.select("random", F.explode(F.regexp_extract_all("sample", F.lit(PAIRS), F.lit(1))).alias("pair"))
    counts = {True: Counter(), False: pairs(figures(random.Random(0)))}
    for r in found.groupBy("random", "pair").count().collect():
        counts[r.random][r.pair] += r["count"]
    rng = random.Random(1)
    for letters in DRAWN_FROM:
        counts[True] += pairs(drawn(rng, letters))
    ratios = [math.log(x / y) for x, y in zip(chances(counts[True]), chances(counts[False]))]
    return Model(ratios, [spread(drawn(rng, letters), ratios) for letters in DRAWN_FROM])


def chances(counts: Counter) -> list[float]:
    """Chance of each character after each; rare pairs lean on how common the character is."""
    after, common = Counter(), Counter(dict.fromkeys(ALPHABET, 0.5))
    for a in ALPHABET:
        for b in ALPHABET:
            after[a] += counts[a + b]
            common[b] += counts[a + b]
    total = sum(common.values())
    return [(1 - SURPRISE) * (counts[a + b] + LEAN * common[b] / total) / (after[a] + LEAN) + SURPRISE / len(ALPHABET)
            for a in ALPHABET for b in ALPHABET]


def spread(strings: list[str], ratios: list[float]) -> tuple[float, float]:
    """Mean ratio per pair of characters, and the standard deviation that one pair would have."""
    place = {c: i * len(ALPHABET) for i, c in enumerate(ALPHABET)}
    means = [statistics.fmean(ratios[place[a] + place[b] // len(ALPHABET)] for a, b in zip(s, s[1:])) for s in strings]
    return statistics.fmean(means), statistics.pstdev(means) * math.sqrt(len(strings[0]) - 1)


def is_random(token: Column, model: Model) -> Column:
    """Whether a token's ratio is that of random strings of its kind and length."""
    limits = [F.lit(mean) - DEVIATIONS * deviation / F.sqrt(F.length(token) - 1) for mean, deviation in model.limits]
    # A capital at the beginning doesn't make a word one of both cases.
    both = token.rlike("[a-z]") & token.rlike(".[A-Z]")
    return ratio(token, model.ratios) >= F.when(token.rlike("[0-9]"), limits[2]).when(both, limits[1]).otherwise(limits[0])


def ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per pair of characters of a token."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")

    def code(pair: Column, place: int) -> Column:
        return F.call_function("instr", F.lit(ALPHABET), F.substring(pair, place, 1)) - 1

    total = F.aggregate(F.regexp_extract_all(token, F.lit(PAIRS), F.lit(1)), F.lit(0.0),
                        lambda s, pair: s + F.get(table, code(pair, 1) * len(ALPHABET) + code(pair, 2)))
    return total / (F.length(token) - 1)


def scan(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """``doc_id`` and the sorted ``secrets`` of every document: kind, start and end in code points.

    ``model`` comes from ``train`` and is trained on ``docs`` by default. The
    kind ``random`` is kept only outside spans of the other kinds. Null and
    empty texts have no secrets; repeated rows are scanned each; further
    columns are ignored.
    """
    model = model or train(docs)
    text = F.col("text")
    base = F.concat(*(spans(text, kind) for kind in ("assign", "access", "hex")))
    scanned = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text")).select(
        "doc_id", base.alias("base"), spans(text, "random").alias("tokens"))
    apart = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
                     & is_random(t["found"], model))
    names = F.array(*map(F.lit, KINDS))
    return scanned.select("doc_id", F.transform(F.array_sort(F.concat("base", apart)), lambda s: F.struct(
        F.get(names, s["kind_no"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
