"""URL rules against plain Python, and the character model on held-out hosts."""

import random
import re

from spokes.llm.url_filter import RULES, judge_urls

URLS = [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/x?q=http://b.org/fr/", "http://example.net/en", "http://net/", "http://a.net",
        "https://badexample.com/de/1", "https://m.example.com/de/1#x", "http://x.org/fr/", "http://x.org/FR/", "http://xorg/fr/", "ftp://É.org/fr/ü"]


def _parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host):])[0]


def _rule(host, path):
    fit = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fit)[1:] if fit else (None, None)


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, 1.0) for i, u in enumerate(URLS)] * 2, "page_id long, url string, score double")
    rows = judge_urls(pages).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        parts = _parts(URLS[r.page_id])
        rule, verdict = _rule(*parts)
        assert (r.host, r.path, r.rule) == (*parts, rule) and r.verdict in ("allow", "block") and verdict in (None, r.verdict)


def test_model_learns_from_the_rules(spark):
    rng = random.Random(4)
    name = lambda bad: "".join(rng.choice(["casino", "pills", "win", "bet"] if bad else ["city", "library", "museum", "school"]) for _ in range(3))
    ruled = [f"http://{name(True)}.net/x" for _ in range(300)] + [f"http://{name(False)}.org/fr/x" for _ in range(300)]
    free = [(bad, f"http://{name(bad)}.info/x") for bad in (True, False) for _ in range(100)]
    pages = [(-1, u) for u in ruled] + [(int(bad), u) for bad, u in free]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string")).where("page_id >= 0").collect()
    assert sum((r.verdict == "block") == bool(r.page_id) for r in got) >= 190


def test_model_reads_queries_and_urls_without_scheme(spark):
    """Made-up URLs that differ only after the question mark, or have no scheme."""
    rng = random.Random(5)
    name = lambda bad: "".join(rng.choice(["casino", "pills", "win", "bet"] if bad else ["city", "library", "museum", "school"]) for _ in range(3))
    ruled = [f"http://a.example.com/de/?q={name(True)}" for _ in range(300)] + [f"http://a.example.net/en/?q={name(False)}" for _ in range(300)]
    free = [(bad, url) for bad in (True, False) for _ in range(50) for url in (f"http://b.info/x?q={name(bad)}", f"{name(bad)}.info/x")]
    pages = [(-1, u) for u in ruled] + [(int(bad), u) for bad, u in free]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string")).where("page_id >= 0").collect()
    assert sum((r.verdict == "block") == bool(r.page_id) for r in got) >= 190


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
