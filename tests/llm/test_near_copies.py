"""Near-copy groups against a comparison of all pairs."""

import random
import re

import pytest

from spokes.llm import near_copies
from spokes.llm.components import components


def _set(text):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(sets):
    """The smallest id linked with each id; ``sets`` maps ids to shingle sets."""
    label = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return label


def _corpus(seed):
    """Prose, one large group of edited copies, exact copies, and a passage that many documents share."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, passage, texts = prose(120), prose(60), []
    for _ in range(150):
        copy = base.copy()
        for _ in range(rng.randint(1, 7)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(copy)
    texts += [passage + prose(rng.randint(0, 40)) for _ in range(80)] + [prose(rng.randint(1, 90)) for _ in range(60)]
    texts += [texts[3], texts[160], [w.upper() for w in texts[161]]]
    rng.shuffle(texts)
    return {i: " ".join(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_a_comparison_of_all_pairs(spark, seed, monkeypatch):
    monkeypatch.setattr(near_copies, "REST_BLOCK", 16)
    monkeypatch.setattr(near_copies, "MEMBER_BLOCK", 32)
    monkeypatch.setattr(near_copies, "COMPANY", 8)
    texts = _corpus(seed)
    sets = {i: _set(t) for i, t in texts.items()}
    rows = near_copies.link_near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in rows} == _groups(sets)


def test_documents_that_share_a_few_shingles_are_not_compared(spark):
    """Long texts with some passages in common by chance are told apart before anything is fetched for a pair."""
    rng = random.Random(3)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passages = [prose(5) for _ in range(26)]
    texts = [sum((prose(60) + p for p in passages[i:i + 6]), []) for i in range(20)]
    texts.append(texts[4][:-30] + prose(30))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    met = near_copies.meetings(near_copies.first_tokens(docs, near_copies.frequency_levels(docs)))
    assert met.where("size(before) > 0 and doc_id not in (4, 20)").count() > 0
    assert [tuple(r) for r in near_copies.pairs_that_meet(met).collect()] == [(4, 20)]


def test_odd_rows(odd_docs, no_docs):
    rows = near_copies.link_near_copies(odd_docs).collect()
    texts = {(r.doc_id, len(_set(r.text))) for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count() and {(r.doc_id, r.n_shingles) for r in rows} == texts
    assert {r.doc_id: r.component_id for r in rows if r.doc_id in (0, 1, 2, 5, 6, 7)} == {0: 0, 1: 1, 2: 2, 5: 5, 6: 5, 7: 5}
    assert near_copies.link_near_copies(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 299), (129, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 200: 100, 299: 299, 300: 299}
