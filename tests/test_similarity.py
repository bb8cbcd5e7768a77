"""Similarity and graph reports against brute-force versions on small tables."""

import collections
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tests import brute
from wordtide.plans import similarity as simp


def nn(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


@pytest.fixture(scope="module")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


def latest(d):
    return brute.latest(pd.read_parquet(f"{d}/submissions.parquet"))


def stops(d):
    return set(brute.stop_entries(pd.read_parquet(f"{d}/stop_lists.parquet")))


def test_community_similarity_is_exact(spark, odd_dir):
    lat, sw = latest(odd_dir), stops(odd_dir)
    per = collections.defaultdict(collections.Counter)
    for cm, t, b in zip(lat.community, lat.title, lat.selftext):
        per[cm.lower()].update(w for w in brute.cleaned_words(nn(t), nn(b)) if w not in sw)
    tops = {k: {w for w, _ in sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:50]} for k, c in per.items() if c}
    want = []
    for a, b in itertools.combinations(sorted(tops), 2):
        inter = len(tops[a] & tops[b])
        if inter and inter / len(tops[a] | tops[b]) >= 0.2:
            want.append((a, b, inter))
    got = simp.community_similarity(spark, odd_dir).collect()
    assert sorted((r["community_a"], r["community_b"], r["shared"]) for r in got) == sorted(want)
    for r in got:
        assert r["jaccard"] == pytest.approx(r["shared"] / len(tops[r["community_a"]] | tops[r["community_b"]]))


def test_near_duplicates_recall_and_precision(spark, odd_dir):
    lat = latest(odd_dir)
    sets = {}
    for pid, b in zip(lat.post_id, lat.selftext):
        w = brute.cleaned_words(nn(b))
        if len(w) >= 3:
            sets[pid] = {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    index = collections.defaultdict(set)
    for pid, s in sets.items():
        for sh in s:
            index[sh].add(pid)
    pairs = set()
    for ids in index.values():
        if len(ids) < 200:
            pairs.update(itertools.combinations(sorted(ids), 2))
    truth = {p: len(sets[p[0]] & sets[p[1]]) / len(sets[p[0]] | sets[p[1]]) for p in pairs}
    got = {(r["post_a"], r["post_b"]): r["jaccard"] for r in simp.near_duplicate_posts(spark, odd_dir).collect()}
    high = [p for p, j in truth.items() if j >= 0.8]
    assert sum(p in got for p in high) >= 0.95 * len(high)
    for p, j in got.items():
        assert p[0] < p[1]
        assert j == pytest.approx(len(sets[p[0]] & sets[p[1]]) / len(sets[p[0]] | sets[p[1]]))
        assert j >= 0.6


def test_textrank_matches_power_iteration(spark, tiny_dir):
    lat, sw = latest(tiny_dir), stops(tiny_dir)
    weights = collections.Counter()
    for t in lat.title:
        w = [x for x in brute.cleaned_words(nn(t)) if x not in sw]
        for a, b in zip(w, w[1:]):
            if a != b:
                weights[(a, b)] += 1
                weights[(b, a)] += 1
    nodes = sorted({a for a, _ in weights})
    ix = {w: i for i, w in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), c in weights.items():
        m[ix[b], ix[a]] += c
    m /= m.sum(axis=0, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        nr = 0.15 / len(nodes) + 0.85 * m @ r
        if np.abs(nr - r).max() <= 1e-12:
            r = nr
            break
        r = nr
    got = {row["word"]: row["score"] for row in simp.textrank_keywords(spark, tiny_dir).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0)
    for w, i in ix.items():
        assert got[w] == pytest.approx(r[i], abs=1e-9)
