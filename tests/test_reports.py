"""Reports compared with plain pandas/Python statements of their rules, on the
small table copy that holds nulls, repeated rows and repeated keys."""

import collections
import json
import math

import pandas as pd
import pytest

from tests import brute
from wordtide.plans import collect as cp
from wordtide.plans import keywords as kp
from wordtide.plans import messages as mp
from wordtide.plans import posts as pp


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def subs(odd_dir):
    return pd.read_parquet(f"{odd_dir}/submissions.parquet")


@pytest.fixture(scope="module")
def stops(odd_dir):
    return set(brute.stop_entries(pd.read_parquet(f"{odd_dir}/stop_lists.parquet")))


@pytest.fixture(scope="module")
def msgs(odd_dir):
    return pd.read_parquet(f"{odd_dir}/messages.parquet")


def nn(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NA else x


def test_all_posts_keywords(spark, odd_dir, subs, stops):
    c = collections.Counter()
    for t, b in zip(subs.title, subs.selftext):
        c.update(w for w in brute.cleaned_words(nn(t), nn(b)) if w not in stops)
    assert rows(kp.all_posts_keywords(spark, odd_dir), "word", "count") == sorted(c.items())


def test_word_counts_and_stop_removal(spark, odd_dir, subs, stops):
    c = collections.Counter()
    for t, b in zip(subs.title, subs.selftext):
        c.update(brute.tokens((nn(t) or "") + " " + (nn(b) or "")))
    assert rows(kp.word_counts(spark, odd_dir), "word", "count") == sorted(c.items())
    kept = sorted((w, n) for w, n in c.items() if w not in stops)
    assert rows(kp.remove_stop_words(spark, odd_dir), "word", "count") == kept


def test_stop_word_union(spark, odd_dir):
    sl = pd.read_parquet(f"{odd_dir}/stop_lists.parquet")
    want = []
    for name, words in zip(sl.list_name, sl.words):
        for i, w in enumerate((words if words is not None else "").split(",")):
            want.append((name, i, w))
    assert rows(kp.stop_word_union(spark, odd_dir), "list_name", "pos", "word") == sorted(want)


def test_community_keywords(spark, odd_dir, subs, stops):
    lat = brute.latest(subs)
    per = collections.defaultdict(collections.Counter)
    for cm, t, b in zip(lat.community, lat.title, lat.selftext):
        per[cm.lower()].update(w for w in brute.cleaned_words(nn(t), nn(b)) if w not in stops)
    want = []
    for key, cnt in per.items():
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want += [(key, i + 1, w, n) for i, (w, n) in enumerate(ranked)]
    got = rows(kp.community_keywords(spark, odd_dir), "community_key", "rank", "word", "count")
    assert got == sorted(want)


def test_newest_per_community_and_watchlist(spark, odd_dir, subs):
    lat = brute.latest(subs)
    lat["key"] = lat.community.str.lower()
    lat = lat.sort_values(["key", "created_utc", "post_id"], ascending=[True, False, False])
    lat["rank"] = lat.groupby("key").cumcount() + 1
    top = lat[lat["rank"] <= 2]
    want = sorted(zip(top.key, top["rank"], top.post_id, top.created_utc))
    got = rows(pp.newest_per_community(spark, odd_dir, n=2), "community_key", "rank", "post_id", "created_utc")
    assert got == want
    wl = pd.read_parquet(f"{odd_dir}/watchlist.parquet")
    first = lat[lat["rank"] == 1]
    m = wl.assign(key=wl.community.str.lower()).merge(first, on="key")
    assert rows(cp.watchlist_posts(spark, odd_dir), "position", "post_id") == sorted(zip(m.position, m.post_id))


def test_community_engagement(spark, odd_dir, subs):
    lat = brute.latest(subs)
    lat["key"] = lat.community.str.lower()
    got = {r["community_key"]: r for r in pp.community_engagement(spark, odd_dir).collect()}
    assert set(got) == set(lat.key)
    for key, g in lat.groupby("key"):
        r = got[key]
        assert r["posts"] == len(g)
        for col, out in [("score", "avg_score"), ("num_comments", "avg_comments"), ("upvote_ratio", "avg_upvote_ratio")]:
            v = g[col].dropna()
            assert (r[out] is None) if v.empty else r[out] == pytest.approx(v.mean())
        v = g.is_video.dropna()
        assert (r["video_share"] is None) if v.empty else r["video_share"] == pytest.approx(v.astype(float).mean())


def classify_message(v):
    try:
        s = v.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        o = json.loads(s)
    except ValueError:
        return "not_json", None
    if not isinstance(o, dict):
        return "not_object", None
    kinds = {
        "title": "s", "text_content": "s", "score": "i", "num_comments": "i", "award_count": "i",
        "number_of_upvotes": "i", "number_of_downvotes": "i", "created_utc": "n", "upvote_ratio": "n",
        "is_video": "b",
    }
    for k, kind in kinds.items():
        x = o.get(k)
        if x is None:
            continue
        ok = {
            "s": isinstance(x, str),
            "i": isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63,
            "n": isinstance(x, (int, float)) and not isinstance(x, bool),
            "b": isinstance(x, bool),
        }[kind]
        if not ok:
            return "wrong_type", None
    return None, o


def test_decode_and_rejects(spark, odd_dir, msgs):
    want_rej, want_ok = [], []
    for t, p, off, v in zip(msgs.topic, msgs.partition, msgs.offset, msgs.value):
        reason, o = classify_message(v)
        if reason:
            want_rej.append((t, p, off, reason))
        else:
            want_ok.append((t, p, off, o.get("title"), o.get("score"), o.get("text_content"),
                            None if o.get("created_utc") is None else float(o["created_utc"]), o.get("is_video")))
    got_rej = rows(mp.message_rejects(spark, odd_dir), "topic", "partition", "offset", "reason")
    assert got_rej == sorted(want_rej)
    got_ok = mp.decode_messages(spark, odd_dir).collect()
    got_ok = sorted((r["topic"], r["partition"], r["offset"], r["title"], r["score"], r["text_content"],
                     r["created_utc"], r["is_video"]) for r in got_ok)

    def key(t):
        return tuple((x is None, x) for x in t)

    assert sorted(got_ok, key=key) == sorted(want_ok, key=key)


def test_idle_gap_batches(spark, odd_dir, msgs):
    m = msgs[msgs.topic == "submissions-json"].drop_duplicates(["partition", "offset"])
    ts = sorted(m.arrival_ts)
    batches, start, end, n = [], None, None, 0
    for t in ts:
        if start is not None and (t - end).total_seconds() > 5:
            batches.append((start, end, n))
            start, n = None, 0
        if start is None:
            start = t
        end, n = t, n + 1
    batches.append((start, end, n))
    got = mp.idle_gap_batches(spark, odd_dir).collect()
    got = sorted((pd.Timestamp(r["batch_start"]).tz_localize("UTC"), pd.Timestamp(r["batch_end"]).tz_localize("UTC"), r["messages"]) for r in got)
    assert got == sorted(batches)


def test_offset_gaps(spark, odd_dir, msgs):
    want = []
    for (t, p), g in msgs.groupby(["topic", "partition"]):
        offs = sorted(set(g.offset))
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                want.append((t, p, a + 1, b - 1, b - a - 1))
    got = rows(mp.offset_gaps(spark, odd_dir), "topic", "partition", "gap_start", "gap_end", "missing")
    assert got == sorted(want)


def test_offset_gaps_across_blocks(spark):
    from wordtide.operators.messages import offset_gaps

    offs = [0, 1, 2, 5, 7, 8, 15, 16, 40]
    df = spark.createDataFrame([("t", 0, o) for o in offs], "topic string, partition int, offset long")
    got = rows(offset_gaps(df, block=4), "gap_start", "gap_end")
    assert got == [(3, 4), (6, 6), (9, 14), (17, 39)]


def test_skip_unavailable(spark, odd_dir, subs):
    wl = pd.read_parquet(f"{odd_dir}/watchlist.parquet")
    bl = pd.read_parquet(f"{odd_dir}/blocked_communities.parquet")
    keys = set(subs.community.str.lower())
    want = []
    for pos, cm in zip(wl.position, wl.community):
        b = bl[bl.community.str.lower() == cm.lower()]
        if len(b):
            b = b.assign(r=b.reason.fillna("")).sort_values(["listed_at", "r"], ascending=[False, True])
            want.append((pos, cm, "blocked", nn(b.reason.iloc[0])))
        elif cm.lower() in keys:
            want.append((pos, cm, "ok", None))
        else:
            want.append((pos, cm, "no_posts", None))
    got = [tuple(r) for r in cp.skip_unavailable(spark, odd_dir).orderBy("position").collect()]
    assert got == sorted(want)


def test_sample_posts_counts(spark, odd_dir, subs):
    lat = brute.latest(subs)
    n = lat.community.str.lower().value_counts()
    got = pp.sample_posts(spark, odd_dir, fraction=0.3, seed=3)
    pdf = got.toPandas()
    assert pdf.post_id.is_unique
    counts = pdf.community_key.value_counts()
    for key, cnt in n.items():
        assert counts.get(key, 0) == math.ceil(0.3 * cnt)
    again = pp.sample_posts(spark, odd_dir, fraction=0.3, seed=3).toPandas()
    assert set(again.post_id) == set(pdf.post_id)
