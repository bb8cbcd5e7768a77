"""More reports against pandas statements of their rules (table copy with odd rows)."""

import collections
import math

import numpy as np
import pandas as pd
import pytest

from tests import brute
from wordtide.plans import collect as cp
from wordtide.plans import keywords as kp
from wordtide.plans import messages as mp
from wordtide.plans import posts as pp


def nn(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NA else x


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def lat(odd_dir):
    df = brute.latest(pd.read_parquet(f"{odd_dir}/submissions.parquet"))
    df["key"] = df.community.str.lower()
    df["day"] = pd.to_datetime(np.floor(df.created_utc // 86400) * 86400, unit="s").dt.date
    return df


@pytest.fixture(scope="module")
def sw(odd_dir):
    return set(brute.stop_entries(pd.read_parquet(f"{odd_dir}/stop_lists.parquet")))


def kept(t, b, sw):
    return [w for w in brute.cleaned_words(nn(t), nn(b)) if w not in sw]


def test_daily_emerging_and_spread(spark, odd_dir, lat, sw):
    daily = collections.Counter()
    per_comm = collections.defaultdict(collections.Counter)
    for d, k, t, b in zip(lat.day, lat.key, lat.title, lat.selftext):
        for w in kept(t, b, sw):
            daily[(d, w)] += 1
            per_comm[w][k] += 1
    assert rows(kp.daily_keyword_counts(spark, odd_dir), "day", "word", "count") == sorted((d, w, c) for (d, w), c in daily.items())
    first = {}
    for (d, w), c in sorted(daily.items()):
        first.setdefault(w, (d, c))
    total = collections.Counter()
    for (d, w), c in daily.items():
        total[w] += c
    want = sorted((w, first[w][0], first[w][1], total[w]) for w in first)
    assert rows(kp.emerging_keywords(spark, odd_dir), "word", "first_day", "first_day_count", "total_count") == want
    got = {r["word"]: r for r in kp.keyword_spread(spark, odd_dir).collect()}
    for w, c in per_comm.items():
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        r = got[w]
        assert (r["communities"], r["occurrences"], r["top_community"]) == (len(c), sum(c.values()), top[0])
        assert r["top_share"] == pytest.approx(top[1] / sum(c.values()))


def test_weighted_and_document_frequency(spark, odd_dir, lat, sw):
    weight, occ, posts = collections.Counter(), collections.Counter(), collections.Counter()
    for s, t, b in zip(lat.score, lat.title, lat.selftext):
        ws = kept(t, b, sw)
        s = 0 if nn(s) is None else int(s)
        for w in ws:
            weight[w] += s
            occ[w] += 1
        for w in set(ws):
            posts[w] += 1
    assert rows(kp.weighted_keywords(spark, odd_dir), "word", "weight", "occurrences") == sorted((w, weight[w], occ[w]) for w in occ)
    assert rows(kp.keyword_document_frequency(spark, odd_dir), "word", "posts", "occurrences") == sorted((w, posts[w], occ[w]) for w in occ)


def test_bigrams_and_cooccurrence(spark, odd_dir, lat, sw):
    big = collections.Counter()
    co = collections.Counter()
    for t, b in zip(lat.title, lat.selftext):
        ws = brute.cleaned_words(nn(t), nn(b))
        for x, y in zip(ws, ws[1:]):
            if x not in sw and y not in sw:
                big[(x, y)] += 1
        title = sorted({w for w in brute.cleaned_words(nn(t)) if w not in sw})
        for i, x in enumerate(title):
            for y in title[i + 1:]:
                co[(x, y)] += 1
    assert rows(kp.keyword_bigrams(spark, odd_dir), "first", "second", "count") == sorted((a, b, c) for (a, b), c in big.items())
    assert rows(kp.keyword_cooccurrence(spark, odd_dir), "word_a", "word_b", "posts") == sorted(
        (a, b, c) for (a, b), c in co.items() if c >= 2
    )


def test_rank_movers(spark, odd_dir, lat, sw):
    daily = collections.defaultdict(collections.Counter)
    for d, t, b in zip(lat.day, lat.title, lat.selftext):
        daily[d].update(kept(t, b, sw))
    ranks = {d: {w: i + 1 for i, (w, _) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0])))} for d, c in daily.items()}
    import datetime as dt

    want = []
    for d, r in ranks.items():
        prev = ranks.get(d - dt.timedelta(days=1), {})
        want += [(d, w, k, prev.get(w)) for w, k in r.items() if k <= 20]
    got = rows(kp.rank_movers(spark, odd_dir), "day", "word", "rank", "prev_rank")

    def key(t):
        return tuple((x is None, x) for x in t)

    assert sorted(got, key=key) == sorted(want, key=key)


def test_spiking_keywords(spark, odd_dir, lat, sw):
    hourly = collections.Counter()
    for cu, t, b in zip(lat.created_utc, lat.title, lat.selftext):
        h = int(cu // 3600)
        for w in kept(t, b, sw):
            hourly[(w, h)] += 1
    want = []
    for (w, h), c in hourly.items():
        if c < 5:
            continue
        base = np.array([hourly.get((w, h - i), 0) for i in range(1, 25)], dtype=float)
        m, s = base.mean(), base.std()
        if c > m + 3 * max(s, 1):
            want.append((w, h * 3600, c, m, s))
    got = spark_rows = kp.spiking_keywords(spark, odd_dir).collect()
    got = sorted((r["word"], int(pd.Timestamp(r["hour"]).tz_localize("UTC").timestamp()), r["count"], r["baseline_mean"], r["baseline_std"]) for r in spark_rows)
    assert [g[:3] for g in got] == [w[:3] for w in sorted(want)]
    for g, w in zip(got, sorted(want)):
        assert g[3] == pytest.approx(w[3]) and g[4] == pytest.approx(w[4], abs=1e-9)


def test_post_reports(spark, odd_dir, lat):
    subs = pd.read_parquet(f"{odd_dir}/submissions.parquet")
    g = lat.groupby(["key", "day"]).size()
    want = []
    import datetime as dt

    for (k, d), n in g.items():
        want.append((k, d, n, int(g.get((k, d - dt.timedelta(days=1)), 0))))
    assert rows(pp.community_growth(spark, odd_dir), "community_key", "day", "posts", "prev_posts") == sorted(want)
    secs = np.floor(lat.created_utc).astype("int64")
    wd = ((secs // 86400 + 3) % 7 + 1).astype(int)
    hr = ((secs % 86400) // 3600).astype(int)
    hw = collections.Counter(zip(lat.key, wd, hr))
    assert rows(pp.posts_per_hour_of_week(spark, odd_dir), "community_key", "weekday", "hour", "posts") == sorted(
        (k, w, h, n) for (k, w, h), n in hw.items()
    )
    subs["iv"] = subs.fetched_at.dt.floor("10min")
    subs["key"] = subs.community.str.lower()
    vol = subs.groupby(["iv", "key"]).agg(f=("post_id", "size"), p=("post_id", "nunique"))
    got = rows(pp.community_interval_volume(spark, odd_dir), "interval_start", "community_key", "fetches", "posts")
    got = [(pd.Timestamp(a).tz_localize("UTC"), b, c, d) for a, b, c, d in got]
    assert got == sorted((i, k, r.f, r.p) for (i, k), r in vol.iterrows())


def test_rising_posts(spark, odd_dir):
    subs = pd.read_parquet(f"{odd_dir}/submissions.parquet").sort_values(["post_id", "fetched_at"])
    want = []
    for pid, g in subs.groupby("post_id"):
        f, l = g.iloc[0], g.iloc[-1]
        if f.fetched_at == l.fetched_at or pd.isna(f.score) or pd.isna(l.score):
            continue
        hours = (l.fetched_at - f.fetched_at).total_seconds() / 3600
        want.append((pid, l.community.lower(), int(l.score - f.score), hours))
    got = rows(pp.rising_posts(spark, odd_dir), "post_id", "community_key", "gain", "hours")
    assert [g[:3] for g in got] == [w[:3] for w in sorted(want)]
    assert all(g[3] == pytest.approx(w[3]) for g, w in zip(got, sorted(want)))


def test_exact_duplicates(spark, odd_dir, lat):
    groups = collections.defaultdict(list)
    for pid, t, b in zip(lat.post_id, lat.title, lat.selftext):
        fp = (brute.clean_text(nn(t) or "") or "", brute.clean_text(nn(b) or "") or "")
        if fp != ("", ""):
            groups[fp].append(pid)
    want = sorted((p, min(ids), len(ids)) for ids in groups.values() if len(ids) >= 2 for p in ids)
    assert rows(pp.exact_duplicate_posts(spark, odd_dir), "post_id", "group_id", "group_size") == want


def test_message_reports(spark, odd_dir):
    from tests.test_reports import classify_message

    m = pd.read_parquet(f"{odd_dir}/messages.parquet")
    t = m[m.topic == "submissions-json"].drop_duplicates(["partition", "offset"])
    vals = collections.defaultdict(list)
    for ts, v in zip(t.arrival_ts, t.value):
        vals[bytes(v)].append(ts)
    want = sorted((v, len(ts), min(ts), max(ts)) for v, ts in vals.items() if len(ts) >= 2)
    got = mp.resent_posts(spark, odd_dir).collect()
    got = sorted((bytes(r["value"]), r["positions"], pd.Timestamp(r["first_arrival"]).tz_localize("UTC"), pd.Timestamp(r["last_arrival"]).tz_localize("UTC")) for r in got)
    assert got == want
    late = []
    for p, o, ts, v in zip(t.partition, t.offset, t.arrival_ts, t.value):
        reason, obj = classify_message(v)
        if reason or obj.get("created_utc") is None:
            continue
        lag = ts.timestamp() - float(obj["created_utc"])
        if lag > 86400:
            late.append((p, o, lag))
    got = rows(mp.late_arrivals(spark, odd_dir), "partition", "offset", "lag_seconds")
    assert [g[:2] for g in got] == [w[:2] for w in sorted(late)]
    assert all(g[2] == pytest.approx(w[2], abs=1e-3) for g, w in zip(got, sorted(late)))


def test_watchlist_audit(spark, odd_dir):
    wl = pd.read_parquet(f"{odd_dir}/watchlist.parquet")
    subs = pd.read_parquet(f"{odd_dir}/submissions.parquet")
    keys = set(subs.community.str.lower())
    ws = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0"
    wl["k"] = [c.strip(ws).lower() for c in wl.community]
    want = sorted((k, len(g), g.community.nunique(), k in keys) for k, g in wl.groupby("k"))
    assert rows(cp.watchlist_audit(spark, odd_dir), "name_key", "entries", "spellings", "has_posts") == want


def test_batch_quality(spark, odd_dir):
    from tests.test_reports import classify_message

    got = mp.batch_quality_report(spark, odd_dir).collect()
    batches = mp.idle_gap_batches(spark, odd_dir).collect()
    assert sum(r["messages"] for r in got) == sum(r["messages"] for r in batches)
    m = pd.read_parquet(f"{odd_dir}/messages.parquet")
    t = m[m.topic == "submissions-json"].drop_duplicates(["partition", "offset"])
    acc = sum(classify_message(v)[0] is None for v in t.value)
    assert sum(r["accepted"] for r in got) == acc
    assert all(r["accepted"] + r["rejected"] == r["messages"] for r in got)
