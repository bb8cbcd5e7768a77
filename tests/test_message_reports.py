"""Message-based keyword reports, record rendering and approximate reports against brute force."""

import collections
import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tests import brute
from tests.test_reports import classify_message
from wordtide.plans import keywords as kp
from wordtide.plans import messages as mp


def nn(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


@pytest.fixture(scope="module")
def accepted(odd_dir):
    m = pd.read_parquet(f"{odd_dir}/messages.parquet")
    t = m[m.topic == "submissions-json"].drop_duplicates(["partition", "offset"])
    stops = set(brute.stop_entries(pd.read_parquet(f"{odd_dir}/stop_lists.parquet")))
    out = []
    for ts, v in zip(t.arrival_ts, t.value):
        reason, o = classify_message(v)
        if reason is None:
            words = [w for w in brute.cleaned_words(o.get("title"), o.get("text_content")) if w not in stops]
            out.append((ts, words))
    return out


def naive(ts):
    return ts.tz_convert("UTC").tz_localize(None).to_pydatetime()


def test_interval_keywords(spark, odd_dir, accepted):
    c = collections.Counter()
    for ts, words in accepted:
        start = naive(ts.floor("10min"))
        c.update((start, w) for w in words)
    got = sorted((r["interval_start"], r["word"], r["count"]) for r in mp.interval_keywords(spark, odd_dir).collect())
    assert got == sorted((a, w, n) for (a, w), n in c.items())


def test_sliding_keywords(spark, odd_dir, accepted):
    per_window = collections.defaultdict(collections.Counter)
    for ts, words in accepted:
        s = int(ts.timestamp()) // 600
        for k in range(6):
            per_window[s - k].update(words)
    want = []
    for win, c in per_window.items():
        if not c:
            continue
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=win * 600)
        want += [(start, i + 1, w, n) for i, (w, n) in enumerate(ranked)]
    got = sorted((r["window_start"], r["rank"], r["word"], r["count"]) for r in mp.sliding_keywords(spark, odd_dir).collect())
    assert got == sorted(want)


def test_batch_keywords(spark, odd_dir, accepted):
    batches = mp.idle_gap_batches(spark, odd_dir).collect()
    spans = sorted((r["batch_start"], r["batch_end"]) for r in batches)
    starts = [s for s, _ in spans]
    c = collections.Counter()
    for ts, words in accepted:
        t = naive(ts)
        i = np.searchsorted(starts, t, side="right") - 1
        assert spans[i][0] <= t <= spans[i][1]
        c.update((spans[i][0], w) for w in words)
    got = sorted((r["batch_start"], r["word"], r["count"]) for r in mp.batch_keywords(spark, odd_dir).collect())
    assert got == sorted((b, w, n) for (b, w), n in c.items())


def test_conform_records_text(spark, odd_dir):
    m = pd.read_parquet(f"{odd_dir}/messages.parquet")
    want = {}
    for t, p, o, v in zip(m.topic, m.partition, m.offset, m.value):
        reason, obj = classify_message(v)
        if reason is None:
            want[(t, p, o)] = obj
    got = mp.conform_records(spark, odd_dir).collect()
    assert len(got) == sum(1 for v in m.value if classify_message(v)[0] is None)
    for r in got:
        obj = want[(r["topic"], r["partition"], r["offset"])]
        for k in ("title", "text_content"):
            assert r[k] == (brute.clean_text(obj[k]) if obj.get(k) is not None else "")
        for k in ("score", "num_comments", "award_count", "number_of_upvotes", "number_of_downvotes", "created_utc", "upvote_ratio"):
            if obj.get(k) is None:
                assert r[k] == ""
            else:
                assert "e" not in r[k].lower() and float(r[k]) == float(obj[k])
        assert r["is_video"] == ("" if obj.get("is_video") is None else str(obj["is_video"]).lower())


def test_approx_reports_within_bounds(spark, odd_dir):
    subs = pd.read_parquet(f"{odd_dir}/submissions.parquet")
    stops = set(brute.stop_entries(pd.read_parquet(f"{odd_dir}/stop_lists.parquet")))
    lat = brute.latest(subs)
    per_day = collections.defaultdict(set)
    for cu, t, b in zip(lat.created_utc, lat.title, lat.selftext):
        day = (dt.date(1970, 1, 1) + dt.timedelta(days=int(cu // 86400)))
        per_day[day].update(w for w in brute.cleaned_words(nn(t), nn(b)) if w not in stops)
    got = {r["day"]: r["distinct_words"] for r in kp.approx_distinct_words(spark, odd_dir).collect()}
    assert set(got) == {d for d, s in per_day.items() if s}
    for d, est in got.items():
        assert abs(est - len(per_day[d])) <= 0.03 * len(per_day[d])
    occ, posts, comms = collections.Counter(), collections.defaultdict(set), collections.defaultdict(set)
    for pid, cm, t, b in zip(subs.post_id, subs.community, subs.title, subs.selftext):
        for w in brute.cleaned_words(nn(t), nn(b)):
            if w not in stops:
                occ[w] += 1
                posts[w].add(pid)
                comms[w].add(cm.lower())
    reach = {r["word"]: r for r in kp.approx_keyword_reach(spark, odd_dir).collect()}
    assert set(reach) == {w for w, n in occ.items() if n >= 100}
    for w, r in reach.items():
        assert r["occurrences"] == occ[w]
        assert abs(r["posts"] - len(posts[w])) <= 0.03 * len(posts[w])
        assert abs(r["communities"] - len(comms[w])) <= 0.03 * len(comms[w])
    lens = collections.defaultdict(list)
    for cm, t, b in zip(lat.community, lat.title, lat.selftext):
        lens[cm.lower()].append(len(brute.cleaned_words(nn(t), nn(b))))
    for r in kp.approx_post_length_quantiles(spark, odd_dir).collect():
        xs = sorted(lens[r["community_key"]])
        n = len(xs)
        assert r["posts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for x in xs if x < r[col])
            hi = sum(1 for x in xs if x <= r[col])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_reject_summary(spark, odd_dir):
    m = pd.read_parquet(f"{odd_dir}/messages.parquet")
    t = m[m.topic == "submissions-json"].drop_duplicates(["partition", "offset"])
    days = collections.Counter()
    rej = collections.Counter()
    for ts, v in zip(t.arrival_ts, t.value):
        day = ts.tz_convert("UTC").date()
        days[day] += 1
        reason, _ = classify_message(v)
        if reason:
            rej[(day, reason)] += 1
    got = sorted((r["day"], r["reason"], r["rejects"], r["share"]) for r in mp.reject_summary(spark, odd_dir).collect())
    want = sorted((d, r, n, n / days[d]) for (d, r), n in rej.items())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(g[3] == pytest.approx(w[3]) for g, w in zip(got, want))


def test_arrival_lag_quantiles_rank_error(spark, odd_dir):
    m = pd.read_parquet(f"{odd_dir}/messages.parquet")
    t = m[m.topic == "submissions-json"].drop_duplicates(["partition", "offset"])
    lags = collections.defaultdict(list)
    for p, ts, v in zip(t.partition, t.arrival_ts, t.value):
        reason, o = classify_message(v)
        if reason is None and o.get("created_utc") is not None:
            lags[p].append(ts.timestamp() - float(o["created_utc"]))
    got = mp.arrival_lag_quantiles(spark, odd_dir).collect()
    assert {r["partition"] for r in got} == set(lags)
    for r in got:
        xs = sorted(lags[r["partition"]])
        n = len(xs)
        assert r["messages"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for x in xs if x < r[col] - 1e-6)
            hi = sum(1 for x in xs if x <= r[col] + 1e-6)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1
