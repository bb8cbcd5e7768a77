"""Cleaning and tokenizing: golden cases, properties and agreement with the oracle."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute
from wordtide.functions.text import clean_text, cleaned_words, tokens

GOLDEN = [
    ("Hello, World!", "Hello World", ["hello", "world"], ["hello", "world"]),
    ("a,b 1,000", "ab 1000", ["ab"], ["a", "b"]),
    ("a , b", "a b", ["a", "b"], ["a", "b"]),
    ("a - b", "a  b", ["a", "b"], ["a", "b"]),
    ("! hi ?", " hi ", ["hi"], ["hi"]),
    ("  x\t\ny  ", "x y", ["x", "y"], ["x", "y"]),
    ("a\\nb", "anb", ["anb"], ["a", "nb"]),
    ("don't", "dont", ["dont"], ["don", "t"]),
    ("café naïve", "caf nave", ["caf", "nave"], ["café", "naïve"]),
    ("a\xa0b\x1fc d", "a b c d", ["a", "b", "c", "d"], ["a", "b", "c", "d"]),
    ("a​b", "ab", ["ab"], ["a", "b"]),
    ("C++ and C#", "C and C", ["c", "and", "c"], ["c", "and", "c"]),
    ("python3 s3 2024", "python3 s3 2024", [], []),
    ("snake_case", "snakecase", ["snakecase"], ["snake_case"]),
    ("https://www.x.com/a", "httpswwwxcoma", ["httpswwwxcoma"], ["https", "www", "x", "com", "a"]),
    ("日本語", "", [], ["日本語"]),
]


@pytest.fixture(scope="module")
def golden(spark):
    df = spark.createDataFrame([(g[0],) for g in GOLDEN], "s string")
    return df.select(
        "s", clean_text("s").alias("c"), cleaned_words("s").alias("cw"), tokens("s").alias("t")
    ).collect()


def test_golden_cleaning(golden):
    got = {r["s"]: r for r in golden}
    for raw, cleaned, cleaned_toks, raw_toks in GOLDEN:
        assert got[raw]["c"] == cleaned, raw
        assert got[raw]["cw"] == cleaned_toks, raw
        assert got[raw]["t"] == raw_toks, raw


def test_null_stays_null(spark):
    r = spark.createDataFrame([(None,)], "s string").select(clean_text("s").alias("c"), cleaned_words("s").alias("w")).first()
    assert r["c"] is None and r["w"] == []


TEXT = st.lists(
    st.sampled_from(list("aZ9 ,.-_'\\\n\t\xa0\u2003\u200b\xe9\u65e51") + ["\\n", "C++"]), max_size=20
).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=8))
def test_fused_words_match_stepwise(spark, rows):
    df = spark.createDataFrame(rows, "t string, b string")
    got = df.select(
        clean_text("t").alias("ct"), clean_text("b").alias("cb"), cleaned_words("t", "b").alias("w")
    ).collect()
    for (t, b), r in zip(rows, got):
        assert r["ct"] == brute.clean_text(t)
        assert r["cb"] == brute.clean_text(b)
        assert r["w"] == brute.cleaned_words(t, b)
        assert all(ch.isascii() and (ch.isalnum() or ch == " ") for ch in r["ct"])


def test_tokens_match_oracle_on_table(spark, odd_dir):
    s = spark.read.parquet(f"{odd_dir}/submissions.parquet").select("title", "selftext")
    from wordtide.functions.text import joined_text

    rows = s.select("title", "selftext", tokens(joined_text("title", "selftext")).alias("t"),
                    cleaned_words("title", "selftext").alias("w")).collect()
    for r in rows:
        text = (r["title"] or "") + " " + (r["selftext"] or "")
        assert r["t"] == brute.tokens(text)
        assert r["w"] == brute.cleaned_words(r["title"], r["selftext"])


def test_no_python_udf_in_plan(spark, small_dir):
    from wordtide.plans.keywords import all_posts_keywords

    plan = all_posts_keywords(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
