"""The keyword preview against exact counts, stop lists of any length, and plans of message batches."""

from wordtide.operators.keywords import without_stop_words
from wordtide.plans import keywords, messages


def test_approximate_top_keywords_stay_within_their_error(spark, odd_dir):
    exact = {row["word"]: row["count"] for row in keywords.all_posts_keywords(spark, odd_dir).collect()}
    found = {row["word"]: row["count"] for row in keywords.approx_top_keywords(spark, odd_dir).collect()}
    total, last = sum(exact.values()), sorted(exact.values(), reverse=True)[:100][-1]
    assert 0 < len(found) <= 100
    assert all(abs(count - exact[word]) <= 0.001 * total for word, count in found.items())
    assert all(word in found for word, count in exact.items() if count > last + 0.002 * total)


def test_very_long_stop_lists(spark):
    lists = spark.createDataFrame([("one", ",".join(f"w{i}" for i in range(150_000)))], "list_name string, words string")
    rows = [(1, ["b", "w7", "a", "b"]), (2, ["w1"]), (3, []), (None, None)]
    df = spark.createDataFrame(rows, "post_id long, w array<string>")
    got = {row["post_id"]: row["words"] for row in without_stop_words(df, "post_id", "w", lists).collect()}
    assert got == {1: ["b", "a", "b"], 2: [], 3: [], None: []}


def test_batches_are_found_without_message_values(spark, odd_dir):
    plan = messages.idle_gap_batches(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "value#" not in plan
