"""Allow or block urls: by rules for hosts and paths, else by boosted trees on lexical
features that learn from the urls which the rules judge."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.boosting import BoostedTrees, fit_boosted_trees

MAX_TRAINING_ROWS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (host and path in one, like ``example.com/en/``) whose host is
    ``host`` or a parent domain of it and whose path begins ``path``; null without one."""
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    starts = F.array_distinct(F.array(*[F.substring(path, 1, n) for n in lengths]))
    keys = F.flatten(F.transform(parents, lambda parent: F.transform(starts, lambda start: F.concat(parent, start))))
    found = F.array_intersect(keys, F.array(*[F.lit(rule) for rule in rules]))
    longest = F.array_max(F.transform(found, lambda rule: F.struct(F.length(rule), rule.alias("rule"))))
    return longest["rule"]


def lexical_features(url: str, host: str, path: str, suffix_rows: int, suffix_blocked: float) -> list[float]:
    """Lengths, depths, digits, entropy, parameters, and how its host's suffix is judged."""
    n = max(len(url), 1)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(url).values())
    query = url.partition("?")[2].partition("#")[0]
    digits = sum(c.isdigit() for c in url)
    return [
        len(url), len(host), len(path), path.count("/"), host.count("."), host.count("-"), digits / n, sum(c.isdigit() for c in host),
        entropy, query.count("=") + query.count("&"), "#" in url, url.startswith("https"), path.count("-") + path.count("_"),
        "." in path.rpartition("/")[2], math.log1p(suffix_rows), suffix_blocked,
    ]


def with_features(urls: DataFrame) -> DataFrame:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = ["url", "host", "path", "suffix_rows", "suffix_blocked"]
            rows = zip(*(batch.column(name).to_pylist() for name in names), strict=True)
            x = [np.array(lexical_features(*row), float).tobytes() for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("blocked"), pa.array(x, pa.binary())], ["id", "blocked", "x"])

    return urls.select("id", "blocked", "url", "host", "path", "suffix_rows", "suffix_blocked").mapInArrow(features, "id long, blocked boolean, x binary")


def score_urls(urls: DataFrame, model: BoostedTrees) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["url", "host", "path", "suffix_rows", "suffix_blocked"]
        for batch in batches:
            rows = list(zip(*(batch.column(name).to_pylist() for name in names), strict=True))
            x = np.array([lexical_features(*row) for row in rows], float).reshape(len(rows), -1)
            scores = model.score(x) if len(rows) else np.zeros(0)
            kept = [batch.column(name) for name in ("id", "host", "path", "rule")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(scores)], ["id", "host", "path", "rule", "score"])

    columns = ["id", "host", "path", "rule", "url", "suffix_rows", "suffix_blocked"]
    return urls.select(columns).mapInArrow(score, "id long, host string, path string, rule string, score double")


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], id_col: str = "page_id", url_col: str = "url", max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``score`` (how likely the url is one to block) and
    ``verdict`` (``allow`` or ``block``) of every row.

    The longest fitting rule decides. Urls without one are judged by trees fitted on at most
    ``max_rows`` of those that have one; a score above 0.5 blocks. How often a host's last label
    is blocked is counted over all rows. Null urls are judged as empty ones; without any
    url under a rule, the score is 0.5 and the verdict ``allow``.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    urls = pages.select(F.col(id_col).cast("long").alias("id"), url.alias("url"))
    host, path = url_parts(F.col("url"))
    urls = urls.withColumn("host", host).withColumn("path", path)
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    urls = urls.withColumn("blocked", F.when(F.col("rule").isNotNull(), F.col("rule").isin(block)))
    urls = urls.withColumn("suffix", F.substring_index("host", ".", -1))
    suffixes = urls.groupBy("suffix").agg(
        F.count("*").alias("suffix_rows"), ((F.sum(F.coalesce(F.col("blocked").cast("int"), F.lit(0))) + 1) / (F.count("blocked") + 2)).alias("suffix_blocked")
    )
    urls = urls.join(suffixes, "suffix")
    sample = urls.where("blocked is not null").orderBy(F.xxhash64("id", "url"), "id", "url").limit(max_rows)
    rows = sorted(with_features(sample).collect(), key=lambda row: (row["id"] is not None, row["id"], row["x"]))
    x = np.frombuffer(b"".join(row["x"] for row in rows)).reshape(len(rows), len(lexical_features("", "", "", 0, 0.5)))
    model = fit_boosted_trees(x, np.array([row["blocked"] for row in rows], float), trees=60, depth=3)
    by_score = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), by_score).when(F.col("rule").isin(block), "block").otherwise("allow")
    return score_urls(urls, model).withColumn("verdict", verdict)
