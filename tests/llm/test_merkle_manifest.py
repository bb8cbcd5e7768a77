"""The Merkle tree against one built level by level. All rows are made up."""

import hashlib

from pyspark.sql import functions as F

from wordtide.llm.merkle_manifest import folded, merkle_tree, row_digest, witness_digest
from wordtide.llm.queries import dataset_manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def tree(nodes):
    """The root of ``nodes`` and the siblings of each of them."""
    proofs, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            run = range(i // 3 * 3, min(len(nodes), i // 3 * 3 + 3))
            for one in own[i]:
                proofs[one] += [nodes[k] for k in run if k != i]
        own = [sum(own[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def manifest(rows):
    """Subroot, root and digest of the proof of each (source, id)."""
    sources = sorted({source for source, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {source: sorted(((i, node) for (s, i), node in rows.items() if s == source)) for source in sources}
    trees = [tree([node for _, node in leaves[source]]) for source in sources]
    root, above = tree([subroot for subroot, _ in trees])
    return {
        (source, i): (subroot, root, h(*proof, *further))
        for source, (subroot, proofs), further in zip(sources, trees, above, strict=True)
        for (i, _), proof in zip(leaves[source], proofs, strict=True)
    }


def test_tree_equals_one_built_level_by_level(spark):
    sizes = {None: 1, "": 2, "a": 3, "é": 4, "b": 9, "c": 10, "d": 729, "e": 730, "f": 2188, "Z": 28}
    rows = [(source, 7 * i % 4001, "x") for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "source string, id long, position string").repartition(5)
    found = merkle_tree(docs.withColumn("leaf", row_digest(F.col("id"), F.col("source"))), "source", "id", "leaf")
    found = found.select("row.*", "subroot", "root", witness_digest(F.col("witness")).alias("proof"), folded(F.col("row.leaf"), F.col("witness")).alias("folded"))
    found = found.collect()
    want = manifest({(source, i): leaf(i, source) for source, i, _ in rows})
    assert {(row["source"], row["id"]): (row["subroot"], row["root"], row["proof"]) for row in found} == want
    assert len(found) == len(rows) and all(row["folded"] == row["root"] for row in found)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, None), (None, None), (1, None), (1, None), (1, "a")], "id long, source string")
    rows = rows.withColumn("leaf", row_digest(F.col("id"), F.col("source")))
    found = merkle_tree(rows, "source", "id", "leaf").select("root", folded(F.col("row.leaf"), F.col("witness")).alias("folded")).collect()
    want, _ = tree([tree([leaf(None, None)] * 2 + [leaf(1, None)] * 2)[0], leaf(1, "a")])
    assert [tuple(row) for row in found] == [(want, want)] * 5
    assert merkle_tree(rows.limit(0), "source", "id", "leaf").count() == 0


def test_changed_texts_do_not_verify(spark, tmp_path):
    rows = [(i, f"line\n{i}" if i % 3 else f"line {i}", "en", "web" if i % 5 else None, 6) for i in range(40)] + [(40, None, None, "web", None)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in dataset_manifest(spark, str(tmp_path)).collect()}
    want = manifest({(source, i): leaf(i, source, lang, n, text) for i, text, lang, source, n in rows})
    changed = spark.range(41).where("crc32(cast(id as string)) % 2 = 0").collect()
    for i, text, lang, source, n in rows:
        row = found[i]
        assert row["leaf"] == leaf(i, source, lang, n, text) and (row["subroot"], row["root"], row["proof_sha256"]) == want[source, i]
        assert row["verified"] == (row["folded_root"] == row["root"]) == (not ((i,) in changed and "\n" in (text or "")))
