"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document gets one MinHash value per hash function. The functions are dealt to
several trees. Each tree is a sorted order of all documents: first by the values of its
own functions, then by a short form of all others. Documents that share a long prefix of
an order stand next to each other, so neighbours are the candidates. At first only the next
neighbours are compared, which joins a dense group through few pairs. From then on only regions
(documents with the tree's own values in common) that hold several groups are looked at, and in
them only pairs of different groups: small regions completely, larger ones in two ways. Copies with
edits of their own are often like the common original only, which no order puts next to all of them. So
each document is compared with the centres of its region, those that share regions with the most others.
Copies of edited copies are neighbours in one of ever new orders of deeper prefixes, which are
tried until neither way adds a link. So the work grows with a region's size, not with its square.

Candidates that a longer sketch of both sets rules out are dropped, and the others are confirmed
on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.components import connected_components
from wordtide.llm.tables import WorkTables, join_groups, keyed, packed, same_row
from wordtide.llm.words import hash_runs, hash_words, mix, small_batches

TREES = 16
TREE_DEPTH = 4
N_HASHES = TREES * TREE_DEPTH
FULL_REGION = 16
FIRST_TREES = 4
REACH = 16
CENTRES = 16
PART_ROWS = 4096
NEAR_ROWS = 1 << 16
BEST = 3
N_BINS = 256
# Similar sets fall this many standard deviations short of their expected matches once in over 100,000 cases.
DEVIATIONS = 4.4

PAIRS = "a binary, b binary, near long"
PAIR_COLUMNS = ["a", "b", "near"]
MULTIPLIERS = mix(np.arange(1, N_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word shingles (repeats included) and the bounds of each text's
    part. A text of fewer words has its whole sequence as one; a blank text has none."""
    words = hash_words(texts)
    at = words.runs(n)
    texts_of = words.text_of_word()
    counts = words.counts()
    hashes, owner = hash_runs(words.hashes, at, n), texts_of[at]
    for length in range(1, n):
        short = np.flatnonzero(counts == length)
        hashes = np.concatenate([hashes, hash_runs(words.hashes, words.first[short], length)])
        owner = np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    return hashes[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))


def least_shared(n: np.ndarray | int, percent: int) -> np.ndarray | float:
    """The fewest of ``n`` sketch values that sets of that similarity have in common, but for rare cases."""
    share = percent / 100
    return n * share - DEVIATIONS * np.sqrt(n * share * (1 - share))


def fill_bins(hashes: np.ndarray) -> np.ndarray:
    """A sketch of a sorted set of hashes: a byte of the smallest one with each leading byte, 0 for none."""
    bins, leading = np.zeros(N_BINS, np.uint8), (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(leading, prepend=-1))
    bins[leading[first]] = (hashes[first] >> np.uint64(8)) % np.uint64(255) + np.uint64(1)
    return bins


def sketch_documents(docs: DataFrame, n: int) -> DataFrame:
    """One row per document: ``set_size``, ``set_key`` (digest of the shingle set, null for
    an empty one), ``regions`` (a hash of each tree's number and own values), ``short`` (the last
    byte of every value) and ``bins`` (a longer sketch)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, cut = shingle_sets(batch.column("text"), n)
            sizes, keys, bins = np.zeros(batch.num_rows, np.int64), [], []
            for i in range(batch.num_rows):
                own = np.unique(hashes[cut[i] : cut[i + 1]])
                sizes[i] = len(own)
                keys.append(hashlib.md5(own.tobytes()).digest() if len(own) else None)
                bins.append(fill_bins(own).tobytes())
            filled = np.flatnonzero(sizes)
            values = np.zeros((batch.num_rows, N_HASHES), np.uint64)
            for k, factor in enumerate(MULTIPLIERS if len(filled) else []):
                values[filled, k] = np.minimum.reduceat(hashes * factor, cut[filled]) >> np.uint64(32)
            numbers = np.tile(np.arange(TREES, dtype=np.uint64), batch.num_rows)
            own = np.column_stack([numbers, values.reshape(-1, TREE_DEPTH)]).ravel()
            regions = hash_runs(own, np.arange(len(numbers)) * (TREE_DEPTH + 1), TREE_DEPTH + 1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(sizes), pa.array(keys, pa.binary()),
                 pa.array(regions.reshape(-1, TREES).tolist(), pa.list_(pa.int64())),
                 pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary()), pa.array(bins, pa.binary())],
                ["id", "text_key", "set_size", "set_key", "regions", "short", "bins"],
            )

    return docs.mapInArrow(sketch, "id long, text_key long, set_size long, set_key binary, regions array<long>, short binary, bins binary")


def best_pairs(rest: np.ndarray, i: np.ndarray, j: np.ndarray, percent: int, best: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Those pairs of rows whose signatures have enough in common; of each row ``i`` only the ``best`` ones, if given."""
    shared = np.zeros(len(i), np.int64)
    for at in range(0, len(i), 65536):
        part = slice(at, at + 65536)
        shared[part] = (rest[i[part]] == rest[j[part]]).sum(axis=1)
    enough = np.flatnonzero(shared >= least_shared(N_HASHES, percent))
    if best is not None:
        enough = enough[np.lexsort((-shared[enough], i[enough]))]
        row = i[enough]
        enough = enough[np.arange(len(row)) - np.searchsorted(row, row) < best]
    return i[enough], j[enough]


def candidate_pairs(ordered: DataFrame, percent: int, partners: Callable, keep: Callable, best: int | None) -> DataFrame:
    """Candidate pairs ``a`` < ``b`` of rows whose ``root`` differs, repeats included. ``partners(table, old)`` names
    the rows to compare, the first ``old`` ones being those that ``keep(table)`` left of earlier batches."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
            root = table["root"].combine_chunks().dictionary_encode().indices.to_numpy()
            rest = np.frombuffer(b"".join(table["rest"].to_pylist()), np.uint8).reshape(-1, N_HASHES)
            i, j = partners(table, 0 if kept is None else kept.num_rows)
            apart = root[i] != root[j]
            i, j = best_pairs(rest, i[apart], j[apart], percent, best)
            keys = np.array(table["set_key"].to_pylist(), dtype=object)
            a, b = keys[i], keys[j]
            near = pa.array(table["near"].to_numpy()[i])
            yield pa.RecordBatch.from_arrays([pa.array(np.where(a < b, a, b), pa.binary()), pa.array(np.where(a < b, b, a), pa.binary()), near], PAIR_COLUMNS)
            kept = (keep(table).to_batches() or [None])[0]

    return ordered.mapInArrow(compare, PAIRS)


def neighbour_pairs(ordered: DataFrame, reach: int, percent: int, best: int | None = None) -> DataFrame:
    """Candidate pairs of documents at most ``reach`` places apart in the same region."""

    def partners(table: pa.Table, old: int) -> tuple[np.ndarray, np.ndarray]:
        region, later, earlier = table["region"].to_numpy(), [], []
        for lag in range(1, min(reach + 1, len(region))):
            i = np.flatnonzero(region[lag:] == region[:-lag])
            i = i[i + lag >= old]
            later.append(i + lag)
            earlier.append(i)
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *later]), np.concatenate([none, *earlier])

    return candidate_pairs(ordered, percent, partners, lambda table: table.slice(max(0, table.num_rows - reach)), best)


def centre_pairs(rows: DataFrame, percent: int, best: int) -> DataFrame:
    """Candidate pairs of each document with the ``CENTRES`` documents of its region that have the largest ``degree``.

    A region is dealt out in parts of about ``PART_ROWS`` documents, each with all centres ahead of them.
    """
    ranked = Window.partitionBy("region").orderBy(F.desc("degree"), "set_key")
    centres = rows.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= CENTRES)
    parts = F.floor(F.col("n") / PART_ROWS)
    centres = centres.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts)))
    others = rows.withColumn("place", F.lit(CENTRES + 1)).withColumn("part", F.pmod(F.xxhash64("set_key"), parts + 1))
    columns = ["region", "part", "place", F.col("short").alias("rest"), "set_key", "root", F.xxhash64("region", "part").alias("near")]
    ordered = centres.select(columns).union(others.select(columns)).repartition("region", "part").sortWithinPartitions("region", "part", "place")

    def firsts(table: pa.Table) -> np.ndarray:
        """The first row of each row's part."""
        region, part = table["region"].to_numpy(), table["part"].to_numpy()
        new = np.flatnonzero(np.concatenate([[True], (region[1:] != region[:-1]) | (part[1:] != part[:-1])]))
        return np.repeat(new, np.diff(np.append(new, len(region))))

    def partners(table: pa.Table, old: int) -> tuple[np.ndarray, np.ndarray]:
        first, centre = firsts(table), table["place"].to_numpy() <= CENTRES
        row = np.flatnonzero(~centre)
        row = row[row >= old]
        pairs = [np.stack([row, at])[:, centre[at]] for at in (np.minimum(first[row] + k, row) for k in range(CENTRES))]
        return tuple(np.hstack(pairs))

    def keep(table: pa.Table) -> pa.Table:
        last = table.slice(int(firsts(table)[-1]), CENTRES)
        return last.filter(pc.less_equal(last["place"], CENTRES)).combine_chunks()

    return candidate_pairs(ordered, percent, partners, keep, best)


def in_order(rows: DataFrame, turn: int, whole_regions: bool = False) -> DataFrame:
    """Rows by region, then by the values of their ``short`` signatures from the tree's own on, and
    ``turn`` further. Range partitioning deals out a region of any size; ``whole_regions`` keeps each in one part.
    ``near`` is the same for a region's rows, or for consecutive ones of a very large region."""
    at = ((F.col("tree") + 1) * TREE_DEPTH + turn) % N_HASHES
    rest = F.concat(F.col("short").substr(at + 1, F.lit(N_HASHES)), F.col("short").substr(F.lit(1), at))
    rows = rows.select("region", rest.alias("rest"), "set_key", "root", "n")
    near = F.xxhash64("region", F.when(F.col("n") > NEAR_ROWS, F.col("rest").substr(1, 1)))
    rows = rows.select("region", "rest", "set_key", "root", near.alias("near"))
    order = ["region", "rest", "set_key"]
    return (rows.repartition("region") if whole_regions else rows.repartitionByRange(*order)).sortWithinPartitions(*order)


def with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root``, the component that each row's ``set_key`` is in so far."""
    joined = rows.join(roots, rows["set_key"] == roots["node"], "left")
    return joined.withColumn("root", F.coalesce("root", "set_key")).drop("node")


def likely_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those pairs that the longer sketches of both sets don't rule out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, N_BINS) for name in ("bins_a", "bins_b"))
            shared, filled = ((a == b) & (a > 0)).sum(axis=1), ((a | b) > 0).sum(axis=1)
            yield batch.select(PAIR_COLUMNS).filter(pa.array(shared >= least_shared(filled, percent)))

    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("set_key").alias(side), F.col("bins").alias(f"bins_{side}")), side)
    return pairs.select(*PAIR_COLUMNS, "bins_a", "bins_b").mapInArrow(compare, PAIRS)


def confirm_pairs(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs whose full shingle sets have ``100 * intersection >= percent * union``.
    ``texts`` has one text per ``set_key``."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text_a"):
            left, cut_left = shingle_sets(batch.column("text_a"), n)
            right, cut_right = shingle_sets(batch.column("text_b"), n)
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a = np.unique(left[cut_left[i] : cut_left[i + 1]])
                b = np.unique(right[cut_right[i] : cut_right[i + 1]])
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * common >= percent * (len(both) - common)
            yield batch.select(PAIR_COLUMNS).filter(pa.array(keep))

    left = texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select(*PAIR_COLUMNS, "text_a", "text_b").mapInArrow(confirm, PAIRS)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, full_region: int = FULL_REGION
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar.

    Two documents are linked when ``100 * intersection >= percent * union``, ``percent``
    being 80 or more. Returns one row per input row: ``id``, ``text_key`` (hash of the text),
    ``set_size``, ``component_id``, the smallest id reachable by links, its own included, and
    ``group``, which tells groups apart even without ids (null for a text without words).
    Documents without words are linked with nothing. Equal texts are linked whatever their
    ids; rows with the same id keep a row each; a null id counts as larger than all others.
    An empty table gives an empty result.
    """
    if percent < 80:
        raise ValueError("the signatures are sized for a similarity of 0.8 or more")
    work = WorkTables(docs.sparkSession, "near-duplicates")
    docs = keyed(docs, id_col, text_col)
    sketches = work.save(sketch_documents(docs, words), "sketches")
    classes = sketches.where("set_key is not null").groupBy("set_key").agg(F.min(F.struct("id", "text_key", "regions", "short", "bins")).alias("member"))
    classes = work.save(classes.select("set_key", "member.*"), "classes")
    places = classes.select("set_key", F.posexplode("regions").alias("tree", "region"))
    shared = places.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    places = work.save(places.join(shared, "region"), "places")
    # Documents that share no region with others have no candidates: their texts are left out from here on.
    short = places.groupBy("set_key").agg(F.sum("n").alias("degree")).join(classes, "set_key")
    members = docs.join(short, docs["id"].eqNullSafe(short["id"]) & (docs["text_key"] == short["text_key"]))
    texts = work.save(members.select("set_key", "text").dropDuplicates(["set_key"]), "texts")
    short = work.save(short.select("set_key", "degree", "short", "bins"), "short")

    tried: list[DataFrame] = []

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        pairs = pairs.groupBy("a", "b").agg(F.min("near").alias("near"))
        if tried:
            pairs = pairs.join(reduce(DataFrame.union, tried), ["a", "b"], "left_anti")
        pairs = work.save(likely_pairs(pairs, short, percent), f"pairs-{name}")
        tried.append(pairs)
        return work.save(confirm_pairs(pairs, texts, words, percent), f"links-{name}")

    signed = short.drop("bins")
    rows = places.where(F.col("tree") < FIRST_TREES).withColumn("root", F.col("set_key")).join(signed, "set_key")
    roots = connected_components(confirmed(neighbour_pairs(in_order(rows, 0), 1, percent), "first"), work, "first")
    turn = 0
    while True:
        # Groups only grow, so a region within one group needs no further look.
        rooted = with_roots(places, roots)
        mixed = rooted.groupBy("region").agg((F.min("root") != F.max("root")).alias("mixed")).where("mixed").select("region")
        places = work.save(places.join(mixed, "region", "left_semi"), f"places-{turn}")
        if places.isEmpty():
            break
        rows = with_roots(places, roots).join(signed, "set_key")
        large = rows.where(F.col("n") > full_region)
        if turn == 0:  # The nearest centre takes most strays into their groups, so that few are left to look further.
            pairs = neighbour_pairs(in_order(rows, 0), 1, percent).union(centre_pairs(large, percent, 1))
        else:
            pairs = neighbour_pairs(in_order(large, turn * TREE_DEPTH), REACH, percent, BEST).union(centre_pairs(large, percent, BEST * turn))
        if turn == 1:
            small = in_order(rows.where(F.col("n") <= full_region), 0, whole_regions=True)
            pairs = pairs.union(neighbour_pairs(small, full_region, percent))
            places = places.where(F.col("n") > full_region)
        links = confirmed(pairs, f"apart-{turn}")
        if not links.isEmpty():
            roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links.select("a", "b")), work, f"apart-{turn}")
        elif turn:
            break
        turn += 1

    members = sketches.join(roots, sketches["set_key"] == roots["node"], "left")
    members = members.select("id", "text_key", "set_size", F.coalesce("root", "set_key").alias("root"))
    smallest = members.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return join_groups(members, smallest, "root", "id", "left").select(
        "id", "text_key", "set_size", F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.col("root").alias("group"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id and text hash; all
    columns as they were. Rows without words stay."""
    groups = WorkTables(docs.sparkSession, "groups").save(near_duplicates(docs, id_col, text_col, words, percent), "groups")
    kept = groups.where("group is not null").groupBy("group").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("kept")
    ).select("kept.id", "kept.text_key")
    repeats = groups.where("group is not null").groupBy("id", "text_key").agg((F.count("*") > 1).alias("repeated"))
    kept = kept.alias("k").join(repeats.alias("r"), F.expr("k.id <=> r.id and k.text_key = r.text_key")).select("k.*", "repeated")
    kept = kept.union(groups.where("group is null").select("id", "text_key", F.lit(False)).distinct())
    rows = packed(docs, id_col, text_col)
    rows = rows.join(kept, same_row(rows, kept)).select(rows["row"], rows["id"], rows["text_key"], "repeated")
    once = rows.where("repeated").dropDuplicates(["id", "text_key"])
    return rows.where("not repeated").union(once).select("row.*")
