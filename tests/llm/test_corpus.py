"""Corpus operators against brute force and exact round trips. All texts are made up."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordtide.llm.cutting_stock import fill_patterns
from wordtide.llm.decontamination import contaminated_documents, marked, template_words
from wordtide.llm.embedding_groups import similar_embeddings
from wordtide.llm.minhash_forest import drop_near_duplicates, near_duplicates
from wordtide.llm.packing import pack_documents
from wordtide.llm.quality import fit_quality, keep_good, score_quality
from wordtide.llm.sentence_spans import repeated_sentences
from wordtide.llm.spans import remove_spans
from wordtide.llm.suffix_spans import repeated_passages
from wordtide.llm.token_shards import SequenceFile, read_token_shards, write_token_shards
from wordtide.llm.tokens import read_vocabulary, text_encoder
from wordtide.llm.toxicity import fit_toxicity, score_toxicity
from wordtide.llm.url_filter import judge_urls

# Extra columns whose names the operators use inside.
SCHEMA = "doc_id long, text string, id string, text_key int, component_id string"
ODD = [None, "", " \n\t ", "one", "two words", "x" * 70_000, "a  b \n c ", "café ÀB c　d", "tail space ", "<|endoftext|> 3 \0 4"]
ODD += ["a\nb", "a\n\nb", "a \nb,c.", "é\nb ć ́x", "a  b,  c　 d", "it's 12's 'll\n'll?!", "a\rb\r\nc d\x1f e", "日本 語\n日", "a\x7f\nb"]


def sentence(rng, n=12):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n)).capitalize() + "."


def corpus(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, text, "x", 1, "y") for i, text in zip(ids, texts)], SCHEMA)


def shingles(text, n):
    words = text.lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_many_copies_that_are_like_their_original_only(spark):
    rng = random.Random(8)
    words = [f"{sentence(rng, 1)}{i}" for i in range(152)]
    texts = [" ".join(words)]
    for i in range(3000):
        changed = list(words)
        for at in rng.sample(range(3, 148, 4), 4):
            changed[at] = f"own{i}at{at}"
        texts.append(" ".join(changed))
    # A copy keeps 138 of 150 shingles, two copies have about 127 of 173 in common.
    rows = near_duplicates(corpus(spark, texts), words=3, percent=85).collect()
    assert [row["id"] for row in rows if row["component_id"] != 0] == []


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = sentence(rng, 80).split()
        for _ in range(9):
            changed = list(words)
            for at in rng.sample(range(80), rng.randint(0, 7)):
                changed[at] = "new" + str(rng.random())
            texts.append(" ".join(changed))
    texts += ["", None, "single", "SINGLE ", "two words"]
    sets = [shingles(text or "", 5) for text in texts]
    roots = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    # A small region makes the deeper orders and the comparison across groups do the work.
    for region in (16, 2):
        rows = near_duplicates(corpus(spark, texts), full_region=region).collect()
        assert {row["id"]: row["component_id"] for row in rows} == dict(enumerate(roots))
        assert {row["id"]: row["set_size"] for row in rows} == {i: len(own) for i, own in enumerate(sets)}


def test_links_of_a_crowded_group_equal_brute_force(spark):
    """One large group of copies that drift apart, and as many texts that share half of their words with it."""
    rng = random.Random(12)
    base = sentence(rng, 120).split()
    texts = []
    for i in range(700):
        words = list(texts[rng.randrange(len(texts))].split() if texts and i % 7 else base)
        for at in rng.sample(range(60 if i % 2 else 120), rng.randint(1, 5)):
            words[at] = f"w{rng.random()}"
        texts.append(" ".join(words))
    texts += [" ".join(base[:60] + sentence(rng, 60).split()) for _ in range(300)]
    sets = [shingles(text, 3) for text in texts]
    roots = list(range(len(texts)))

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            roots[high] = low
    found = {row["id"]: row["component_id"] for row in near_duplicates(corpus(spark, texts), words=3, percent=85).collect()}
    assert len({root(i) for i in range(len(texts))}) > 300
    assert found == {i: root(i) for i in range(len(texts))}


def test_one_document_of_each_group_stays(spark):
    text = "the same five words and some more of them here"
    docs = corpus(spark, [text, text, text, None, "", "another text"], [3, 3, None, 4, 5, 5])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((row["doc_id"], row["text"] or "") for row in kept.collect()) == [(3, text), (4, ""), (5, ""), (5, "another text")]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 16))
    x = np.repeat(centres, 15, axis=0) + rng.standard_normal((300, 16)) * rng.choice([0.05, 0.1, 0.2], (300, 1))
    x[5], x[6] = x[7], x[7] * 3
    rows = [(i, x[i].tolist(), int(i % 2)) for i in range(300)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, x[0].tolist(), None), (304, [None] * 16, 0), (305, [], 0)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    np.fill_diagonal(linked, False)
    roots = np.arange(300)
    for _ in range(300):
        roots = np.minimum(roots, np.where(linked, roots, 999).min(axis=1))
    want = {i: (int(linked[i].sum()), int(roots[i])) for i in range(300)} | {i: (0, i) for i in range(300, 306)}
    found = similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert linked.any() and {row["id"]: (row["n_links"], row["component_id"]) for row in found} == want


def test_passages_and_sentences_are_cut_once(spark):
    rng = random.Random(3)
    passage = " ".join(sentence(rng, 9) for _ in range(8))
    own = [" ".join(sentence(rng, 9) for _ in range(10)) for _ in range(6)]
    texts = [own[0] + " " + passage + " " + own[1], own[2] + " " + passage + " é " + own[3], own[4], own[5] + "\n" + passage, None, "", "short"]
    for find in (repeated_passages, repeated_sentences):
        docs = corpus(spark, texts)
        spans = find(docs)
        assert {(row["id"], row["first_id"]) for row in spans.collect()} == {(1, 0), (3, 0)}
        cut = remove_spans(docs, spans)
        assert cut.columns == docs.columns
        found = {row["doc_id"]: row["text"] for row in cut.collect()}
        assert found[0] == texts[0] and found[2] == texts[2] and found[4] is None and found[5] == ""
        assert found[1] == own[2] + "  é " + own[3] and found[3].strip() == own[5]
        assert find(docs.limit(0)).count() == 0


def test_short_last_sentences_of_a_repeat_are_cut(spark):
    rng = random.Random(9)
    passage = " ".join(sentence(rng, n) for n in (20, 20, 1, 2))
    own = [sentence(rng, 18) for _ in range(3)]
    docs = corpus(spark, [passage, passage, f"{own[0]} {passage} {own[1]} {own[2]}"])
    found = {row["doc_id"]: row["text"] for row in remove_spans(docs, repeated_sentences(docs)).collect()}
    assert found == {0: passage, 1: "", 2: f"{own[0]}  {own[1]} {own[2]}"}


def check_passages(spark, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = text.lower().split()
        grams = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        covered = set()
        for k, gram in enumerate(grams):
            covered.update(range(k, k + 50) if gram in seen else ())
            seen.add(gram)
        if covered:
            want[i] = len(covered)
    found = {}
    for row in repeated_passages(corpus(spark, texts)).collect():
        part = texts[row["id"]].encode()[row["start"] : row["end"]].decode()
        found[row["id"]] = found.get(row["id"], 0) + len(part.split())
    assert found == want


def test_long_passages_equal_brute_force(spark):
    rng = random.Random(8)
    pool = [sentence(rng, 70).lower() for _ in range(6)]
    texts = [" ".join(part for _ in range(3) for part in (sentence(rng, rng.randint(3, 40)), rng.choice(pool))) for _ in range(25)]
    check_passages(spark, texts)


def test_passages_after_a_shorter_copy_equal_brute_force(spark):
    rng = random.Random(10)
    texts = []
    for size in range(50, 74):
        words = sentence(rng, size).lower().split()
        parts = [words[: rng.randint(30, 49)], words[-rng.randint(30, 49) :], words, words, words]
        texts += [" ".join([sentence(rng, 20), *part, sentence(rng, 20)]) for part in parts]
    check_passages(spark, texts)


def test_benchmark_items_with_other_values_are_found(spark):
    text = "Yesterday our friend {} bought {} apples at the market and then {} walked {} km home with all of them."
    item = text.format("Maria", 12, "Maria", 5)
    changed, mixed = text.format("Peter", 70, "Peter", 9), text.format("Peter", 70, "Anna", 9)
    docs = corpus(spark, [f"Before it. {item} After.", f"Well, then. {changed}", f"No. {mixed}", None, "", "walked 5 km home with all", item], [0, 1, 2, 3, 4, 5, None])
    items = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "5 km")], "item_id long, text string")
    found = {(row["id"], row["item_id"], row["literal"]) for row in contaminated_documents(docs, items).collect()}
    assert found == {(0, 7, True), (1, 7, False), (None, 7, True)}
    assert contaminated_documents(docs, items.limit(0)).count() == 0


def test_each_quote_of_an_item_counts_for_itself(spark):
    text = "yesterday our friend {} bought {} apples at the market and then {} walked {} km home with all of them"
    item = text.format("Maria", 12, "Maria", 5)
    twice = "so the price of one ticket is 5 dollars on weekdays but the price of one ticket is 7 dollars on any holiday"
    part = "yesterday our friend {} bought {} apples at the market today and then {} walked {} km home with all of them"
    texts = [f"{item} or {text.format('Peter', 70, 'Peter', 9)}", f"{item} or our friend Anna bought 3 apples at the market", twice]
    # A word put in leaves too few windows on either side of it; the two sides count together.
    texts += [part.format("Peter", 70, "Peter", 9) + " or our friend Anna bought 3 apples at the market", part.format("Peter", 70, "Anna", 9)]
    items = spark.createDataFrame([(7, item), (8, twice)], "item_id long, text string")
    found = {(row["id"], row["item_id"], row["literal"]) for row in contaminated_documents(corpus(spark, texts), items).collect()}
    assert found == {(0, 7, True), (1, 7, True), (2, 8, True), (3, 7, False)}


def test_opening_names_and_fractions_are_values(spark):
    names = "{} has 12 apples in her big basket. {} has 5 pears in his small bag. Who has more?"
    slashes = "Add {} cup of sugar and stir. Then wait until {} and add {} cup of milk to it."
    texts = [names.format("Anna", "John"), slashes.format("2/3", "12/05/2021", "1/8"), "So: " + names.format("Maria", "Peter")]
    items = spark.createDataFrame([(7, names.format("Maria", "Peter")), (8, slashes.format("3/4", "7/11/2020", "1/2"))], "item_id long, text string")
    found = {(row["id"], row["item_id"], row["literal"]) for row in contaminated_documents(corpus(spark, texts), items).collect()}
    assert found == {(0, 7, False), (1, 8, False), (2, 7, True)}


def test_short_items_match_word_for_word(spark):
    rng = random.Random(4)
    items = ["What is the capital city of France?", "Add 3 and 5 now", "1 2 3 4 5 6 7 8 9 10", "Why?"]
    texts = [f"{sentence(rng)} {item} {sentence(rng)}" for item in items] + items
    texts += ["what is the capital city of Spain?", "Add 3 and 6 now", "1 2 3 4 5 6 7 8 9 11", None, "", "What is the capital city", items[0]]

    def words(text):
        return " " + " ".join((text or "").lower().replace("?", " ").replace(".", " ").split()) + " "

    want = {(i, k) for i, text in enumerate(texts) for k, item in enumerate(items[:3]) if words(item) in words(text)}
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contaminated_documents(corpus(spark, texts), table).collect()
    assert {(row["id"], row["item_id"]) for row in found} == want and len(found) == len(want) and all(row["literal"] for row in found)


def test_shared_instructions_are_no_leak(spark):
    rng = random.Random(6)
    opening = "Read the following question carefully and then choose the best answer from the options given below."
    questions = [sentence(rng, 14) for _ in range(2)]
    items = spark.createDataFrame([(i, f"{opening} {question}") for i, question in enumerate(questions)], "item_id long, text string")
    texts = [opening, f"{opening} {sentence(rng, 20)}", f"{opening} {questions[1]}", f"{sentence(rng)} {questions[0]}"]
    found = {(row["id"], row["item_id"]) for row in contaminated_documents(corpus(spark, texts), items).collect()}
    assert found == {(2, 1), (3, 0)}


def test_both_kinds_of_template_are_alike(spark):
    texts = ["Maria's 4th e-mail to McDonald, x12 and covid19", "3/4 cup, 12/05/2021; 1,5 km or 5km/h", "It's 10:30. Jean-Paul ran 3.5 miles", "and/or 1/x 7 m2 \"Ana\" (Bob)"]
    full = F.transform(template_words(F.col("text"), values=True), lambda word: F.when(marked(word), F.substring(word, 1, 1)).otherwise(word))
    for row in corpus(spark, texts).select(full.alias("full"), template_words(F.col("text"), values=False).alias("short")).collect():
        assert row["full"] == row["short"]


def test_encoder_equals_the_library(tokenizer_dir):
    texts = [text or "" for text in ODD] + [" x  y", "it's  'S\r\n z", "é é", "12 345\n\n6 "]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = text_encoder(read_vocabulary(os.path.join(tokenizer_dir, name)))
        tokens = encoder.column(pa.array(texts))
        for i, text in enumerate(texts):
            own = tokens.ids[tokens.cuts[i] : tokens.cuts[i + 1]]
            assert own.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def encoded(tokenizer_dir, name, texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    return [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4") for text in texts]


def test_token_shards_round_trip(spark, tokenizer_dir, tmp_path):
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    write_token_shards(corpus(spark, ODD), vocabulary, f"file://{tmp_path}/shards", end_id=2, length=64)
    at = 0
    for row, ids in zip(read_token_shards(spark, f"file://{tmp_path}/shards").orderBy("id").collect(), encoded(tokenizer_dir, "byte_bpe_50k.json", ODD, 2), strict=True):
        assert (row["start"], row["n_tokens"], bytes(row["ids"])) == (at, len(ids), ids.tobytes())
        at += len(ids)
    write_token_shards(corpus(spark, ODD).limit(0), vocabulary, f"file://{tmp_path}/none", end_id=2)
    assert read_token_shards(spark, f"file://{tmp_path}/none").count() == 0


def test_sequences_are_read_by_number(spark, tokenizer_dir, tmp_path):
    texts = [" ".join(["word"] * n) for n in (5000, 0, 3, 40_000)]
    write_token_shards(corpus(spark, texts).coalesce(1), read_vocabulary(os.path.join(tokenizer_dir, "byte_bpe_50k.json")), f"file://{tmp_path}/shards", end_id=2, length=64)
    want = [i for ids in encoded(tokenizer_dir, "byte_bpe_50k.json", texts, 2) for i in ids]
    got = []
    for shard in spark.read.parquet(f"file://{tmp_path}/shards/manifest").orderBy("shard").collect():
        sequences = SequenceFile(f"{tmp_path}/shards/{shard['file']}.arrow")
        assert len(sequences) == -(-shard["n_tokens"] // 64)
        for i in reversed(range(len(sequences))):
            ids, mask = sequences[i]
            assert not ids.flags.owndata and not mask.flags.owndata and len(ids) == len(mask) == 64
        parts = [sequences[i] for i in range(len(sequences))]
        got += [int(i) for ids, mask in parts for i in ids[mask]]
    assert got == want


def test_packing_places_every_token_once(spark, tokenizer_dir):
    rng = random.Random(4)
    texts = [*ODD, *(" ".join(sentence(rng) for _ in range(rng.randint(1, 12))) for _ in range(150))]
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    pieces = pack_documents(corpus(spark, texts), vocabulary, end_id=1, length=512).toPandas()
    for i, ids in enumerate(encoded(tokenizer_dir, "word_bpe_49k.json", texts, 1)):
        own = pieces[pieces["id"] == i].sort_values("start")
        assert b"".join(own["ids"]) == ids.tobytes() and own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    used = []
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        used.append(int(own["length"].sum()))
    assert max(used) <= 512 and sum(512 - n for n in used if n & (n - 1)) < 0.05 * sum(used)
    assert pack_documents(corpus(spark, texts).limit(0), vocabulary, end_id=1).count() == 0


def test_patterns_never_use_more_than_there_is():
    sizes, demand = np.array([3, 7, 20, 33, 64]), np.array([50.0, 31, 12, 40, 3])
    patterns = fill_patterns(sizes, demand, 64)
    assert all(pattern @ sizes <= 64 for pattern, _ in patterns)
    assert (sum(pattern * times for pattern, times in patterns) <= demand).all()
    assert fill_patterns(sizes[:0], demand[:0], 64) == []


def test_classifiers_separate_held_out_texts(spark):
    rng = random.Random(6)
    good = [" ".join(sentence(rng) for _ in range(8)) for _ in range(200)]
    bad = [" | ".join(sentence(rng, 1) for _ in range(60)) for _ in range(200)]
    labels = [(i, int(i < 200), int(i % 4 == 0)) for i in range(400)]
    texts = [text + (" You awful, awful fool!" if i % 4 == 0 else "") for i, text in enumerate(good + bad)]
    docs = corpus(spark, [*texts, None, ""])
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").where("doc_id % 3 != 0")
    quality = fit_quality(docs, known)
    for fitted, column in ((score_quality(docs, quality), 1), (score_toxicity(docs, fit_toxicity(docs, known)), 2)):
        scores = {row["id"]: row["score"] for row in fitted.collect()}
        assert len(scores) == 402 and all(0 <= score <= 1 for score in scores.values())
        assert np.mean([(scores[row[0]] > 0.5) == row[column] for row in labels if row[0] % 3 == 0]) > 0.95
    assert keep_good(docs, quality, 0.5).columns == docs.columns
    assert score_toxicity(docs, fit_toxicity(docs, known.limit(0))).where("score = 0.5").count() == 402
    assert score_quality(docs.limit(0), fit_quality(docs, known.limit(0))).count() == 0


def test_url_rules(spark):
    urls = {
        "https://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://M.Example.com/en/1?q=/": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/es/#f": ("b.net", "/es/", "net/es/", "block"),
        "http://b.net": ("b.net", "", None, None),
        "no scheme.com/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = judge_urls(pages, ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"])
    for row, want in zip(judged.orderBy("id").collect(), urls.values(), strict=True):
        assert (row["host"], row["path"], row["rule"]) == want[:3]
        assert row["verdict"] == want[3] or want[3] is None and row["verdict"] in ("allow", "block")
    assert zlib.crc32(b"") == 0 and judge_urls(pages.limit(0), ["com/"], []).count() == 0
