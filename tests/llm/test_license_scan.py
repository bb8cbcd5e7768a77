"""Licence scans against plain searches. All texts are made up."""

import random
import re

import pyarrow as pa

from wordtide.llm.license_scan import WORD_VALUES, LicenseAutomaton, license_automaton, scan_licenses
from wordtide.llm.license_texts import PHRASES, TEMPLATES
from wordtide.llm.queries import license_notices
from wordtide.llm.words import hash_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def phrase_places(text):
    own = words(text)
    for label, phrase in PHRASES.items():
        n = len(phrase.split())
        yield from ((i, label) for i in range(len(own)) if own[i : i + n] == phrase.split())


def test_longest_runs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        wordings = [" ".join(rng.choices("abc", k=rng.randint(2, 12))) for _ in range(4)]
        automaton = LicenseAutomaton({"p": wordings[0]}, [("t", text) for text in wordings[1:]])
        text = rng.choices("abcd", k=40)
        runs = list(automaton.runs(hash_words(pa.array([" ".join(text)]), WORD_VALUES).hashes.tolist()))
        for end, (state, length) in enumerate(runs, 1):
            known = [n for n in range(end + 1) if any(f" {' '.join(text[end - n : end])} " in f" {own} " for own in wordings)]
            assert length == max(known, default=0)
            run = text[end - length : end]
            places = {(i, at + length) for i, own in enumerate(wordings[1:]) for at in range(len(own.split())) if length and own.split()[at : at + length] == run}
            assert not length or automaton.places[state] == places


def test_phrases_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(6)
    parts = ["the", "GNU", "general", "public", "License", "mit", "apache", "CC", "by", "é", "x1", "\n", "-", "gnu general public license", "MIT_License", "cc by", "cc by"]
    texts = [rng.choice(" ,-").join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)]
    texts += [None, "", " . ", "the mit license " * 5000, "mitlicense mit licenses", texts[0]]
    schema = "doc_id long, text string, id string, spans string"
    spark.createDataFrame([(i if i else None, text, "a", "b") for i, text in enumerate(texts)], schema).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row["doc_id"] or 0: row for row in license_notices(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        places = sorted(phrase_places(text))
        row = rows[i]
        assert (row["n_words"], row["n_base"]) == (len(words(text)), len(places))
        assert (row["first_word"], row["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_changed_wordings_are_covered(spark):
    rng = random.Random(9)
    notice = dict(TEMPLATES)["bsd"].split()
    changed = [word for i, word in enumerate(notice) for word in ([word, "really"] if i == 30 else ["other"] if i == 50 else [word])]
    filler = ["".join(rng.choices("klmnopq", k=6)) for _ in range(50)]
    texts = [" ".join([*filler, *changed, *filler]), " ".join(notice[:20] + filler), " ".join(filler), " ".join(notice[40:] + filler + notice[:40])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row["id"]: row for row in scan_licenses(docs).collect()}
    (span,) = rows[0]["spans"]
    assert (span["label"], span["start"], span["end"]) == ("bsd", 50, 50 + len(words(" ".join(changed)))) and 0.9 < span["covered"] < 1
    assert [rows[i]["spans"] for i in (1, 2, 3)] == [[], [], []] and 0 < rows[1]["score"] < 0.5 and rows[2]["score"] == 0
    assert scan_licenses(docs.limit(0)).count() == 0


def test_every_wording_finds_itself():
    automaton = license_automaton()
    for label, text in TEMPLATES:
        _, spans = automaton.scan([(0, hash_words(pa.array([text]), WORD_VALUES).hashes.tolist())])
        assert (label, 0, len(words(text)), 1.0) in spans
