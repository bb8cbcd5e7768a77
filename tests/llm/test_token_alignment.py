"""Aligned tokens against a comparison of all token pairs. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wordtide.llm.token_alignment import Aligner, align_tokens, compose
from wordtide.llm.tokens import read_vocabulary


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), file.read()


def spans(parts):
    at = 0
    for i, size in parts:
        yield i, at, at + size
        at += size


def brute_force(texts, vocabulary, model):
    """Figures of each text: n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256."""
    tokenizer, pieces = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
    tokenizer.encode_special_tokens = True
    found, links = [], []
    for text in texts:
        whole, own = (" " + text).encode() if text else b"", []
        if text:
            encoded = tokenizer.encode(" " + text, add_special_tokens=False)
            # Every letter of a byte-level token stands for one byte.
            a = list(spans((i, len(token)) for i, token in zip(encoded.ids, encoded.tokens)))
            ids = pieces.encode(text)
            read = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids]
            b = list(spans((i, len(one)) for i, one in zip(ids, read)))
            if b"".join(read) == whole:
                own = [(x, y) for x, begin, end in a for y, start, stop in b if begin < stop and start < end]
        if not own:
            found.append([0, 0, 0, 0, ""])
            links.append([])
            continue
        closes = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [
            "|".join(",".join(str(i) for i, start, end in side if low <= start and end <= high) for side in (a, b))
            for low, high in zip([0, *closes], closes)
        ]
        found.append([len(a), len(b), len(groups), len(own), hashlib.sha256(";".join(groups).encode()).hexdigest()])
        links.append(own)
    counts = Counter(pair for own in links for pair in own)
    most = Counter()
    for (_, piece), n in counts.items():
        most[piece] = max(most[piece], n)
    return [
        (*row[:4], sum(counts[pair] == most[pair[1]] for pair in own), sum(counts[pair] for pair in own), row[4])
        for row, own in zip(found, links, strict=True)
    ]


def test_alignment_equals_brute_force(spark, models):
    rng = random.Random(7)
    words = ["the", "token", "Überraschung", "naïve", "12,345", "<|endoftext|>", "</s>", "日本語", "x" * 40, "\n", "e-mail's", " ", "🙂🙃", "a", "ing", "ofonouered", ".", " "]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    texts += [None, "", " ", "  two  spaces  ", "▁ is not a space", "\n", "ends ", texts[0], "日本" * 100, "▁" + texts[1] * 3, "﻿a\r\nb\0c"]
    want = brute_force(texts, *models)
    docs = spark.createDataFrame([(i if i else None, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, id string, part int")
    for size in (1 << 16, 50, 7):  # short ranges make fragments of nearly all texts
        found = {row["id"] or 0: tuple(row)[1:] for row in align_tokens(docs, *models, range_bytes=size).collect()}
        assert [found[i] for i in range(len(texts))] == want
    assert align_tokens(docs.limit(0), *models).count() == 0


def test_fragments_compose_in_any_grouping():
    parts = ["1|", "2|5", "|6;3|7;4|", "|", "|8;9|1", "|;2|2;|"]
    for i in range(len(parts)):
        for j in range(len(parts)):
            for k in range(len(parts)):
                a, b, c = parts[i], parts[j], parts[k]
                assert compose(compose(a, b), c) == compose(a, compose(b, c))
        assert compose(parts[i], "|") == compose("|", parts[i]) == parts[i]
    assert compose("1|", "2|5;3|") == "1,2|5;3|"


def test_no_words_are_kept_after_the_last_text(models):
    own = Aligner(*models)
    texts = pa.array([" red kites", " red"])
    columns = {"doc": [0, 1], "id": [0, 1], "part": [0, 0], "whole": [True, True], "low": [0, 0], "high": [10, 4], "text": texts}
    blocks = list(own.align_all(iter([pa.RecordBatch.from_pydict(columns)])))
    assert [row["n_a"] > 0 for block in blocks for row in block.column("stretches")[0].as_py()] == [True, True]
    assert not own.encoder.known and not own.piece_encoder.known
