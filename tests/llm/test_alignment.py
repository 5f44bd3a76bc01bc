"""Token alignment against a plain version that compares all tokens of a text with each other."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dumpworks.llm import alignment, queries
from dumpworks.llm.common import tokenizer_file

A, B = tokenizer_file(name="byte_bpe_50k.json"), tokenizer_file(name="piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "   ", "\n", "a", "the cat sat on the mat", "the cat  sat   on the mat", "Die Äpfel, naïve café — 你好 😀!", "x" * 5000,
    "tab\t and\n  \n breaks \n", "<|endoftext|> and <s> as text", "a b   c d", "▁ is a letter here", "\x00\x1c \x1f.", "don't WON'T 3.14159 1234567",
    "the cat sat on the mat", " leading and trailing  ", "ungewöhnlich " * 300, "﻿mark é",
]


def plain(texts):
    """The result for each text, from whole texts and all pairs of tokens."""
    a_tok, b_tok = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a_tok.encode_special_tokens = True
    letters = alignment.byte_letters()
    linked, shape = [], []
    for text in texts:
        sides = [[], []]
        if text:
            a = a_tok.encode(" " + text, add_special_tokens=False)
            sides[0] = [(k, bytes(letters[c] for c in token)) for k, token in zip(a.ids, a.tokens)]
            b = [(k, b_tok.id_to_piece(k)) for k in b_tok.encode(text)]
            sides[1] = [(k, bytes([int(x[3:5], 16)]) if b_tok.is_byte(k) else x.replace("▁", " ").encode()) for k, x in b]
            if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
                sides = [[], []]
        spans = []
        for side in sides:
            at, own = 0, []
            for k, token in side:
                own.append((k, at, at + len(token)))
                at += len(token)
            spans.append(own)
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [["|".join(",".join(str(k) for k, _, e in side if low < e <= cut) for side in spans)] for low, cut in zip([0, *cuts], cuts)]
        groups = ";".join(x for (x,) in groups)
        starts = defaultdict(list)
        for k, s, e in spans[1]:
            for byte in range(s, e):
                starts[byte].append((k, s))
        links = [(i, j) for i, s, e in spans[0] for j, _ in {x for byte in range(s, e) for x in starts[byte]}]
        linked.append(links)
        shape.append((len(spans[0]), len(spans[1]), len(cuts), len(links), groups))
    count = Counter(pair for links in linked for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [(*s, sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links)) for s, links in zip(shape, linked)]


def test_align_tokens(spark, monkeypatch):
    docs = spark.createDataFrame([(k, t, k, "z") for k, t in enumerate(TEXTS)], "doc_id long, text string, block int, keys string").repartition(3)
    found = alignment.align_tokens(docs, A, B, with_groups=True).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found} == dict(enumerate(plain(TEXTS)))
    assert all(r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in found)


def test_blocks_do_not_change_the_result(monkeypatch):
    pair = alignment.tokenizer_pair(A, B)
    whole = alignment.align_block(TEXTS, pair)
    one = [alignment.align_block([t], pair) for t in TEXTS]
    for name in ("n_a", "n_b", "n_groups", "n_links"):
        assert whole[name].tolist() == [x[name][0] for x in one]
    assert whole["groups"] == [x["groups"][0] for x in one]


def test_texts_are_encoded_whole_if_pieces_depend_on_each_other():
    pair = alignment.Pair(A, B)
    cut = alignment.align_block(TEXTS, pair)
    pair._cuttable = False
    assert alignment.align_block(TEXTS, pair)["groups"] == cut["groups"]


def test_empty_table(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), A, B).collect() == []


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    found = alignment.align_tokens(docs, A, B).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "None"]
    assert {r.count_sum for r in found} == {6}


def test_query(spark, small_dir):
    found = {r.doc_id: tuple(r)[1:] for r in queries.aligned_tokens(spark, small_dir).collect()}
    texts = dict(spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect())
    expected = [(a, b, g, n, best, total, hashlib.sha256(text.encode()).hexdigest() if text else "") for a, b, g, n, text, best, total in plain(texts.values())]
    assert found == dict(zip(texts, expected))
