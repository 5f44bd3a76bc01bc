"""The corpus pipeline as a whole, on made-up documents, and the encoder it packs with."""

import os
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from dumpworks.llm import language, packing, tokens
from dumpworks.llm.common import tokenizer_file

random.seed(11)
WORDS = ["".join(random.choices("abcdefgh", k=5)) for _ in range(500)]


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


ITEM, BASE = prose(40), prose(200)
CLEAN = [prose(150) for _ in range(4)]
DOCS = [*CLEAN, BASE, BASE + " more", BASE, prose(10) + " " + ITEM, None, "", "12 34 !", "Write to someone@example.org or call +1 (217) 555-0143. " + prose(60)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy long, rejected string, score double, spans string, key int"


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(k, t, "xx" if k % 2 else None, "s", len(t or ""), k, "r", 0.5, "own", 7) for k, t in enumerate(DOCS)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("i", ITEM)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == before.columns
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept == [{0, 1, 2, 3, 4, 5, 6, 7, 11}, {0, 1, 2, 3, 4, 7, 11}, {0, 1, 2, 3, 4, 11}, {0, 1, 2, 3, 4, 11}]
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert [rows[k]["text"] for k in range(4)] == CLEAN and {(r["score"], r["spans"], r["key"], r["lang"]) for r in rows.values()} == {(0.5, "own", 7, "xx")}
    assert "someone@example.org" not in rows[11]["text"] and "555-0143" not in rows[11]["text"]


def test_whole_pipeline(spark, folder, tmp_path):
    pieces = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in pieces.collect()} == {0, 1, 2, 3, 4, 11}
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


TEXTS = ["some words, and (more) words.", "end.", "a,b c!? d...", "it's 3.14, isn't it?", "", " wide   gaps ", "Été: déjà-vu;", "x" * 400, "tab\tand\nlines,\n\nok."]


def test_encoder_equals_plain_encoding_for_any_vocabulary(tmp_path):
    # A made-up vocabulary in which punctuation belongs to the word before it.
    letters = sorted({c for t in TEXTS for c in t})
    vocabulary = {c: k for k, c in enumerate([*letters, "d.", "s,", "ds"])}
    joined = Tokenizer(models.BPE(vocab=vocabulary, merges=[("d", "."), ("s", ","), ("d", "s")]))
    joined.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    joined.save(str(tmp_path / "joined.json"))
    for path in (str(tmp_path / "joined.json"), tokenizer_file(), tokenizer_file(name="byte_bpe_50k.json")):
        own, plain = tokens.Encoder(path), Tokenizer.from_file(path)
        expected = [np.array([*plain.encode(t, add_special_tokens=False).ids, tokens.END_ID], own.dtype).tobytes() for t in TEXTS]
        assert own.encode(TEXTS) == expected == own.encode(TEXTS), os.path.basename(path)


def test_letters_that_become_a_letter_and_a_mark():
    texts = ["DİYARBAKİ., x", "aİ! b", "\u0958. \u0958"]
    plain = Tokenizer.from_file(tokenizer_file())
    expected = [[*plain.encode(t, add_special_tokens=False).ids, tokens.END_ID] for t in texts]
    own = tokens.Encoder(tokenizer_file())
    assert [np.frombuffer(x, own.dtype).tolist() for x in own.encode(texts)] == expected


def test_words_of_few_texts_are_held_at_once(monkeypatch):
    texts = [prose(40) for _ in range(50)] + [None, "", prose(400), "end"]
    expected, held = tokens.Encoder(tokenizer_file()).encode(texts), []
    monkeypatch.setattr(tokens, "CHARACTERS", 1000)
    look_up = tokens.Encoder._look_up
    monkeypatch.setattr(tokens.Encoder, "_look_up", lambda self, words: (held.append(sum(map(len, words))), look_up(self, words)))
    assert tokens.Encoder(tokenizer_file()).encode(texts) == expected
    assert sorted(held)[-2] <= 1000 < max(held)  # only the long text is looked up beyond that, and alone


def test_tasks_encode_few_rows_at_once(spark, monkeypatch):
    sizes, encode = [], tokens.Encoder.encode
    monkeypatch.setattr(tokens.Encoder, "encode", lambda self, texts: (sizes.append(len(texts)), encode(self, texts))[1])
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    batch = pa.RecordBatch.from_arrays([pa.array(range(2500)), pa.array(["some words"] * 2500)], ["doc_id", "text"])
    pieces = list(packing._first_pass(tokenizer_file(), 2048, 64)([batch]))
    assert sum(x.num_rows for x in pieces) == sum(sizes) == 2500 and max(sizes) <= 1000


def test_tasks_label_and_return_few_rows_at_once(spark, monkeypatch):
    docs, tasks, held = spark.createDataFrame([(1, "some words")], "doc_id long, text string"), [], []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, schema: tasks.append(task))
    language.identify_languages(docs, language.LanguageModel(["xx"], np.zeros((1 << 16, 1), np.float32), np.ones((len(language.SCRIPT_RANGES) + 1, 1), bool)))
    pieces = language._pieces
    monkeypatch.setattr(language, "_pieces", lambda texts: (held.append(len(texts)), pieces(texts))[1])
    texts = pa.array(["some words"] * 2500)
    returned = [x.num_rows for x in tasks[0]([pa.RecordBatch.from_arrays([pa.array(range(2500)), texts], ["doc_id", "text"])])]
    assert sum(returned) == sum(held) == 2500 and max(returned + held) <= 1000
    held.clear()
    counted = list(language._counted([pa.RecordBatch.from_arrays([texts, pa.array(["xx"] * 2500)], ["text", "lang"])]))
    assert counted and sum(held) == 2500 and max(held) <= 1000
