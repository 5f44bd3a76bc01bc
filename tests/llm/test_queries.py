"""What the queries over whole tables return, compared with plain Python on made-up rows."""

import base64
import hashlib
import random
import re
import time
import zlib

import pytest
from pyspark.sql import functions as F

from dumpworks.llm import queries, secrets
from dumpworks.llm.matches import match_spans

made = random.Random(5)
PLAIN = {"en": "the and of to in that was for with his from they", "de": "der und die das nicht mit sich auf ein ist zu den", "ru": "и в не на что он как это по но из у"}
ITEMS = [(f"i{k}", " ".join("".join(made.choices("abcdefgh", k=5)) for _ in range(n))) for k, n in enumerate((30, 13, 5, 40))]
ITEMS += [("i9", ITEMS[0][1]), ("none", None), ("empty", ""), ("marks", "?!")]


def key(chars, size):
    return "".join(made.choices(chars, k=size))


# All credentials and personal data are made up.
SECRETS = [
    f"é password = '{key('abcXYZ019+/', 14)}' and Api_Key:\"{key('0123456789abcdef', 32)}\"", f"secret=short token : {key('abc.=-', 12)}", "passwd=" * 5,
    f"AKIA{key('ABCDEF0123', 16)}{key('abcdef', 20)} AKIA{key('ABC', 13)}", f"{key('0123456789abcdef', 15)} {key('0123456789abcdef', 16)}g",
    f"deadbeefdeadbeefapi_key={key('abcdefg', 12)}", "my secret\nis token=\x00" + "a" * 20, "token= " + "x" * 50_000,
]
PERSONAL = ["mail ann.b@mail.example.org, call +1 (217) 555-0143", "again ann.b@mail.example.org on 1999-12-31", "call +1 (217) 555-0143 or 10.1.2.3"]
PASSAGES = [ITEMS[0][1], ITEMS[0][1].upper().replace(" ", "-"), "x " * 600 + ITEMS[1][1], " ".join(ITEMS[3][1].split()[5:18]), " ".join(ITEMS[3][1].split()[5:17]), f"{ITEMS[2][1]} {ITEMS[2][1]} é{ITEMS[2][1]}"]
TEXTS = [None, "", " \n", "12 ?!", *SECRETS, *PERSONAL, *PASSAGES]
DOCS = [(k, t, None) for k, t in enumerate(TEXTS)]
DOCS += [(100 + k, " ".join(made.choices(PLAIN[lang].split(), k=made.randint(8, 60))), lang) for k, lang in enumerate(list(PLAIN) * 40)]
PAGES = [(k, f"http://site.example/{k % 7} x", html) for k, html in enumerate([None, "", "<p>é</p>", "<p>same</p>", "<p>same</p>", "<p>same</p>", "\r\n\r\nWARC/1.1\r\n", "x" * 200_000, "WARC/1.0", "WARC/1.0"])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(DOCS, "doc_id long, text string, lang string").write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(str(path / "benchmark.parquet"))
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(str(path / "pages.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def no_rows(spark, folder, tmp_path_factory):
    path = tmp_path_factory.mktemp("none")
    for name in ("documents", "benchmark", "pages"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_document_secrets(spark, folder):
    kinds = {
        "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
        "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+"),
    }
    least = {"assign": 12, "access": 18, "hex": 16}
    found = {r["doc_id"]: r for r in queries.document_secrets(spark, folder).collect()}
    assert len(found) == len(DOCS)
    for doc_id, text, _ in DOCS:
        spans = [
            (m.start(), k, m.end(), name)
            for k, (name, pattern) in enumerate(kinds.items()) for m in pattern.finditer(text or "") if len(m[pattern.groups]) >= least[name]
        ]
        row, names = found[doc_id], [s[3] for s in spans]
        listed = [f"{name}:{start}:{end}" for start, _, end, name in sorted(spans)]
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(map(names.count, kinds)), text
        assert row["base_sha256"] == sha(",".join(listed))
        every = [x for x in row["spans"].split(",") if x]
        assert [x for x in every if not x.startswith("random:")] == listed
        for start, end in (map(int, x.split(":")[1:]) for x in every if x.startswith("random:")):
            assert all(end <= s[0] or s[2] <= start for s in spans)


def test_spans_of_many_matches(spark):
    # Made-up tokens; a text of this size took hours when time grew with the square of the matches.
    text = " ".join(f"é{k}" for k in range(60_000))
    began = time.monotonic()
    found = spark.createDataFrame([(text,)], "text string").select(match_spans(F.col("text"), "[0-9]+").alias("s")).first()["s"]
    assert [(s["start"], s["end"], s["value"]) for s in found] == [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", text)]
    assert time.monotonic() - began < 60


def test_random_tokens_overlap_no_assignment(spark):
    token = "Zq8" * 8  # made up
    texts = [f"{token} password={token}", f"{token}password={token}", f"password = {token}.{token}", f"\0{token}\0", f"token=short.{token[:3]} {token}"]
    ratios = [1.0] * len(secrets.ALPHABET) ** 2
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), ratios).orderBy("id").collect()
    spans = [[(s["name"], s["start"], s["end"]) for s in r["secrets"]] for r in rows]
    assert spans == [[("random", 0, 24), ("assign", 25, 58)], [("assign", 24, 57)], [("assign", 0, 60)], [("random", 1, 25)], [("random", 16, 40)]]


def test_contaminated_documents(spark, folder):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

    def words(text):
        return word.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    found = {r["doc_id"]: r for r in queries.contaminated_documents(spark, folder).collect()}
    assert len(found) == len(DOCS)
    for doc_id, text, _ in DOCS:
        own, hit, items = words(text), set(), set()
        for item_id, passage in ITEMS:
            item = words(passage)
            size = min(13, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(own) - size + 1) if windows else ():
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    items.add(item_id)
        row = found[doc_id]
        expected = (len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(own))
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == expected, text


def test_archived_pages(spark, folder):
    payloads = {k: (html or "").encode() for k, _, html in PAGES}
    last = {payload: k for k, payload in sorted(payloads.items())}
    expected = {
        (k, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == k else "revisit", None if last[p] == k else last[p])
        for k, p in payloads.items()
    }
    found = [tuple(r) for r in queries.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()]
    assert len(found) == len(PAGES) and set(found) == expected


def test_document_languages(spark, folder):
    found = {r["doc_id"]: r for r in queries.document_languages(spark, folder).collect()}
    assert len(found) == len(DOCS)
    for doc_id, text, _ in DOCS:
        row = found[doc_id]
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
    held_out = [found[k]["lang_pred"] == lang for k, _, lang in DOCS if lang and found[k]["held_out"]]
    assert len(held_out) > 20 and sum(held_out) >= 0.95 * len(held_out)


def test_pseudonymous_documents(spark, folder):
    found = {r["doc_id"]: r["text"] for r in queries.pseudonymous_documents(spark, folder).collect()}
    first, second, third = (found[TEXTS.index(t)] for t in PERSONAL)
    assert all(len(a) == len(b) for a, b in zip((first, second, third), PERSONAL, strict=True))
    assert first[5:27] == second[6:28] != PERSONAL[0][5:27] and first[-17:] == third[5:22] != PERSONAL[0][-17:]
    assert "1999-12-31" not in second and "10.1.2.3" not in third
    assert all(found[k] == t for k, t, lang in DOCS if lang or not t or t in PASSAGES)


def test_tables_without_rows(spark, no_rows):
    for query in (queries.document_secrets, queries.contaminated_documents, queries.archived_pages, queries.document_languages, queries.pseudonymous_documents):
        assert query(spark, no_rows).collect() == []
