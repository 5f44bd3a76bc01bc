"""Align the tokens of two tokenizers on the same texts.

Every token points to the token of the other tokenizer that overlaps it and reaches
farthest right. Doubling these pointers, for all tokens at once, leads each token to the
last one of its group: the stretch between two places where tokens of both end.

Both vocabularies start a new token at a space after a character that is no white space. Texts
are cut there, so each distinct piece is encoded and aligned once for a block of documents.

How often two ids are linked is counted over all documents. Blocks of documents pass
their own counts on, each pair of ids once, and receive the totals of their pairs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dumpworks.llm.common import stored

BLOCK = 6_000_000
"""Characters of the documents that form a block, about; a longer text is a block of its own."""

_TOGETHER = 500
"""Pieces that are encoded together."""

_CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
_WIDE = re.compile(r"\s ")


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """``values`` as lists that end at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(values))


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes follow in order from U+0100 on.
    """
    own = [c for c in range(256) if chr(c) in ByteLevel.alphabet()]
    others = [c for c in range(256) if c not in own]
    return {chr(c): c for c in own} | {chr(256 + k): c for k, c in enumerate(others)}


class Pair:
    """A byte-level BPE vocabulary of ``tokenizers`` (A) and a ``sentencepiece`` model (B)."""

    def __init__(self, first: str, second: str):
        self._a, self._b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self._a.encode_special_tokens = True
        letters = byte_letters()
        names = {k: name for name, k in self._a.get_vocab().items()}
        self._a_bytes = [bytes(letters.get(c, 0) for c in names.get(k, "")) for k in range(max(names) + 1)]
        pieces = [(self._b.id_to_piece(k), self._b.is_byte(k)) for k in range(self._b.get_piece_size())]
        self._b_bytes = [bytes([int(name[3:5], 16)]) if byte else name.replace("▁", " ").encode() for name, byte in pieces]
        self._cuttable = (
            self._a.normalizer is None
            and "ByteLevel(" in str(self._a.pre_tokenizer) and "use_regex=True" in str(self._a.pre_tokenizer)
            and not any(b" " in token.lstrip(b" ") for token in self._b_bytes)
        )
        self.sizes = tuple(np.array([len(x) for x in table]) for table in (self._a_bytes, self._b_bytes))
        self.digits = _decimals(max(len(self._a_bytes), len(self._b_bytes)))

    def pieces(self, text: str) -> list[str]:
        """Parts of a text that both tokenizers encode independently, each without the one space before it."""
        if not self._cuttable:
            return [text]
        return _CUT.split(text) if text[0] == " " or text[-1] == " " or _WIDE.search(text) else text.split(" ")

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces in A and in B, and how many each piece has there; none if their bytes are not the piece's."""
        found = [self._encoded(pieces[k : k + _TOGETHER]) for k in range(0, len(pieces), _TOGETHER)]
        return tuple(np.concatenate([np.zeros(0, np.int64), *columns]) for columns in (zip(*found, strict=True) if found else [()] * 4))

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode pieces as one text. If that text comes back changed, or tokens reach over two pieces, encode its halves."""
        text = " ".join(pieces)
        a, b = self._a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self._b.encode(text)
        ends = np.cumsum([len(x.encode()) + 1 for x in pieces])
        ids, counts = [np.array(a, np.int64), np.array(b, np.int64)], []
        if (" " + text).encode() == b"".join(map(self._a_bytes.__getitem__, a)) == b"".join(map(self._b_bytes.__getitem__, b)):
            for own, size in zip(ids, self.sizes, strict=True):
                reached = np.cumsum(size[own])
                last = np.searchsorted(reached, ends)
                if np.array_equal(reached[last], ends):
                    counts.append(np.diff(last, prepend=-1))
        if len(counts) == 2:
            return *ids, *counts
        if len(pieces) == 1:
            return (np.zeros(0, np.int64),) * 2 + (np.zeros(1, np.int64),) * 2
        half = len(pieces) // 2
        return tuple(map(np.concatenate, zip(self._encoded(pieces[:half]), self._encoded(pieces[half:]), strict=True)))


@lru_cache(maxsize=1)
def tokenizer_pair(first: str, second: str) -> Pair:
    """The tokenizers of two files, kept for the worker's next tasks."""
    return Pair(first, second)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the token of B that ends its group.

    Both cover the same bytes without a gap; the arrays hold where their tokens end.
    """
    a_starts, b_starts = np.concatenate(([0], a_ends[:-1])), np.concatenate(([0], b_ends[:-1]))
    beyond_a = np.searchsorted(b_starts, a_ends) - 1
    beyond_b = np.searchsorted(a_starts, b_ends) - 1
    ends_here = a_ends[beyond_b] == b_ends
    reach = np.concatenate((beyond_a + len(a_ends), np.where(ends_here, np.arange(len(b_ends)) + len(a_ends), beyond_b)))
    while not np.array_equal(further := reach[reach], reach):
        reach = further
    return reach[: len(a_ends)] - len(a_ends), reach[len(a_ends) :] - len(a_ends)


def _decimals(count: int) -> np.ndarray:
    """The digits of the numbers below ``count``, in rows padded with 0 at the left, and room for one more character."""
    numbers, powers = np.arange(count)[:, None], 10 ** np.arange(len(str(count)))[::-1]
    digits = (numbers // powers % 10 + ord("0")) * ((numbers >= powers) | (powers == 1))
    return np.pad(digits.astype(np.uint8), ((0, 0), (0, 1)))


def group_texts(digits: np.ndarray, group: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups as characters, ``a1,a2|b1;`` each, and the number of characters of each token in that order.

    ``digits`` holds every token's id in decimal, ``side`` 0 for tokens of A and 1 for those of B.
    """
    order = np.lexsort((side, group))
    group, side, text = group[order], side[order], digits[order]
    last = np.append((np.diff(group) != 0) | (np.diff(side) != 0), True)[: len(group)]
    text[:, -1] = np.where(last, np.where(side == 0, ord("|"), ord(";")), ord(","))
    return text[text > 0], np.count_nonzero(text, axis=1)


def align_block(texts: list[str | None], pair: Pair) -> dict[str, object]:
    """Align the tokens of a block's texts.

    Per text: ``n_a, n_b, n_groups, n_links`` and ``groups`` (bytes), and the distinct linked ``pairs`` (places in
    ``keys``) with how many ``times`` each is linked, as lists. Per pair of ids: ``keys`` (A's id in the upper 32 bits)
    and ``docs``, the number of texts that hold it.
    """
    places: dict[str, int] = {}
    cut = [[places.setdefault(x, len(places)) for x in pair.pieces(text)] if text else [] for text in texts]
    a, b, n_a, n_b = pair.encode(list(places))
    a_ends, b_ends = (np.cumsum(size[ids]) for size, ids in zip(pair.sizes, (a, b), strict=True))

    # Tokens of all pieces in a row: pieces end where tokens of both end, so no group holds two pieces.
    a_group, b_group = last_of_group(a_ends, b_ends) if len(a) else (a, b)
    home = np.repeat(np.arange(len(places)), n_b)
    n_groups = np.bincount(home[np.unique(b_group)], minlength=len(places))
    characters, lengths = group_texts(pair.digits[np.concatenate((a, b))], np.concatenate((a_group, b_group)), np.repeat([0, 1], [len(a), len(b)]))
    stops = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(n_a + n_b)))]
    characters = characters.tobytes()
    written = [characters[x:y] for x, y in zip(stops[:-1].tolist(), stops[1:].tolist(), strict=True)]

    first = np.searchsorted(b_ends, np.concatenate(([0], a_ends[:-1])), "right")
    counts = np.searchsorted(np.concatenate(([0], b_ends[:-1])), a_ends) - first
    links = np.repeat(a << 32, counts) | b[_spread(first, counts)]
    keys, links = np.unique(links, return_inverse=True)
    n_links = np.bincount(np.repeat(np.repeat(np.arange(len(places)), n_a), counts), minlength=len(places))
    link_ends = np.cumsum(n_links)

    # What the texts hold: their distinct pieces first, then the distinct pairs of these.
    held = np.array([len(x) for x in cut], np.int64)
    pieces = np.fromiter((p for own in cut for p in own), np.int64, held.sum())
    owner = np.repeat(np.arange(len(texts)), held)
    whole = np.bincount(owner, (n_a == 0)[pieces], len(texts)) == 0
    pieces, owner = pieces[whole[owner]], owner[whole[owner]]
    once, again = np.unique(owner * max(len(places), 1) + pieces, return_counts=True)
    owners, own = np.divmod(once, max(len(places), 1))
    found = np.repeat(owners, n_links[own]) * max(len(keys), 1) + links[_spread(link_ends[own] - n_links[own], n_links[own])]
    held_pairs, place = np.unique(found, return_inverse=True)
    times = np.bincount(place, np.repeat(again, n_links[own]), len(held_pairs)).astype(np.int32)
    owners, pairs = np.divmod(held_pairs, max(len(keys), 1))

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values[pieces], len(texts)).astype(np.int64)

    ends = np.cumsum(np.bincount(owners, minlength=len(texts)))
    return {
        "n_a": total(n_a), "n_b": total(n_b), "n_groups": total(n_groups), "n_links": total(n_links),
        "groups": [b"".join(map(written.__getitem__, own))[:-1] if good else b"" for own, good in zip(cut, whole.tolist(), strict=True)],
        "pairs": _lists(pairs.astype(np.int32), ends), "times": _lists(times, ends),
        "keys": keys, "docs": np.bincount(pairs, minlength=len(keys)),
    }


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of the documents of each block."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            ids.append(key)
            texts.append(text)
            size += len(text or "") + 100
            if size > BLOCK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _aligned(first: str, second: str, kind: pa.DataType, with_groups: bool):
    def run(batches):
        pair = tokenizer_pair(first, second)
        for number, (ids, texts) in enumerate(_blocks(batches)):
            found = align_block(texts, pair)
            block, n = (TaskContext.get().partitionId() << 32) + number, len(ids)
            groups, keys, docs = found.pop("groups"), found.pop("keys"), found.pop("docs")
            columns = {"block": np.full(n, block), "doc_id": pa.array(ids, kind)} | found
            columns["groups_sha256"] = [hashlib.sha256(x).hexdigest() if x else "" for x in groups]
            columns["groups"] = pa.array([x.decode() for x in groups] if with_groups else [None] * n, pa.string())
            rows = pa.table({**columns, "keys": pa.nulls(n, pa.list_(pa.int64())), "docs": pa.nulls(n, pa.list_(pa.int64()))})
            counts = {"block": [block], "keys": _lists(keys, [len(keys)]), "docs": _lists(docs, [len(keys)])}
            own = pa.table({f.name: counts.get(f.name, pa.nulls(1, f.type)) for f in rows.schema}, rows.schema)
            yield from pa.concat_tables([rows, own]).combine_chunks().to_batches(max_chunksize=1000)

    return run


def _summed(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Add the corpus-wide counts of its links to every document of a block."""
    counts = np.zeros(totals.num_rows, np.int64)
    best = np.zeros(totals.num_rows, np.int64)
    at = totals.column("at").to_numpy()
    counts[at], best[at] = totals.column("count").to_numpy(), totals.column("best").to_numpy()
    pairs, times = (docs.column(c).combine_chunks() for c in ("pairs", "times"))
    owner = np.repeat(np.arange(docs.num_rows), pairs.value_lengths().to_numpy(zero_copy_only=False))
    pairs, times = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    sums = np.zeros((2, docs.num_rows), np.int64)
    np.add.at(sums[0], owner, best[pairs] * times)
    np.add.at(sums[1], owner, counts[pairs] * times)
    kept = docs.drop_columns(["block", "pairs", "times"])
    return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def align_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text", with_groups: bool = False) -> DataFrame:
    """Align the tokens of every text, with a space before it, under two tokenizers.

    ``first`` is a byte-level BPE file of ``tokenizers`` (A), ``second`` a ``sentencepiece`` model (B), which adds that space
    itself. Tokens are linked where they share a byte; groups lie between places where tokens of both end. Returns for
    each row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose ids are linked in as many documents as A's id
    is with any other), ``count_sum`` (over all links, the number of documents that link their ids), ``groups_sha256``
    and, if asked for, ``groups``: ``a1,a2|b1;a3|b2,b3`` in ids.

    Texts that are null or empty, or that a tokenizer does not give back as they are, have no tokens. Rows that repeat an id or have
    none are documents of their own. An empty table gives no rows. Other columns are ignored.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    numbers = "n_a long, n_b long, n_groups long, n_links long"
    schema = f"block long, doc_id {kind}, {numbers}, pairs array<int>, times array<int>, groups_sha256 string, groups string, keys array<long>, docs array<long>"
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    arrow = rows.select("doc_id").limit(0).toArrow().schema.field(0).type
    aligned = stored(rows.mapInArrow(_aligned(first, second, arrow, with_groups), schema), "aligned-blocks")

    pairs = aligned.where("keys is not null").select("block", F.posexplode(F.arrays_zip("keys", "docs")).alias("at", "x")).select("block", "at", "x.*")
    totals = pairs.groupBy("keys").agg(F.sum("docs").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("keys", 32)))  # at most one row for each id of B
    totals = totals.withColumn("best", (F.col("count") == most).cast("long"))
    totals = pairs.join(totals, "keys").select(F.col("block").alias("home"), "at", "count", "best")
    texts = ["groups_sha256", *(["groups"] if with_groups else [])]
    held = aligned.where("keys is null").select("block", "doc_id", "n_a", "n_b", "n_groups", "n_links", *texts, "pairs", "times")
    result = f"doc_id {kind}, {numbers}, {', '.join(f'{c} string' for c in texts)}, n_best long, count_sum long"
    return held.groupBy("block").cogroup(totals.groupBy("home")).applyInArrow(_summed, result)
