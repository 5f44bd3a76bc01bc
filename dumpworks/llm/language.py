"""Language identification that also labels the spans of mixed-language texts.

Letters' scripts narrow the candidate languages of each word. Words get a
log-likelihood per language from counts of letter triples, and a Viterbi path
over a text's words, where changing the language costs a fixed penalty, labels
every word. A text's language is the one with most of its letters.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dumpworks.llm.common import few_rows

UNDETERMINED = "und"
"""Language of texts that are null or have no letter."""

SWITCH_PENALTY = 12.0
"""Log-likelihood that a change of language between two words must win back."""

SCRIPT_RANGES = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Indic": [(0x900, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
"""Code points of each script; other letters form a script of their own."""

_SCRIPTS = len(SCRIPT_RANGES) + 1
_GRAMS = 1 << 16
_CHARS = 1_000_000
"""Characters scored at once, unless one text is longer."""

_tables: list[np.ndarray] = []


def _character_tables() -> list[np.ndarray]:
    """For every code point: whether it is a letter, its lower case and its script."""
    if not _tables:
        script = np.zeros(0x110000, np.uint8)
        for k, ranges in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in ranges:
                script[first : last + 1] = k
        lower = np.fromiter((ord(x) if len(x := c.lower()) == 1 else ord(c) for c in map(chr, range(0x110000))), np.uint32, 0x110000)
        _tables.extend((np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000), lower, script))
    return _tables


@dataclass
class Words:
    """The words (runs of letters) of several texts."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    grams: np.ndarray
    first: np.ndarray


def _words(texts: list[str]) -> Words:
    letter, lower, script = _character_tables()
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.flatnonzero(letter[codes])
    opens, closes = np.diff(at, prepend=-2) > 1, np.diff(at, append=len(codes) + 1) > 1
    small = lower[codes[at]]
    before, after = np.roll(small, 1), np.roll(small, -1)
    before[opens] = after[closes] = 0
    mixed = before * np.uint32(0x9E3779B1) + small * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    first = np.flatnonzero(opens)
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    doc = np.searchsorted(begins, at[first], side="right") - 1
    return Words(doc, at[first] - begins[doc], at[closes] + 1 - begins[doc], script[codes[at[first]]], (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16), first)


def _pieces(texts: list[str]):
    """Runs of texts, as ranges, with a bounded number of characters."""
    start = held = 0
    for k, text in enumerate(texts):
        if held and held + len(text) > _CHARS:
            yield start, k
            start, held = k, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def _counted(batches):
    counts = defaultdict(lambda: np.zeros(_GRAMS + _SCRIPTS, np.int64))
    for batch in few_rows(batches):
        texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for a, b in _pieces(texts):
            words = _words(texts[a:b])
            names = sorted(set(langs[a:b]))
            own = np.array([names.index(x) for x in langs[a:b]])[words.doc]
            by_gram = np.repeat(own, np.diff(words.first, append=len(words.grams)))
            for k, name in enumerate(names):
                counts[name][:_GRAMS] += np.bincount(words.grams[by_gram == k], minlength=_GRAMS)
                counts[name][_GRAMS:] += np.bincount(words.script[own == k], minlength=_SCRIPTS)
    for name, found in counts.items():
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(cells), pa.string()), pa.array(cells), pa.array(found[cells])], ["lang", "cell", "n"])


@dataclass
class LanguageModel:
    """Log-likelihoods of letter triples, and which languages use which script."""

    langs: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language.

    Only counts reach the driver: at most 65,536 and a few for each language.
    A language is a candidate for a script in which a hundredth of its words are
    written.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    cells = rows.mapInArrow(_counted, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(set(cells["lang"]))
    counts = np.zeros((len(langs), _GRAMS + _SCRIPTS))
    counts[[langs.index(x) for x in cells["lang"]], cells["cell"].to_numpy(int)] = cells["n"]
    grams, scripts = counts[:, :_GRAMS] + 0.5, counts[:, _GRAMS:]
    used = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(langs, np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32), (used | ~used.any(axis=0)).T)


def _best_path(scores: np.ndarray, doc: np.ndarray, docs: int, penalty: float) -> np.ndarray:
    """The most likely language of every word; all texts advance together, longest first."""
    lengths = np.bincount(doc, minlength=docs)
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(docs, int)
    rank[order] = np.arange(docs)
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    offset = np.concatenate(([0], np.cumsum(active)))
    step = np.arange(len(doc)) - (np.cumsum(lengths) - lengths)[doc]
    cell = offset[step] + rank[doc]
    laid = np.empty_like(scores)
    laid[cell] = scores
    value = np.zeros((docs, scores.shape[1]), np.float32)
    stays, best = np.empty(scores.shape, bool), np.empty(len(scores), np.uint16)
    for t, n in enumerate(active):
        own, now = slice(offset[t], offset[t + 1]), value[:n]
        best[own] = top = now.argmax(axis=1)
        now -= now[np.arange(n), top][:, None]
        np.greater_equal(now, -penalty, out=stays[own])
        np.maximum(now, -penalty, out=now)
        now += laid[own]
    state, path = value.argmax(axis=1), np.empty(len(scores), np.uint16)
    for t in range(len(active) - 1, -1, -1):
        own, now = slice(offset[t], offset[t + 1]), state[: active[t]]
        path[own] = now
        moved = ~stays[own][np.arange(len(now)), now]
        now[moved] = best[own][moved]
    return path[cell]


_FOUND = {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))}


def _labelled(texts: list[str], model: LanguageModel, penalty: float) -> list[tuple[str, float, list[dict]]]:
    found: list[tuple[str, float, list[dict]]] = [(UNDETERMINED, 0.0, [])] * len(texts)
    for a, b in _pieces(texts) if model.langs else ():
        words = _words(texts[a:b])
        if not len(words.first):
            continue
        scores = np.add.reduceat(model.grams[words.grams], words.first, axis=0)
        scores[~model.scripts[words.script]] -= 100
        path = _best_path(scores, words.doc, b - a, penalty)
        size = np.diff(words.first, append=len(words.grams))
        share = np.bincount(words.doc * len(model.langs) + path, size, (b - a) * len(model.langs)).reshape(b - a, -1)
        turns = np.flatnonzero((np.diff(words.doc, prepend=-1) != 0) | (np.diff(path.astype(int), prepend=-1) != 0))
        last = np.append(turns[1:], len(path)) - 1
        spans = defaultdict(list)
        for doc, start, end, k in zip(words.doc[turns], words.start[turns], words.end[last], path[turns], strict=True):
            spans[doc].append({"start": start, "end": end, "lang": model.langs[k]})
        for doc in spans:
            k = share[doc].argmax()
            found[a + doc] = model.langs[k], share[doc][k] / share[doc].sum(), spans[doc]
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with its rows' languages: ``lang_pred, score, spans``, which replace columns of these names.

    ``score`` is the share of the text's letters in ``lang_pred``, and ``spans``
    are its stretches of one language, in characters, from the first letter of
    a stretch to its last. Texts that are null or have no letter, and all texts if
    the model knows no language, get ``und``, 0 and no spans. Ties go to the
    language that sorts first. Repeated rows are labelled like any other.
    """
    spread = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*(f"`{c}`" for c in docs.columns if c not in _FOUND))
    at = kept.columns.index(text_col)

    def run(batches):
        for batch in few_rows(batches):
            found = _labelled([t or "" for t in batch.column(at).cast(pa.string()).to_pylist()], spread.value, penalty)
            if found:
                columns = [pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), _FOUND.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *_FOUND])

    added = StructType.fromDDL("lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))
