"""Find secrets in texts: fixed patterns, and tokens that look random.

Two character Markov models, of random strings and of ordinary identifiers,
score every long token by the mean log-likelihood ratio of its character
pairs. The models are learnt from labelled samples.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpworks.llm.matches import match_spans, replace_matches

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNMENT = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
TOKEN = r"(?<![A-Za-z0-9+/_=\x00-])[A-Za-z0-9+/_=-]{16,}+(?!\x00)"
"""A whole run of token characters that no blanked text, written as NUL characters, touches."""

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
"""Characters of tokens; the models have a count for each pair of them."""

WORD = "(?<![A-Za-z0-9+/_=-])[A-Za-z/_-]{12,}(?![A-Za-z0-9+/_=-])"

SAMPLED_RANDOM, SAMPLED_ORDINARY = 0.1, 0.9
"""Share of each model that comes from samples, whatever their number.

Random strings may hold any pair, also if all sampled secrets have one format, such as hexadecimal.
"""

SEPARATORS = "/_=-"

THRESHOLD = 0.6
"""Mean log-likelihood ratio of a character pair from which a token counts as random."""


def _assigned_length(match: Column) -> Column:
    """Length of the value in a match of ``ASSIGNED``."""
    return F.length(F.regexp_replace(match, ASSIGNMENT, ""))


def pattern_secrets(text: Column) -> Column:
    """The secrets that fixed patterns find, as an array of ``struct(start, kind, end, name, value)``.

    Kinds are 0 (``assign``: a value of 12 characters or more given to a word such as
    password), 1 (``access``: access key ids) and 2 (``hex``: 16 or more hexadecimal
    digits). Matches of one kind do not overlap. Sorted by start, then kind.
    """

    def spans(pattern: str, kind: int, name: str) -> Column:
        found = match_spans(text, pattern)
        if name == "assign":
            found = F.filter(found, lambda x: _assigned_length(x["value"]) >= 12)
        return F.transform(
            found, lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"), F.lit(name).alias("name"), x["value"].alias("value"))
        )

    return F.array_sort(F.concat(spans(ASSIGNED, 0, "assign"), spans(ACCESS, 1, "access"), spans(HEX, 2, "hex")))


def _chances(counts: np.ndarray, sampled: float, unseen: np.ndarray) -> np.ndarray:
    """Chance of each character after each other; characters without samples are followed by any alike."""
    totals = counts.sum(axis=1, keepdims=True)
    seen = np.where(totals > 0, counts / np.maximum(totals, 1), 1 / len(ALPHABET))
    return sampled * seen + (1 - sampled) * unseen


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, from labelled samples (``token``, ``secret``).

    Only the shares of the pairs count, not the number of samples. Ordinary samples
    also teach their upper and lower case. Pairs that they lack are rare, but less so
    if a character is repeated, as in rulers, followed by the next one, as in
    alphabets, or by a separator. Characters outside ``ALPHABET`` and null or
    one-character tokens teach nothing. The driver gets one count for each pair and label.
    """
    pairs = samples.where("length(token) > 1 and secret is not null").select(
        "secret", "token", F.explode(F.sequence(F.lit(1), F.length("token") - 1)).alias("at")
    )
    size = len(ALPHABET)
    found = {True: np.zeros((size, size)), False: np.zeros((size, size))}
    for secret, pair, n in pairs.groupBy("secret", F.expr("substring(token, at, 2)").alias("pair")).count().collect():
        if all(c in ALPHABET for c in pair):
            for a, b in (pair,) if secret else (pair, pair.upper(), pair.lower()):
                found[secret][ALPHABET.index(a), ALPHABET.index(b)] += n

    alike = np.full((size, size), 1 / size)
    regular = (np.eye(size) + np.roll(np.eye(size), 1, axis=1)) / 2
    separated = np.tile([(c in SEPARATORS) / len(SEPARATORS) for c in ALPHABET], (size, 1))
    ordinary = _chances(found[False], SAMPLED_ORDINARY, 0.4 * alike + 0.2 * regular + 0.4 * separated)
    return np.log(_chances(found[True], SAMPLED_RANDOM, alike) / ordinary).ravel().tolist()


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the character pairs of ``token``; the higher, the more random it looks."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def place(k: Column) -> Column:
        return F.call_function("instr", F.lit(ALPHABET), F.substring(token, k, F.lit(1))) - 1

    def ratio(total: Column, k: Column) -> Column:
        return total + F.coalesce(F.get(table, place(k) * len(ALPHABET) + place(k + 1)), F.lit(0.0))

    return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), ratio) / (F.length(token) - 1)


def labelled_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples from ``docs``: values found by the patterns are secrets, long words without a digit are not."""
    found = F.transform(pattern_secrets(F.col(text_col)), lambda x: F.regexp_replace(x["value"], ASSIGNMENT, ""))
    words = F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0))
    return docs.select(F.explode(F.array(F.struct(F.lit(True).alias("secret"), found.alias("tokens")), F.struct(F.lit(False).alias("secret"), words.alias("tokens")))).alias("s")).select(
        "s.secret", F.explode("s.tokens").alias("token")
    )


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of ``struct(start, kind, end, name, value)``.

    Holds all ``pattern_secrets`` and, as kind 3 (``random``), the tokens of 16
    characters or more that overlap none of them and score at least ``threshold``.
    Positions count characters from 0; a null or empty text has no secrets. A column of
    ``docs`` named ``secrets`` is replaced.
    """
    # Key ids and hexadecimal digits lie within one token, assignments may span several: these are blanked first.
    blanked = replace_matches(F.translate(text_col, "\0", " "), ASSIGNED, lambda m: F.when(_assigned_length(m) >= 12, F.repeat(F.lit("\0"), F.length(m))))
    apart = F.filter(match_spans(blanked, TOKEN), lambda t: ~t["value"].rlike(f"{ACCESS}|{HEX}") & (randomness(t["value"], ratios) >= threshold))
    named = F.transform(
        apart, lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end"), F.lit("random").alias("name"), t["value"].alias("value"))
    )
    return docs.withColumn("secrets", F.array_sort(F.concat(pattern_secrets(F.col(text_col)), named)))
