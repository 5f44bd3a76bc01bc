"""Token ids of many texts, with a cache of words for vocabularies that ignore white space."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

END_ID = 1
"""Id appended to every document."""

CACHED_WORDS = 400_000
"""Words that are kept for later texts."""

CHARACTERS = 1 << 22
"""Most characters of texts whose words are looked up together; a longer text is looked up alone."""

_ENDINGS = ".,;:!?)]}*#$%&\""

_MARKED = "[" + "".join(c for c in map(chr, range(1 << 16)) if c.isalpha() and not normalize("NFC", c.lower()).isalpha()) + "]"
"""Letters that become a letter and a mark when a vocabulary lower-cases or normalizes them; the mark belongs to the punctuation after it."""

_JOINED = 500
"""Words encoded as one text."""


def _groups(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in order, in groups of at most ``CHARACTERS``, so that only so many words are held apart at a time."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > CHARACTERS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _strings(words: pa.StringArray) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist


class Encoder:
    """Encodes texts to little-endian unsigned ids of ``dtype`` (2 bytes if the vocabulary allows).

    Where a vocabulary drops white space, words are encoded independently, so
    each is encoded once and then looked up. Letters and the punctuation after them are
    cached apart if they are separate words to the vocabulary. Words of letters are encoded many
    at a time if the vocabulary marks the last token of every word. Words and their ids are held in
    Arrow arrays, which take a small part of the memory of as many Python objects.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._by_word = self._encoded([" a  b\n", "a b"]) == [b"".join(self._encoded(["a", "b"]))] * 2
        splits = self._tokenizer.pre_tokenizer
        self._apart = splits is not None and all(splits.pre_tokenize_str("ab" + x)[0][1] == (0, 2) for x in [*_ENDINGS, _ENDINGS])
        self._ends = self._word_ends()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, self.dtype).tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ends(self) -> np.ndarray | None:
        """Which ids end a word; None if a word may lack such an id."""
        vocabulary, suffix = self._tokenizer.get_vocab(), getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not self._by_word or not suffix or any(x + suffix not in vocabulary for x in ByteLevel.alphabet()):
            return None
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[[k for x, k in vocabulary.items() if x.endswith(suffix)]] = True
        return ends

    def _encoded_words(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters. A text with more ends than words holds a word that counts as several; its words are encoded one by one."""
        if self._ends is None:
            return self._encoded(words)
        groups, out = [words[k : k + _JOINED] for k in range(0, len(words), _JOINED)], []
        for group, ids in zip(groups, self._encoded([" ".join(x) for x in groups]), strict=True):
            cuts = (np.flatnonzero(self._ends[np.frombuffer(ids, self.dtype)]) + 1) * self.dtype.itemsize
            out += [ids[a:b] for a, b in pairwise([0, *cuts.tolist()])] if len(cuts) == len(group) else self._encoded(group)
        return out

    def _look_up(self, words: list[str]) -> None:
        """Put ``words``, which are distinct, at the head of the cache, before those of earlier texts."""
        given, held = pa.array(words, pa.string()), len(self._words)
        place = pc.index_in(self._words, value_set=given).fill_null(-1).to_numpy()  # this way round the hash table holds the fewer words
        known, at = np.flatnonzero(place >= 0), np.full(len(given), -1)
        at[place[known]] = known
        new = np.flatnonzero(at < 0)
        letters = [k for k in new.tolist() if words[k].isalpha()]
        others = [k for k in new.tolist() if not words[k].isalpha()]
        ids = self._encoded_words([words[k] for k in letters]) + self._encoded([words[k] for k in others])
        at[letters + others] = np.arange(held, held + len(new))
        earlier = np.ones(held + len(new), bool)
        earlier[at] = False
        order = pa.array(np.concatenate([at, np.flatnonzero(earlier)[: max(CACHED_WORDS - len(at), 0)]]))
        self._words = pa.concat_arrays([self._words, given.take(pa.array(letters + others, pa.int64()))]).take(order)
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, pa.large_binary())]).take(order)

    def _word_ids(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of each of ``words``, which are distinct."""
        if not self._apart:
            self._look_up(_strings(words))
            return self._ids[: len(words)]
        # Every word is two neighbouring parts of the same bytes: letters and the punctuation after them, or all and nothing.
        start = pc.utf8_rtrim(words, characters=_ENDINGS)
        letters = pc.and_not(pc.utf8_is_alpha(start), pc.match_substring_regex(start, _MARKED))
        cuts = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1].repeat(2)[:-1]
        cuts[1::2] += pc.binary_length(pc.if_else(letters, start, words)).to_numpy()
        parts = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), words.buffers()[2]).dictionary_encode()
        self._look_up(_strings(parts.dictionary))
        ids = self._ids.take(parts.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[: len(cuts) : 2].copy()
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), ids.buffers()[2]])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text and then ``END_ID``; null counts as empty."""
        end = np.array([END_ID], self.dtype).tobytes()
        if not self._by_word:
            return [x + end for x in self._encoded([t or "" for t in texts])]
        out = []
        for group in _groups(texts):
            own = pc.split_pattern(pc.replace_substring(pa.array(group, pa.string()), "\n", " "), " ")
            words = own.values.dictionary_encode()
            ids = self._word_ids(words.dictionary).take(words.indices)
            cuts = np.frombuffer(ids.buffers()[1], np.int64)[own.offsets.to_numpy()].tolist()
            data = memoryview(ids.buffers()[2] or b"")
            out += [b"".join((data[a:b], end)) for a, b in pairwise(cuts)]
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder for a vocabulary file, kept with its cache for the worker's next tasks.

    A task has one core, so the tokenizer starts no threads of its own unless ``TOKENIZERS_PARALLELISM`` is set.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
