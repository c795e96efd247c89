"""Fast encoding of many texts with a byte-level BPE tokenizer file.

Byte-level BPE first splits a text into words and then merges each word by itself, so a word has
the same ids wherever it stands. The encoder therefore has the tokenizer merge a word once and
looks it up afterwards; the memory of words is bounded. Strings that look like special tokens are
ordinary text.
"""

from __future__ import annotations

import json
import os
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

_LETTER, _NUMBER, _MARK, _SPACE, _WHITE = range(5)
_STARTS_OPEN, _ENDS_OPEN = 1, 2


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself where it prints, else from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class StretchEncoder:
    """Encodes texts stretch by stretch, where a stretch runs from one blank to the next.

    A subclass says which ids a stretch has. They are found once and looked up afterwards: a batch is
    split and its different stretches are counted out by Arrow, so Python sees each of them once. What
    is remembered is bounded.
    """

    blank = " "

    def __init__(self, remembered: int = 400_000):
        self._remembered = remembered
        self._codes: dict = {}
        self._ids, self._begin, self._edges = array("I"), array("q", [0]), bytearray()

    def _learn(self, stretches: list[str], opening: bool) -> Iterator[tuple[Iterable[int], bool, bool]]:
        """For each stretch its ids, and whether its start and its end can join the stretch beside it.

        ``opening`` stretches start a text; before all others stands a blank that belongs to them.
        """
        raise NotImplementedError

    def _whole(self, text: str) -> Iterable[int]:
        """Ids of a text in which neighbouring stretches can join."""
        raise NotImplementedError

    def _forget(self) -> None:
        """Keep the stretches met first, which are the frequent ones, and drop what came after."""
        while len(self._codes) > self._remembered:
            self._codes.popitem()
        n = len(self._codes)
        del self._begin[n + 1 :], self._edges[n:], self._ids[self._begin[n] :]

    def _known(self, stretches: list[str], opening: bool) -> np.ndarray:
        keys = [(s,) for s in stretches] if opening else stretches
        new = list(dict.fromkeys(k for k in keys if k not in self._codes))
        texts = [k[0] for k in new] if opening else new
        for key, (ids, starts, ends) in zip(new, self._learn(texts, opening), strict=True):
            self._codes[key] = len(self._edges)
            self._ids.extend(ids)
            self._begin.append(len(self._ids))
            self._edges.append(_STARTS_OPEN * starts | _ENDS_OPEN * ends)
        return np.fromiter(map(self._codes.__getitem__, keys), np.int64, len(keys))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each begins (one more offset than texts).

        A null text counts as empty and has no ids.
        """
        if not texts:
            return _joined([])
        self._forget()
        split = pc.split_pattern(pa.array([t or "" for t in texts], pa.large_string()), self.blank)
        stretches, starts = split.values, split.offsets.to_numpy()
        distinct = stretches.dictionary_encode()
        codes = self._known(distinct.dictionary.to_pylist(), False)[distinct.indices.to_numpy()]
        codes[starts[:-1]] = self._known(stretches.take(pa.array(starts[:-1])).to_pylist(), True)
        begin = np.array(self._begin)
        first, size = begin[codes], np.diff(begin)[codes]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = np.array(self._ids)[np.repeat(first - before[:-1], size) + np.arange(before[-1])]
        offsets = before[starts]
        edges = np.array(self._edges)[codes]
        joins = (edges[:-1] & _ENDS_OPEN > 0) & (edges[1:] & _STARTS_OPEN > 0)
        joins[starts[1:-1] - 1] = False  # between two texts
        odd = np.unique(np.searchsorted(starts, np.flatnonzero(joins), "right") - 1)
        if not len(odd):
            return ids, offsets
        parts = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        for i in odd:
            parts[i] = np.fromiter(self._whole(texts[i]), np.uint32)
        return _joined(parts)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point: letter, number, mark, space or other white space."""
    kinds = np.full(sys.maxunicode + 1, _MARK, np.uint8)
    points = "".join(map(chr, range(0xD800))) + "\ue000" * 0x800 + "".join(map(chr, range(0xE000, len(kinds))))
    for kind, run in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_WHITE, r"\s+")):
        for m in regex.finditer(run, points):
            kinds[m.start() : m.end()] = kind
    kinds[ord(" ")] = _SPACE
    return kinds


def _word_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where words start in texts that stand in a row as code points.

    Each text is split as vocabularies of this family are trained with:
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
    """
    n, kinds = len(points), _kinds()[points]
    opens = np.zeros(n + 3, bool)  # three more places, as a short form ends up to three further on
    opens[text_starts] = True
    white = kinds >= _SPACE
    start = opens.copy()
    run = np.minimum(kinds, _SPACE)
    start[1:n] |= run[1:] != run[:-1]
    # The last blank of a run stands apart, or with what follows if it is a space.
    last = white[:-1] & ~white[1:] & ~opens[1:n]
    start[: n - 1] |= last
    start[1:n] &= ~(last & (kinds[:-1] == _SPACE))
    at = np.flatnonzero(points == ord("'"))
    at = at[start[at] & ~opens[at + 1] & (at + 1 < n)]
    one, two = points[at + 1], points[np.minimum(at + 2, n - 1)]
    short = at[np.isin(one, [*map(ord, "stmd")])]
    pair = (np.isin(one, [*map(ord, "rv")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    long = at[pair & ~opens[at + 2] & (at + 2 < n)]
    start[short + 1] = start[long + 1] = start[long + 2] = False
    start[short + 2] = start[long + 3] = True
    return np.flatnonzero(start[:n])


class TextEncoder:
    """A byte-level BPE tokenizer file's encoder.

    The words of a batch are told apart by Arrow, so Python sees each different one once. At most
    ``remembered`` words stay known from batch to batch.
    """

    def __init__(self, path: str, remembered: int = 400_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        splitter = config.get("pre_tokenizer") or {}
        self._by_word = (
            config["model"]["type"] == "BPE"
            and not config.get("normalizer")
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
        )
        self._letters = _byte_letters()
        self._model = self._tokenizer.model
        self._remembered = remembered
        self._places: dict[str, int] = {}
        self._ids, self._begin = array("I"), array("q", [0])

    def _merge(self, word: str) -> list[int]:
        if word.isascii() and word[1:].isalnum():
            letters = self._letters[ord(word[0])] + word[1:]  # letters and digits stand for themselves
        else:
            letters = word.encode().decode("latin-1").translate(self._letters)
        return [t.id for t in self._model.tokenize(letters)]

    def _known(self, words: list[str]) -> np.ndarray:
        """The place of each of the different ``words`` among the known ones, which they join."""
        while len(self._places) > self._remembered:
            self._places.popitem()  # the words met first stay, which are the frequent ones
        n = len(self._places)
        del self._begin[n + 1 :], self._ids[self._begin[n] :]
        places = self._places
        for word in words:
            if word not in places:
                places[word] = len(places)
                self._ids.extend(self._merge(word))
                self._begin.append(len(self._ids))
        return np.fromiter(map(places.__getitem__, words), np.int64, len(words))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each begins (one more offset than texts).

        A null text counts as empty and has no ids.
        """
        if not self._by_word:
            found = self._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
            return _joined([np.array(e.ids, np.uint32) for e in found])
        if not any(texts):
            return _joined([[]] * len(texts))
        held = pa.array([t or "" for t in texts], pa.large_string())
        _, ends, data = held.buffers()
        ends = np.frombuffer(ends, np.int64, len(texts) + 1)
        points = np.frombuffer(data, np.uint8, ends[-1])
        letters = None
        if points.max() > 127:
            letters = np.append(np.flatnonzero(points & 0xC0 != 0x80), len(points))  # the first byte of each
            ends = np.searchsorted(letters, ends)
            points = np.frombuffer("".join(t or "" for t in texts).encode("utf-32-le"), "<u4")
        starts = np.append(_word_starts(points, ends), len(points))
        first = np.searchsorted(starts, ends)  # word of each text
        cuts = starts if letters is None else letters[starts]
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data).dictionary_encode()
        places = self._known(words.dictionary.to_pylist())
        begin = np.array(self._begin)
        begin, size = begin[places], np.diff(begin)[places]
        word = words.indices.to_numpy()
        size = size[word]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = np.array(self._ids)[np.repeat(begin[word] - before[:-1], size) + np.arange(before[-1])]
        return ids, before[first]


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)
    return np.concatenate([np.empty(0, np.uint32), *parts]), offsets


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer file, kept from task to task."""
    return TextEncoder(path)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    n = len(offsets) - 1
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(n + 1)


def text_batches(batches: Iterator[pa.RecordBatch], rows: int = 2000, size: int = 1 << 22) -> Iterator[tuple[list, list]]:
    """Ids and texts of (doc_id, text) batches in lists of at most ``rows`` texts and ``size`` bytes.

    A longer text comes alone.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        lo = 0
        while lo < len(ends):
            fits = int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + size, "right"))
            part = batch.slice(lo, min(max(fits - lo, 1), rows))
            yield part.column(0).to_pylist(), part.column(1).to_pylist()
            lo += part.num_rows
