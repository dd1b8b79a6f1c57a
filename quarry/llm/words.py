"""Words of many texts as flat arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  In UTF-8 these are single bytes that occur in
no other character, so texts are cut byte by byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quarry.llm.arrow_text import ragged_take

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of some texts end to end.

    Word ``i`` is ``letters[ends[i] : ends[i + 1]]``; text ``t`` holds words ``offsets[t]`` to ``offsets[t + 1]``.
    """

    letters: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def column(self) -> pa.Array:
        """The words as an Arrow column."""
        return pa.Array.from_buffers(pa.large_binary(), len(self.ends) - 1,
                                     [None, pa.py_buffer(self.ends), pa.py_buffer(self.letters)])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word; equal words have equal hashes."""
        lengths = np.diff(self.ends)
        if not len(lengths):
            return np.zeros(0, np.uint64)
        place = np.arange(len(self.letters)) - np.repeat(self.ends[:-1], lengths)
        weights = powers(int(lengths.max()))
        return mixed(np.add.reduceat((self.letters.astype(np.uint64) + np.uint64(1)) * weights[place], self.ends[:-1]))

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The letters with a space after every word, and where each word then starts."""
        number = np.arange(len(self.ends))
        out = np.full(len(self.letters) + len(self.ends) - 1, 32, np.uint8)
        out[np.arange(len(self.letters)) + np.repeat(number[:-1], np.diff(self.ends))] = self.letters
        return out, self.ends + number

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Every text's kept words, joined by single spaces."""
        letters, ends = self.spaced()
        kept = np.repeat(keep, np.diff(ends))
        words = np.flatnonzero(keep)
        text = np.searchsorted(self.offsets, words, side="right")
        final = words[np.flatnonzero(np.append(text[1:] != text[:-1], True))] if len(words) else words
        kept[ends[final + 1] - 1] = False  # no space after a text's last word
        return strings(letters[kept], np.concatenate(([0], np.cumsum(kept)))[ends[self.offsets]])

    def passages(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The passages of ``counts[i]`` words, at least one, from word ``starts[i]`` on, joined by single spaces."""
        letters, ends = self.spaced()
        sizes = ends[starts + counts] - ends[starts] - 1
        return strings(ragged_take(letters, ends[starts], sizes), np.concatenate(([0], np.cumsum(sizes))))


def strings(letters: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A text column from UTF-8 bytes and the texts' offsets into them."""
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)])


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of an odd number, modulo 2**64."""
    out = np.full(count, ODD)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is as good as random."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive word hashes (texts are not told apart)."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for place, weight in enumerate(powers(length)):
        total += words[place:place + count] * weight
    return mixed(total)


def split_words(text: pa.Array) -> Words:
    """Cut every text of a column without nulls into words."""
    text = text.cast(pa.large_string())
    bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = text.buffers()[2]
    letters = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~SPACE[letters]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(letters)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    before = np.concatenate(([0], np.cumsum(inside)))
    return Words(letters[inside], np.append(before[starts], before[-1]), np.searchsorted(starts, bounds))

