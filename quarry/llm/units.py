"""Cut texts into units that byte-level tokenizers treat independently.

A unit is a run of white space and the word after it.  Words repeat a lot, so
tokenizing each distinct unit once per batch saves most of the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain, compress, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quarry.llm.arrow_text import list_offsets, ragged_take

#: Units a worker remembers before it forgets those it met only once.
REMEMBERED = 500_000
UNIT = regex.compile(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+")

#: By a string's first byte in UTF-8: 1 for white space, 2 where white space and others begin alike.
FIRST_BYTE = np.zeros(256, np.uint8)
FIRST_BYTE[[*range(9, 14), *range(28, 33)]] = 1
FIRST_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = 2


class Units(NamedTuple):
    """Distinct units of some texts, each text's sequence of them, and the texts' offsets into it."""

    distinct: list[str]
    sequence: np.ndarray
    offsets: np.ndarray


def begins_with_space(parts: pa.StringArray) -> np.ndarray:
    """Whether each string is empty or begins with white space."""
    if not len(parts):
        return np.zeros(0, bool)
    ends = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset:parts.offset + len(parts) + 1]
    data = np.append(np.frombuffer(parts.buffers()[2] or b"", np.uint8)[:ends[-1]], 0)
    kind = FIRST_BYTE[data[ends[:-1]]]
    found = (kind == 1) | (ends[1:] == ends[:-1])
    unsure = np.flatnonzero((kind == 2) & ~found)
    if len(unsure):
        found[unsure] = pc.match_substring_regex(parts.take(pa.array(unsure)), r"^[\pZ\x{85}]").to_numpy(zero_copy_only=False)
    return found


def cut_units(text: pa.Array) -> Units:
    """Units of every text; joined again they give the text.

    Texts with single spaces between words take a vectorized path; texts where
    white space meets white space are cut with a regular expression.
    """
    parts = pc.split_pattern(text, " ")
    offsets = list_offsets(parts)
    flat = parts.flatten()
    odd = begins_with_space(flat)
    starts = offsets[:-1]
    if len(flat):
        odd[starts] = False  # the first part of a text has no space before it
    spaced = pc.binary_join_element_wise("", flat, " ")
    first = np.zeros(len(flat), bool)
    first[starts] = True
    units = pc.if_else(pa.array(first), flat, spaced)
    irregular = np.unique(np.searchsorted(offsets, np.flatnonzero(odd), side="right") - 1)
    if len(irregular):
        own = [UNIT.findall(text[int(k)].as_py()) for k in irregular]
        extra = pa.array([u for units_ in own for u in units_], pa.string())
        lengths = np.diff(offsets)
        begins = starts.copy()
        lengths[irregular] = list(map(len, own))
        begins[irregular] = len(units) + np.concatenate(([0], np.cumsum(lengths[irregular])[:-1]))
        units = pa.concat_arrays([units, extra])
        coded = units.dictionary_encode()
        sequence = ragged_take(coded.indices.to_numpy(), begins, lengths)
        return Units(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), sequence, np.concatenate(([0], np.cumsum(lengths))))
    coded = units.dictionary_encode()
    return Units(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), offsets)


def spread(units: Units, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text: flat ids, and the texts' offsets into them.

    ``starts`` and ``lengths`` say where in ``ids`` those of each distinct unit are.
    """
    counts = lengths[units.sequence]
    ends = np.concatenate(([0], np.cumsum(counts)))
    return ragged_take(ids, starts[units.sequence], counts), ends[units.offsets]


class UnitIds(NamedTuple):
    """Ids of several units laid end to end, and each unit's number of them."""

    ids: np.ndarray
    lengths: np.ndarray


def lay_end_to_end(found: Iterable[Sequence[int]]) -> UnitIds:
    """``UnitIds`` from the ids of each unit."""
    found = list(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return UnitIds(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths)


class UnitMemory:
    """Ids of the units a worker has met, so that each is tokenized about once."""

    def __init__(self, tokenize: Callable[[list[str]], UnitIds | Iterable[Sequence[int]]]) -> None:
        """``tokenize`` gives the ids of each unit of a list."""
        self._tokenize = tokenize
        self._places: dict[str, int] = {}
        self._ids, self._lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._again = np.zeros(0, bool)  # met in more than one call

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat 32-bit ids of all texts, and the texts' offsets into them."""
        units = cut_units(text)
        places = np.fromiter(map(self._places.get, units.distinct, repeat(-1)), np.int64, len(units.distinct))
        unknown = places < 0
        new = list(compress(units.distinct, unknown.tolist()))
        self._again[places[~unknown]] = True
        if len(self._places) + len(new) > REMEMBERED:
            places[~unknown] = self._forget(places[~unknown])
        if new:
            found = self._tokenize(new)
            found = found if isinstance(found, UnitIds) else lay_end_to_end(found)
            if len(found.lengths) != len(new):
                raise ValueError(f"{len(new)} units gave the ids of {len(found.lengths)}")
            places[unknown] = np.arange(len(self._places), len(self._places) + len(new))
            self._places.update(zip(new, range(len(self._places), len(self._places) + len(new)), strict=True))
            self._ids = np.concatenate((self._ids, found.ids))
            self._lengths = np.concatenate((self._lengths, found.lengths))
            self._again = np.concatenate((self._again, np.zeros(len(new), bool)))
        starts = np.cumsum(self._lengths) - self._lengths
        return spread(units, self._ids, starts[places], self._lengths[places])

    def _forget(self, present: np.ndarray) -> np.ndarray:
        """Forget the units met only once, or all but those present if that leaves too many; returns their new places."""
        kept = self._again
        if kept.sum() > REMEMBERED // 2:
            kept = np.zeros(len(kept), bool)
            kept[present] = True
        starts = np.cumsum(self._lengths) - self._lengths
        self._ids = ragged_take(self._ids, starts[kept], self._lengths[kept])
        self._lengths = self._lengths[kept]
        self._again = np.zeros(len(self._lengths), bool)
        # A dict keeps the order in which units came, which is that of their places.
        self._places = dict(zip(compress(self._places, kept.tolist()), range(len(self._lengths)), strict=True))
        return (np.cumsum(kept) - 1)[present]
