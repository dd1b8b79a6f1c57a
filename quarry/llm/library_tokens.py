"""Token ids of many texts from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarry.llm.arrow_text import ragged_take
from quarry.llm.units import UnitIds, UnitMemory, lay_end_to_end

#: Units that are handed to the library as one text.
JOINED_UNITS = 200
#: Texts that are handed to the library in one call.
TEXTS_A_CALL = 50
#: White space by every definition; in byte-level BPE, units that begin otherwise are handed over alone.
BEGINNINGS = frozenset(" \n\r\t")
#: A control character that tells units apart for tokenizers that drop white space; units that hold it are handed over alone.
MARK = "\x01"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bytes_per_id(definition: str) -> np.ndarray | None:
    """How many bytes of text each id stands for, or None if a tokenizer's ids do not spell out the text.

    They do in byte-level BPE that neither changes the text nor adds to it.
    """
    parts = json.loads(definition)
    model, first, added = parts["model"], parts.get("pre_tokenizer") or {}, parts.get("added_tokens") or []
    plain = (model.get("type") == "BPE" and not parts.get("normalizer") and first.get("type") == "ByteLevel"
             and first.get("use_regex", True) and not first.get("add_prefix_space")
             and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix"))
             and not any(t.get("lstrip") or t.get("rstrip") or t["content"].split() != [t["content"]] for t in added))
    if not plain:
        return None
    # In the vocabulary every byte is one letter.
    sizes = {i: len(piece) for piece, i in model["vocab"].items()} | {t["id"]: len(t["content"].encode()) for t in added}
    return np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)], np.int64)


class LibraryEncoder:
    """Encodes texts as one tokenizer does, without special tokens, truncation and padding.

    For tokenizers whose words never reach across white space into the word
    before, such as byte-level BPE.
    """

    _encoders: dict[str, LibraryEncoder] = {}

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._sizes = bytes_per_id(definition)
        lone, spaced = (self._ids([text]).ids.tolist() for text in (MARK, f" {MARK} "))
        self._mark = lone[0] if lone == spaced and len(lone) == 1 else None
        self.encode = UnitMemory(self._tokenize).encode

    def _ids(self, texts: list[str]) -> UnitIds:
        # The library's results take some hundred bytes a token, so only a few texts' are held at a time.
        parts = [lay_end_to_end(found.ids for found in self._tokenizer.encode_batch_fast(
            texts[k:k + TEXTS_A_CALL], add_special_tokens=False)) for k in range(0, max(1, len(texts)), TEXTS_A_CALL)]
        return UnitIds(*map(np.concatenate, zip(*parts, strict=True)))

    def _tokenize(self, units: list[str]) -> UnitIds:
        """Ids of each unit.

        A call of the library costs more than a short word, so many units go in as one text where their ids can
        be told apart: by a mark between units if the tokenizer drops white space, or by the bytes they stand for.
        """
        if self._mark is not None:
            split, alone = self._split_by_mark, [MARK in u for u in units]
        elif self._sizes is not None:
            # No word reaches from one unit into the next if white space begins every unit and ends none.
            split, alone = self._split_by_bytes, [u[:1] not in BEGINNINGS or u[-1].isspace() for u in units]
        else:
            return self._ids(units)
        alone = np.array(alone, bool)
        order = np.concatenate((np.flatnonzero(~alone), np.flatnonzero(alone)))
        together = [units[k] for k in order[:len(units) - alone.sum()]]
        found = split(together)
        if found is None:
            return self._ids(units)
        rest = self._ids([units[k] for k in order[len(together):]])
        lengths = np.concatenate((found.lengths, rest.lengths))
        starts = np.cumsum(lengths) - lengths
        back = np.argsort(order)
        return UnitIds(ragged_take(np.concatenate((found.ids, rest.ids)), starts[back], lengths[back]), lengths[back])

    def _split_by_mark(self, units: list[str]) -> UnitIds:
        """Ids of units without the mark, from texts that have it after every unit."""
        ids = self._ids([f" {MARK} ".join([*units[k:k + JOINED_UNITS], ""]) for k in range(0, len(units), JOINED_UNITS)]).ids
        marks = ids == self._mark
        return UnitIds(ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1)

    def _split_by_bytes(self, units: list[str]) -> UnitIds | None:
        """Ids of units that begin with white space, or None if the vocabulary lacks some of their bytes."""
        ids = self._ids(["".join(units[k:k + JOINED_UNITS]) for k in range(0, len(units), JOINED_UNITS)]).ids
        ends = np.cumsum(pc.binary_length(pa.array(units, pa.large_string())).to_numpy())
        reached = np.cumsum(self._sizes[ids])
        last = np.searchsorted(reached, ends)
        if not np.array_equal(np.append(reached, -1)[last], ends):
            return None
        return UnitIds(ids, np.diff(last, prepend=-1))

    @classmethod
    def of(cls, definition: str) -> LibraryEncoder:
        """This worker's encoder for a tokenizer definition, built on first use."""
        if definition not in cls._encoders:
            cls._encoders[definition] = cls(definition)
        return cls._encoders[definition]
