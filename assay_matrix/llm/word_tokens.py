"""Token ids of whole batches of text for a tokenizer of separate words.

The tokenizer splits a text into runs of letters, single digits and runs of
other characters, and treats each alone. Most of a corpus are repeats of such
parts, so they are found and compared in NumPy, and the tokenizer sees each
distinct one once per task. Texts with characters beyond Latin letters and
the common symbols go through the tokenizer whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from assay_matrix.llm.byte_text import LOWER, hash_runs, text_bytes

# Distinct parts a task remembers.
PARTS_KEPT = 1_000_000

SPACE, LETTER, DIGIT, OTHER, RARE = range(5)

# Kinds of bytes; those of two-byte characters follow from both bytes.
_KIND = np.full(256, RARE, np.uint8)
_KIND[33:127] = OTHER
_KIND[[9, 10, 13, 32]] = SPACE
_KIND[48:58] = DIGIT
_KIND[65:91] = _KIND[97:123] = LETTER
_KIND[0x80:0xC0] = _KIND[0xC3:0xC6] = LETTER
# U+00A1 to U+00BF by second byte: symbols, but for two ordinals and micro, and the numbers.
_SECOND = np.full(256, OTHER, np.uint8)
_SECOND[[0xAA, 0xB5, 0xBA]] = LETTER
_SECOND[[0xB2, 0xB3, 0xB9, 0xBC, 0xBD, 0xBE]] = RARE
_SECOND[0x80:0xA1] = RARE
_SECOND[0xAD] = RARE

# Byte-level vocabularies write each byte as one printable character: bytes
# that are printable in Latin-1 as themselves, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_NAMES = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def _spelled(part: bytes) -> str:
    """A part in small letters, as the vocabulary writes it."""
    if part.isascii():
        return part.lower().decode()
    return part.decode(errors="replace").lower().encode().decode("latin-1").translate(_BYTE_NAMES)


def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the parts of each text begin and end, and which texts hold rare characters."""
    kind = _KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC2)
    kind[lead] = kind[lead + 1] = _SECOND[data[lead + 1]]
    signs = np.flatnonzero((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
    kind[signs] = kind[signs + 1] = OTHER
    dotted = np.flatnonzero((data[:-1] == 0xC4) & (data[1:] == 0xB0))
    kind[dotted] = RARE
    special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    kind[special] = RARE
    rare = np.unique(np.searchsorted(offsets, np.flatnonzero(kind == RARE), "right") - 1)

    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    border[1:-1] |= (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
    # 's, 't, 'm, 'd, 're, 've and 'll stand alone where an apostrophe opens a part.
    low = np.append(LOWER[data], np.zeros(2, np.uint8))
    marks = np.flatnonzero((data == ord("'")) & border[:-1])
    one, two = low[marks + 1], low[marks + 2]
    inside = ~border[np.minimum(marks + 2, len(data))]
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
    long = inside & (((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))
    joined = (short | long) & (np.searchsorted(offsets, marks, "right") == np.searchsorted(offsets, marks + 1, "right"))
    border[marks[joined] + 1] = False
    border[(marks + np.where(short, 2, 3))[joined]] = True

    starts = np.flatnonzero(border[:-1])
    ends = np.append(starts[1:], len(data))
    full = kind[starts] != SPACE
    return starts[full], ends[full], rare


class WordTokens:
    """Token ids of text batches, by a tokenizer given as its JSON text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self):
        self.place: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.begins = np.zeros(1, np.int64)

    def _learn(self, spelled: list[str], hashes: list[int]):
        model = self.tokenizer.model
        lists = [[token.id for token in model.tokenize(part)] for part in spelled]
        self.place.update(zip(hashes, range(len(self.place), len(self.place) + len(hashes)), strict=True))
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(list(map(len, lists)), dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in lists for i in ids), np.uint32)])

    def __call__(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them without special tokens."""
        data, offsets = text_bytes(column)
        if not len(data):
            return [np.zeros(0, np.uint32)] * len(column)
        starts, ends, rare = _parts(data, offsets)
        hashes, first, which = np.unique(hash_runs(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.place) + len(hashes) > PARTS_KEPT:
            self._forget()
        listed = hashes.tolist()
        new = [n for n, h in enumerate(listed) if h not in self.place]
        begin, end = starts[first].tolist(), ends[first].tolist()
        text = data.tobytes()
        self._learn([_spelled(text[begin[n] : end[n]]) for n in new], [listed[n] for n in new])
        place = np.fromiter(map(self.place.__getitem__, listed), np.int64, len(listed))[which]
        begin, length = self.begins[place], self.begins[place + 1] - self.begins[place]
        after = np.cumsum(length)
        ids = self.ids[np.repeat(begin - after + length, length) + np.arange(after[-1] if len(after) else 0)]
        cuts = np.append(0, after)[np.searchsorted(starts, offsets)]
        out = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        if len(rare):
            whole = self.tokenizer.encode_batch([column[int(n)].as_py() for n in rare], add_special_tokens=False)
            for n, encoded in zip(rare, whole, strict=True):
                out[n] = np.array(encoded.ids, np.uint32)
        return out
