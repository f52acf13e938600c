"""Pack tokenised documents into training sequences of several lengths.

Padding wastes compute, and so do long sequences made of many short texts.
Here each document goes to the shortest window that holds it (a document
longer than the longest window first fills whole ones), each length is packed
by itself, and the gaps of longer windows are filled with shorter documents,
the last one cut to fit. Windows come in groups of equal token count, so that
every training step costs the same.

A task packs the documents it reads, a pool of bounded size at a time, and
hands what doesn't fill a window to the next pool. Nothing is shuffled, and
at most one sequence per task is padded. Which documents share a sequence thus
follows from how the table is stored; shuffle it first if that has an order.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from assay_matrix.llm.byte_text import blocks
from assay_matrix.llm.documents import documents, texts
from assay_matrix.llm.word_tokens import WordTokens

WINDOWS = (512, 1024, 2048, 4096)
STEP_TOKENS = 32_768
POOL_TOKENS = 1_000_000
END_OF_TEXT = 2
TOKENIZER = "word_bpe_49k.json"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window int, step_id long"


class Piece:
    """A run of one document's tokens."""

    __slots__ = ("doc_id", "ids", "start", "end")

    def __init__(self, doc_id, ids, start, end):
        self.doc_id, self.ids, self.start, self.end = doc_id, ids, start, end

    def __len__(self):
        return self.end - self.start

    def __lt__(self, other):
        return len(self) < len(other)

    def cut(self, length: int) -> Piece:
        """Take the first ``length`` tokens off."""
        head = Piece(self.doc_id, self.ids, self.start, self.start + length)
        self.start += length
        return head


def fill_windows(pieces: list[Piece], sizes: tuple[int, ...] = WINDOWS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows with their pieces, and the pieces left for a later pool."""
    full, rest = [], []
    for piece in pieces:
        while len(piece) >= sizes[-1]:
            full.append((sizes[-1], [piece.cut(sizes[-1])]))
        if len(piece):
            rest.append(piece)
    rest.sort()
    left: list[Piece] = []
    while rest:
        longest = rest.pop()
        size = next(s for s in sizes if s >= len(longest))
        window, gap = [longest], size - len(longest)
        while gap and rest:
            # The longest document that fits, or else the shortest one, cut.
            at = bisect_right(rest, gap, key=len)
            piece = rest.pop(at - 1) if at else rest.pop(0)
            if len(piece) > gap:
                head = piece.cut(gap)
                insort(rest, piece)
                piece = head
            window.append(piece)
            gap -= len(piece)
        if gap:
            left = window
        else:
            full.append((size, window))
    return full, left


def pack_documents(docs: DataFrame, definition: str, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    ``definition`` is the tokenizer's JSON text. Every document, an absent or
    empty one too, ends with an end-of-text token, and each token lies in
    exactly one piece. ``window`` is the length a sequence is padded to; only
    the last one of a task can need any. ``with_ids`` adds the tokens
    themselves. Repeated rows are packed as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = WordTokens(shared.value)
        first = TaskContext.get().partitionId() << 32
        sequences, of_window = 0, dict.fromkeys(WINDOWS, 0)
        pool: list[Piece] = []

        def rows(packed):
            nonlocal sequences
            out = []
            for window, pieces in packed:
                group = of_window[window] * window // STEP_TOKENS
                of_window[window] += 1
                offset = 0
                for p in pieces:
                    ids = p.ids[p.start : p.end]
                    out.append((p.doc_id, p.start, len(p), crc32(ids.astype("<u4").tobytes()), len(p.ids), first + sequences, offset, window,
                                first + group * len(WINDOWS) + WINDOWS.index(window), ids))
                    offset += len(p)
                sequences += 1
            columns = list(zip(*out, strict=True)) or [()] * 10
            arrays = [pa.array(c, pa.int32() if i == 7 else pa.int64()) for i, c in enumerate(columns[:9])]
            names = [c.split()[0] for c in PIECES.split(", ")]
            if with_ids:
                ends = np.cumsum([0, *map(len, columns[9])], dtype=np.int32)
                ids = np.concatenate([np.zeros(0, np.uint32), *columns[9]]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)))
                names.append("ids")
            return pa.RecordBatch.from_arrays(arrays, names)

        for block in blocks(batches):
            for doc_id, ids in zip(block["doc_id"].to_pylist(), tokens(block["text"]), strict=True):
                pool.append(Piece(doc_id, np.append(ids, np.uint32(END_OF_TEXT)), 0, len(ids) + 1))
            if sum(map(len, pool)) >= POOL_TOKENS:
                packed, pool = fill_windows(pool)
                yield rows(packed)
        packed, pool = fill_windows(pool)
        if pool:
            packed.append((WINDOWS[-1], pool))
        yield rows(packed)

    return texts(docs).mapInArrow(pack, PIECES + ", ids array<int>" * with_ids)


def stored_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's JSON text, from ``folder`` or the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every stored document's tokens lie in the training sequences."""
    return pack_documents(documents(spark, folder), stored_tokenizer(), with_ids=False)
