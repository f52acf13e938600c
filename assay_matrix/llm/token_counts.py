"""Count the tokens of every text without encoding common words again and again.

Most of a corpus are repeats of few strings. Texts are cut where no token can
reach across, before white space, and the parts' token counts are looked up.
Every task gets a small table of the corpus' frequent parts; any other part is
encoded where it occurs, and each worker remembers the last ones. Parts are
never shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from assay_matrix.llm.documents import documents, texts

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

# Entries of the table that all tasks share, and parts that a worker remembers.
FREQUENT = 20_000
REMEMBERED = 500_000
# Longer parts hardly repeat; they are encoded each time, which bounds both tables.
LONGEST = 64
# While counting, a task holds at most this many parts, and reports those that
# make up this share of its text.
COUNTED = 200_000
SHARE = 1 / 20_000
# Characters cut into parts at a time.
STRETCH = 1 << 20

# The vocabulary writes a space as this mark, which texts may hold themselves.
SPACE = "▁"
PART = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+$")
BORDER = re.compile(f"(?<=[^ {SPACE}])(?=[ {SPACE}])")


def splits_at_spaces(model: SentencePieceProcessor) -> bool:
    """Whether tokens never reach from a character to a space after it, and texts are encoded as they are."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    probe = "  Aéﬁ  \t　b\n c "
    return all(SPACE not in p.lstrip(SPACE) for p in pieces) and model.normalize(probe) == SPACE + probe.replace(" ", SPACE)


def parts(text: str) -> Iterator[list[str]]:
    """The parts of a text, a stretch at a time; each begins with white space, the first with the one put before a text."""
    if not text:
        return
    text, begin = " " + text, 0
    while begin < len(text):
        border = BORDER.search(text, begin + STRETCH) if len(text) - begin > STRETCH else None
        end = border.start() if border else len(text)
        yield PART.findall(text[begin:end])
        begin = end


def encoded_length(model: SentencePieceProcessor, part: str) -> int:
    # The library puts a space before what it encodes, except before nothing.
    return len(model.encode(part[1:])) if len(part) > 1 else 1


class Lengths(dict):
    """Token counts of the frequent parts; any other part is encoded, or remembered from before."""

    def __init__(self, frequent: dict[str, int], definition: bytes):
        super().__init__(frequent)
        self.model = SentencePieceProcessor(model_proto=definition)
        self.remembered = lru_cache(REMEMBERED)(partial(encoded_length, self.model))

    def __missing__(self, part: str) -> int:
        return self.remembered(part) if len(part) <= LONGEST else encoded_length(self.model, part)


# A worker process keeps what it learned for its next task on the same corpus.
_lengths_of_worker: dict[str, Lengths] = {}


def frequent_parts(docs: DataFrame, most: int = FREQUENT) -> list[str]:
    """The parts that occur most often in all texts, at most ``most``.

    Each task counts its own and reports the few that make up a fair share.
    The list only saves time, so a part that is rare within each task may be missing.
    """

    def count(batches):
        seen: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for text in batch["text"]:
                for some in parts(text.as_py()):
                    seen.update(some)
                    total += len(some)
                if len(seen) > COUNTED:
                    seen = Counter(dict(seen.most_common(COUNTED // 2)))
        common = [(p, n) for p, n in seen.items() if n > total * SHARE and len(p) <= LONGEST]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in common], pa.string()), pa.array([n for _, n in common], pa.int64())], ["part", "n"])

    counted = texts(docs).select("text").mapInArrow(count, "part string, n long")
    return [r.part for r in counted.groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(most).collect()]


def count_tokens(docs: DataFrame, definition: bytes, most: int = FREQUENT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row: its text's UTF-8 bytes and tokens.

    ``definition`` is the content of a sentencepiece model's file. Counts are
    those of the library for the whole text, without tokens of begin or end.
    An absent or empty text has none. Repeated rows and ids are no matter. If
    the model's tokens can reach across spaces, texts are encoded whole.
    """
    model = SentencePieceProcessor(model_proto=definition)
    by_part = splits_at_spaces(model)
    lengths = {p: encoded_length(model, p) for p in frequent_parts(docs, most)} if by_part else {}
    shared = docs.sparkSession.sparkContext.broadcast((definition, lengths))
    run = uuid4().hex

    def count(batches):
        if run not in _lengths_of_worker:
            _lengths_of_worker.clear()
            _lengths_of_worker[run] = Lengths(shared.value[1], shared.value[0])
        lengths = _lengths_of_worker[run]

        def tokens(text: str) -> int:
            return sum(sum(map(lengths.__getitem__, some)) for some in parts(text)) if by_part else len(lengths.model.encode(text))

        for batch in batches:
            counts = pa.array([tokens(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pc.binary_length(batch["text"]).cast(pa.int64()), counts], ["doc_id", "n_bytes", "n_tokens"])

    return texts(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every stored document, and whether they exceed a window of 4096.

    ``model_file`` defaults to the 32k model in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        counted = count_tokens(documents(spark, folder), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
