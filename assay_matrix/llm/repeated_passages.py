"""Remove byte strings that occurred before, by refining buckets of suffixes.

A suffix array would bring equal strings together by sorting all suffixes.
Bucket-pointer refinement gets there from buckets of short strings: the bucket
of a string of 2q bytes follows from the buckets of the q bytes at its start
and q bytes later, so each round reuses the last one's. Here buckets are named
by hashes, equal in every task, and only some suffixes take part:

1. Every string of ``LENGTH`` bytes is assigned to one suffix inside it, the
   one whose first 32 bytes hash lowest. Equal strings choose alike. A suffix
   stands for a stretch of neighbouring strings, about 35 of them.
2. Suffixes meet by the bucket of their 32 bytes. Where the whole stretch has
   an earlier equal, all its strings are repeats, and where the bucket has no
   other content, none is.
3. What is left, mostly edges of repeats, is refined to full length: the
   stretches of a bucket are compared string by string, and those of a bucket
   too large for that each look for their own equals.

Every task first settles repeats within its own rows, so a passage found in a
large part of all documents sends few rows to any one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay_matrix.llm.byte_text import blocks, mix, spread, text_bytes
from assay_matrix.llm.documents import documents, stored, texts

LENGTH = 100
# Bytes of the first buckets, and how many places each string chooses from.
GRAM = 32
CHOICES = LENGTH - GRAM + 1
# Distinct stretches that one task compares with each other.
LARGE_BUCKET = 2000

_STEP = np.uint64(0xA0761D6478BD642F)
_SPREAD = np.uint64(0xE7037ED1A0B428DB)


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * _STEP + b)


def refined_buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the ``GRAM`` and of the ``LENGTH`` bytes from every place on, as far as there are so many."""
    of = {1: mix(data.astype(np.uint64) + _SPREAD)}
    q = 1
    while q < 64:
        of[2 * q] = _join(of[q][:-q], of[q][q:])
        q *= 2
    n = len(data) - LENGTH + 1
    return of[GRAM], _join(_join(of[64][:n], of[32][64 : 64 + n]), of[4][96 : 96 + n])


def _lowest(buckets: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places, the one of the next ``CHOICES`` places whose bucket is lowest."""
    bits = np.uint64(max(24, len(buckets).bit_length()))
    low = buckets >> bits << bits | np.arange(len(buckets), dtype=np.uint64)
    width = 1
    while 2 * width <= CHOICES:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[CHOICES - width : CHOICES - width + n])
    return (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _later(*keys: np.ndarray) -> np.ndarray:
    """Whether a row equals an earlier one in the last key, the first keys giving the order (least first)."""
    order = np.lexsort(keys)
    same = keys[-1][order]
    later = np.zeros(len(same), bool)
    later[order[1:]] = same[1:] == same[:-1]
    return later


def _stretches(places: np.ndarray, column: pa.Array) -> pa.RecordBatch | None:
    """One row for each chosen suffix: its bucket, the content and extent of its stretch of strings."""
    data, offsets = text_bytes(column)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return None
    gram, full = refined_buckets(data)
    size = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(size)), size)
    starts = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + offsets[owner]
    if not len(starts):
        return None
    chosen = _lowest(gram, n)[starts]
    opens = np.append(True, (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1]))
    first = np.flatnonzero(opens)
    count = np.diff(np.append(first, len(starts)))
    begin, chosen, owner = starts[first], chosen[first], owner[first]
    # The first and the last string of a stretch overlap, so they cover all of it.
    last = begin + count - 1
    content = _join(_join(full[begin], full[last]), (count * CHOICES + chosen - begin).astype(np.uint64))
    place, at = places[owner], begin - offsets[owner]
    settled = _later(at, place, content)
    # Settled neighbours become one row, with a bucket of its own.
    joins = np.append(False, settled[1:] & settled[:-1] & (owner[1:] == owner[:-1]))
    heads = np.flatnonzero(~joins)
    count = np.add.reduceat(count, heads)
    settled, place, at = settled[heads], place[heads], at[heads]
    bucket = np.where(settled, _join(place.astype(np.uint64), at.astype(np.uint64)), gram[chosen[heads]])
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket.view(np.int64)), pa.array(content[heads].view(np.int64), mask=settled), pa.array(place),
         pa.array(at.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array((chosen - begin)[heads].astype(np.int32))],
        ["bucket", "content", "place", "begin", "n", "inner"],
    )


def _first_buckets(batches) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        rows = _stretches(np.asarray(block["place"]), block["text"])
        if rows is not None:
            yield rows


def _open_stretches(batches) -> Iterator[pa.RecordBatch]:
    """The bytes of each open stretch; or, of large buckets, the bucket of each single string."""
    for block in blocks(batches):
        out = []
        for place, text, stretches in zip(block["place"].to_pylist(), block["text"], block["stretches"].to_pylist(), strict=True):
            data = text.as_py().encode()
            full = None
            for s in stretches:
                if s["large"]:
                    if full is None:
                        full = refined_buckets(np.frombuffer(data, np.uint8))[1].view(np.int64)
                    out += [(int(full[b]), place, b, 1, 0, None) for b in range(s["begin"], s["begin"] + s["n"])]
                else:
                    out.append((s["bucket"], place, s["begin"], s["n"], s["inner"], data[s["begin"] : s["begin"] + s["n"] + LENGTH - 1]))
        if out:
            key, place, begin, n, inner, content = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), pa.array(place, pa.int64()), pa.array(begin, pa.int32()), pa.array(n, pa.int32()), pa.array(inner, pa.int32()), pa.array(content, pa.binary())],
                ["bucket", "place", "begin", "n", "inner", "content"],
            )


def _compared(rows: pa.Table) -> pa.RecordBatch:
    """The strings of whole buckets of stretches that have an earlier equal in their bucket."""
    rows = rows.combine_chunks()
    content = rows["content"].combine_chunks()
    data, offsets = np.frombuffer(b"".join(content.to_pylist()), np.uint8), np.append(0, np.cumsum(np.asarray(pc.binary_length(content)), dtype=np.int64))
    n, inner, begin, place, bucket = (np.asarray(rows[c]) for c in ("n", "inner", "begin", "place", "bucket"))
    owner = spread(np.append(0, np.cumsum(n)))
    step = np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
    full = refined_buckets(data)[1][offsets[owner] + step]
    # Equal strings lie alike around the suffix they were assigned to.
    key = _join(_join(full, bucket.view(np.uint64)[owner]), (inner[owner] - step).astype(np.uint64))
    later = _later(begin[owner] + step, place[owner], key)
    return _ranges(place[owner][later], (begin[owner] + step)[later])


def _ranges(place: np.ndarray, begin: np.ndarray) -> pa.RecordBatch:
    """Neighbouring strings, given in order within each stretch, as one row."""
    opens = np.ones(len(place), bool)
    opens[1:] = (place[1:] != place[:-1]) | (begin[1:] != begin[:-1] + 1)
    first = np.flatnonzero(opens)
    n = np.diff(np.append(first, len(place)))
    return pa.RecordBatch.from_arrays([pa.array(place[first]), pa.array(begin[first].astype(np.int32)), pa.array(n.astype(np.int32))], ["place", "begin", "n"])


def _repeats_in_buckets(batches) -> Iterator[pa.RecordBatch]:
    """Repeats among rows sorted by bucket, place and begin."""
    held: list[pa.RecordBatch] = []
    before = None
    for batch in batches:
        if not len(batch):
            continue
        single = np.asarray(batch["content"].is_null())
        bucket = np.asarray(batch["bucket"])
        repeats = single & (bucket == np.append(bucket[0] if before == bucket[0] else ~bucket[0], bucket[:-1]))
        if repeats.any():
            yield _ranges(np.asarray(batch["place"])[repeats], np.asarray(batch["begin"])[repeats])
        before = bucket[-1]
        # A bucket may go on in the next batch: compare those that are complete.
        whole = int(np.searchsorted(bucket, before))
        if whole:
            held.append(batch.slice(0, whole))
            rows = pa.Table.from_batches(held).filter(pc.field("content").is_valid())
            held = []
            if len(rows):
                yield _compared(rows)
        held.append(batch.slice(whole).filter(batch["content"].slice(whole).is_valid()))
    if held and len(rows := pa.Table.from_batches(held)):
        yield _compared(rows)


def repeated_strings(numbered: DataFrame) -> DataFrame:
    """``place, begin, n``: runs of ``n`` strings of ``LENGTH`` bytes that each occurred before.

    ``numbered`` has ``text`` and a unique ``place`` giving the documents' order.
    """
    stretches = numbered.mapInArrow(_first_buckets, "bucket long, content long, place long, begin int, n int, inner int")
    # One shuffle serves both windows.
    stretches = stretches.repartition("bucket")
    content = Window.partitionBy("bucket", "content").orderBy("place", "begin")
    nth = stretches.withColumn("nth", F.row_number().over(content))
    contents = F.sum((F.col("nth") == 1).cast("int")).over(Window.partitionBy("bucket"))
    met = stored(
        nth.withColumn("contents", contents)
        .withColumn("repeated", F.col("content").isNull() | (F.col("nth") > 1))
        .filter("repeated or contents > 1")
        .select("bucket", "place", "begin", "n", "inner", "repeated", (F.col("contents") > LARGE_BUCKET).alias("large"))
    )
    still_open = met.filter("not repeated").groupBy("place").agg(F.collect_list(F.struct("bucket", "begin", "n", "inner", "large")).alias("stretches"))
    refined = (
        numbered.join(still_open, "place").select("place", "text", "stretches")
        .mapInArrow(_open_stretches, "bucket long, place long, begin int, n int, inner int, content binary")
        .repartition("bucket").sortWithinPartitions("bucket", "place", "begin")
        .mapInArrow(_repeats_in_buckets, "place long, begin int, n int")
    )
    return met.filter("repeated").select("place", "begin", "n").unionByName(refined)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the bytes left, for every row.

    Each byte goes that lies in a string of ``LENGTH`` bytes that also starts
    earlier: in a document with a smaller ``doc_id``, or before in the same
    one. Strings are judged on the input and never cross documents. An absent
    text is an empty one. Rows without an id come first, and rows that share
    one follow each other in the order of their texts. The bytes left need
    not be valid UTF-8, since a repeat can begin or end inside a character.
    """
    rows = texts(docs)
    unclear = rows.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 or doc_id is null")
    if unclear.isEmpty():
        numbered = rows.select(F.col("doc_id").alias("place"), "text")
    else:
        numbered = stored(rows.orderBy(F.asc_nulls_first("doc_id"), "text").withColumn("place", F.monotonically_increasing_id()))
    # The same columns in both joins, so that the texts are shuffled once.
    ordered = numbered.select("place", "text").filter("place is not null")
    found = repeated_strings(ordered).groupBy("place").agg(F.collect_list(F.struct("begin", "n")).alias("repeats"))

    def remove(batches):
        for block in blocks(batches):
            kept, removed, spans = [], [], []
            for text, repeats in zip(block["text"], block["repeats"].to_pylist(), strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for r in repeats or ():
                    edges[r["begin"]] += 1
                    edges[r["begin"] + r["n"] - 1 + LENGTH] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
            sizes = pc.binary_length(block["text"]).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([block["place"], sizes, pa.array(removed), pa.array(spans), pa.array(kept, pa.binary())], ["place", "n_bytes", "n_removed", "n_spans", "kept"])

    left = ordered.join(found, "place", "left").mapInArrow(remove, "place long, n_bytes long, n_removed long, n_spans long, kept binary")
    if "doc_id" in numbered.columns:
        return left.join(numbered.select("place", "doc_id"), "place").select("doc_id", *left.columns[1:])
    return left.withColumnRenamed("place", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats leave of every stored document."""
    left = remove_repeats(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
