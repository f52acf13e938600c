"""Find and remove benchmark texts that leaked into a corpus.

Every run of ten benchmark words is a window. A task holds the hashes of all
windows and looks up each run of words of its documents; a hit counts once
the words themselves agree.

The windows of a benchmark of up to ``SENT_BYTES`` go to every task. Of a
larger one, the tasks get a bitmap of fixed size, which rules out nearly all
runs of words; the few others meet the windows in a join.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from assay_matrix.llm.byte_text import LOWER, blocks, mix, spread, text_bytes, windows, words
from assay_matrix.llm.documents import documents, stored
from assay_matrix.llm.group_join import join_groups
from assay_matrix.sources.tables import read_table

WINDOW = 10
# Benchmark text whose windows are sent to every task; they take about 60 times as much memory.
SENT_BYTES = 2 << 20
# Bits of the bitmap of a larger benchmark's windows, 8 MB in all.
BITMAP_BITS = 26

_BETWEEN_WORDS = re.compile(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_FILTER_BITS = 22

MATCHES = "struct<n_words:long,runs:array<struct<first:long,last:long>>,items:array<long>>"


def _spelled(data: np.ndarray, start: int, end: int) -> bytes:
    return _BETWEEN_WORDS.sub(b" ", LOWER[data[start:end]].tobytes())


def benchmark_windows(items: list[tuple[int, str]]) -> tuple[dict[int, np.ndarray], dict[bytes, list[int]]]:
    """Hashes of the items' windows by length, and the items of each window's words."""
    hashes: dict[int, list[np.ndarray]] = {}
    named: dict[bytes, list[int]] = {}
    for item_id, text in items:
        data, offsets = text_bytes(pa.array([text], pa.string()))
        found, starts, ends, _ = words(data, offsets)
        length = min(WINDOW, len(found))
        if length:
            hashes.setdefault(length, []).append(windows(found, length))
            for a, b in zip(starts, ends[length - 1 :], strict=False):
                named.setdefault(_spelled(data, a, b), []).append(item_id)
    return {length: np.unique(np.concatenate(h)) for length, h in hashes.items()}, named


def search_windows(column: pa.Array, hashes: dict[int, np.ndarray], named: dict[bytes, list[int]]) -> pa.Array:
    """Word count, hit runs of words and items found, for each text."""
    filters = {length: np.zeros(1 << _FILTER_BITS, bool) for length in hashes}
    for length, known in hashes.items():
        filters[length][known >> np.uint64(64 - _FILTER_BITS)] = True
    out = []
    for block in blocks([pa.RecordBatch.from_arrays([column], ["text"])]):
        data, offsets = text_bytes(block["text"])
        found, starts, ends, ranges = words(data, offsets)
        owner = spread(ranges)
        hits: list[dict[int, int]] = [{} for _ in range(len(block))]
        items: list[set[int]] = [set() for _ in range(len(block))]
        for length in hashes:
            for at in np.flatnonzero(filters[length][windows(found, length) >> np.uint64(64 - _FILTER_BITS)]):
                last, doc = at + length - 1, owner[at]
                if owner[last] == doc and (of := named.get(_spelled(data, starts[at], ends[last]))):
                    first = int(at - ranges[doc])
                    hits[doc][first] = max(hits[doc].get(first, 0), first + length)
                    items[doc].update(of)
        for n, at, of in zip(np.diff(ranges), hits, items, strict=True):
            out.append({"n_words": int(n), "runs": _joined(sorted(at.items())), "items": sorted(i for i in of if i is not None)})
    item = pa.list_(pa.int64())
    runs = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("runs", runs), ("items", item)]))


def _joined(hits: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping or touching runs (first word, end) as one; ``last`` is inclusive."""
    runs: list[dict[str, int]] = []
    for first, end in hits:
        if runs and first <= runs[-1]["last"] + 1:
            runs[-1]["last"] = max(runs[-1]["last"], end - 1)
        else:
            runs.append({"first": first, "last": end - 1})
    return runs


def _bits(hashes: np.ndarray, length: int) -> np.ndarray:
    return (mix(hashes + np.uint64(length)) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _digest(data: np.ndarray, start: int, end: int) -> bytes:
    return blake2b(_spelled(data, start, end), digest_size=16).digest()


def _listed_windows(batches):
    """Each window of the items with its length in words and its bit."""
    for block in blocks(batches):
        for item_id, text in zip(block["item_id"], block["text"], strict=True):
            data, offsets = text_bytes(pa.array([text], pa.string()))
            found, starts, ends, _ = words(data, offsets)
            length = min(WINDOW, len(found))
            if length:
                named = [_digest(data, a, b) for a, b in zip(starts, ends[length - 1 :], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(named, pa.binary()), pa.array(_bits(windows(found, length), length)),
                     pa.array([length] * len(named), pa.int32()), pa.array([item_id.as_py()] * len(named), pa.int64())],
                    ["window", "bit", "length", "item_id"],
                )


def possible_windows(column: pa.Array, bitmap: np.ndarray, lengths: list[int]) -> pa.Array:
    """Word count and the runs of words whose bit is set, for each text."""
    out = []
    for block in blocks([pa.RecordBatch.from_arrays([column], ["text"])]):
        data, offsets = text_bytes(block["text"])
        found, starts, ends, ranges = words(data, offsets)
        owner = spread(ranges)
        runs: list[list[dict]] = [[] for _ in range(len(block))]
        for length in lengths:
            bits = _bits(windows(found, length), length)
            for at in np.flatnonzero(bitmap[bits >> 6] >> (bits & 63) & 1):
                last, doc = at + length - 1, owner[at]
                if owner[last] == doc:
                    first = int(at - ranges[doc])
                    runs[doc].append({"first": first, "last": first + length - 1, "window": _digest(data, starts[at], ends[last])})
        out += [{"n_words": int(n), "runs": r} for n, r in zip(np.diff(ranges), runs, strict=True)]
    run = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("window", pa.binary())])
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run))]))


def _matched_by_join(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``row`` and ``matches`` for a benchmark whose windows don't fit in every task.

    Equal texts are looked up once. The join spreads windows that very many
    texts hold, and texts that very many rows hold.
    """
    listed = stored(items.mapInArrow(_listed_windows, "window binary, bit long, length int, item_id long"))
    lengths = [r.length for r in listed.select("length").distinct().collect()]
    set_bits = listed.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    bitmap[set_bits["at"].to_numpy()] = set_bits["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    possible = arrow_udf(
        lambda t: possible_windows(t, shared.value, lengths), "struct<n_words:long,runs:array<struct<first:long,last:long,window:binary>>>"
    )
    digest = F.sha2("text", 256).alias("digest")
    held = docs.select(digest, possible("text")["runs"].alias("runs")).filter(F.size("runs") > 0)
    held = stored(held.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.any_value("runs").alias("runs")))
    places = held.select("digest", F.inline("runs"))
    named = listed.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    known = stored(places.groupBy("window").agg(F.count(F.lit(1)).alias("n")).join(named, "window"))
    verified = join_groups(places, known, "window").groupBy("digest").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    found = stored(held.select("digest", "n").join(verified, "digest"))
    # Rows without a hit stay where they are.
    scanned = docs.select(F.struct("*").alias("row"), digest, possible("text").alias("scan"))
    may_hit = F.size("scan.runs") > 0
    hit = join_groups(scanned.filter(may_hit), found, "digest").select("row", F.struct("scan.n_words", "runs", "items").cast(MATCHES).alias("matches"))
    false_alarms = scanned.filter(may_hit).join(found.select("digest"), "digest", "left_anti")
    clean = scanned.filter(~may_hit).select("row", "scan").unionByName(false_alarms.select("row", "scan"))
    return hit.unionByName(clean.select("row", F.struct("scan.n_words", F.array().alias("runs"), F.array().alias("items")).cast(MATCHES).alias("matches")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``matches``: ``n_words``, ``runs`` of hit words, ``items`` found there.

    An item of fewer than ten words, but not none, is one window. Items
    without an id mark words but are not listed. An absent text has no words.
    """
    items = stored(benchmark.select("item_id", "text").filter("text is not null").distinct())
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > SENT_BYTES:
        return _matched_by_join(docs, items)
    shared = docs.sparkSession.sparkContext.broadcast(benchmark_windows([tuple(r) for r in items.collect()]))
    search = arrow_udf(lambda t: search_windows(t, *shared.value), MATCHES)
    return docs.select(F.struct("*").alias("row"), search("text").alias("matches"))


def words_hit(runs: Column) -> Column:
    """Number of distinct words in runs that may overlap."""
    return F.size(F.array_distinct(F.flatten(F.transform(runs, lambda r: F.sequence(r["first"], r["last"]))))).cast("long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a window of the benchmark, all columns as they were."""
    return benchmark_matches(docs, benchmark).filter(F.size("matches.runs") == 0).select("row.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the hit runs of words, and what stands between their words, cut from ``text``."""

    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for value, hit in zip(text, runs.to_pylist(), strict=True):
            if hit:
                data, offsets = text_bytes(pa.array([value.as_py()], pa.string()))
                _, starts, ends, _ = words(data, offsets)
                keep = np.ones(len(data), bool)
                for run in hit:
                    keep[starts[run["first"]] : ends[run["last"]]] = False
                out.append(data[keep].tobytes().decode())
            else:
                out.append(value.as_py())
        return pa.array(out, pa.string())

    text = arrow_udf(cut, "string")("row.text", "matches.runs")
    return benchmark_matches(docs, benchmark).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every stored document stems from the stored benchmark, and from which items."""
    found = benchmark_matches(documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select("row.doc_id", "matches.*").select(
        "doc_id",
        "n_words",
        words_hit(F.col("runs")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>"))), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
    )
