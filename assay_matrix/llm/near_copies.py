"""Near duplicates: dart signatures, banding, exact similarity of the candidates.

A document is the set of its runs of five words. DartMinHash throws darts,
fixed by a hash, at the region of each run; a dart has a rank and belongs to
one of the signature's coordinates, and the lowest-ranked dart that hits the
document is the coordinate's value. Two documents agree in a coordinate with
a probability equal to their similarity. Few darts hit, however many words
there are, so long signatures cost little. (With ``repeats``, a run counts as
often as it occurs, each occurrence having a region of its own.)

Documents that agree in all coordinates of a band share a bucket, and all
similar documents that share one are linked. Most links need few comparisons:
each document is first compared with its bucket's first document, and with its
neighbour when the bucket is sorted by the next band's coordinates, which
brings the most similar ones together. A family of thousands of copies becomes
one class that way. Then the members of a bucket that are still in different
classes are all compared, in blocks, so that no similar pair is missed among
pages of one template that are not quite copies of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay_matrix.llm.byte_text import blocks, mix, spread, text_bytes, windows, words
from assay_matrix.llm.components import connected_components
from assay_matrix.llm.documents import documents, stored, texts
from assay_matrix.llm.group_join import join_groups
from assay_matrix.llm.id_filter import may_be_among

RUN = 5
SIMILARITY = 0.8
# Documents just similar enough share a band with probability 0.9999.
BANDS, ROWS = 24, 5
# Darts that hit a document, on average, for each coordinate: one in a
# million coordinates gets none.
DARTS = 14

# A bucket of more documents is split by its order before it is sorted, and
# one of very many, whose order may be the same for most, evenly as well.
LARGE_BUCKET, HUGE_BUCKET = 100_000, 10_000_000

# Word runs in a block of documents that are all compared with another block;
# a document counts as so many more, which bounds the number of short ones.
BLOCK, EACH = 1 << 18, 500

_STEP = np.uint64(0xA0761D6478BD642F)


def word_runs(column: pa.Array, repeats: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``RUN`` words, and each text's range of them.

    A text of fewer words, but not none, is one run.
    """
    data, offsets = text_bytes(column)
    hashes, _, _, ranges = words(data, offsets)
    owner = spread(ranges)
    runs = windows(hashes, RUN)
    whole = owner[: len(runs)] == owner[RUN - 1 :][: len(runs)]
    runs, of = runs[whole], owner[: len(runs)][whole]
    short = np.flatnonzero((np.diff(ranges) > 0) & (np.diff(ranges) < RUN))
    if len(short):
        alone = np.array([mix(windows(hashes[ranges[d] : ranges[d + 1]], ranges[d + 1] - ranges[d]))[0] for d in short])
        runs, of = np.concatenate([runs, alone]), np.concatenate([of, short])
    order = np.lexsort((runs, of))
    runs, of = runs[order], of[order]
    opens = np.ones(len(runs), bool)
    opens[1:] = (runs[1:] != runs[:-1]) | (of[1:] != of[:-1])
    if repeats:
        first = np.flatnonzero(opens)
        nth = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
        runs = mix(runs + nth.astype(np.uint64) * _STEP)
    else:
        runs, of = runs[opens], of[opens]
    return runs, np.searchsorted(of, np.arange(len(column) + 1))


def dart_signatures(runs: np.ndarray, ranges: np.ndarray, coordinates: int) -> np.ndarray:
    """For each text and coordinate, the rank of the lowest dart that hits one of its runs."""
    n = len(ranges) - 1
    lowest = np.full(n * coordinates, np.inf)
    owner = spread(ranges)
    # Ranks arrive at each region at rate one; a text of many runs sees
    # enough darts at low ranks.
    limit = (DARTS * coordinates / np.maximum(np.diff(ranges), 1))[owner]
    rank = np.zeros(len(runs))
    while len(runs):
        runs = mix(runs + _STEP)
        rank = rank - np.log(((runs >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
        hits = rank < limit
        runs, rank, limit, owner = runs[hits], rank[hits], limit[hits], owner[hits]
        coordinate = (mix(runs ^ _STEP) % np.uint64(coordinates)).astype(np.int64)
        np.minimum.at(lowest, owner * coordinates + coordinate, rank)
    return lowest.reshape(n, coordinates)


def signatures(docs: DataFrame, repeats: bool = False) -> DataFrame:
    """``doc_id``, number of word runs, a hash of their set; for each band a bucket and a place in its order."""

    def sign(batches):
        for block in blocks(batches):
            runs, ranges = word_runs(block["text"], repeats)
            n = len(block)
            sizes = np.diff(ranges)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(runs))])
            bits = dart_signatures(runs, ranges, BANDS * ROWS).view(np.uint64).reshape(n, BANDS, ROWS)
            bands = np.tile(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), (n, 1))
            places = np.zeros((n, BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands * _STEP + bits[:, :, row])
                places = places << np.uint64(12) | mix(np.roll(bits[:, :, row], -1, axis=1)) >> np.uint64(52)
            ends = pa.array(np.arange(n + 1, dtype=np.int32) * BANDS)
            pairs = pa.StructArray.from_arrays(
                [pa.array(bands.ravel().view(np.int64)), pa.array(places.ravel().view(np.int64))], ["bucket", "place"]
            )
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(sizes), pa.array((sums[ranges[1:]] - sums[ranges[:-1]]).view(np.int64)),
                 pa.ListArray.from_arrays(ends, pairs)],
                ["doc_id", "n_runs", "set_hash", "bands"],
            )

    return texts(docs).mapInArrow(sign, "doc_id long, n_runs long, set_hash long, bands array<struct<bucket:long,place:long>>")


def _run_sets(docs: DataFrame, repeats: bool) -> DataFrame:
    def list_runs(batches):
        for block in blocks(batches):
            runs, ranges = word_runs(block["text"], repeats)
            lists = pa.ListArray.from_arrays(pa.array(ranges.astype(np.int32)), pa.array(runs.view(np.int64)))
            yield pa.RecordBatch.from_arrays([block["doc_id"], lists], ["doc_id", "runs"])

    return texts(docs).mapInArrow(list_runs, "doc_id long, runs array<long>")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """Members of the buckets with several: ``bucket, n, doc_id`` and the two documents to compare each with first.

    ``buckets`` has columns ``bucket``, ``place`` (its order) and ``doc_id``.
    """
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).filter("n > 1")
    part = F.when(F.col("n") > LARGE_BUCKET, F.shiftright("place", 36))
    share = F.pmod(F.xxhash64("doc_id"), F.floor(F.col("n") / HUGE_BUCKET) + 1)
    sorted_bucket = Window.partitionBy("bucket", part, share).orderBy("place", "doc_id")
    met = join_groups(buckets, shared, "bucket").withColumn("before", F.lag("doc_id").over(sorted_bucket))
    return met.select("bucket", "n", "doc_id", "first", "before")


def first_links(members: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs ``a, b`` among each member's first two comparisons."""
    pairs = (
        members.select("doc_id", F.explode(F.array("first", "before")).alias("other"))
        .filter("doc_id <> other").select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct()
    )
    both = pairs.join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")
    common = F.size(F.array_intersect("runs_a", "runs_b"))
    return both.filter(common >= similarity * (F.size("runs_a") + F.size("runs_b") - common)).select("a", "b")


def _compare_blocks(similarity: float):
    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("block", "ascending"), ("in_main", "ascending")])
        block, in_main, classes = (cell[c].to_numpy() for c in ("block", "in_main", "class_id"))
        low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
        sizes = pc.list_value_length(cell["runs"]).to_numpy().astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        runs = np.unique(pc.list_flatten(cell["runs"]).to_numpy(), return_inverse=True)[1]
        held = np.zeros(len(runs), bool)
        second = np.searchsorted(block, high)
        links = set()
        for x in np.flatnonzero((block == low) & ~in_main):
            y = max(x + 1, second)
            if y == len(block):
                break
            own = runs[starts[x] : starts[x + 1]]
            held[own] = True
            common = np.add.reduceat(held[runs[starts[y] :]], starts[y:-1] - starts[y], dtype=np.int64)
            held[own] = False
            alike = common >= similarity * (sizes[x] + sizes[y:] - common)
            links.update((int(classes[x]), int(c)) for c in np.unique(classes[y:][alike]) if c != classes[x])
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def links_across(members: DataFrame, runs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of classes with similar documents in one bucket, from comparing all of them.

    The first comparisons settle buckets of two. In any other, the members of
    its largest class are compared with the rest only, and the rest with each
    other as well; so a large class and a few strangers cost little. Both are
    dealt into blocks, and a task compares two blocks.
    """
    sizes = runs.groupBy("doc_id").agg((F.max(F.size("runs")) + EACH).alias("weight"))
    known = sizes.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = members.filter("n > 2").select("bucket", "doc_id").join(known, "doc_id").select(
        "bucket", "doc_id", "weight", F.coalesce("root", "doc_id").alias("class_id")
    )
    by_class = placed.groupBy("bucket", "class_id").agg(F.sum("weight").alias("of_class"), F.count(F.lit(1)).alias("n"))
    unsettled = by_class.groupBy("bucket").agg(
        F.max(F.struct("of_class", "class_id")).alias("main"), F.sum("of_class").alias("total"),
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_classes"),
    ).filter("n_classes > 1").select(
        "bucket", "n", F.col("main.class_id").alias("main"),
        (F.floor(F.col("main.of_class") / BLOCK) + 1).alias("main_blocks"),
        (F.floor((F.col("total") - F.col("main.of_class")) / BLOCK) + 1).alias("other_blocks"),
    )
    # The largest class begins in the others' last block, so a small bucket is one block.
    in_main = F.col("class_id") == F.col("main")
    share = F.pmod(F.xxhash64("doc_id"), F.when(in_main, F.col("main_blocks")).otherwise(F.col("other_blocks")))
    dealt = join_groups(placed, unsettled, "bucket").select(
        "bucket", "doc_id", "class_id", in_main.alias("in_main"),
        F.when(in_main, F.col("other_blocks") - 1 + share).otherwise(share).alias("block"),
        F.when(in_main, F.col("other_blocks") - 1).otherwise(F.col("other_blocks") + F.col("main_blocks") - 2).alias("last"),
    )
    cells = dealt.join(runs, "doc_id").withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).select(
        "bucket", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "in_main", "class_id", "runs"
    )
    return cells.groupBy("bucket", "low", "high").applyInArrow(_compare_blocks(similarity), "a long, b long").distinct()


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY, repeats: bool = False) -> DataFrame:
    """``doc_id, class_id`` for every row: documents linked by near copies form a class.

    The class is named by its smallest ``doc_id``. Texts without words are
    like no other. Rows that share a ``doc_id`` are one document, linked
    wherever one of them is; a row without an id has no class.
    """
    signed = stored(signatures(docs, repeats))
    same = signed.filter("n_runs > 0 and doc_id is not null").groupBy("n_runs", "set_hash")
    sets = stored(same.agg(F.min("doc_id").alias("doc_id"), F.min_by("bands", "doc_id").alias("bands"), F.count(F.lit(1)).alias("n")))
    members = stored(shared_buckets(sets.select("doc_id", F.inline("bands"))))
    named = members.select("doc_id").distinct()
    runs = stored(_run_sets(docs.select("doc_id", "text").filter(may_be_among(named)).join(named, "doc_id", "left_semi"), repeats))
    first = sets.select("n_runs", "set_hash", F.col("doc_id").alias("b"), "n").filter("n > 1")
    equal = join_groups(signed.select("doc_id", "n_runs", "set_hash"), first, "n_runs", "set_hash").select(F.col("doc_id").alias("a"), "b")
    classes = connected_components(first_links(members, runs, similarity).unionByName(equal))
    across = stored(links_across(members, runs, classes, similarity))
    if not across.isEmpty():
        classes = connected_components(classes.toDF("a", "b").unionByName(across))
    return signed.select("doc_id").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("class_id")
    )


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest ``doc_id``."""
    gone = stored(near_copy_classes(docs, similarity).filter("class_id < doc_id").select("doc_id").distinct())
    asked = may_be_among(gone)
    # The columns travel as one, whatever their names.
    rows = docs.filter(asked).select("doc_id", F.struct("*").alias("row"))
    left = rows.join(gone, "doc_id", "left_anti").select("row.*")
    return docs.filter(~asked).unionByName(left)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document with its class of near copies, and whether it is the one to keep."""
    classes = near_copy_classes(documents(spark, folder))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
