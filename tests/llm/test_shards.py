import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from assay_matrix.llm.shards import shard_of, sharded_documents, shuffle_into_shards, write_shards

from .samples import empty_docs, odd_docs


def test_slots_have_no_gaps_and_rows_survive(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int") % 50).alias("text"))
    placed = shuffle_into_shards(docs, shards=7, bucket_bytes=2000)
    rows = placed.collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r)
    assert sorted(r.doc_id for r in rows) == list(range(3000)) and set(slots) == set(range(7))
    for own in slots.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        ids = [r.doc_id for r in sorted(own, key=lambda r: r.slot)]
        assert ids != sorted(ids) and 300 < len(ids) < 560
    assert sorted(map(tuple, shuffle_into_shards(docs.repartition(5), shards=7, bucket_bytes=2000).collect())) == sorted(map(tuple, rows))


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(5000).select(shard_of(F.col("id"), 9).alias("a"), shard_of(F.col("id"), 10).alias("b")).collect()
    moved = [r for r in rows if r.a != r.b]
    assert {r.b for r in moved} == {9} and 400 < len(moved) < 600


def test_written_parts_follow_each_other(spark, tmp_dir):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit("p").alias("part"))
    write_shards(docs, f"{tmp_dir}/shards", shards=3, bucket_bytes=3000)
    parts = defaultdict(dict)
    for file in Path(tmp_dir, "shards").glob("shard=*/part=*/*.parquet"):
        shard, part = (int(name.split("=")[1]) for name in file.parts[-3:-1])
        assert part not in parts[shard]
        parts[shard][part] = pq.ParquetFile(file).read(["doc_id", "slot"]).to_pylist()
    want = {(r.doc_id, r.shard, r.slot) for r in shuffle_into_shards(docs, shards=3, bucket_bytes=3000).collect()}
    got = {shard: [r for part in sorted(of) for r in of[part]] for shard, of in parts.items()}
    assert all(len(of) > 3 for of in parts.values())
    assert all([r["slot"] for r in rows] == list(range(len(rows))) for rows in got.values())
    assert {(r["doc_id"], shard, r["slot"]) for shard, rows in got.items() for r in rows} == want


def test_report_columns(spark, tmp_dir):
    texts = {1: "é", 2: "", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    rows = {r.doc_id: r for r in sharded_documents(spark, tmp_dir).collect()}
    for doc_id, text in texts.items():
        data, r = (text or "").encode(), rows[doc_id]
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 40)


def test_odd_rows(spark, tmp_dir):
    docs = odd_docs(spark)
    placed = shuffle_into_shards(docs, shards=3)
    assert placed.count() == docs.count() and dict(placed.dtypes)["shard"] == "int" and "bucket" in placed.columns
    assert shuffle_into_shards(empty_docs(spark)).collect() == []
    write_shards(docs, f"{tmp_dir}/shards", shards=3)
    assert spark.read.parquet(f"{tmp_dir}/shards").count() == docs.count()
