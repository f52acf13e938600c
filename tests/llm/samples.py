"""Small made-up tables: texts, copies and odd rows."""

import random

# Column names that operators use for their own results or inside.
CLASHES = "kept int, score double, digest string, rank int, row string, bucket long, shard string, n_lines int, place long, label int, group_size int, _id int, class_id string, `meta.url` string"


def made_up_text(rng, n):
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(n))


def odd_rows():
    """Absent, empty, very long and repeated texts, repeated and absent ids."""
    rng = random.Random(5)
    long = made_up_text(rng, 60_000)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "!!!"), (5, "x" * 300_000), (6, long), (7, long), (7, long),
        (8, "one two"), (9, "one two"), (None, "one two"), (None, None), (10, "ÄÖ ß 漢字 ​ é"), (11, "a\nb\n\nb"),
    ]


def odd_docs(spark, with_clashes=True):
    rows = [(*r, "site", *[None] * CLASHES.count(",")) for r in odd_rows()]
    df = spark.createDataFrame([(*r, None) for r in rows], f"doc_id long, text string, source string, {CLASHES}")
    return df if with_clashes else df.select("doc_id", "text", "source")


def empty_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")
