"""Assay metadata from the summary documents (XML).

Each document is parsed once, in Arrow batches, for all properties a job
asks for. A document that the parser rejects, anywhere from its first
character to its last, is malformed and is only reported. Element steps match
by local name, so a default namespace or a prefix makes no difference; names
are case-sensitive. An element's text is the text before its first child,
with entities and CDATA decoded and comments left out; elements without such
text are left out, white space-only text is kept unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

MISSING = "missing"
MALFORMED = "malformed"


def document_texts(xml: str | None, props: Iterable[str]) -> tuple[str | None, list[list[str]]]:
    """The problem of a document, if any, and the texts of each property below ``AssaySummary``."""
    if xml is None:
        return MISSING, []
    try:
        root = ElementTree.fromstring(xml)
    except (ElementTree.ParseError, ValueError):
        return MALFORMED, []
    found = []
    for prop in props:
        level = [root]
        for step in ["AssaySummary", *filter(None, prop.split("/"))]:
            level = [child for element in level for child in element if child.tag.rpartition("}")[2] == step]
        found.append([element.text for element in level if element.text])
    return None, found


def parsed(docs: DataFrame, props: Iterable[str] = ()) -> DataFrame:
    """``aid, problem, texts``: for each document its problem or null, and an array per property."""
    props = list(props)

    def parse(column: pa.Array) -> pa.Array:
        rows = [document_texts(value.as_py(), props) for value in column]
        texts = pa.array([t for _, t in rows], pa.list_(pa.list_(pa.string())))
        return pa.StructArray.from_arrays([pa.array([p for p, _ in rows], pa.string()), texts], ["problem", "texts"])

    result = arrow_udf(parse, "struct<problem:string,texts:array<array<string>>>")
    return docs.select("aid", result("xml").alias("_d")).select("aid", "_d.problem", "_d.texts")


def doc_problems(docs: DataFrame) -> DataFrame:
    """``aid, problem`` for documents that are null or not well-formed XML."""
    return parsed(docs).filter("problem is not null").select("aid", "problem")


def assay_property(docs: DataFrame, props) -> DataFrame:
    """``aid, property, texts`` for each well-formed document and property."""
    names = F.array(*(F.lit(p) for p in props))
    rows = parsed(docs, props).filter("problem is null").select("aid", F.posexplode("texts").alias("_n", "texts"))
    return rows.select("aid", F.get(names, F.col("_n")).alias("property"), "texts")


def first_texts(docs: DataFrame, **props: str) -> DataFrame:
    """``aid`` and, for each name given, the first text of its property or null."""
    rows = parsed(docs, props.values()).filter("problem is null")
    return rows.select("aid", *(F.get(F.get("texts", F.lit(n)), F.lit(0)).alias(name) for n, name in enumerate(props)))


def catalog(docs: DataFrame) -> DataFrame:
    """One row of metadata per well-formed document."""
    props = ("SourceName", "Name", "Description", "Protocol", "Target/Name", "Target/Accession", "Method")

    def every(n):
        return F.get("texts", F.lit(n))

    def first(n):
        return F.get(every(n), F.lit(0))

    return parsed(docs, props).filter("problem is null").select(
        "aid",
        first(0).alias("source"),
        first(1).alias("name"),
        every(2).alias("descriptions"),
        every(3).alias("protocols"),
        first(4).alias("target_name"),
        first(5).alias("target_accession"),
        first(6).alias("method"),
    )
