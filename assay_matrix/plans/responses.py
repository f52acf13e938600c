"""Jobs over stored raw lookup responses (what the per-compound downloader receives).

The response that counts for a roster entry and attempt is the latest to
arrive (``fetched_at``, then ``request_id``). An entry's records come from
attempt 1 when it is ok, else from attempt 2 (the ``CAS-`` retry) when that
is ok and attempt 1 found nothing; otherwise the entry is skipped with the
reason its responses give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.functions.codes import DOCUMENTED_LABELS, strict_code
from assay_matrix.functions.text import clean_text
from assay_matrix.operators import counts, matrix, replicates, roster
from assay_matrix.plans.records import MIN_ACTIVES
from assay_matrix.session import checkpoint_root, scratch_path
from assay_matrix.sources import responses as rs
from assay_matrix.sources.sinks import write_if_any
from assay_matrix.sources.tables import responses, roster_entries

TEXT_KEY = ("list_id", "identifier")


def classified(resp: DataFrame, materialize: bool = False) -> DataFrame:
    """Responses with their trimmed identifier, class and parsed records.

    Jobs that read the parsed responses in more than one branch pass
    ``materialize`` so that bodies are parsed once and read back from the
    shared checkpoint folder.
    """
    parsed = rs.parse_responses(resp)
    out = resp.select(
        "request_id", "list_id", "attempt", "fetched_at", "status", clean_text("identifier").alias("identifier")
    ).join(parsed, "request_id", "inner")
    if materialize:
        checkpoint_root(resp.sparkSession)
        out = out.checkpoint(eager=True)
    return out


def malformed(cls: DataFrame) -> DataFrame:
    return cls.filter(F.col("class") == rs.MALFORMED).select("request_id", "list_id", "identifier", "attempt", "detail")


def _quarantine(cls: DataFrame) -> None:
    """Save malformed responses with the problem found, if there are any."""
    write_if_any(malformed(cls), scratch_path(cls.sparkSession, "response-quarantine"), ["request_id"])


def response_status(spark: SparkSession, folder: str) -> DataFrame:
    """Class and record count of every stored response; malformed ones are saved with their problem."""
    cls = classified(responses(spark, folder), materialize=True)
    _quarantine(cls)
    return cls.select("request_id", "list_id", "attempt", "class", "n_records")


def quarantined_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed responses with the problem found, for inspection and re-fetch."""
    return malformed(classified(responses(spark, folder)))


def response_records(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of every ok response, tagged by request and identifier as stored."""
    resp = responses(spark, folder)
    parsed = rs.parse_responses(resp).filter(F.col("class") == rs.OK)
    return (
        resp.select("request_id", "list_id", "identifier")
        .join(parsed.select("request_id", F.explode("records").alias("r")), "request_id", "inner")
        .select("request_id", F.col("r.line").alias("line"), "list_id", "identifier", "r.aid", "r.cid", "r.outcome")
    )


def effective(cls: DataFrame) -> DataFrame:
    """The latest response per list, trimmed identifier and attempt."""
    latest = F.struct("fetched_at", "request_id")
    return cls.groupBy("list_id", "identifier", "attempt").agg(
        F.max_by(F.struct("request_id", "status", "fetched_at", "class"), latest).alias("e"),
        F.count(F.lit(1)).alias("n_responses"),
    ).select("list_id", "identifier", "attempt", "e.request_id", "e.status", "e.fetched_at", "e.class", "n_responses")


def effective_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The response that counts for each roster entry and attempt."""
    return effective(classified(responses(spark, folder))).select(
        "list_id", "identifier", "attempt", "request_id", "status", "fetched_at", "n_responses"
    )


def entry_outcomes(cls: DataFrame) -> DataFrame:
    """Per list and text: the request whose records count (or null) and the skip reason."""
    e = effective(cls)
    per_text = e.groupBy(*TEXT_KEY).agg(
        F.max(F.when(F.col("attempt") == 1, F.col("class"))).alias("c1"),
        F.max(F.when(F.col("attempt") == 2, F.col("class"))).alias("c2"),
        F.max(F.when(F.col("attempt") == 1, F.col("request_id"))).alias("r1"),
        F.max(F.when(F.col("attempt") == 2, F.col("request_id"))).alias("r2"),
    )
    used = (
        F.when(F.col("c1") == rs.OK, F.col("r1"))
        .when((F.col("c1") == rs.NOT_FOUND) & (F.col("c2") == rs.OK), F.col("r2"))
    )
    reason = (
        F.when((F.col("c1") == rs.NOT_FOUND) & F.col("c2").isNotNull(), F.col("c2"))
        .otherwise(F.coalesce(F.col("c1"), F.lit(rs.TRANSPORT)))
    )
    return per_text.select(*TEXT_KEY, used.alias("used_request"), reason.alias("reason"))


def _clean_entries(spark, folder):
    return roster.clean_roster(roster_entries(spark, folder))


def list_records_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the counting ok response of every roster text, per list."""
    cls = classified(responses(spark, folder), materialize=True)
    texts = _clean_entries(spark, folder).select(*TEXT_KEY).distinct()
    used = entry_outcomes(cls).filter(F.col("used_request").isNotNull()).join(texts, list(TEXT_KEY), "left_semi")
    recs = cls.select("request_id", F.explode("records").alias("r"))
    return used.join(recs, F.col("used_request") == F.col("request_id"), "inner").select(
        "list_id", "identifier", "request_id", F.col("r.line").alias("line"), "r.aid", "r.cid", "r.outcome"
    )


def skipped_entries(clean: DataFrame, cls: DataFrame) -> DataFrame:
    return (
        clean.join(entry_outcomes(cls), list(TEXT_KEY), "left")
        .filter(F.col("used_request").isNull())
        .select("list_id", "pos", "identifier", F.coalesce("reason", F.lit(rs.TRANSPORT)).alias("reason"))
    )


def skipped_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Roster entries without a usable response, with the reason."""
    return skipped_entries(_clean_entries(spark, folder), classified(responses(spark, folder)))


def consensus_matrix_from_responses(spark: SparkSession, folder: str, min_actives: int = MIN_ACTIVES) -> DataFrame:
    """Consensus matrix of every roster built from the stored responses; saves skipped entries and malformed responses."""
    cls = classified(responses(spark, folder), materialize=True)
    clean = _clean_entries(spark, folder)
    _quarantine(cls)
    write_if_any(skipped_entries(clean, cls), scratch_path(spark, "response-skipped"), ["list_id", "pos"])
    used = entry_outcomes(cls).filter(F.col("used_request").isNotNull()).join(
        clean.select(*TEXT_KEY).distinct(), list(TEXT_KEY), "left_semi"
    )
    recs = cls.select("request_id", F.explode("records").alias("r")).select(
        "request_id", F.col("r.aid").alias("aid"), F.col("r.outcome").alias("outcome")
    ).filter(F.col("aid").isNotNull())
    pooled = used.join(recs, F.col("used_request") == F.col("request_id"), "inner").withColumn(
        "strict_code", strict_code("outcome")
    )
    cells = replicates.resolve_consensus(pooled, keys=TEXT_KEY)
    kept = counts.kept_assays(counts.count_resolved_actives(cells, group=("list_id",)), min_actives, group=("list_id",))
    found = clean.join(used.select(*TEXT_KEY), list(TEXT_KEY), "left_semi")
    rows = matrix.dense_rows(found.select("list_id", "pos", "identifier"), kept, cells, cell_key=TEXT_KEY)
    return rows.select("list_id", "pos", "identifier", "aid", "value")


def response_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome labels in ok responses that are none of the documented five, counted per list."""
    resp = responses(spark, folder)
    parsed = rs.parse_responses(resp).filter(F.col("class") == rs.OK).select("request_id", F.explode("records").alias("r"))
    rows = resp.select("request_id", "list_id").join(parsed, "request_id").select("list_id", "r.outcome", "r.aid")
    odd = rows.filter(F.col("outcome").isNull() | ~F.col("outcome").isin(*DOCUMENTED_LABELS))
    return odd.groupBy("list_id", "outcome").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("aid").alias("n_assays"))


def pending_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The next request each roster text still needs, so that an interrupted download can go on.

    A text is looked up as it is; a name that isn't found, once more with
    ``CAS-`` in front. Requests without a usable answer are due again.
    """
    texts = roster.distinct_texts(_clean_entries(spark, folder)).select("list_id", "identifier", F.col("id_type").alias("namespace"))
    latest = effective(classified(responses(spark, folder)))
    by_attempt = latest.groupBy("list_id", "identifier").agg(
        *(F.max(F.when(F.col("attempt") == n, F.col("class"))).alias(f"class_{n}") for n in (1, 2))
    )
    settled = (rs.OK, rs.NOT_FOUND)

    def due(n):
        return F.coalesce(~F.col(f"class_{n}").isin(*settled), F.lit(True))

    second = (F.col("class_1") == rs.NOT_FOUND) & (F.col("namespace") == "name") & due(2)
    attempt = F.when(due(1), 1).when(second, 2)
    rows = texts.join(by_attempt, ["list_id", "identifier"], "left").withColumn("attempt", attempt).filter("attempt is not null")
    retry = F.col("attempt") == 2
    return rows.select(
        "list_id", "identifier", "namespace", "attempt",
        F.when(retry, F.concat(F.lit("CAS-"), "identifier")).otherwise(F.col("identifier")).alias("request_text"),
        F.coalesce(F.when(retry, F.col("class_2")).otherwise(F.col("class_1")), F.lit("new")).alias("reason"),
    )
