"""Judge web captures by the block lists in force when they were fetched.

Lists change: an address blocked today may have been fine when it was
crawled. Each listing or delisting opens a period that ends with the entry's
next change, and a capture is held against the periods around its fetch time.
Hosts are few and captures many, so the rules are gathered per host first and
then meet all captures in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay_matrix.llm.documents import stored
from assay_matrix.llm.group_join import join_groups


def _with_plain_host(address: Column) -> Column:
    """An address without scheme, its host in small letters and without port and final dot; paths keep their case."""
    host = F.regexp_replace(F.lower(F.regexp_extract(address, r"^([^/]*)", 1)), r"\.?(:[0-9]*)?$", "")
    return F.concat(host, F.regexp_extract(address, r"^[^/]*(.*)", 1))


def listing_periods(changes: DataFrame) -> DataFrame:
    """``entry, since, until`` for each period that an entry was listed; ``until`` is exclusive, null if still open.

    ``changes`` has columns ``entry`` (a domain, or an address without scheme,
    query and fragment), ``changed_at`` and ``listed`` (false: taken off).
    Changes without an entry or time are void. Of changes at the same moment
    a removal counts last. Listing an entry twice changes nothing.
    """
    entry = Window.partitionBy("entry").orderBy("changed_at", F.desc("listed"))
    return (
        changes.filter("entry is not null and changed_at is not null and listed is not null")
        .select(_with_plain_host(F.col("entry")).alias("entry"), "changed_at", "listed").distinct()
        .withColumn("until", F.lead("changed_at").over(entry))
        .filter("listed and (until is null or until > changed_at)")
        .select("entry", F.col("changed_at").alias("since"), "until")
    )


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``host``, ``blocked`` and the longest ``entry`` in force at ``fetched_at``.

    A domain entry covers its subdomains; an address entry covers that page
    only. The case of a host and its final dot are no matter, that of a path is. Captures without a usable ``url`` or a fetch time match nothing.
    Columns of the three new names are replaced.
    """
    bare = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^?#]*)", 1)
    # The columns travel as one, so that none can clash with those used here.
    whole = captures.drop("host", "blocked", "entry").select(F.struct("*").alias("capture"), _with_plain_host(bare).alias("address"))
    rows = whole.withColumn("host", F.regexp_extract("address", r"^([^/]*)", 1))

    periods = listing_periods(changes)
    period = F.struct(F.length("entry").alias("length"), "entry", "since", "until")
    # A host is under the domains of its name's endings.
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    of_host = (
        rows.select("host").filter("host <> ''").distinct()
        .select("host", F.explode(endings).alias("entry"))
        .join(periods, "entry").groupBy("host").agg(F.collect_list(period).alias("by_host"))
    )
    # One host may have much of all captures, so its number of rows goes along.
    hosts = stored(rows.groupBy("host").agg(F.count(F.lit(1)).alias("n")).join(of_host, "host", "left"))
    of_page = periods.filter("contains(entry, '/')").groupBy("entry").agg(F.collect_list(period).alias("by_page")).withColumnRenamed("entry", "address")

    def in_force(rule):
        return (rule["since"] <= F.col("capture.fetched_at")) & (rule["until"].isNull() | (F.col("capture.fetched_at") < rule["until"]))

    rules = F.concat(*(F.coalesce(c, F.array().cast("array<struct<length:int,entry:string,since:timestamp,until:timestamp>>")) for c in ("by_host", "by_page")))
    return (
        join_groups(rows, hosts, "host").join(of_page, "address", "left")
        .withColumn("entry", F.array_max(F.filter(rules, in_force))["entry"])
        .select("capture.*", "host", F.col("entry").isNotNull().alias("blocked"), "entry")
    )
