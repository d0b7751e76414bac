"""URL filtering against lists as they stood when each page was fetched.

A list is a log of dated entries that add or remove a host or a path below a
host. The log becomes validity intervals, and each capture is judged by the
entries that were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.storage import dealt_anew


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into the spans of time in which each was active.

    ``entries`` has ``pattern`` (a host, which covers its subdomains, or a host
    and the first segments of a path), ``category``, ``action`` (``add`` or
    ``remove``) and ``effective_at``. Returns ``pattern``, ``category``,
    ``active_from`` and ``active_until`` (exclusive; null while still active).
    Adding an active entry again changes nothing. Of entries of the same time a
    removal counts last. Entries with a null pattern, time or action are ignored.
    """
    log = entries.filter("pattern IS NOT NULL AND effective_at IS NOT NULL AND action IN ('add', 'remove')")
    log = log.select(F.lower(F.trim("pattern")).alias("pattern"), "category", "action", "effective_at")
    state = log.groupBy("pattern", "category", "effective_at").agg(F.max("action").alias("action"))
    order = Window.partitionBy("pattern", "category").orderBy("effective_at")
    changes = state.withColumn("before", F.lag("action").over(order)).filter("before IS NULL OR before <> action")
    spans = changes.withColumn("active_until", F.lead("effective_at").over(order)).filter("action = 'add'")
    return spans.select("pattern", "category", F.col("effective_at").alias("active_from"), "active_until")


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host, the host's parents, and the host with each leading part of the path."""
    scheme = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?"
    host = F.lower(F.rtrim(F.regexp_extract(url, scheme + r"([^/?#:\s]+)", 1), F.lit(".")))
    path = F.regexp_extract(url, scheme + r"[^/?#]*/([^?#]*)", 1)
    labels = F.split(host, r"\.")
    segments = F.filter(F.split(F.lower(path), "/"), lambda x: x != "")
    parents = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    below = F.transform(segments, lambda _, i: F.concat_ws("/", host, F.slice(segments, F.lit(1), i + 1)))
    return F.when(host != "", F.array_distinct(F.concat(parents, below))).otherwise(F.array().cast("array<string>"))


def _month(time: str) -> Column:
    return F.trunc(F.col(time), "month")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the list entries active when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. Returns these
    with ``blocked``, and for blocked ones the longest matching ``pattern``
    (ties: the first category), its ``category`` and ``listed_since``. A null or unreadable URL and a
    null fetch time match nothing. Repeated rows are judged alike; other columns are ignored.

    Captures meet a pattern's intervals month by month, so a host with many
    captures and many changes does not pair all of one with all of the other.
    """
    known = captures.select(F.struct("page_id", "url", "fetched_at").alias("capture"))
    asked = known.filter("capture.fetched_at IS NOT NULL").distinct().select("capture", "capture.fetched_at")
    asked = asked.select("*", F.explode(url_patterns(F.col("capture.url"))).alias("pattern"), _month("fetched_at").alias("month"))
    last = captures.agg(F.max("fetched_at").alias("last"), F.min("fetched_at").alias("first"))
    spans = validity_intervals(entries).crossJoin(F.broadcast(last))  # one row
    until = F.least(F.coalesce("active_until", "last"), F.col("last"))
    since = F.greatest("active_from", "first")
    spans = spans.withColumn("since", since).withColumn("until", until).filter("since <= until")
    spans = spans.withColumn("month", F.explode(F.sequence(_month("since"), _month("until"), F.expr("INTERVAL 1 MONTH"))))
    spans = dealt_anew(spans.select("pattern", "month", "category", "active_from", "active_until"))
    active = asked.join(spans, ["pattern", "month"]).filter(
        "active_from <= fetched_at AND (active_until IS NULL OR fetched_at < active_until)"
    )
    longest = F.struct(-F.length("pattern"), "pattern", "category", "active_from")
    matched = active.groupBy("capture").agg(F.min(longest).alias("entry"))
    return known.join(dealt_anew(matched), "capture", "left").select(
        "capture.*",
        F.col("entry").isNotNull().alias("blocked"),
        "entry.pattern",
        "entry.category",
        F.col("entry.active_from").alias("listed_since"),
    )
