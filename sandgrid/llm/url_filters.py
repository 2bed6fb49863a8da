"""Hold captures of web pages against block lists as they stood when each page was fetched.

A list changes over time: dated entries add or remove a pattern. The changes of each pattern become
validity intervals, and a capture is blocked when an interval of a matching pattern holds its fetch
time. Patterns are a host, which covers its subdomains, or a host and the beginning of a path, cut
at a slash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_PATH = r"^(?i:[a-z][a-z0-9+.-]*:)?//[^/?#]*(/[^?#]*)"


def url_patterns(url: Column, labels_listed: int, parts_listed: int) -> Column:
    """Every pattern that matches ``url``: each parent domain, alone and with each leading path.

    Patterns with more host labels or path parts than ``labels_listed`` and ``parts_listed`` are left out.
    """
    labels = F.split(F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(".")), r"\.")
    parts = F.array_remove(F.split(F.regexp_extract(url, _PATH, 1), "/"), "")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(labels_listed))), lambda n: F.array_join(F.slice(labels, -n, n), ".")
    )
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts), F.lit(parts_listed))), lambda n: F.array_join(F.concat(F.array(F.lit("")), F.slice(parts, 1, n)), "/")
    )
    return F.flatten(F.transform(hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path))))


def _pattern() -> Column:
    """The column ``pattern`` of a list in the form in which URLs are looked up."""
    return F.rtrim(F.lower(F.trim("pattern")), F.lit("/"))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name``, ``pattern`` and the array ``active`` of intervals (``since``, ``until``).

    ``changes`` has ``list_name``, ``pattern``, ``action`` (``add`` or ``remove``) and ``listed_at``.
    An entry counts from its time on, until the next change; an open interval has no end. Of changes
    at one time a removal counts last. Rows with a null among these or another action are ignored.
    """
    changes = changes.filter("action in ('add', 'remove')").dropna(subset=["list_name", "pattern", "listed_at"])
    in_time = Window.partitionBy("list_name", "pattern").orderBy("listed_at", "action")
    return (
        changes.select("list_name", _pattern().alias("pattern"), "action", "listed_at")
        .distinct()
        .withColumn("until", F.lead("listed_at").over(in_time))
        .filter("action = 'add' and (until is null or until > listed_at)")
        .groupBy("list_name", "pattern")
        .agg(F.collect_list(F.struct(F.col("listed_at").alias("since"), "until")).alias("active"))
    )


def _deepest(patterns: DataFrame) -> tuple[int, int]:
    """The most host labels and the most path parts that a pattern has."""
    parts = F.split("pattern", "/")
    labels = F.size(F.split(parts[0], r"\."))
    most = patterns.agg(F.max(labels).alias("labels"), F.max(F.size(parts) - 1).alias("parts")).first()
    return most.labels or 1, most.parts or 0


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (``capture_id``, ``url``, ``fetched_at``) with ``blocked`` and ``blocked_by``.

    ``blocked_by`` are the names of all lists that held a matching pattern at ``fetched_at``, in order.
    A capture without a readable host or a fetch time is never blocked. All intervals of one pattern
    of a list travel in one row, so a capture meets each pattern once however often it changed.
    """
    captures = captures.select("capture_id", "url", "fetched_at")
    intervals = validity_intervals(changes)
    patterns = url_patterns(F.col("url"), *_deepest(changes.select(_pattern().alias("pattern"))))
    keys = captures.dropna().withColumn("pattern", F.explode(F.array_distinct(patterns)))
    at = F.col("fetched_at")
    holds = F.exists("active", lambda i: (i["since"] <= at) & (i["until"].isNull() | (at < i["until"])))
    hits = (
        keys.join(intervals, "pattern")
        .filter(holds)
        .groupBy("capture_id", "url", "fetched_at")
        .agg(F.array_sort(F.collect_set("list_name")).alias("blocked_by"))
    )
    found = captures.join(hits, ["capture_id", "url", "fetched_at"], "left")
    return found.select("capture_id", "url", "fetched_at", F.col("blocked_by").isNotNull().alias("blocked"), "blocked_by")
