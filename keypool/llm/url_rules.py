"""Allow and block rules for URLs, applied by a sorted sweep.

A URL's key is its host with the labels reversed (``com.example.www.``)
followed by its path.  All hosts under a rule's host then share a prefix, so a
rule covers one interval of the sorted keys, and intervals are nested or apart.
Sweeping the sorted keys with a stack of the open intervals meets every rule
that can fit a URL, and no other.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.llm.common import ascii_lower, read_table

# Host, path and verdict of the default rules.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SAMPLE = 20_000  # keys read to place the cuts between partitions
LAST = "\U0010ffff"


def url_host(url: Column) -> Column:
    """From behind the first ``://`` to the next ``/``, ``?`` or ``#``; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """From behind the host to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class HostRules:
    """The rules of one host, found by path."""

    def __init__(self, prefix: str) -> None:
        self.prefix = prefix
        self.paths: dict[str, tuple[str, str]] = {}
        self.sizes: list[int] = []

    def add(self, path: str, rule: tuple[str, str]) -> None:
        self.paths.setdefault(path, rule)
        if len(path) not in self.sizes:
            self.sizes = sorted([*self.sizes, len(path)], reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        return next((self.paths[path[:n]] for n in self.sizes if n <= len(path) and path[:n] in self.paths), None)


class OpenRules:
    """The stack of rule hosts that cover the sweep's current key."""

    def __init__(self) -> None:
        self.stack: list[HostRules] = []

    def _leave(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1].prefix):
            self.stack.pop()

    def add(self, prefix: str, host: str, path: str, verdict: str) -> None:
        self._leave(prefix)
        if not self.stack or self.stack[-1].prefix != prefix:
            self.stack.append(HostRules(prefix))
        self.stack[-1].add(path, (host + path, verdict))

    def best(self, key: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits; of equally long ones, that of the longer host."""
        self._leave(key)
        fitting = [rule for host in reversed(self.stack) if (rule := host.longest(path))]
        return max(fitting, key=lambda rule: len(rule[0]), default=(None, None))


def apply_url_rules(pages: DataFrame, rules: DataFrame, default: str = "allow", partitions: int | None = None) -> DataFrame:
    """Judge every URL in ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's path; the longest rule wins.  Returns page_id, host, path, rule
    (host and path of the winner, or null) and verdict (the rule's, else
    ``default``).  A URL that is null or has no ``://`` has an empty host and
    path and fits no rule.  Repeated pages are each judged; of repeated rules
    with different verdicts the first in alphabetical order counts; a rule
    with a null in any column is ignored.

    Cuts come from a sample of whole keys with a hash of the page, so a host
    with very many pages, or one page repeated, is spread over partitions.  A
    rule is copied only to the partitions that its interval touches.
    """
    spark = pages.sparkSession
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    keyed = pages.select("page_id", host.alias("host"), path.alias("path"))
    spread = F.lpad(F.hex(F.xxhash64("page_id")), 16, "0")
    keyed = keyed.withColumn("key", F.concat(host_key(F.col("host")), "path", F.lit("\0"), spread))

    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = keyed.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = sorted(r.key for r in keyed.select("key").sample(share, 17).limit(2 * SAMPLE).collect())
    cuts = [sample[i * len(sample) // partitions] for i in range(1, partitions)] if sample else []

    @F.arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, k) for k in keys.to_pylist()], pa.int32())

    prefix = host_key(F.col("host"))
    listed = rules.select("host", "path", "verdict").dropna().distinct().withColumn("key", prefix)
    listed = listed.withColumn("part", F.explode(F.sequence(place("key"), place(F.concat("key", F.lit(LAST))))))
    columns = ["part", "key", "is_page", "page_id", "host", "path", "verdict"]
    page_type = keyed.schema["page_id"].dataType
    events = (
        keyed.withColumns({"part": place("key"), "is_page": F.lit(True), "verdict": F.lit(None).cast("string")})
        .select(columns)
        .union(listed.withColumns({"is_page": F.lit(False), "page_id": F.lit(None).cast(page_type)}).select(columns))
    )

    def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rules = None, OpenRules()
        for batch in batches:
            keep, names, verdicts = [], [], []
            fields = (batch.column(c).to_pylist() for c in ("part", "key", "is_page", "host", "path", "verdict"))
            for i, (at, key, is_page, host, path, verdict) in enumerate(zip(*fields)):
                if at != part:
                    part, rules = at, OpenRules()
                if is_page:
                    name, verdict = rules.best(key, path)
                    keep.append(i)
                    names.append(name)
                    verdicts.append(verdict or default)
                else:
                    rules.add(key, host, path, verdict)
            pages = batch.take(pa.array(keep, pa.int64()))
            columns = [*(pages.column(c) for c in ("page_id", "host", "path")), pa.array(names, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

    schema = f"page_id {page_type.simpleString()}, host string, path string, rule string, verdict string"
    ordered = events.repartition(partitions, "part").sortWithinPartitions("part", "key", "is_page", "path", "verdict")
    return ordered.mapInArrow(sweep, schema)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every row of ``pages`` by the default rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, folder, "pages"), rules)
