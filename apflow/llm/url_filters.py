"""URL filters: which allow or block rule holds for a URL.

A rule names a host and the beginning of a path.  It fits its host and all
subdomains, where the URL's path starts with the rule's.  As in lists that
browsers check pages against, nothing is compared with every rule:

1. a URL is expanded into expressions, each an ending of its host with a
   beginning of its path, in the lengths that occur among the rules;
2. expressions meet rules on the first 32 bits of their SHA-256;
3. the full digest confirms a rule, and the longest confirmed rule wins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apflow.session import stored

ALLOW, BLOCK = "allow", "block"
#: Text before the host; then the host, and the path up to a query or fragment.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest that expressions and rules meet on.
SHORT = 8


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path with its leading slash; empty without one."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    """SHA-256 of an expression; ``#`` can stand in neither part."""
    return F.sha2(F.concat(host, F.lit("#"), path), 256)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def filter_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """A table of rules from tuples of host, path and ``allow`` or ``block``."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, in place of columns of these names.

    ``rules`` has columns ``host``, ``path`` and ``verdict``; hosts match in any
    case of A-Z.  The longest rule (host and path together) wins, then the one
    with the longer host, then a blocking one.  ``rule`` is null where none fits,
    and the verdict is then ``otherwise``.  A null URL or one without ``://`` has
    an empty host and path, which only a rule with an empty host fits.  Rules with a
    null column are ignored.  They are stored before the join, so that Spark knows their size
    and only broadcasts a short list.  The driver receives one row for each pair of host and
    path length that occurs among the rules, whatever the number of rules.
    """
    host, path = F.translate("host", UPPER, LOWER), F.col("path")
    listed = rules.dropna(subset=["host", "path", "verdict"]).select(
        _digest(host, path).alias("digest"),
        _labels(host).alias("labels"),
        F.length(path).alias("chars"),
        F.struct(
            (F.length(host) + F.length(path)).alias("length"),
            F.length(host).alias("host_length"),
            (F.col("verdict") == BLOCK).alias("blocks"),
            F.concat(host, path).alias("rule"),
            F.col("verdict").alias("verdict"),
        ).alias("best"),
    )
    listed = stored(listed, "url-rules")
    shapes = [F.struct(F.lit(r.labels).alias("labels"), F.lit(r.chars).alias("chars")) for r in listed.select("labels", "chars").distinct().collect()]
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c == url_col or c not in added]
    found = pages.select(*[F.col(f"`{c}`") for c in kept], url_host(F.col(f"`{url_col}`")).alias("host"), url_path(F.col(f"`{url_col}`")).alias("path"))
    if not shapes:
        return found.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})

    fitting = F.filter(
        F.array(*shapes), lambda s: (s["labels"] <= _labels(F.col("host"))) & (s["chars"] <= F.length("path"))
    )
    expressions = F.transform(
        fitting,
        lambda s: _digest(
            F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]), F.left(F.col("path"), s["chars"])
        ),
    )
    asked = found.select("host", "path", F.explode(expressions).alias("asked"))
    short = F.left(F.col("asked"), F.lit(SHORT)) == F.left(F.col("digest"), F.lit(SHORT))
    confirmed = asked.join(listed.select("digest", "best"), short).where("asked = digest")
    winners = confirmed.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(F.max("best").alias("_best"))
    judged = found.join(winners, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    return judged.select(
        *[F.col(f"`{c}`") for c in found.columns],
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"),
    )
