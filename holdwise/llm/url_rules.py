"""Allow and block rules for URLs, matched by hashed host and path expressions.

A URL is expanded into the host suffixes and path prefixes that a rule could
name.  Expressions meet rules by an equi-join on a short prefix of their
digest; the full digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text from the end of the host to the next ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substr(url, start + 3)).otherwise("")


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Each host suffix of up to ``labels`` labels with each folder prefix of the path."""
    names, parts = F.split(host, r"\."), F.split(path, "/", folders + 1)
    depth = F.least(F.size(names), F.lit(labels))
    suffixes = F.transform(F.sequence(F.lit(1), depth), lambda k: F.array_join(F.slice(names, -k, k), "."))
    prefixes = F.when(
        F.startswith(path, F.lit("/")),
        F.transform(
            F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def apply_url_rules(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """Judge each row's URL; adds ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (starting and ending in ``/``) and
    ``action``.  A rule fits its host and every subdomain if the URL's path
    starts with its path.  The longest fitting rule wins, then the one with the
    longer host, then ``block``.  Without one, ``rule`` is null and ``verdict``
    is ``default``.  A null URL, or one without ``://``, has an empty host and
    path and fits no rule.  Columns of ``pages`` with the added names are
    replaced; repeated rows are all returned.

    Only as many labels and folders are expanded as the longest rule has, so a
    long URL costs no more than its rules need and no match is missed.  Each
    distinct URL is judged once.
    """
    size = rules.select(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("path", "/")) - 1).alias("folders")
    ).first()
    named = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.col("action").alias("rule_action")
    )
    digest = F.sha2("rule", 256)
    keyed = named.withColumns({"rule_digest": digest, "prefix": F.substring(digest, 1, PREFIX_DIGITS)})

    url = F.col(url_column)
    host, path = url_host(url), url_path(url)
    expanded = pages.select(url.alias("judged_url")).distinct().select(
        "judged_url",
        F.explode(
            _expressions(url_host(F.col("judged_url")), url_path(F.col("judged_url")), size.labels or 1, size.folders or 1)
        ).alias("expression"),
    )
    hashed = expanded.select("judged_url", F.sha2("expression", 256).alias("digest"))
    fitting = hashed.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)).join(keyed, "prefix")
    order = F.struct(F.length("rule"), "host_length", F.col("rule_action") == "block", "rule", "rule_action")
    judged = fitting.filter("digest = rule_digest").groupBy("judged_url").agg(F.max(order).alias("won"))
    rest = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    given = pages.select(F.struct(*rest).alias("page"), url.alias("judged_url"), host.alias("host"), path.alias("path"))
    return given.join(judged, "judged_url", "left").select(
        "page.*",
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.col("won.rule").alias("rule"),
        F.coalesce("won.rule_action", F.lit(default)).alias("verdict"),
    )
