"""Allow and block rules for URLs, looked up by their rarest token.

A rule names a host and a path, and covers the host's subdomains and every
path that starts with its own. Each rule is filed under one of the literal
tokens it demands (host labels and whole path segments): the one that the
fewest URLs hold. A URL's own tokens then fetch the few rules that can
match, and only those run their regular expression.
"""

from __future__ import annotations

import json
import re
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``, as written."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_tokens(rule: str) -> list[str]:
    """Literal tokens that any URL matching ``host/path`` must hold."""
    host, _, path = rule.partition("/")
    return [f"{x}." for x in host.split(".") if x] + [f"/{x}" for x in path.split("/")[:-1] if x]


def _pattern(rule: str) -> str:
    host, slash, path = rule.partition("/")
    return "^([^/]*[.])?" + re.escape(host) + re.escape(slash + path)


def _tokens(host: Column, path: Column) -> Column:
    """A URL's tokens: host labels end in a dot, path segments start with a slash."""
    labels = F.transform(F.split(host, "[.]"), lambda x: F.concat(x, F.lit(".")))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("/"), x))
    return F.array_distinct(F.concat(labels, segments))


def judge_urls(pages: DataFrame, rules: dict[str, str], otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the pages' ``page_id``.

    ``rules`` maps ``host/path`` to a verdict; the longest match decides, and
    URLs without one get ``otherwise`` and a NULL rule. NULL URLs and those
    without ``://`` have an empty host and path, so no rule fits them.
    Repeated pages are judged each; other columns are not read; an empty table
    or an empty rule set is fine.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    demanded = sorted({t for rule in rules for t in rule_tokens(rule)})
    seen = urls.select(F.explode(F.array_intersect(_tokens(F.col("host"), F.col("path")), F.array(*map(F.lit, demanded)).cast("array<string>"))).alias("token"))
    urls_with = {r["token"]: r["count"] for r in seen.groupBy("token").count().collect()} if demanded else {}

    # The index is a constant: a list of maps, so that a lookup searches one short map.
    filed: list[dict[str, list[dict]]] = [{} for _ in range(len(rules) + 1)]
    for rule, verdict in rules.items():
        token = min(rule_tokens(rule), key=lambda t: (urls_with.get(t, 0), t), default="")
        entry = {"rule": rule, "verdict": verdict, "pattern": _pattern(rule)}
        filed[zlib.crc32(token.encode()) % len(filed)].setdefault(token, []).append(entry)
    kind = "array<struct<rule: string, verdict: string, pattern: string>>"
    index = F.from_json(F.lit(json.dumps(filed)), f"array<map<string, {kind}>>")

    def rules_under(token: Column) -> Column:
        own = F.try_element_at(F.get(index, (F.crc32(token) % len(filed)).cast("int")), token)
        return F.coalesce(own, F.array().cast(kind))

    address = F.concat("host", "path")
    tokens = F.array_append(_tokens(F.col("host"), F.col("path")), F.lit(""))  # "": rules without a token
    fetched = F.flatten(F.transform(tokens, rules_under))
    fits = F.filter(fetched, lambda r: F.regexp_like(address, r["pattern"]))
    best = F.array_max(F.transform(fits, lambda r: F.struct(F.length(r["rule"]).alias("length"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    judged = urls.withColumn("best", best)
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
