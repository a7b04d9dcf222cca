"""Allowing and blocking web pages by their address.

Rules for hosts and paths decide first. Other addresses are blocked when their
host is on a list. The list is held as a cascade of Bloom filters.

All of it is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.membership import BITS_PER_KEY, MAX_FILTER_BITS, BloomCascade
from linkpulse.llm.repeated_lines import LOWER, UPPER
from linkpulse.sources.snapshots import stage


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def listed_hosts(hosts: DataFrame, words: Sequence[str]) -> DataFrame:
    """The hosts of ``hosts(key)`` that have one of ``words`` between dots and hyphens."""
    return hosts.where(F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, words))))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], blocked_words: Sequence[str]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    The longest rule that applies decides (host and path together; of equally
    long ones that with the longer host). Without a rule, hosts on the list are
    blocked and all others allowed. A null address, or one without ``://``, has
    an empty host and path, meets no rule and is allowed. Repeated rows are
    judged each. Other columns are not used.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        applies = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(applies, r.name).otherwise(rule), F.when(applies, r.verdict).otherwise(verdict)

    hosts = stage(pages.select(F.col("host").alias("key")).distinct(), "url-filter")
    listed = stage(listed_hosts(hosts, blocked_words), "url-filter")
    if hosts.count() * BITS_PER_KEY <= MAX_FILTER_BITS:
        on_list = BloomCascade(listed, hosts).contains(F.col("host"))
    else:
        pages = pages.join(listed.select(F.col("key").alias("host"), F.lit(True).alias("listed")), "host", "left")
        on_list = F.col("listed").isNotNull()
    return pages.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(on_list, "block").otherwise("allow")).alias("verdict")
    )
