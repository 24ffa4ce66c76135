"""URL filtering by pattern rules that are looked up by a rare word.

A rule is a pattern in which ``*`` stands for any characters; the first ``*`` of
a site rule stays within the host.  A rule is indexed by
the one of its literal words that the fewest URLs hold.  Each URL fetches the
rules indexed by its own words, and only these run as regular expressions.  A
rule without a whole word is tried on every URL.

The index is a literal in the plan: judging URLs needs no join and no shuffle.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "[^A-Za-z0-9]+"  # what stands between words


class Rule(NamedTuple):
    """``pattern`` is compared with ``.host/path``; site rules overrule the others, then the longer name wins."""

    name: str
    pattern: str
    verdict: str
    site: bool = False


def site_rule(name: str, verdict: str) -> Rule:
    """Rule for a host with all its subdomains and the paths that begin like the name's, as ``example.org/en/``."""
    return Rule(name, f"*.{name}*", verdict, True)


# Hosts and paths of advertising and link farms, blocked unless a site rule says otherwise.
SPAM_RULES = tuple(Rule(p, p, "block") for p in (
    "*.cheap-pills.*", "*.spam-farm.*", "*.free-casino.*", "*.online-casino.*", "*.click-here.*", "*.link-farm.*",
    "*.buy-followers.*", "*.payday-loans.*", "*/wp-login.php*", "*/xmlrpc.php*",
))


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def whole_words(pattern: str) -> set[str]:
    """Words of a pattern that are whole words of every text it fits: no ``*`` touches them."""
    return {w for part in re.findall(r"[^*]+", pattern)
            for w in re.findall(r"(?<=[^A-Za-z0-9])[A-Za-z0-9]+(?=[^A-Za-z0-9])", part)}


def expression(rule: Rule) -> str:
    """The rule's pattern as a regular expression for the whole text."""
    first, *rest = (re.sub(r"([^A-Za-z0-9/_-])", r"\\\1", part) for part in rule.pattern.split("*"))
    if rule.site and rest:
        first += "[^/]*" + rest.pop(0)  # a host named inside the path is not the page's host
    return "(?s)^" + ".*".join([first, *rest]) + "$"


def word_counts(places: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """How many rows of ``places.place`` hold each of the given words."""
    held = F.explode(F.array_intersect(F.split("place", MARK), F.array(*[F.lit(w) for w in words])))
    return {w: n for w, n in places.select(held.alias("word")).groupBy("word").count().collect()}


def rule_index(rules: Sequence[Rule], counts: Mapping[str, int]) -> tuple[list[list[dict]], list[dict]]:
    """Buckets of rules by the hash of their rarest word, and the rules to try on every URL."""
    buckets: dict[int, list[dict]] = defaultdict(list)
    always, size = [], max(1, len(rules))
    for rule in rules:
        entry = {"word": min(sorted(whole_words(rule.pattern)), key=lambda w: counts.get(w, 0), default=""),
                 "expression": expression(rule), "site": rule.site, "length": len(rule.name),
                 "name": rule.name, "verdict": rule.verdict}
        (buckets[crc32(entry["word"].encode()) % size] if entry["word"] else always).append(entry)
    return [buckets[i] for i in range(size)], always


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` for its column ``url``.

    ``rule`` names the site rule that decided, ``pattern`` the other rule that
    did; both are null where the verdict is the ``default``.  Of rules that fit,
    site rules come first, then the longest name, then the last in alphabetical
    order.  A null URL, or one without ``://``, has an empty host and path, and
    gets the default unless a rule fits everything.  Columns of the same names
    in ``pages`` are replaced.
    """
    place = F.concat(F.lit("."), host(F.col("url")), path(F.col("url")))
    words = sorted({w for r in rules for w in whole_words(r.pattern)})
    buckets, always = rule_index(rules, word_counts(pages.select(place.alias("place")), words) if words else {})
    entry = "array<struct<word:string,expression:string,site:boolean,length:int,name:string,verdict:string>>"
    index = F.from_json(F.lit(json.dumps(buckets)), f"array<{entry}>")
    every = F.from_json(F.lit(json.dumps(always)), entry)
    fetched = F.flatten(F.transform(
        F.array_distinct(F.split("_place", MARK)),
        lambda word: F.filter(F.element_at(index, (F.crc32(word.cast("binary")) % len(buckets) + 1).cast("int")),
                              lambda r: r["word"] == word)))
    fitting = F.filter(F.concat(fetched, every), lambda r: F.rlike(F.col("_place"), r["expression"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(r["site"], r["length"], r["name"], r["verdict"])))
    judged = pages.withColumn("_place", place).withColumn("_best", best)
    return judged.withColumns({
        "host": host(F.col("url")), "path": path(F.col("url")),
        "rule": F.when(F.col("_best.site"), F.col("_best.name")),
        "pattern": F.when(~F.col("_best.site"), F.col("_best.name")),
        "verdict": F.coalesce("_best.verdict", F.lit(default)),
    }).drop("_place", "_best")
