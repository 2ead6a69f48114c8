"""Accept or reject pages by their URL alone.

An Aho-Corasick automaton finds every term of a vocabulary in one pass over the URL. A
term counts only as a whole word, with no letter or digit beside it. One strict term
rejects a page; soft terms reject it once several different ones occur, a word and its plural being
one. Rules for hosts
and paths come first: the longest that fits a URL decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from coffer.llm import url_terms

# Terms that reject a URL alone.
STRICT_TERMS = tuple(sorted(set().union(*url_terms.STRICT.values())))
# Terms that also occur in harmless URLs.
SOFT_TERMS = tuple(sorted(set().union(*url_terms.SOFT.values()) - set(STRICT_TERMS)))
SOFT_LIMIT = 2

_ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_RESULT = "struct<host:string,path:string,rule:string,strict_terms:array<string>,soft_terms:array<string>,verdict:string>"


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host with all its subdomains, below a path: ``example.org/news/``."""

    verdict: str
    place: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path. Both are empty for null and for a URL without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_ASCII_LOWER), slash + path


class Judge:
    """The vocabulary and the rules in the form that a task looks them up in."""

    def __init__(self, strict: Iterable[str], soft: Iterable[str], soft_limit: int, rules: Iterable[Rule]) -> None:
        self.soft_limit = soft_limit
        self.terms = ahocorasick.Automaton()
        for is_strict, words in ((False, soft), (True, strict)):
            for word in words:
                self.terms.add_word(word, (is_strict, word))
        if len(self.terms):
            self.terms.make_automaton()
        self.rules: dict[str, list[tuple[str, Rule]]] = defaultdict(list)
        for rule in rules:
            host, slash, path = rule.place.partition("/")
            self.rules[host.translate(_ASCII_LOWER)].append((slash + path, rule))

    def rule_for(self, host: str, path: str) -> Rule | None:
        fits = []
        while host:
            fits += [rule for start, rule in self.rules.get(host, ()) if path.startswith(start)]
            host = host.partition(".")[2]
        return max(fits, key=lambda rule: len(rule.place), default=None)

    def terms_in(self, url: str) -> tuple[list[str], list[str]]:
        """The different strict and soft terms of a URL, sorted; %-escapes are read as what they stand for."""
        text = unquote(url).lower()
        found: tuple[set[str], set[str]] = (set(), set())
        for end, (is_strict, word) in self.terms.iter(text) if len(self.terms) else ():
            start = end + 1 - len(word)
            if not (start and text[start - 1].isalnum()) and not text[end + 1 : end + 2].isalnum():
                found[0 if is_strict else 1].add(word)
        return sorted(found[0]), sorted(found[1])

    def __call__(self, url: str | None) -> dict:
        host, path = split_url(url)
        strict, soft = self.terms_in(url or "")
        rule = self.rule_for(host, path)
        different = {word.removesuffix("s") for word in soft}
        verdict = rule.verdict if rule else "block" if strict or len(different) >= self.soft_limit else "allow"
        return {"host": host, "path": path, "rule": rule and rule.place, "strict_terms": strict, "soft_terms": soft, "verdict": verdict}


def judge(
    url: str | Column, rules: Sequence[Rule] = (), strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT
) -> Column:
    """A struct of host, path, rule (null if none fits), strict_terms, soft_terms and verdict, ``allow`` or ``block``.

    Null and empty URLs hold no term and fit no rule, so they are allowed. Terms and rules
    are settings that every task holds in full.
    """
    made: list[Judge] = []

    def run(urls: pa.Array) -> pa.Array:
        if not made:
            made.append(Judge(strict, soft, soft_limit, rules))
        kinds = {"strict_terms": pa.list_(pa.string()), "soft_terms": pa.list_(pa.string())}
        names = ("host", "path", "rule", "strict_terms", "soft_terms", "verdict")
        return pa.array([made[0](u.as_py()) for u in urls], pa.struct([(n, kinds.get(n, pa.string())) for n in names]))

    return F.arrow_udf(run, _RESULT)(url)
