"""URL filtering by host rules and a weighted vocabulary.

A rule for the longest matching host and path decides. Where none fits, an
Aho-Corasick automaton finds the vocabulary's terms in the URL in one pass:
one strict term, several different soft ones, or a soft one that names the
site, block it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a site on their own: pornography, gambling, prescription
# drugs sold by spam, and harmful software, in English, German, Spanish and French.
STRICT_TERMS = (
    "bdsm", "blackjack", "blowjob", "bookmaker", "callgirl", "callgirls", "camgirl", "camgirls", "casino",
    "cialis", "cumshot", "erotic", "erotica", "erotik", "erotique", "escort", "escorts", "fetish", "gangbang",
    "hentai", "huren", "jackpot", "keylogger", "levitra", "livesex", "malware", "milf", "nsfw", "nulled",
    "nutten", "phishing", "porn", "porno", "pornografia", "pornos", "pornstar", "putas", "roulette", "sexcam",
    "sexcams", "sexshop", "sextoy", "sextoys", "sildenafil", "sportsbook", "striptease", "tramadol", "upskirt",
    "viagra", "warez", "xanax", "xxx")
# Words of the same fields, and of advertising, that mark a site only beside
# others of this list.
SOFT_TERMS = (
    "ads", "adult", "affiliate", "apuestas", "azar", "bet", "bets", "betting", "billig", "bingo", "bonus",
    "cam", "cams", "cheap", "cheats", "click", "coupon", "coupons", "crack", "cracked", "dating", "deals",
    "discount", "farm", "forex", "free", "gambling", "gewinn", "gewinnspiel", "giveaway", "gratis", "gratuit",
    "hack", "kaufen", "keygen", "kostenlos", "kredit", "loan", "loans", "lottery", "lotto", "nackt", "naked",
    "nude", "nudes", "offers", "payday", "pharmacy", "pills", "poker", "popup", "prize", "promo", "replica",
    "rx", "sex", "sexe", "sexo", "sexy", "slots", "spam", "spins", "torrent", "track", "tracker", "webcam",
    "wetten", "win", "winner")
# Soft terms that mark a site on their own if they are words of its host name,
# and the words beside which they are harmless there, as in adult-education.
HOST_TERMS = frozenset(("adult", "betting", "gambling", "naked", "nude", "nudes", "poker", "sex", "sexe", "sexo", "sexy"))
HARMLESS_BESIDE = frozenset((
    "addiction", "care", "center", "centre", "class", "classes", "college", "commission", "course", "courses", "ed",
    "education", "equality", "health", "help", "learner", "learners", "learning", "literacy", "prevention", "protection",
    "research", "safeguarding", "school", "services", "skills", "social", "therapy", "training", "young"))
_WORD = re.compile(r"[^\W_]+")


class HostRule(NamedTuple):
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without a ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.split("?", 1)[0].split("#", 1)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def longest_rule(host: str, path: str, rules: dict[str, list[HostRule]]) -> HostRule | None:
    """The longest of the rules, given by host, that fit a URL."""
    labels = host.split(".")
    suffixes = [".".join(labels[k:]) for k in range(len(labels))]
    fitting = [r for s in suffixes for r in rules.get(s, ()) if path.startswith(r.path)]
    return max(fitting, key=lambda r: len(r.host) + len(r.path), default=None)


def vocabulary(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    """An automaton whose matches are (term, whether it is strict)."""
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term.lower(), (term.lower(), False))
    for term in strict:
        automaton.add_word(term.lower(), (term.lower(), True))
    automaton.make_automaton()
    return automaton


def is_objectionable(url: str, terms: ahocorasick.Automaton, most_soft: int = 1) -> bool:
    """Whether a URL holds a strict term, more than ``most_soft`` different soft
    ones, or a soft one of ``HOST_TERMS`` in its host name without a harmless
    word there. Terms count only where no letter or digit touches them."""
    text, soft = url.lower(), set()
    for last, (term, strict) in terms.iter(text):
        first = last - len(term) + 1
        if (first and text[first - 1].isalnum()) or text[last + 1:last + 2].isalnum():
            continue
        if strict:
            return True
        soft.add(term)
    if len(soft) > most_soft:
        return True
    if not soft & HOST_TERMS:
        return False
    words = set(_WORD.findall(split_url(text)[0]))
    return bool(words & soft & HOST_TERMS) and not words & HARMLESS_BESIDE


def judge_url(url: Column, rules: Sequence[HostRule] = (), strict: Sequence[str] = STRICT_TERMS,
              soft: Sequence[str] = SOFT_TERMS, most_soft: int = 1) -> Column:
    """A struct of ``host``, ``path``, ``rule`` (host and path of the deciding
    rule, or null) and ``verdict``, allow or block.

    A null or empty URL has an empty host and path and is allowed. Each row is
    judged by itself, so repeated URLs and busy hosts cost no shuffle.
    """
    by_host: dict[str, list[HostRule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def of(urls: pa.Array) -> pa.Array:
        terms, rows = vocabulary(strict, soft), []
        for url in urls.to_pylist():
            host, path = split_url(url)
            rule = longest_rule(host, path, by_host)
            blocked = "block" if is_objectionable(url or "", terms, most_soft) else "allow"
            rows.append((host, path, rule and rule.host + rule.path, rule.verdict if rule else blocked))
        names = ("host", "path", "rule", "verdict")
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], names)

    return F.arrow_udf(of, "struct<host:string,path:string,rule:string,verdict:string>")(url)
