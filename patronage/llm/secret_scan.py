"""Secrets in texts, found through an inverted index of trigrams.

Each rule is a regular expression. The trigrams that any match must hold are
derived from the expression as a Boolean query; an index lists the documents
of each trigram asked for; intersecting those lists leaves the candidates, and
only they are searched with the expression. A rule without mandatory trigrams
is searched for in every document. Everything runs as Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _constants as code
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.session import write_scratch_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. If ``value_group`` is set, matches whose group has
    fewer than ``least_value`` characters are dropped after matching."""

    kind: str
    pattern: str
    value_group: int = 0
    least_value: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# A private key reaches from its BEGIN line through its END line. If that is
# missing, the key is what follows of header fields, long lines of base64 and up
# to two short last ones; line breaks can be escaped, quoted or turned to spaces.
# Possessive quantifiers keep the search linear and off the stack.
_LABEL = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_TO_END = rf"[^-]*+(?:-(?!----(?:BEGIN|END)\x20)[^-]*+)*+-----END {_LABEL}"
_BREAK = r"""(?:[\s>"'|#*,]|\\[nrt])"""
_LONG_LINE = r"[A-Za-z0-9+/=]{24,}+"
_FIELD = rf"[A-Z][A-Za-z-]{{3,15}}: [^\n\\]{{0,200}}?(?={_BREAK}++(?:[A-Z][A-Za-z-]{{3,15}}: |{_LONG_LINE}))"
_LAST_LINE = r"""[A-Za-z0-9+/=]{1,23}+(?:(?<==)|(?=[ \t"',]*+(?:[\r\n]|\\[nr]|$)))"""
_KEY_LINES = (rf"(?:(?:{_BREAK}++{_FIELD})*+(?:{_BREAK}++{_LONG_LINE})++)?+"
              rf"(?:{_BREAK}{{1,8}}+{_LAST_LINE}){{0,2}}+")
# Prefixes that the issuers of these credentials publish.
PROVIDER_RULES = (
    Rule("private_key", rf"-----BEGIN {_LABEL}(?:{_TO_END}|{_KEY_LINES})"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}[.]eyJ[A-Za-z0-9_-]{8,}[.][A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
)
RULES = BASE_RULES + PROVIDER_RULES
# A part of an expression that can match more strings than this breaks the
# literal text around it.
MOST_STRINGS = 40


def _strings(part) -> list[str] | None:
    """Every string that an element of a parsed expression can match, or None
    if they are too many."""
    kind, value = part
    if kind is code.LITERAL:
        return [chr(value)]
    if kind is code.IN:
        found: list[str] = []
        for inner, x in value:
            if inner is code.LITERAL:
                found.append(chr(x))
            elif inner is code.RANGE and x[1] - x[0] < MOST_STRINGS:
                found += map(chr, range(x[0], x[1] + 1))
            else:
                return None
        return found if len(found) <= MOST_STRINGS else None
    if kind is code.SUBPATTERN:
        return _sequence(value[3])
    if kind is code.BRANCH:
        ways = [_sequence(x) for x in value[1]]
        return None if None in ways else sum(ways, [])
    if kind is code.MAX_REPEAT and value[1] <= 2:
        once = _sequence(value[2])
        if once is not None:
            return sum((reduce(_joined, [once] * n, [""]) for n in range(value[0], int(value[1]) + 1)), [])
    return None


def _joined(left: list[str], right: list[str]) -> list[str]:
    return [a + b for a in left for b in right]


def _sequence(parts) -> list[str] | None:
    found = [""]
    for part in parts:
        more = _strings(part)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = _joined(found, more)
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What every match of ``pattern`` must hold, as trigrams in lower case.

    The query is a list of clauses that all must hold; a clause is a list of
    alternatives of which one must hold; an alternative is a set of trigrams
    that all must occur. An empty list means that nothing is mandatory.
    """
    runs, run = [], [""]
    for part in regex_parser.parse(pattern):
        more = _strings(part)
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = _joined(run, more)
            continue
        runs.append(run)
        run = more or [""]
        if more is None and part[0] is code.SUBPATTERN:  # its own parts can still be mandatory
            inner = [""]
            for x in part[1][3]:
                inner = _joined(inner, _strings(x)) if _strings(x) and len(inner) * len(_strings(x)) <= MOST_STRINGS else [""]
            runs.append(inner)
    clauses = []
    for strings in [*runs, run]:
        if min(map(len, strings)) >= 3:
            ways = {frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in strings}
            clauses.append(sorted((w for w in ways if not any(x < w for x in ways)), key=sorted))
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str, text_col: str) -> DataFrame:
    """The index: ``(trigram, id)`` for each of ``trigrams`` in each text,
    whatever the case of its letters."""
    by_first = {t[0]: [x[1:] for x in trigrams if x[0] == t[0]] for t in trigrams}
    any_of = "|".join(f"{re.escape(c)}(?:{'|'.join(map(re.escape, rest))})" for c, rest in by_first.items())
    # A look-ahead takes no characters, so trigrams that overlap are all found.
    found = F.regexp_extract_all(F.lower(text_col), F.lit(f"(?=({any_of}))"), F.lit(1))
    return docs.select(F.explode(F.array_distinct(found)).alias("trigram"), F.col(id_col).alias("id"))


def candidates(postings: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """Intersect the posting lists: ``(id, kinds)``, the rules whose queries
    an ID's trigrams satisfy. IDs without any are left out."""
    has = lambda way: reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(way)])
    holds = {kind: reduce(Column.__and__, [reduce(Column.__or__, map(has, clause)) for clause in query])
             for kind, query in queries.items()}
    return (postings.groupBy("id").agg(F.collect_set("trigram").alias("held"))
            .select("id", F.array_compact(F.array(*[F.when(h, k) for k, h in holds.items()])).alias("kinds"))
            .where(F.size("kinds") > 0))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """All matches of a rule as structs (start, number, end): code points
    from 0, end exclusive, leftmost first and not overlapping."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    value = F.regexp_extract_all(text, pattern, F.lit(rule.value_group)) if rule.value_group else whole
    pieces = F.arrays_zip(gaps.alias("gap"), whole.alias("found"), value.alias("value"))
    kind = "struct<at:int,spans:array<struct<start:int,number:int,end:int>>>"

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end"))
        good = F.length(piece["value"]) >= rule.least_value  # null after the last match
        return F.struct(end.alias("at"),
                        F.when(good, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans")).cast(kind)

    begin = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(kind)
    return F.when(F.size(whole) > 0, F.aggregate(pieces, begin, add, lambda s: s["spans"]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add a column ``secrets``: structs ``(start, number, end)`` in order,
    ``number`` being the rule's place in ``rules``; empty if there are none.

    All rows and columns of ``docs`` are kept (an own column ``secrets`` is
    replaced). A null text has no secrets. Rows with a null ID can't be
    indexed and are searched with every rule; rows that share an ID are
    searched with the rules that any of them calls for. The candidates are
    stored first, so that Spark sends them to every task only while their
    size allows it, and joins by ID beyond that.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    wanted = docs.withColumn("secrets", F.lit(None))
    kinds, joined = F.array().cast("array<string>"), wanted
    if queries:
        trigrams = sorted({t for q in queries.values() for clause in q for way in clause for t in way})
        found = write_scratch_table(
            candidates(trigram_postings(docs.where(F.col(id_col).isNotNull()), trigrams, id_col, text_col), queries)
            .select(F.struct("id", "kinds").alias("secrets_of")), "secret-candidates")
        joined = wanted.join(found, wanted[id_col] == found["secrets_of.id"], "left")
        kinds = F.coalesce(found["secrets_of.kinds"], kinds)
    spans = []
    for number, rule in enumerate(rules):
        here = _spans(F.col(text_col), rule, number)
        if rule.kind in queries:
            here = F.when(F.array_contains(kinds, rule.kind) | F.col(id_col).isNull(), here)
        spans.append(F.coalesce(here, F.array().cast("array<struct<start:int,number:int,end:int>>")))
    return joined.select(*[c for c in docs.columns if c != "secrets"],
                         F.array_sort(F.concat(*spans)).alias("secrets"))


def describe_spans(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["number"] + 1), s["start"], s["end"])), ",")


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans become
    one. A text without spans, or null, is returned as it is."""
    kind = "struct<at:int,parts:array<string>>"

    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], F.array(between, F.lit(mask))))
                        .otherwise(state["parts"]).alias("parts")).cast(kind)

    begin = F.struct(F.lit(0).alias("at"), F.array().alias("parts")).cast(kind)
    masked = F.aggregate(spans, begin, add, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
