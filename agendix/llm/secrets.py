"""Secrets in texts: fixed forms, and literals that code or configuration gives to sensitive names.

Assignments are read in the syntax of common languages, configuration files and connection strings as pairs of a name and a
literal. A name that is assigned another name takes over its literal. A literal counts as a secret when one of its names, taken
word by word, is sensitive enough for how hard the literal is to guess.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with equal starts are listed; the last one is for literals found by their names.
KINDS = ("assign", "access", "hex", "named")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Signs that assign: = := => and : but not comparisons, scopes or the start of an address.
OPERATOR = re.compile(r"(?<![=!<>:+*/%&|^~-])(?::=|=>|=(?![=~])|:(?![:/]))")
#: What follows: a quoted literal on one line, or a bare word.
VALUE = re.compile(r"""[\x20\t]*(?:[A-Za-z]{0,2}(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|`([^`\n]*)`)|([^\s"'`,;&(){}\[\]<>]+))""")
#: User and password in front of a host.
ADDRESS = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
TYPE = re.compile(r"[\w.\[\]|,?\x20\t]+\Z")
NAME_SIGNS = re.compile(r"[\w$.-]+")
NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-zß-ÿ]+")
#: How much a word in a name tells of a secret.
SENSITIVE = {
    "password": 1, "passwd": 1, "pwd": 1, "passphrase": 1, "passwort": 1, "kennwort": 1, "contraseña": 1, "secret": 1, "apikey": 1,
    "credential": 1, "credentials": 1, "token": 0.8, "pass": 0.8, "clave": 0.7, "authorization": 0.7, "bearer": 0.7, "auth": 0.5,
    "private": 0.5, "key": 0.4, "access": 0.4, "api": 0.4, "signing": 0.4, "encryption": 0.4, "master": 0.3, "session": 0.3, "salt": 0.4}
#: Words of names that describe a secret or point to it.
DESCRIBING = {
    "url", "uri", "path", "file", "name", "label", "length", "len", "count", "size", "type", "field", "header", "min", "max", "expires",
    "expiry", "ttl", "public", "hint", "policy", "pattern", "regex", "id", "title", "message", "index", "column", "prompt", "placeholder"}
STAND_IN = re.compile(r"(?i)(?:your|my|the|some|change|enter|insert|example|dummy|placeholder)[\W_]*.*|\W*|(.)\1*|[$%]?[{(<\[].*|\$\w+|none|null|true|false|undefined")
LEAST_SCORE = 0.6
SURE_BITS = 20
SPANS = "array<struct<kind:string,start:int,stop:int>>"


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the three fixed forms by start, then kind; spans of one kind do not overlap."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def sensitivity(name: str) -> float:
    words = [x.lower() for x in NAME_WORDS.findall(name)]
    return 0 if DESCRIBING.intersection(words) else sum(SENSITIVE.get(x, 0) for x in words)


def strength(literal: str) -> float:
    """0 for stand-ins and short literals, 1 for literals of ``SURE_BITS`` or more, counted from their length and distinct signs."""
    if len(literal) < 6 or " " in literal or STAND_IN.fullmatch(literal):
        return 0
    return min(1, len(literal) * math.log2(len(set(literal))) / SURE_BITS)


def assignments(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Pairs of a name and the span of what it is given, in text order, and whether that is quoted."""
    free, annotated = 0, ""
    for m in OPERATOR.finditer(text):
        before = text[free:m.start()]
        own = NAME_SIGNS.match(before.rstrip("\x20\t\"'`])")[::-1])
        # In ``name: type = value`` the name stands before the type.
        name = annotated if annotated and m[0] == "=" and TYPE.match(before) else own[0][::-1] if own else ""
        annotated, free = (name if m[0] == ":" else ""), m.end()
        value = VALUE.match(text, m.end()) if name else None
        if value:
            yield name, *value.span(value.lastindex), value.lastindex < 4
    for m in ADDRESS.finditer(text):
        yield "password", *m.span(1), True


def named_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that are secrets by one of the names they are assigned to."""
    constants, found = {}, set()
    for name, start, stop, quoted in assignments(text):
        last = name.rsplit(".", 1)[-1]
        literal = None if quoted else constants.get(text[start:stop].rsplit(".", 1)[-1])
        if not literal:
            # Bare words are literals when they cannot be names or prose: with a digit, and no call after them.
            literal = (start, stop) if quoted or re.search("[0-9]", text[start:stop]) and text[stop:stop + 1] != "(" else None
        if literal:
            constants[last] = literal
            if (known := sensitivity(last)) and known * strength(text[slice(*literal)]) >= LEAST_SCORE:
                found.add(literal)
        else:
            constants.pop(last, None)
    return sorted(found)


def secrets(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows (key, spans, found): spans of fixed forms, and further literals found by their names, as arrays of (kind, start, stop).

    Positions count characters, ``stop`` is exclusive. Further literals never overlap a fixed form. NULL and empty texts have none.
    Every row of ``docs`` gives one row, also where keys are NULL or equal.
    """
    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        told = lambda spans: [{"kind": k, "start": a, "stop": b} for k, a, b in spans]
        for batch in batches:
            spans, found = [], []
            for text in batch["text"]:
                known = known_forms(text)
                taken, at, more = sorted((a, b) for _, a, b in known), 0, []
                for a, b in named_secrets(text):
                    while at < len(taken) and taken[at][1] <= a:
                        at += 1
                    if at == len(taken) or taken[at][0] >= b:
                        more.append(("named", a, b))
                spans.append(told(known))
                found.append(told(more))
            yield pd.DataFrame({key: batch[key], "spans": spans, "found": found})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.coalesce("text", F.lit("")).alias("text")).mapInPandas(look, f"`{key}` {kind}, spans {SPANS}, found {SPANS}")
