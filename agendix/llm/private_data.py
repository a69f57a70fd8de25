"""Personal data in texts: fixed patterns, and identifiers found by the words around them.

E-mail addresses, IP addresses, card numbers and phone numbers have known forms. They also serve as seeds: the words before
and after a seed make contexts, whatever the seed looks like, and a context that introduces many distinct seeds, nearly all of one
kind, is trusted. Strings of other forms in trusted contexts become known in turn, and the contexts are scored
again, until no more strings are found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agendix.llm.text import materialised, small_side

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A string that may be an identifier: words with digits in them, joined by signs, brackets or single spaces.
NUMBERED = re.compile(r"(?<![\w@.+-])[(\[{+]{0,3}(?:(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}|"
                      r"[A-Za-z]{0,8}[0-9][A-Za-z0-9]*(?:(?:[.:_+]|\x20?[()\[\]{}/-]{1,2}\x20?|\)\x20\(|\x20)[A-Za-z]{0,8}[0-9][A-Za-z0-9]*)*)(?![\w@])")
#: The written-out @ of an address, and what follows it.
SPELLED_AT = re.compile(r"[\x20(\[{<]{1,3}(?:at|AT|@|arroba|arobase)[\x20)\]}>]{1,3}"
                        r"(?=([A-Za-z0-9-]+(?:(?:\.|[\x20(\[{<]{1,3}(?:dot|DOT|punto|point|Punkt)[\x20)\]}>]{1,3})[A-Za-z0-9-]+)+))")
NEIGHBOUR = re.compile(r"\w+")
SPAN = "struct<kind:string,start:int,stop:int>"
FOUND = f"spans array<{SPAN}>, strings array<struct<contexts:array<string>,string:string,form:string,kind:string,start:int,stop:int>>"


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(d - 9 * (d > 9) for d in doubled) + sum(map(int, number[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """The part before each @ reaches back to the first sign that cannot belong to it, or to the end of the address before."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the four kinds by start, then kind; spans of one kind do not overlap."""
    spans = [("email", *span) for span in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if 14 <= len(d := digits(m[0])) <= 19 and passes_luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with the spans, sorted by start, overwritten by as many @."""
    parts, at = [], 0
    for start, stop in spans:
        if stop > at:
            parts += [text[at:start], "@" * (stop - max(start, at))]
            at = stop
    return "".join([*parts, text[at:]])


def possible_identifiers(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans outside the known ones that may be identifiers of another form: written-out addresses, and strings with at least 4 digits."""
    text = without_spans(text, [span[1:] for span in known])
    addresses, free = [], 0
    for m in SPELLED_AT.finditer(text):
        start = free + len(text[free:m.start()].rstrip(LOCAL_PART))
        if start < m.start():
            addresses.append((start, m.end(1)))
        free = m.end(1) if start < m.start() else m.start()
    yield from addresses
    text = without_spans(text, addresses)
    for m in NUMBERED.finditer(text) if re.search("[0-9]", text) else ():
        if len(digits(m[0])) >= 4:
            # A bracket around the whole string is not part of it; one that opens inside is closed.
            string = m[0] if re.search(r"[)\]}]", m[0]) else m[0].lstrip("([{")
            is_open = len(re.findall(r"[(\[{]", string)) > len(re.findall(r"[)\]}]", string))
            yield m.end() - len(string), m.end() + (is_open and text[m.end():m.end() + 1] in (")", "]", "}"))


def contexts(text: str, backwards: str, start: int, stop: int) -> list[str]:
    """The word before a string and the two before it, and the same after it, each as a context of its own."""
    before = [m[0][::-1].lower() for m in islice(NEIGHBOUR.finditer(backwards, len(text) - start), 2)][::-1]
    after = [m[0].lower() for m in islice(NEIGHBOUR.finditer(text, stop), 2)]
    return [f"{' '.join(before[-n:])} _" for n in range(1, len(before) + 1)] + [f"_ {' '.join(after[:n])}" for n in range(1, len(after) + 1)]


def form(string: str) -> str:
    """Digits as 0, letters as a, other signs as they are, runs shortened."""
    return re.sub(r"(.)\1+", r"\1", re.sub("[0-9]", "0", re.sub("[A-Za-z]", "a", string)))


def short(string: str) -> str:
    """The string itself, or a digest that stands for a very long one."""
    return string if len(string) <= 200 else sha256(string.encode("utf-8", "surrogatepass")).hexdigest()


def examined(docs: DataFrame, key: str) -> DataFrame:
    """Each document's known spans, and all its strings that are or may be identifiers."""
    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [known_forms(text) for text in batch["text"]]
            strings = []
            for text, known in zip(batch["text"], spans, strict=True):
                unknown = [(None, a, b) for a, b in possible_identifiers(text, known)]
                backwards = text[::-1] if known or unknown else ""
                strings.append([{"contexts": contexts(text, backwards, a, b), "string": short(text[a:b]), "form": short(form(text[a:b])), "kind": kind,
                                 "start": a, "stop": b} for kind, a, b in [*known, *unknown]])
            yield pd.DataFrame({key: batch[key], "spans": [[{"kind": k, "start": a, "stop": b} for k, a, b in x] for x in spans], "strings": strings})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.coalesce("text", F.lit("")).alias("text")).mapInPandas(look, f"`{key}` {kind}, {FOUND}")


def introduced_strings(strings: DataFrame, confidence: float, support: int, least_share: float) -> DataFrame:
    """Rows (string, kind) of strings without a known form that trusted contexts introduce.

    A context is trusted for a kind when it has at least ``support`` distinct strings of it, and they outweigh what speaks against it:
    strings of other kinds, and strings that look like one of the kind without being valid. Strings of new forms do not speak against it
    as long as the known ones are ``least_share`` of all. Each round can only add strings, so the rounds end.
    """
    usual = small_side(materialised(strings.filter("kind is not null").select("form").distinct())).withColumn("usual", F.lit(True))
    pairs = strings.withColumn("context", F.explode("contexts")).groupBy("context", "string").agg(
        F.first("kind", ignorenulls=True).alias("kind"), F.first("form").alias("form"))
    pairs = materialised(pairs.join(usual, "form", "left").select("context", "string", "kind", F.coalesce("usual", F.lit(False)).alias("usual")))
    unknown, count = pairs.filter("kind is null"), 0
    while True:
        of_context = Window.partitionBy("context")
        sizes = pairs.groupBy("context", "kind").agg(F.count("*").alias("count"), F.count_if(F.col("kind").isNotNull() | F.col("usual")).alias("telling"))
        shares = sizes.withColumns({"all": F.sum("count").over(of_context), "telling": F.sum("telling").over(of_context)})
        trusted = shares.filter((F.col("count") >= confidence * F.col("telling")) & (F.col("count") >= least_share * F.col("all"))
                                & (F.col("count") >= support) & F.col("kind").isNotNull())
        trusted = small_side(materialised(trusted.select("context", F.col("kind").alias("found"))))
        found = unknown.join(trusted, "context").groupBy("string").agg(F.min("found").alias("found"))
        found = materialised(found)
        if (now := found.count()) <= count:
            return found.withColumnRenamed("found", "kind")
        count = now
        pairs = materialised(pairs.join(found, "string", "left").select("context", "string", F.coalesce("kind", "found").alias("kind"), "usual"))


def personal_data(docs: DataFrame, key: str = "doc_id", confidence: float = 0.8, support: int = 5, least_share: float = 0.2) -> DataFrame:
    """Rows (key, spans, found): spans of known forms, and the further ones found by context, as arrays of (kind, start, stop).

    Positions count characters, ``stop`` is exclusive. NULL and empty texts have none. Rows with equal keys stay separate.
    """
    rows = materialised(examined(docs, key).withColumn("row", F.monotonically_increasing_id()))
    strings = rows.select("row", F.explode("strings").alias("s")).select("row", "s.*")
    introduced = introduced_strings(strings, confidence, support, least_share)
    found = strings.filter("kind is null").drop("kind").join(introduced, "string") \
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "stop"))).alias("found"))
    return rows.drop("strings").join(found, "row", "left").select(key, "spans", F.coalesce("found", F.array().cast(f"array<{SPAN}>")).alias("found"))
