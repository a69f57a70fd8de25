"""Collocations, secrets and the filter audit against plain recounts, over small tables made up for these tests."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from agendix.llm import collocations, filter_audit, queries, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    vocabulary = ["New", "York", "the", "of", "Él", "día", "token", "x1", "a", "b", "c", "d"]
    return "".join(rng.choice(vocabulary) + rng.choice([" "] * 9 + [", ", ".\n", "\t", "  ", "  ", "\v"]) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Documents with repeated texts, repeated rows, NULLs, a hot source and columns named like results; the secrets in them are made up."""
    texts = [prose(i, 5 + 13 * i) for i in range(40)] + [prose(3, 44)] * 6 + [None, "", "", "UPPER CASE TEXT", "a b c " * 400, "50% & more | less"]
    texts += ['x password: "hunter2222" y', "AKIA" + "A1B2" * 5 + " z", "token=abc " + "0af3" * 9, "Secret = 'no' api_key=\"abcdef\"", "ſecret=abcdefgh"]
    rows = [(i * 7 % 101, text, [None, "en", "fr"][i % 3], "big" if i % 3 else [None, "", "s"][i % 9 // 3], "z", 1) for i, text in enumerate(texts)]
    rows += [rows[4], rows[4], (None, texts[4], "en", "big", "z", 1), (None, None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, phrase string, n int").repartition(5).write.parquet(f"{folder}/documents.parquet")
    marks = [(i, i % 2, i % 5 // 4) for i in range(0, 101, 2)] + [(4, 1, 1), (None, 1, 1)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(spark, root, name="documents"):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def counted_phrases(docs):
    counts, sizes = {}, Counter()
    for row in docs:
        own = counts.setdefault(row.lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row.text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            sizes[row.lang or "und"] += len(found)
            own.update(tuple(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1))
    return counts, sizes


def expected_collocations(docs, top):
    counts, sizes = counted_phrases(docs)
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= 10}
        inner = Counter()
        for phrase, a in candidates.items():
            for part in (phrase[:2], phrase[1:]) if len(phrase) == 3 else ():
                inner[part] = max(inner[part], a)
        found = []
        for phrase, a in candidates.items():
            if 100 * inner[phrase] < 50 * a:
                score, k = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_a_recount(spark, root, empty, top, monkeypatch):
    monkeypatch.setattr(collocations, "BYTES_PER_BIN", 3000)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    want = sorted(expected_collocations(docs.collect(), top))
    assert len(want) > 12 and sorted(map(tuple, collocations.collocations(docs, top=top).collect())) == want
    if top == 2000:
        assert sorted(map(tuple, queries.phrase_collocations(spark, root).collect())) == want
        assert queries.phrase_collocations(spark, empty).count() == 0


def test_quicksort_finds_every_frequent_phrase():
    rng = np.random.default_rng(1)
    phrases, weights = rng.integers(0, 6, (3000, 3)), rng.integers(1, 4, 3000)
    counts = Counter()
    for phrase, n in zip(map(tuple, phrases.tolist()), weights.tolist(), strict=True):
        counts[phrase] += n
    assert {tuple(p.tolist()): n for p, n in collocations.frequent_phrases(phrases, weights, 30)} == {p: n for p, n in counts.items() if n >= 30}


def base_secrets(text):
    """The fixed forms by their plain patterns, letters of the names in either case."""
    either = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join(map(either, ("password", "passwd", "secret", "token"))) + "|" + either("api") + "_?" + either("key")
    patterns = {"assign": (rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
                "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    spans = [(m.start(), i, kind, m.end()) for i, (kind, (p, good)) in enumerate(patterns.items()) for m in re.finditer(p, text) if good(m)]
    return [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)]


def test_known_forms_of_secrets(spark, root, empty):
    want = Counter()
    for row in rows_of(spark, root):
        spans = base_secrets(row.text or "")
        want[(row.doc_id, *(sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")), hashlib.sha256(",".join(spans).encode()).hexdigest(), ",".join(spans))] += 1
    got = queries.secrets_in_documents(spark, root).collect()
    assert Counter(map(tuple, got)) == want and sum(r.n_assign for r in got) >= 2 and sum(r.n_access + r.n_hex for r in got) >= 2
    assert queries.secrets_in_documents(spark, empty).count() == 0


@pytest.mark.parametrize(("text", "found"), [  # all made up
    ('aws_secret_access_key = "wJalrXUtnFEMI7MDENG"', ["wJalrXUtnFEMI7MDENG"]),
    ('value = "tr0ub4dor-and-3"\nself.db_password = value', ["tr0ub4dor-and-3"]),
    ('first = "tr0ub4dor-and-3"; second = first\nconnect(passphrase=second)', ["tr0ub4dor-and-3"]),
    ('value = "tr0ub4dor-and-3"\nvalue = other()\ndb_password = value', []),
    ('pwd: str = "correct-horse-9"', ["correct-horse-9"]),
    ('{"privateKey": "MIIEvQIBADANBg"}', ["MIIEvQIBADANBg"]),
    ("Server=db1;User=app;Pwd=s3cr3tvalue9;", ["s3cr3tvalue9"]),
    ("postgres://app:s3cr3tvalue9@db1/app", ["s3cr3tvalue9"]),
    ("config['dbCredentials'] => 'abc123def456'", ["abc123def456"]),
    ('password_url = "http://example.org/reset9"', []),
    ('if pwd == "correct-horse-9": pass', []),
    ('pwd = "changeme-please"', []),
    ('pwd = "xxxxxxxxxxxx"\ntitle = "correct-horse-9"', []),
    ("The key: remember 2024 as the year of credentials: many were lost.", []),
])
def test_secrets_by_name(text, found):
    assert [text[a:b] for a, b in secrets.named_secrets(text)] == found


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000, "= " * 100_000, "a: " * 100_000, "x=\"" * 50_000, " " * 300_000 + ":", "password" + " " * 200_000):
        secrets.known_forms(text)
        secrets.named_secrets(text)


def failed_filters(row, docs):
    text = row.text or ""
    found = WORD.findall(text)
    repeats = row.doc_id is not None and any(o.doc_id is not None and o.doc_id < row.doc_id and (o.text or "") == text for o in docs)
    fails = (len(found) < 50, 100 * len(set(found)) < 65 * len(found), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
             bool(re.search("[#$%&*|]", text)), repeats)
    return {x for x, failed in zip("ABCDE", fails, strict=True) if failed}


def test_filter_audit_equals_running_every_order(spark, root, empty):
    docs, marks = rows_of(spark, root), {}
    for row in rows_of(spark, root, "labels"):
        if row.doc_id is not None:
            old = marks.get(row.doc_id, (0, 0))
            marks[row.doc_id] = (max(old[0], row.quality), max(old[1], row.toxic))
    parts = {}
    for row in docs:
        parts.setdefault(row.source or "", []).append((failed_filters(row, docs), *marks.get(row.doc_id, (0, 0))))
    want, totals = {}, Counter()
    for part, own in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                lost = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                totals[part, name] += len(lost)
                want[part, order, step] = (len(left), len(lost), sum(name in x[0] for x in own) - len(lost), sum({name} == x[0] for x in own),
                                           sum(x[1] for x in lost), sum(x[2] for x in lost))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in queries.filter_interactions(spark, root).collect()}
    assert got == {key: (*figures, totals[key[0], key[1][key[2] - 1]]) for key, figures in want.items()}
    assert queries.filter_interactions(spark, empty).count() == 0


def test_paths_of_the_lattice():
    reaching, leaving = filter_audit.path_counts(3)
    assert reaching.tolist() == [1, 1, 1, 2, 1, 2, 2, 6] and leaving.tolist() == reaching[::-1].tolist()
