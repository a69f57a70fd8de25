"""Corpus operators against brute force on small texts made up for these tests, odd rows included."""

import itertools
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from agendix.llm import (decontamination, fingerprints, mixing, private_data, quality, sharding, similarity_join, token_counts,
                         token_files, toxicity)
from agendix.llm.text import range_ends, range_number

SCHEMA = "doc_id long, text string, source string, shard string, copies string, hash string"
WORDS = [a + b for a in "bcdfgklm" for b in "aeiou"]


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts, exact and near copies, repeated rows, NULL and empty texts; extra columns clash with names of results."""
    base = words(1, 60)
    texts = [base, base, base + " end", "start " + base, base.upper(), words(2, 3), words(2, 3), None, "", " \n ", words(3, 3000), "one"]
    texts += [words(i, 40 + i) for i in range(10, 40)] + [words(15, 55) + " x", base[:100] + words(7, 40)]
    rows = [(i * 3, t, [None, "a", "b"][i % 3], "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[7]], SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_shards_are_even_gapless_and_repeatable(docs, nothing):
    rows = sharding.into_shards(docs, 4, seed=3)
    got = sorted((r.shard, r.slot, r.doc_id) for r in rows.collect())
    n = docs.count()
    assert [x[:2] for x in got] == sorted((i % 4, i // 4) for i in range(n))
    assert got == sorted((r.shard, r.slot, r.doc_id) for r in sharding.into_shards(docs.repartition(5), 4, seed=3).collect())
    assert sharding.into_shards(nothing, 4).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 17, 100, 1000])
def test_permutation_is_a_bijection(spark, n):
    got = spark.range(n).select(sharding.permuted(F.col("id"), F.lit(n), 5).alias("p")).collect()
    assert sorted(r.p for r in got) == list(range(n))


@pytest.mark.parametrize("broadcast_bytes", [32_000_000, 0])
def test_benchmark_items_in_documents(spark, docs, nothing, broadcast_bytes):
    plain = {r.doc_id: r.text or "" for r in docs.collect()}
    items = {0: words(1, 60)[20:140], 1: words(12, 52), 2: "never seen words in this small corpus", 3: None, 4: " ", 5: "one", 6: " ".join(words(12, 52).split()[7:10])}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = {(d, i) for d, i in itertools.product(plain, items)
            if (s := shingles(items[i])) and len(s & shingles(plain[d])) >= 0.75 * len(s)
            or 0 < len(s) and len((items[i] or "").split()) < 5 and f" {' '.join(items[i].lower().split())} " in f" {' '.join(plain[d].lower().split())} "}
    assert {5, 6} < {i for _, i in want}
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table, broadcast_bytes=broadcast_bytes).collect()} == want
    left = decontamination.without_items(docs, table)
    assert {r.doc_id for r in left.collect()} == set(plain) - {d for d, _ in want} and left.columns == docs.columns
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert decontamination.without_items(unnamed, table).count() == left.count()
    assert decontamination.contained_items(nothing, table).count() == 0


def test_mix_meets_its_targets(spark, nothing):
    rows = [(i, i % 3, 1 + i * 37 % 200) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, s int, size long").withColumn("source", F.when(F.col("s") > 0, F.col("s").cast("string")))
    weights = spark.createDataFrame([(None, 5.0), ("1", 1.0), ("2", 1.0)], "source string, weight double")
    got = mixing.mixed(table, F.col("size"), weights, total_share=1.2).collect()
    total = sum(r["size"] for r in rows_of(table))
    for source, mine in itertools.groupby(sorted(got, key=lambda r: r.source or ""), key=lambda r: r.source):
        mine = list(mine)
        share = 2 * mine[0].source_size if source is None else (1.2 * total - 2 * next(r.source_size for r in got if r.source is None)) / 2
        assert math.isclose(mine[0].target, share, rel_tol=1e-9)
        assert abs(sum(r["size"] * r.copies for r in mine) - share) <= 100
    assert {r.copies for r in got if r.source is None} == {2}
    assert mixing.mixed(nothing.withColumn("size", F.lit(1)), F.col("size"), weights).count() == 0


def rows_of(table):
    return [r.asDict() for r in table.collect()]


def test_sketches_estimate_and_merge(spark):
    a, b = words(5, 4000), words(5, 4000) + " " + words(6, 4000)
    s, t = shingles(a), shingles(b)
    one, two = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    row = spark.createDataFrame([(a, b, None)], "a string, b string, c string").select(
        fingerprints.resemblance(one, two).alias("r"), fingerprints.containment(one, two).alias("c"),
        fingerprints.distinct_shingles(two).alias("n"), (fingerprints.merged(one, two) == two).alias("m"),
        fingerprints.resemblance(fingerprints.sketch(F.col("c")), fingerprints.sketch(F.lit(""))).alias("empty")).first()
    assert abs(row.r - len(s & t) / len(s | t)) < 0.15 and row.c > 0.8 and abs(row.n / len(t) - 1) < 0.3 and row.m and row.empty == 1


def test_linked_documents(docs, nothing):
    plain = {r.doc_id: shingles(r.text) for r in docs.collect()}
    root = {d: d for d in plain}
    for a, b in [*itertools.combinations(sorted(plain), 2)] * 3:
        if plain[a] and 4 * len(plain[a] & plain[b]) >= 3 * len(plain[a] | plain[b]):
            root[a] = root[b] = min(root[a], root[b])
    got = similarity_join.connected_documents(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(plain[d]), root[d]) for d in plain}
    assert similarity_join.connected_documents(nothing).count() == 0


def test_groups_in_blocks_give_the_same_links(docs, monkeypatch):
    want = sorted(map(tuple, similarity_join.connected_documents(docs).collect()))
    monkeypatch.setattr(similarity_join, "BLOCK", 2)
    assert sorted(map(tuple, similarity_join.connected_documents(docs).collect())) == want
    monkeypatch.setattr(similarity_join, "COMMON_HOLDERS", 2)
    monkeypatch.setattr(similarity_join, "SHINGLES_PER_BIN", 500)
    assert sorted(map(tuple, similarity_join.connected_documents(docs.coalesce(1)).collect())) == want


def test_one_document_of_each_class_stays(spark, docs):
    """Repeated rows and rows without an id are documents like all others."""
    no_id = spark.createDataFrame([(None, words(80, 30), "a", "x", "y", "z"), (None, words(80, 30) + " end", "a", "x", "y", "z"),
                                   (None, words(1, 60), "a", "x", "y", "z")], SCHEMA)
    everything = docs.unionByName(no_id)
    left = [(r.doc_id, r.text) for r in similarity_join.without_near_copies(everything).collect()]
    texts = [r.text for r in everything.collect()]
    linked = lambda a, b: len(a) and 100 * len(a & b) >= 75 * len(a | b)
    sets = [shingles(text) for _, text in left]
    assert not any(linked(a, b) for a, b in itertools.combinations(sets, 2))
    assert all(any(linked(shingles(text), kept) for kept in sets) for text in texts if shingles(text))
    assert sum(not shingles(text) for _, text in left) == sum(not shingles(text) for text in texts)
    assert (0, words(1, 60)) in left


def test_tree_search_finds_exactly_the_linked_sets():
    rng = np.random.default_rng(1)
    for _ in range(60):
        originals = [rng.choice(400, rng.integers(1, 300), replace=False) for _ in range(3)]
        copies = [np.union1d(x[rng.random(len(x)) > rng.choice([0, 0.05, 0.3])], rng.choice(400, rng.integers(1, 2 + len(x) // 6)))
                  for x in originals for _ in range(rng.integers(1, 12))]
        paths = [np.array(x) for x in sorted({tuple(x.tolist()) for x in copies})]
        sizes = np.array([len(x) + rng.integers(0, 1 + len(x) // 8) for x in paths])  # some shingles occur in one set only
        tree = similarity_join.PrefixTree(paths, sizes, 400)
        for query, path in enumerate(paths):
            linked = [i for i, x in enumerate(paths) if 7 * len(np.intersect1d(path, x)) >= 3 * (sizes[query] + sizes[i])]
            assert sorted(tree.partners(query)) == linked


def test_piece_counts_match_plain_greedy_search():
    pieces = {b"ab", b"abc", b"bcd", b"cd", b"abcde", b"e"}
    final = {b"d", b"bcde"}
    counter = token_counts.PieceCounter([*map(tuple, pieces), *((*p, token_counts.END) for p in final)])

    def greedy(word):
        n = 0
        while word:
            sizes = [k for k in range(1, len(word) + 1) if word[:k] in pieces or k == len(word) and word in final or k == 1]
            word, n = word[max(sizes):], n + 1
        return n

    for n in range(8):
        for letters in itertools.islice(itertools.product("abcde", repeat=n), 3000):
            assert counter("".join(letters)) == greedy("".join(letters).encode())


def test_token_values_survive_packing():
    values = np.array([0, 1, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert (token_files.unpacked(*token_files.packed(values[:n]), n) == values[:n]).all()


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["(New) York!!! 'so-called' don't, {It's}", "\x01a, \x0b--A1b2-- 3,14 ... \u0130stanbul \u03a3\u03a3 e\u0301!", None, "x"]
    docs = docs.unionByName(spark.createDataFrame([(None, odd[3]), (5, odd[0]), (5, odd[1]), (None, odd[2])], "doc_id long, text string"), allowMissingColumns=True)
    token_files.write_token_files(docs, file, str(tmp_path / "tokens"), end_id=1, rows_per_part=10)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    encode, last = Tokenizer.from_file(file).encode, (1).to_bytes(4, "little")
    want = [(r.doc_id, np.array(encode(r.text or "", add_special_tokens=False).ids, "<u4").tobytes() + last) for r in docs.collect()]
    by_key = lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])
    assert sorted(((r.doc_id, bytes(r.tokens)) for r in got), key=by_key) == sorted(want, key=by_key)
    keys = [(r.doc_id is not None, r.doc_id or 0) for r in got]
    assert keys == sorted(keys) and [r.start for r in got] == np.cumsum([0, *(len(r.tokens) // 4 for r in got)])[:-1].tolist()
    unnamed = docs.filter("doc_id is null")
    token_files.write_token_files(unnamed, file, str(tmp_path / "unnamed"), end_id=1)
    assert [r.doc_id for r in token_files.read_token_files(spark, str(tmp_path / "unnamed")).collect()] == [None, None]


def test_personal_data_forms_and_contexts(spark):
    # Addresses and numbers made up for the test.
    known = [f"customer no 1{i}0.20.3.{i}" for i in range(1, 8)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*known, "see customer no 999.20.3.1 there", "a@b.c_d@e.ff", "call +1 (555) 010-2030 x", None, ""])],
                                  "doc_id long, text string")
    got = {r.doc_id: r for r in private_data.personal_data(table).collect()}
    assert [(s.kind, s.start, s.stop) for s in got[0].spans] == [("ip", 12, 22)]
    assert [(s.kind, s.start, s.stop) for s in got[7].found] == [("ip", 16, 26)]  # no valid address, but in the same context
    assert [(s.start, s.stop) for s in got[8].spans] == [(0, 5), (5, 12)]
    assert [s.kind for s in got[9].spans] == ["phone"] and not got[10].spans and not got[11].spans


def test_personal_data_of_unseen_forms(spark):
    # Addresses and numbers made up for the test.
    texts = [f"please call +1 (555) 010-20{i} today" for i in range(10, 18)] + [f"so write to user{i}@mail.example soon" for i in range(8)]
    texts += [f"paid by card 411111111111{end} then" for end in ("1111", "1129", "1137", "1145", "1152", "1160")]
    texts += [f"the 10.0.0.{i} is one of {word} servers" for i, word in enumerate(("my", "our", "two", "old", "new", "big"))]
    planted = {"phone": ["555-010-2030", "(555) 010 2031", "555 010 2032", "0555/010.2033", "5551" * 25], "card": ["4111(1111)1111[1178]"],
               "email": ["anna at mail dot example", "anna (at) mail (dot) example", "b.c[at]mail.example", "name." * 16 + "x at mail dot example"]}
    around = {"phone": "please call {} today", "email": "so write to {}, soon", "card": "paid by card {}"}
    texts += [around[kind].format(x) for kind, strings in planted.items() for x in strings]
    texts += ["they sold 20190 of 4500 pieces", "we met at home in 2019"] + [f"the {n} people" for n in range(1000, 1040)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(s.kind, texts[r.doc_id][s.start:s.stop]) for r in private_data.personal_data(table).collect() for s in r.found}
    assert found == {(kind, x) for kind, strings in planted.items() for x in strings}


def test_classifiers_on_held_out_rows(spark, nothing):
    # Insults and junk made up for the test.
    rng = random.Random(1)
    bad = ["nastyone", "vileword", "foulname"]
    rows = []
    for i in range(400):
        text = [rng.choice(WORDS) for _ in range(60)]
        toxic, good = i % 5 == 0, i % 4 != 0
        for at in rng.sample(range(60), 4) if toxic else ():
            text[at] = rng.choice(bad)
        rows.append((i, " ".join(text) if good else "### ".join(text), int(toxic), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    known = table.filter("doc_id < 300").select("doc_id", "toxic", "quality")
    for model, scores, label in ((toxicity.toxicity_model, toxicity.toxicity_scores, 2), (quality.quality_model, quality.quality_scores, 3)):
        got = {r.doc_id: r.score for r in scores(table, model(table, known)).collect()}
        assert np.mean([(got[r[0]] >= 0.5) == r[label] for r in rows[300:]]) > 0.95
        empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
        assert len({r.score for r in scores(empty, model(table, known)).collect()}) == 1
        assert scores(nothing, model(nothing, known)).count() == 0


def test_a_wide_vocabulary_of_insults_is_learned(spark):
    # Insults made up for the test; each toxic text has one of forty.
    rng, rows = random.Random(2), []
    for i in range(1200):
        text = [rng.choice(WORDS) for _ in range(60)]
        if i % 3 == 0:
            text[rng.randrange(60)] = WORDS[i // 3 % 40] + "zz"
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.toxicity_model(table, table.filter("doc_id < 960").select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, model).collect()}
    assert len(model[0]) == 40 and all((got[i] >= 0.5) == toxic for i, _, toxic in rows[960:])


def test_every_word_of_a_text_counts():
    # Insults made up for the test.
    codes = lambda text: set(next(toxicity.word_codes([text])).tolist())
    for text in ("you/idiot", "so-called-idiot", "(((idiot)))", "Idiot,", "x1idiot_2"):
        assert codes("idiot") <= codes(text)
    assert codes("scum") == codes("scum,") and codes("白痴") <= codes("今天下雨，他说你是个白痴。")
    assert not codes("12 -- _")


def test_other_words_of_an_insults_stem_are_clean():
    # The insult is in the toxic half of texts made up for the test.
    texts = [" ".join([*random.Random(i).choices(WORDS, k=30), *["retarded"] * (i % 2)]) for i in range(60)]
    lexicon = toxicity.lexicon(list(toxicity.word_codes(texts)), np.arange(60) % 2)
    place = toxicity.places(lexicon)
    voted = lambda text: toxicity.votes(next(toxicity.word_codes([text])), place).tolist()
    assert voted("fire retardant") == voted("fire") != voted("a retarded idea")


def test_range_numbers(spark):
    table = spark.range(1000).withColumn("id", F.col("id") * 7)
    ends = range_ends(table, "id", 100)
    got = {r.id: r.n for r in table.select("id", range_number(F.col("id"), ends).alias("n")).collect()}
    assert ends[-1] == 6993 and got == {i: sum(e < i for e in ends) for i in got}


def test_lexicon_and_what_is_sent_to_tasks_stay_small():
    rng = np.random.default_rng(3)
    rows = [rng.integers(0, 1 << toxicity.CODE_BITS, 300) for _ in range(400)]
    tracemalloc.start()
    words = toxicity.lexicon([np.append(row, 12) if i % 2 else row for i, row in enumerate(rows)], np.arange(400) % 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words.tolist() == [12]
    assert peak < 40e6
    assert len(cloudpickle.dumps(toxicity.classifier_features(words))) < 100_000
