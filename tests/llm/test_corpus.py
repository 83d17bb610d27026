"""Corpus operators on small made-up texts, against plain recomputations."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import fingerprints, graded_quality, jaccard_join, language_id, language_model, license_scan, mixing, packing, quality_rules, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, plan string"
#: Made up for the tests: nulls, an empty text, white space, signs only, a very long text, repeated rows.
ODD = [(None, None, None, None, None), (1, "", "en", "a", "x"), (2, " \t\n", None, "a", "x"), (3, "*** ###", "en", None, "x"),
       (4, "long text " * 60_000, "en", "a", None), (5, "same row", "en", "b", "x"), (5, "same row", "en", "b", "x")]


def _docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(400)]
    return [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(80)]


def test_languages_and_undetermined(spark):
    rows = [(i, t, lang, "a", None) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 5)]
    profiles = language_id.learn_profiles(_docs(spark, rows))
    found = _docs(spark, [*ODD, (8, "the dog", None, None, None), (9, "le chien", None, None, None)]).select("doc_id", language_id.language_of(F.col("text"), profiles).alias("f")).collect()
    lang = {r.doc_id: r.f.lang for r in found}
    assert (lang[None], lang[1], lang[2], lang[3], lang[8], lang[9]) == ("und", "und", "und", "und", "en", "fr")
    assert language_id.learn_profiles(_docs(spark, [])) == {}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None, ["a", "b", "c", None][i % 4] if i % 3 else "a", None) for i in range(4000)]
    mixed = mixing.mix(_docs(spark, rows), lambda s: mixing.cyclic_weights(s, mixing.TURNS))
    got = mixed.groupBy("source").agg(F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("target"), F.max("mix.copies").alias("most")).collect()
    assert len(got) == 4 and all(abs(r.taken - r.target) <= 14 and r.most <= 3 for r in got)
    assert sum(r.target for r in got) == pytest.approx(sum(1 + i % 7 for i in range(4000)))
    assert mixing.mix(_docs(spark, []), lambda s: mixing.cyclic_weights(s, mixing.TURNS)).count() == 0
    assert mixing.mix(_docs(spark, ODD), lambda s: mixing.cyclic_weights(s, mixing.TURNS)).columns == [*SCHEMA.replace(",", "").split()[::2], "mix"]


def test_packing_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), [*ODD, *[(10 + i, t + " It's 42.5%! ÉTÉ", None, None, None) for i, t in enumerate(texts)]]
    placed = packing.assign(packing.tokenized_pieces(_docs(spark, rows), path, capacity=256), 256).cache()
    got = Counter()
    pieces = sorted(((r.doc_id, r.start, bytes(r.ids)) for r in placed.collect() if r.doc_id and r.doc_id != 5))
    for key in {p[0] for p in pieces}:
        got[b"".join(p[2] for p in pieces if p[0] == key)] += 1
    assert got == Counter(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t, *_ in rows if i and i != 5)
    for r in packing.sequences(placed).collect():
        assert len(r.ids) == 4 * r.length <= 4 * 256
    total, used = placed.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert used <= math.ceil(total / 256) + 1


def test_word_ids_are_the_tokenizers_own(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "REMEMBERED", 500)
    tokenizer, ids_of, draw = Tokenizer.from_file(path), packing.WordIds(path), random.Random(8)
    signs = "İIıßẞÉéÑǅΣςσ\u0307\u0301\u00a0\u00ad½²٣漢😀_-'.,;:!?*%$#&|<>0aAzZ  \n\t\0"
    texts = ["TARİHİ, YENİ! İ, i̇.", *["".join(draw.choices(signs, k=draw.randint(0, 60))) for _ in range(3000)]]
    for at in range(0, len(texts), 100):
        some = texts[at : at + 100]
        assert list(ids_of.of(some)) == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in some]


def test_packing_plan_fills_without_overlap():
    draw = random.Random(1)
    counts = {n: draw.randint(1, 50) for n in draw.sample(range(1, 101), 60)}
    rows, filled = packing.plan(counts, 100), {}
    for k, (length, rank, first, each, offset) in enumerate(rows):
        after = rows[k + 1][1] if k + 1 < len(rows) and rows[k + 1][0] == length else counts[length]
        for j in range(after - rank):
            filled.setdefault(first + j // each, []).append((offset + j % each * length, length))
    assert Counter(n for places in filled.values() for _, n in places) == Counter(counts)
    for places in filled.values():
        end = 0
        for at, length in sorted(places):
            assert at == end
            end += length
        assert end <= 100


def test_fingerprints(spark, texts):
    long = " ".join(texts)
    rows = [(1, long, long), (2, long, long[:5000] + " an edit " + long[5000:]), (3, long, texts[0][::-1] * 40), (4, None, ""), (5, "ab", "ba")]
    pair = spark.createDataFrame(rows, "id int, a string, b string").select("id", fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    near = {r.id: r.near for r in pair.select("id", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near[1] == near[4] == 1 and 0.8 < near[2] < 1 and near[3] == 0


def test_fingerprints_of_repetitive_texts(spark, texts):
    """Half the text counts although few of its windows differ, and other repetitive texts stay unlike."""
    lines = [f"{t[:40]}\n" * 100 for t in texts if len(t) > 40]
    rows = [(a, a[: len(a) // 2] + b[: len(b) // 2], b) for a, b in zip(lines, lines[1:])]
    a, edited, other = (fingerprints.fingerprint(c) for c in ("a", "edited", "other"))
    found = spark.createDataFrame(rows, "a string, edited string, other string").select(a.alias("a"), edited.alias("e"), other.alias("o")).select(
        "a", fingerprints.likeness(F.col("a"), F.col("e")).alias("near"), fingerprints.likeness(F.col("a"), F.col("o")).alias("far")).collect()
    assert len({r.a for r in found}) == len(rows) and all(len(r.a.split(":")[1]) > 16 for r in found)
    assert all(r.far == 0 for r in found) and all(r.near > 0.25 for r in found)


def test_ordinal_regression_orders_grades(spark):
    draw = random.Random(5)
    rows = [(i, " ".join([*draw.choices(["one", "two", "six", "ten"], k=5), ["vile", "dull", "fine"][i % 3]]), i % 3) for i in range(300)]
    model = graded_quality.learn(spark.createDataFrame(rows, "doc_id long, text string, grade int"))
    found = _docs(spark, [(1, "two vile", None, None, None), (2, "two dull", None, None, None), (3, "two fine", None, None, None), *ODD]).select("text", graded_quality.grade_of("text", model, 2).alias("f")).collect()
    vile, dull, fine = (r.f for r in found[:3])
    assert vile.expected_grade < dull.expected_grade < fine.expected_grade and fine.tail_probability > 0.5 > dull.tail_probability
    assert not graded_quality.learn(spark.createDataFrame([], "doc_id long, text string, grade int")).at_least(graded_quality.features("fine")).size


def test_license_notices(spark):
    rows = [(10, "x MIT License, y mit-license", None, None, None), (11, "Under the Apache\nLICENSE", None, None, None), (12, "mit apache public", None, None, None),
            (13, "Redistribution and use in source and binary forms, with or without modification", None, None, None), *ODD]
    found = {r.doc_id: r for r in license_scan.scan(_docs(spark, rows)).select("doc_id", "scan.*").collect()}
    got = {i: [(license_scan.TEMPLATES[n.template].label, n.start) for n in found[i].notices] for i in found}
    assert got[10] == [("mit", 1), ("mit", 4)] and got[11] == [("apache", 2)] and got[12] == got[None] == got[1] == [] and got[13] == [("bsd", 0)]
    assert [found[i].n_words for i in (None, 1, 2, 3, 4, 5)] == [0, 0, 0, 0, 120_000, 2]


def test_language_model_probabilities(spark, texts):
    model = language_model.train(_docs(spark, [*ODD, *[(10 + i, t, None, None, None) for i, t in enumerate(texts)]]))
    counts = Counter(w for t in [*(r[1] for r in ODD), *texts] for w in [*(t or "").encode().lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    (tokens, known, base, _), *_ = model.score([f"{texts[0]} unheard".encode()])
    assert (tokens, known) == (len(texts[0].split()) + 2, len(texts[0].split()) + 1)
    assert base == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in [*texts[0].encode().split(), b"unheard", None]))
    plain = _pair_model([*(r[1] for r in ODD), *texts])
    asked = [*texts[:20], "", "unheard", texts[3] + " Unheard " + texts[4].upper()]
    for text, (_, _, _, score) in zip(asked, model.score([t.encode() for t in asked]), strict=True):
        words = [START, *text.lower().split(), None]
        assert score == pytest.approx(sum(math.log10(plain(a, b)) for a, b in zip(words, words[1:])), rel=1e-5)
    # After a known word, all known words, the end and the unknown have probability 1 together.
    assert sum(plain(texts[0].split()[0], w) for w in [*(w.decode() if w else None for w in counts), "unheard"]) == pytest.approx(1)
    assert language_model.train(_docs(spark, [])).score([None])[0][:2] == (1, 0)


START = object()


def _pair_model(texts):
    """The probability of a word after another, by interpolated modified Kneser-Ney smoothing, from plain counts."""
    pairs = Counter(pair for t in texts for words in [[START, *(t or "").lower().split(), None]] for pair in zip(words, words[1:]))
    follows = Counter(b for _, b in pairs)

    def discounts(counts):
        n = Counter(counts.values())
        if not all(n[k] for k in (1, 2, 3, 4)):
            return [0, 0.5, 0.75, 0.9]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.05) for k in (1, 2, 3))]

    off, less, kinds = discounts(pairs), discounts(follows), sum(follows.values())
    unseen = sum(less[min(n, 3)] for n in follows.values()) / kinds / (len(follows) + 1)
    total, left = Counter(), Counter()
    for (a, _), n in pairs.items():
        total[a] += n
        left[a] += off[min(n, 3)]

    def probability(a, b):
        alone = (follows[b] - less[min(follows[b], 3)]) / kinds + unseen
        return (pairs[a, b] - off[min(pairs[a, b], 3)] + left[a] * alone) / total[a] if total[a] else alone

    return probability


@pytest.mark.parametrize("copies", [3, 90])
def test_jaccard_components(spark, texts, copies):
    draw, rows = random.Random(7), []
    for k, text in enumerate(texts[:12]):
        for _ in range(copies if k < 2 else 3):
            words = text.split()
            for _ in range(draw.randint(0, 6)):
                words[draw.randrange(len(words))] = draw.choice(["new", "other", "word"]) + str(draw.randint(0, 99))
            rows.append((len(rows) + 10, " ".join(words), None, None, None))
    rows += ODD
    sets = {i: {tuple(w[k : k + min(3, len(w))]) for k in range(max(len(w) - 2, 1))} if (w := (t or "").split()) else set() for i, t, *_ in rows if i}
    of = {i: i for i in sets}
    for _ in sets:
        before = dict(of)
        for a in sets:
            of[a] = min(of[b] for b in sets if a == b or (sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])))
        if of == before:
            break
    got = jaccard_join.near_duplicates(_docs(spark, rows), size=3, percent=90).collect()
    assert len(got) == len(rows) and {r.id: (r.n, r.component) for r in got if r.id} == {i: (len(sets[i]), of[i]) for i in sets}


def test_quality_outliers(spark):
    draw = random.Random(2)
    usual = [(i, "\n".join(" ".join(draw.choices(["word", "other", "text", "longer", "tree", "sea"], k=3) + [str(draw.random())]) for _ in range(20)), "en", "a", None) for i in range(10, 310)]
    signs = (9, " ".join(f"{draw.random()}***" for _ in range(80)), "en", "a", None)
    docs = _docs(spark, [*usual, signs, *ODD]).select("*", quality_rules.text_statistics("text").alias("statistics"))
    found = {r.doc_id: r for r in quality_rules.judge(docs).select("doc_id", "statistics.*", "quality.*").collect()}
    assert all(found[i].kept for i in range(10, 310)) and not found[9].kept and not found[9].base_failed
    assert found[None].n_words == found[1].n_words == 0 and found[4].n_repeat_words == 120_000 and found[3].n_symbols == 6


def test_quality_of_small_groups(spark):
    """A rare source is judged by its whole language, a rare language by all texts. The texts are made up."""
    draw = random.Random(9)
    usual = lambda: " ".join(f"{w}{draw.random()}" for w in draw.choices(["word", "other", "text", "longer", "tree", "sea"], k=80))
    signs = " ".join(f"{draw.random()}***" for _ in range(80))
    rows = [*[(i, usual(), "en", "a", None) for i in range(10, 310)], (1, signs, "en", "rare", None), (2, usual(), "en", "rarer", None), (3, signs, None, "a", None), (4, usual(), "fr", None, None)]
    docs = _docs(spark, rows).select("*", quality_rules.text_statistics("text").alias("statistics"))
    found = {r.doc_id: r.kept for r in quality_rules.judge(docs).select("doc_id", "quality.kept").collect()}
    assert sorted(i for i, kept in found.items() if not kept) == [1, 3] and len(found) == len(rows)


def test_quality_of_repeated_lines(spark):
    """One repeated line is usual in a short text, half of a long one is not. The texts are made up."""
    draw = random.Random(11)
    line = lambda: " ".join(f"{w}{draw.random()}" for w in draw.choices(["word", "other", "text", "longer", "tree", "sea"], k=10))
    page = lambda fresh, repeats: "\n".join([*(line() for _ in range(fresh)), *[line()] * repeats])
    rows = [*[(i, page(20, 1), "en", "a", None) for i in range(10, 310)], (1, page(220, 180), "en", "a", None), (2, page(6, 2), "en", "a", None)]
    docs = _docs(spark, rows).select("*", quality_rules.text_statistics("text").alias("statistics"))
    found = {r.doc_id: r for r in quality_rules.judge(docs).select("doc_id", "quality.*").collect()}
    assert [i for i, r in found.items() if not r.kept] == [1] and not found[1].base_failed


def test_urls(spark):
    urls = ["HTTP://A.Example.NET/en/x?q=1", "http://b.net", "http://b.net/x", "http://notexample.com/de/1", "no url", None, "http://x.example.com/de/#t"]
    host, path = url_filter.host_and_path(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host.alias("host"), path.alias("path")).withColumn("r", url_filter.fitting_rule(F.col("host"), F.col("path"), url_filter.RULES))
    got = [(r.host, r.path, r.r.rule if r.r else None) for r in rows.collect()]
    assert got == [("a.example.net", "/en/x", "example.net/en/"), ("b.net", "", None), ("b.net", "/x", "net/"), ("notexample.com", "/de/1", None), ("", "", None), ("", "", None), ("x.example.com", "/de/", "example.com/de/")]
    train = rows.unionAll(rows).withColumn("label", F.col("host").contains("example").cast("int"))
    assert url_filter.learn(train, trees=2).score(rows).where("blocked between 0 and 1").count() == len(urls)
    assert url_filter.learn(train.limit(0)).score(rows).where("blocked = 0").count() == len(urls)


def test_every_labelled_url_counts_for_its_domain(spark):
    """The shares of domains cover URLs that the trees do not learn from."""
    rows = [(f"http://d{i}.org/{k}", f"d{i}.org", f"/{k}", i % 2) for i in range(60) for k in range(20)]
    urls = spark.createDataFrame(rows, "url string, host string, path string, label int")
    shares = {r.host: r.last_two_blocked for r in url_filter.learn(urls, max_labelled=20, trees=2).features(urls).collect()}
    assert shares == {f"d{i}.org": pytest.approx((20 * (i % 2) + 2.5) / 25) for i in range(60)}
    few = url_filter.learn(urls, max_labelled=1)
    assert few.trees is None and few.score(urls).where("(blocked > 0.5) = (label = 1)").count() == len(rows)
