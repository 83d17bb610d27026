"""Phrases against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from strata.llm import phrases

SCHEMA = "doc_id long, text string, lang string, w1 string, n int, `a.b` int"


def _expected(rows, least, top):
    found, sizes = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            count = found.setdefault(lang, Counter())
            for size in range(1, 5):
                count.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in found.items():
        known = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        covered = Counter()
        for p, a in known.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], a)
        best = []
        for p, a in known.items():
            if covered[p] and 100 * covered[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def test_equals_a_plain_count(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 3))) for _ in range(60)]
    fixed = [" ".join(draw.choices(words, k=draw.randint(2, 5))) for _ in range(12)]
    rows = []
    for i in range(300):
        parts = [draw.choice(fixed) if draw.random() < 0.4 else draw.choice(words) for _ in range(draw.randint(0, 60))]
        text = "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", " \x00 "]) for p in parts)
        rows.append((i, text.title() if i % 5 == 0 else text, ["en", "fr", None][i % 3], "x", 1, 1))
    rows += [(None, None, None, None, None, None), (7, "", "de", None, None, None), (8, "one two", "", None, None, None), (9, "same words here " * 40, "en", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    for least, top in ((5, 2000), (12, 7)):
        # Small pages, so that phrases become frequent in different scans.
        got = sorted(tuple(r) for r in phrases.collocations(docs, least, top, held=700).collect())
        assert got == _expected(rows, least, top) and got
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_agree_in_columns_and_arrays(spark):
    draw = np.random.default_rng(2)
    values = draw.integers(-(2**63), 2**63 - 1, (50, 3))
    frame = spark.createDataFrame([tuple(map(int, v)) for v in values], "w1 long, w2 long, w3 long")
    taken = phrases._slots_of(frame, ["w1", "w2", "w3"], 1 << 20)
    slots = phrases._slot([values[:, k].copy().view(np.uint64) for k in range(3)], 1 << 20)
    assert set(np.flatnonzero(taken)) == set(slots.astype(int))
    assert frame.where(F.col("w1").isNull()).count() == 0
