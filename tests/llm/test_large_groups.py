"""Large groups of near copies, against all pairs compared one by one. The texts are made up."""

from __future__ import annotations

import itertools
import random

import pytest

from strata.llm import jaccard_join


def _brute_force(texts: dict[int, str], size: int, percent: int) -> dict[int, int]:
    sets = {i: {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} for i, t in texts.items() if (w := t.split())}
    top = {i: i for i in sets}

    def find(i: int) -> int:
        while top[i] != i:
            i = top[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = find(a), find(b)
        if x != y:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                top[max(x, y)] = min(x, y)
    return {i: find(i) for i in sets}


def _tight(draw: random.Random, base: list[str], n: int) -> list[str]:
    """Copies with up to two other words each."""
    return [" ".join(draw.choice("xyz") + str(draw.randint(0, 999)) if k in at else w for k, w in enumerate(base)) for at in (draw.sample(range(len(base)), draw.randint(0, 2)) for _ in range(n))]


def _drifting(draw: random.Random, base: list[str], n: int) -> list[str]:
    """Each text changes its predecessor by a word or a few, so that the ends of the row have little in common."""
    out, words = [], list(base)
    for _ in range(n):
        for _ in range(draw.choice((1, 1, 1, 3, 5))):
            words[draw.randrange(len(words) // 2)] = draw.choice("uvw") + str(draw.randint(0, 30))
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize(("block", "size", "percent"), [(256, 3, 90), (16, 5, 80)])
def test_large_groups(spark, monkeypatch, block, size, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    draw = random.Random(block + size)
    base = [f"w{k}" for k in range(90)]
    texts = _tight(draw, base, 330) + _drifting(draw, base, 200) + _tight(draw, base[:60] + [f"v{k}" for k in range(30)], 150)
    draw.shuffle(texts)
    rows = dict(enumerate(texts, 10))
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), size=size, percent=percent)
    assert {r.id: r.component for r in found.collect()} == _brute_force(rows, size, percent)
