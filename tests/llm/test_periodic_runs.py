"""Periodic runs against a search of every period, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from quarry.llm.periodic_runs import find_runs, periodic_runs, run_report
from quarry.llm.tokens import mix


def every_run(words: list, least: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by trying each period and keeping smallest ones."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + q
                inside = any(s <= start and start + length <= s + n for s, n, _ in found)
                if length >= 3 * q and not inside:
                    found.append((start, length, q))
                start = i + 1
    return sorted((r for r in found if r[1] >= least), key=lambda r: (r[0], r[2]))


def made_up_words(dice: random.Random) -> list[int]:
    words = [dice.randrange(dice.choice([1, 2, 3, 5])) for _ in range(dice.randrange(40))]
    if dice.random() < 0.6:
        words += words[: dice.randint(1, 9)] * dice.randint(2, 6) + words[:4]
    return words * dice.choice([1, 1, 3])


def test_runs_equal_a_search_of_every_period():
    dice = random.Random(5)
    for _ in range(400):
        texts = [made_up_words(dice) for _ in range(dice.randint(1, 4))]
        bounds = np.cumsum([0, *map(len, texts)])
        codes = mix(np.array(sum(texts, []), np.uint64) + np.uint64(1))
        want = [(b + s, b + s + n, q) for b, t in zip(bounds, texts) for s, n, q in every_run(t)]
        assert [tuple(r) for r in find_runs(codes, bounds)] == want


def test_unequal_words_with_equal_prefix_hashes():
    """A word sequence without any cube on which polynomial hashes modulo 2**64 collide."""
    thue_morse = np.array([i.bit_count() % 2 for i in range(1 << 13)], np.uint64)
    assert len(find_runs(mix(thue_morse + np.uint64(3)), np.array([0, 1 << 13]))) == 0


@pytest.fixture(scope="module")
def texts() -> list:
    dice = random.Random(6)
    out = [" ".join(map(str, made_up_words(dice))) for _ in range(60)]
    loop = "so it goes on and"
    return out + out[:3] + [None, "", " \n\t", "word", f"Start\n{loop} " * 9, "é x " * 30, "a b " * 20_000]


def test_report_and_collapsed_text(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, start string")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(found) == len(report) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = every_run(words, least=24) if len(words) < 1000 else [(0, len(words), 2)]
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        left = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed.encode() == left
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        row = report[i]
        assert (row.n_runs, row.collapsed_sha256) == (len(runs), hashlib.sha256(left).hexdigest())
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert ((row.start, row.length, row.period) if best else None) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (7, None), (7, None), (8, "a " * 23)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_runs) for r in run_report(docs).collect())
    assert rows == [(0, 1), (7, 0), (7, 0), (8, 0)]
    assert run_report(docs.limit(0)).collect() == []
