"""Which documents the filtering steps keep: odd ids, repeated rows, clashing columns, short benchmark items."""

from __future__ import annotations

import random

import pytest

from quarry.llm import decontamination, near_duplicates
from tests.llm.test_corpus_operators import made_up_text


@pytest.mark.parametrize("kind", ["long", "int", "string"])
def test_one_row_of_each_group_stays(spark, kind):
    dice = random.Random(4)
    one, two, three, four = (made_up_text(dice, 60) for _ in range(4))
    rows = [
        (3, one), (7, one + " more"), (None, one),  # a group with the smallest id 3
        (None, two), (None, two + " more"), (None, two),  # a group without any id
        (5, three), (5, three),  # a repeated row
        (9, four), (9, one),  # two texts under one id, of which one is in the first group
        (None, None), (11, ""), (12, ""),
    ]
    named = [(i if i is None or kind != "string" else f"{i:03}", t, "x", "x") for i, t in rows]
    # Extra columns with the names that the search uses itself.
    docs = spark.createDataFrame(named, f"doc_id {kind}, text string, component_id string, _key string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    found = [(r.doc_id if r.doc_id is None else int(r.doc_id), r.text) for r in kept.collect()]
    assert sum(1 for i, t in found if i is None and t and t.startswith(two)) == 1
    rest = [(i, t) for i, t in found if not (t and t.startswith(two))]
    assert sorted(rest, key=str) == sorted([(3, one), (5, three), (9, four), (None, None), (11, ""), (12, "")], key=str)


def test_scattered_words_of_short_items_are_no_match(spark):
    dice = random.Random(6)
    # Made-up everyday words, of which a passage holds nearly all somewhere.
    everyday = sorted({w.strip(".") for w in made_up_text(dice, 60).split()})[:45]
    items = [(n * 100 + k, " ".join(dice.sample(everyday, n)) + "?") for n in range(4, 11) for k in range(12)]
    rows = [(i, " ".join(dice.choices(everyday, k=200))) for i in range(150)]
    texts = dict(rows)

    def compact(words: list[str], text: list[str]) -> bool:
        """Whether a stretch about as long as the item holds 60 percent of its words."""
        size = len(words) + max(1, len(words) // 4)
        return any(len(set(words) & set(text[k : k + size])) >= 0.6 * len(words) for k in range(len(text)))

    rows += [(10_000 + i, f"{texts[i % 150]} {text.upper()} {texts[(i + 1) % 150]}") for i, text in items]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contaminated(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    hits = {(r.doc_id, r.item_id) for r in found}
    assert {(10_000 + i, i) for i, _ in items} <= hits
    texts, wanted = dict(rows), dict(items)
    assert all(compact(wanted[i].strip("?").split(), texts[d].lower().replace("?", "").split()) for d, i in hits)
