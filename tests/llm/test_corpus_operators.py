"""Corpus operators on small made-up rows: brute-force results, round trips and odd input."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_spans,
    sharding,
    token_files,
    toxicity,
    url_filter,
)
from quarry.llm.graph import components
from quarry.llm.tokens import token_blocks

WORD = re.compile(r"[^\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, lang string, source string, shard string"


def made_up_text(dice: random.Random, words: int) -> str:
    """Random words of three syllables, a full stop after about every eighth."""
    syllables = ["ba", "ko", "mi", "tu", "re", "sa", "ne", "lo", "vi", "du"]
    out = ["".join(dice.choices(syllables, k=3)) + ("." if dice.random() < 0.12 else "") for _ in range(words)]
    return " ".join(out)


@pytest.fixture(scope="module")
def texts() -> list:
    """Plain texts, exact and near copies, and odd rows."""
    dice = random.Random(3)
    out = [made_up_text(dice, dice.randint(12, 90)) for _ in range(40)]
    for k in range(40):
        words = dice.choice(out[:8]).split()
        words[dice.randrange(len(words))] = f"change{k}"
        out.append(" ".join(words))
    return out + out[:5] + [None, "", " \n\t", "one", "one", "one two", "x " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("block_bytes", [1, 7, 1 << 20])
def test_tokens_equal_a_regular_expression(texts, block_bytes):
    found = []
    for block in token_blocks(pa.array(texts), block_bytes=block_bytes):
        words = [block.data[a:b].tobytes().decode() for a, b in zip(block.start, block.end)]
        found += [words[a:b] for a, b in zip(block.bounds[:-1], block.bounds[1:])]
    assert found == [WORD.findall(t or "") for t in texts]


def test_splitting_a_long_column_needs_little_memory():
    column = pa.array(["some words of a text " * 100] * 2000)
    tracemalloc.start()
    try:
        for _ in token_blocks(column):
            pass
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 16 << 20


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51)], "src long, dst long")
    got = dict(components(edges).collect())
    assert got == {i: 0 for i in range(1, 31)} | {51: 50}


@pytest.mark.parametrize("size, short_list, block", [(1, 32, 1_000_000), (2, 32, 1_000_000), (5, 32, 1_000_000), (1, 1, 300), (2, 2, 50), (5, 1, 300)])
def test_near_duplicates_equal_all_pairs(docs, texts, monkeypatch, size, short_list, block):
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", short_list)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if root == (root := [root[r] for r in root]):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, size).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_whole_texts_are_compared_only_where_the_bits_allow_it(spark, monkeypatch):
    dice = random.Random(8)
    # Made-up texts: two share all their rare words, but not the order of the many common ones.
    rare, common = [f"rare{i}" for i in range(100)], [f"word{i}" for i in range(50)]
    mixed = lambda: " ".join(rare + dice.choices(common, k=200))
    one = mixed()
    rows = [(1, one), (2, mixed()), (3, one + " more")]
    compared, confirmed = set(), near_duplicates._confirmed

    def watched(pairs, *rest):
        compared.update(map(tuple, pairs.collect()))
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_confirmed", watched)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 1}
    assert compared == {(3, 1)}


def test_lists_keep_only_sets_of_similar_size(spark):
    rows = [(1, 1, 100), (1, 2, 70), (1, 3, 10), (2, 4, 50), (2, 5, 40), (2, 6, 500), (2, 7, 30), (3, 8, 10)]
    inverted = spark.createDataFrame(rows, "value long, id long, size long")
    kept = near_duplicates._list_members(inverted, 80).select("value", "id").collect()
    # Only 40 and 50 are within 80 percent of each other.
    assert sorted(map(tuple, kept)) == [(2, 4), (2, 5)]


def test_shards_have_equal_sizes_and_mixture(docs):
    rows = sharding.stratified_shards(docs, shards=5).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source in {r.source for r in rows}:
        counts = [sum(r.shard == s and r.source == source for r in rows) for s in range(5)]
        assert max(counts) - min(counts) <= 2


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, "w " * (5 + i % 11), ["a", "b", None][i % 3]) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = sorted(mixing.copies(table).collect())
    assert first == sorted(mixing.copies(table.repartition(3)).collect())
    assert all(0 <= r.copies <= 2 for r in first)
    taken = {}
    for r in first:
        taken[r.target] = taken.get(r.target, 0) + r.size * r.copies
    total = sum(r.size for r in first)
    assert sum(taken) == pytest.approx(1.5 * total)
    assert all(words == pytest.approx(target, rel=0.02) for target, words in taken.items())
    assert mixing.mixed(table).count() == sum(r.copies for r in first)


def test_repeated_rows_count_towards_the_target(spark):
    rows = [(i, "w " * (5 + i % 11), "ab"[i % 2], "clash") for i in range(400)]
    table = spark.createDataFrame(rows + rows[:300] + rows[:100], "doc_id long, text string, source string, _copies string")
    found = mixing.copies(table).collect()
    assert len(found) == 800
    for target in {r.target for r in found}:
        taken = sum(r.size * r.copies for r in found if r.target == target)
        assert taken == pytest.approx(target, rel=0.03)
    mix = mixing.mixed(table)
    assert mix.schema == table.schema
    assert mix.count() == sum(r.copies for r in found)


def test_repeated_words_equal_plain_python(docs, texts):
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        words, covered, seen = WORD.findall(text or ""), set(), {}
        for k in range(len(words) - 4):
            seen.setdefault(tuple(words[k : k + 5]), []).append(k)
        for places in seen.values():
            if len(places) > 1:
                covered.update(k + d for k in places for d in range(5))
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
        assert got[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_ids_survive_packing():
    dice = np.random.default_rng(5)
    for n in (0, 1, 511, 512, 513, 4000):
        ids = dice.integers(0, 1 << 63, n, dtype=np.uint64) >> dice.integers(0, 63, n).astype(np.uint64)
        assert (token_files.unpack(*token_files.pack(ids), n) == ids).all()


def test_token_files_equal_the_tokenizer(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    token_files.write_tokens(docs, f"{scratch}/ids", file)
    start = 0
    for row, text in zip(token_files.read_tokens(spark, f"{scratch}/ids").orderBy("doc_id").collect(), texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, want)
        start += len(want)


def test_words_that_share_their_letters_are_encoded_once():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as opened:
        cache = token_files._cache(opened.read())
    asked, encode = [], cache.encode_letters
    cache.encode_letters = lambda words: asked.extend(words) or encode(words)
    text = "Wobblish wobblish, WOBBLISH?! (wobblish) wobblish's 'twobblish wobblish2 Été été; e\u0301te\u0301 İx ΣΑΣ, wobblish_a ½x don't. ..."
    assert cache.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    cache.encode_letters = encode
    assert sorted(asked) == ["wobblish", "été"]


def test_words_are_kept_once_in_any_case_and_forgotten_in_time():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as opened:
        whole = token_files._cache(opened.read())
    cache = token_files.WordCache(whole.encode, whole.encode_letters, limit=8)
    assert len(cache.ids("Wobblish wobblish WOBBLISH")) and list(cache.known) == ["wobblish"]
    text = " ".join(f"{made_up_text(random.Random(k), 5)} x{k}" for k in range(20))
    assert cache.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(cache.known) <= 8


def test_later_copies_of_a_passage_go(spark):
    dice = random.Random(8)
    passage = " ".join(made_up_text(dice, 9).replace(".", "") + "." for _ in range(7))
    own = [" ".join(made_up_text(dice, 9).replace(".", "") + "." for _ in range(6)) for _ in range(3)]
    rows = [(1, f"{own[0]} {passage}"), (2, f"{own[1]}\n{passage} {own[2]}"), (3, own[0][:40]), (4, None)]
    got = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].text for i in (1, 3, 4)] == [rows[0][1], rows[2][1], None]
    assert got[2].text.split() == f"{own[1]} {own[2]}".split()


def test_passages_without_full_stops_go_wherever_they_stand(spark):
    dice = random.Random(12)

    def plain(words: int) -> str:
        return made_up_text(dice, words).replace(".", "")

    rows = []
    for i in range(100):
        passage = plain(51)
        rows += [(k, f"{plain(dice.randint(0, 60))} {passage} {plain(dice.randint(0, 60))}") for k in (i, 1000 + i)]
    got = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == {1000 + i for i in range(100)}


def test_benchmark_items_are_found(spark):
    dice = random.Random(9)
    items = [(i, made_up_text(dice, 25)) for i in range(12)]
    changed = items[1][1].split()
    changed[5] = changed[12] = "instead"
    rows = [(i, made_up_text(dice, 150)) for i in range(60)]
    rows += [(100, f"{rows[0][1]} {items[0][1].upper()} {rows[1][1]}"), (101, " ".join(changed)), (102, None), (103, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(table, bench).collect()}
    assert found == {(100, 0), (101, 1)}
    assert decontamination.drop_contaminated(table, bench).count() == len(rows) - 2


def test_items_much_longer_than_a_passage_are_found(spark):
    dice = random.Random(10)
    # Made-up reading passages: everyday words with a rare one here and there.
    everyday = made_up_text(dice, 150).replace(".", "").split()
    items = [(i, " ".join(f"name{i}x{k}" if k % 25 == 0 else dice.choice(everyday) for k in range(500))) for i in range(8)]
    rows = [(i, " ".join(dice.choices(everyday, k=200))) for i in range(200)]
    rows += [(1000 + i, f"{rows[i][1]} {text} {rows[i + 20][1]}") for i, text in items]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contaminated(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1000 + i, i) for i, _ in items}


@pytest.mark.parametrize("changed", [5, 7, 9])
def test_reworded_items_of_one_sentence_are_found(spark, changed):
    dice = random.Random(changed)
    # Made-up questions of 25 words: five names, the rest everyday words of which some are replaced.
    everyday = made_up_text(dice, 150).replace(".", "").split()
    items, rows = [], [(i, " ".join(dice.choices(everyday, k=100))) for i in range(200)]
    for i in range(20):
        words = [f"name{i}x{k}" if k % 5 == 0 else dice.choice(everyday) for k in range(25)]
        items.append((i, " ".join(words) + "?"))
        for k in dice.sample([k for k in range(25) if k % 5], changed):
            words[k] = "instead"
        rows.append((1000 + i, f"{rows[i][1]} {' '.join(words)} {rows[i + 20][1]}"))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contaminated(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1000 + i, i) for i, _ in items}


def test_the_end_of_a_long_text_shapes_the_space_too(spark):
    dice = random.Random(14)
    words = [f"name{k}" for k in range(60)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    told, filler = " ".join(["pad"] * 32 + dice.choices(words, k=320) + ["pad"] * 32), " ".join(["pad"] * 32_000)
    spanned = []
    for text in (f"{told} {filler}", f"{filler} {told}"):
        [[space]] = decontamination._spaces(spark.createDataFrame([(1, text)], "doc_id long, text string"), items)
        spanned.append(space.directions @ space.directions.T)
    assert np.allclose(*spanned, atol=1e-3)


def test_passages_of_every_document_shape_the_space(spark):
    dice = random.Random(15)
    words = [f"name{k}" for k in range(12)]
    texts = [" ".join(dice.choices([*words, "pad", "other"], k=dice.randrange(0, 150))) for _ in range(1500)] + [None]
    codes = np.unique(np.concatenate(list(decontamination._codes(pa.array(words)))))
    column = {word: int(np.searchsorted(codes, code[0])) for word, code in zip(words, decontamination._codes(pa.array(words)))}
    expected = np.zeros((len(words), len(words)))
    for text in filter(None, texts):
        split = text.split()
        for at in range(0, max(1, len(split) - 32), 32):
            here = [column[w] for w in set(split[at : at + 64]) if w in column]
            expected[np.ix_(here, here)] += 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert np.array_equal(decontamination._pair_counts(docs, codes), expected)


def test_urls_follow_the_longest_rule(spark):
    rows = [
        (1, "http://a.example.NET/en/x?q"), (2, "http://a.example.net/fr/"), (3, "https://example.com/de/1"),
        (4, "http://x.org/fr/#a"), (5, "http://fine.example.com/en/"), (6, None), (7, "no-scheme.net/"), (8, "http://net"),
    ]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [got[i].rule for i in range(1, 9)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [got[i].verdict for i in range(1, 5)] == ["allow", "block", "block", "allow"]
    assert (got[1].host, got[1].path, got[7].host, got[8].path) == ("a.example.net", "/en/x", "", "")


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_classifiers_on_held_out_documents(spark, sf001, kind):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    if kind == "toxic":
        scores = toxicity.severity(docs, toxicity.train_severity(docs, labels.where(~held_out)), ["doc_id"])
        hit = (F.col("severity") >= toxicity.REJECT_FROM) == (F.col("toxic") == 1)
    else:
        scores = quality_classifier.quality_scores(docs, quality_classifier.train_quality(docs, labels.where(~held_out)))
        hit = (F.col("score") >= quality_classifier.GOOD_FROM) == (F.col("quality") == 1)
    accuracy = scores.join(labels.where(held_out), "doc_id").agg(F.avg(hit.cast("int"))).first()[0]
    assert accuracy > (0.9 if kind == "toxic" else 0.97)


def test_toxic_documents_outside_the_training_rows_are_found(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train_severity(docs, labels.where(~held_out))
    found = toxicity.severity(docs.join(labels.where(held_out), "doc_id"), model, ["toxic"])
    hit = (F.col("severity") >= toxicity.REJECT_FROM).cast("int")
    shares = {r.toxic: r.share for r in found.groupBy("toxic").agg(F.avg(hit).alias("share")).collect()}
    assert shares[1] > 0.8
    assert shares[0] < 0.02


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert sharding.stratified_shards(empty).count() == 0
    assert mixing.mixed(empty).count() == 0
    assert quality_rules.quality_rules(empty).count() == 0
    assert repeated_spans.remove_repeated_spans(empty).count() == 0
    assert decontamination.drop_contaminated(empty, items).count() == 0
    assert toxicity.reject_toxic(empty, toxicity.train_severity(empty, labels)).count() == 0
    assert quality_classifier.quality_scores(empty, quality_classifier.train_quality(empty, labels)).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
