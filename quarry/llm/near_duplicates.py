"""Near-duplicate documents from bottom-k sketches of their shingles.

Every document is the set of its word shingles. One hash function orders all
shingles of the corpus, and a document's sketch is the bottom of its set in
that order: so many values that two documents above the similarity threshold
must have one in common. The steps are

1. documents with equal sets become one class, represented by the smallest id;
2. inverted lists of the retained values bring possible partners together;
3. the size of the overlap between two sketches bounds the Jaccard similarity
   of the whole sets, which drops most chance meetings;
4. a few bits for each shingle of a set bound how much two whole sets differ,
   which drops nearly all others;
5. the rest is decided on the whole sets, and links become components.

Shingles of rare words come first in the order, so phrases that much of the
corpus shares stay out of the sketches and lists stay short. Only the list of
a large group of near copies is long. Every list first compares its members
with two central ones, which links nearly all copies of a group. What is then
still apart meets again: in short lists as pairs, in long ones as blocks of
sets, of which one task holds few enough to compare all in memory. Blocks of
the bits tell which sets may have a partner; blocks of the whole sets of those
return links only. So no pairs of a large group are ever written, and no link
between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.corpus import BUCKETS, stored, word_counts
from quarry.llm.graph import components
from quarry.llm.tokens import chain, mix, token_blocks
from quarry.sources.tables import read_table

_FILTER_BITS = 1 << 24
# Members of a list that still meet as pairs; longer lists are compared in blocks of so many shingles.
SHORT_LIST = 32
BLOCK_SHINGLES = 1_000_000
# Documents whose sets a task holds at once.
BATCH_ROWS = 500


def _shingle_sets(column: pa.Array, words: int, rank: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle values of every text.

    The top six bits of a value say how common its rarest word is, which bounds
    how many documents can have the shingle; the rest is the hash of the
    shingle. A text with fewer words is one shingle.
    """
    for block in token_blocks(column):
        hashes, bounds = block.runs(words)
        common = rank[(block.codes & np.uint64(BUCKETS - 1)).astype(np.int64)]
        sizes = np.diff(block.bounds)
        first = np.arange(len(hashes)) + np.repeat(block.bounds[:-1] - bounds[:-1], np.diff(bounds))
        level = common[first]
        for k in range(1, words):
            level = np.minimum(level, common[first + k])
        values = (level << np.uint64(58)) | (hashes >> np.uint64(6))
        for i in range(block.rows):
            if sizes[i] >= words:
                yield block.first + i, np.unique(values[bounds[i] : bounds[i + 1]])
            else:
                codes = block.codes[block.bounds[i] : block.bounds[i + 1]]
                yield block.first + i, mix(chain(codes, len(codes)) + np.uint64(len(codes))) if len(codes) else codes


def _retained(size, percent: int, ceil=np.ceil):
    """How many values a sketch keeps of a set of this size; the rest cannot hold a whole overlap."""
    return size - ceil(percent * size / 100) + 1


def _odd_buckets(mixed: np.ndarray) -> bytes:
    """One bit for each of some buckets: whether an odd number of these scrambled values falls into it.

    There are two to four buckets a value, at least 64, and always a power of two.
    """
    buckets = 1 << max(6, len(mixed).bit_length() + 1)
    counts = np.bincount((mixed & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _folded(odd: bytes, size: int) -> np.ndarray:
    """The same bits for fewer buckets, ``size`` bytes of them."""
    return np.bitwise_xor.reduce(np.frombuffer(odd, np.uint64).reshape(-1, size // 8), axis=0)


def _may_be_near(one: np.ndarray, two: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these bits, and ``sizes`` values together, can be similar enough.

    A value of both sets changes a bucket twice, so at least as many values are
    in one set alone as there are buckets with different bits.
    """
    return (100 + percent) * np.bitwise_count(one ^ two).sum(axis=-1, dtype=np.int64) <= (100 - percent) * sizes


def _sketches(docs: DataFrame, words: int, percent: int, rank: np.ndarray) -> DataFrame:
    """doc_id, set size, a 128-bit code of the whole set, the retained values, and the bits of odd buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(lo, BATCH_ROWS) for whole in batches for lo in range(0, whole.num_rows, BATCH_ROWS)):
            rows, sizes, one, two, kept, odd = [], [], [], [], [], []
            for i, values in _shingle_sets(batch.column("text"), words, rank):
                rows.append(i)
                sizes.append(len(values))
                mixed = mix(values)
                odd.append(_odd_buckets(mixed))
                one.append(int(mixed.sum(dtype=np.uint64)))
                two.append(int(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)))
                # A copy, because a view would keep the whole set in memory.
                kept.append(values[: int(_retained(len(values), percent)) if len(values) else 0].view(np.int64).copy())
            if rows:
                at = np.concatenate([[0], np.cumsum([len(k) for k in kept])]).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(rows)),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(one, np.uint64).view(np.int64)),
                        pa.array(np.array(two, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(kept))),
                        pa.array(odd, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "code_1", "code_2", "sketch", "odd"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, code_1 long, code_2 long, sketch array<long>, odd binary"
    )


def _may_reach(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` whose sketches share so many values can be similar enough.

    Beyond the sketch that ends first in the common order, at most the rest of
    its own set can be shared.
    """
    needed = F.ceil(percent * (a + b) / (100 + percent))
    beyond = F.ceil(percent * F.greatest(a, b) / 100) - 1
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (shared + beyond >= needed)


def _rows_of(ids: DataFrame, docs: DataFrame, *columns: str) -> tuple[DataFrame, Callable[[pa.RecordBatch], pa.RecordBatch]]:
    """``id``, ``columns`` and ``bit`` of all documents, and a filter that keeps those in ``ids``.

    The filter is a bit field of fixed size; what it lets through by chance
    drops out when the caller joins the ids.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(_FILTER_BITS)).alias("bit")
    found = (
        ids.select(bit)
        .groupBy(F.shiftright("bit", 5).alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("bits"))
        .toArrow()
    )
    needed = np.zeros(_FILTER_BITS // 32, np.int64)
    needed[found["at"].to_numpy()] = found["bits"].to_numpy()

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = batch.column("bit").to_numpy()
        return batch.filter(pa.array(needed[bits >> 5] >> (bits & 31) & 1 == 1))

    rows = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), *columns)
    return rows.withColumn("bit", bit), keep


def _needed(ids: DataFrame, docs: DataFrame, *columns: str) -> DataFrame:
    """``id`` and ``columns`` of at least the documents in ``ids``, and of few others."""
    rows, keep = _rows_of(ids, docs, *columns)
    names = ["id", *columns]
    return rows.mapInArrow(lambda batches: (keep(b).select(names) for b in batches), rows.select(names).schema)


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) but those whose bits show that the whole sets differ too much."""
    bits = _needed(pairs.select(F.explode(F.array("src", "dst")).alias("id")), sketches, "n_shingles", "odd")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("one").to_pylist(), batch.column("two").to_pylist(), batch.column("sizes").to_pylist())
            rooms = ((a, b, n, min(len(a), len(b))) for a, b, n in both)
            passed = [bool(_may_be_near(_folded(a, k), _folded(b, k), n, percent)) for a, b, n, k in rooms]
            yield batch.select(["src", "dst"]).filter(pa.array(passed, pa.bool_()))

    return (
        pairs.join(bits.toDF("dst", "a", "one"), "dst")
        .join(bits.toDF("src", "b", "two"), "src")
        .select("src", "dst", "one", "two", (F.col("a") + F.col("b")).alias("sizes"))
        .mapInArrow(near, pairs.select("src", "dst").schema)
        .distinct()
    )


def _whole_sets(ids: DataFrame, docs: DataFrame, words: int, rank: np.ndarray) -> DataFrame:
    """``id`` and ``shingles`` of at least the documents in ``ids``."""
    texts, keep = _rows_of(ids, docs, "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(keep, batches):
            for lo in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(lo, BATCH_ROWS)
                rows = [v.view(np.int64) for _, v in _shingle_sets(part.column("text"), words, rank)]
                yield pa.record_batch([part.column("id"), pa.array(rows, pa.list_(pa.int64()))], ["id", "shingles"])

    return texts.mapInArrow(sets, f"id {texts.schema['id'].dataType.simpleString()}, shingles array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int, rank: np.ndarray) -> DataFrame:
    """The pairs (src, dst) whose whole sets are similar enough."""
    whole = _whole_sets(pairs.select(F.explode(F.array("src", "dst")).alias("id")), docs, words, rank)
    both = F.size(F.array_intersect("one", "two"))
    return (
        pairs.join(whole.toDF("dst", "one"), "dst")
        .join(whole.toDF("src", "two"), "src")
        .where(100 * both >= percent * (F.size("one") + F.size("two") - both))
        .select("src", "dst")
    )


def _list_members(inverted: DataFrame, percent: int) -> DataFrame:
    """``value``, ``id``, ``size`` and ``free`` of the retained values that a set of similar size has too.

    ``inverted`` has one row for each retained value of a set. In a list in
    order of size, the neighbours of a member tell whether any partner fits.
    ``free`` is the most that a set can share with one of fitting size: all but
    the retained values that no such set has.
    """
    by_size = Window.partitionBy("value").orderBy("size")
    below, above = F.lag("size").over(by_size), F.lead("size").over(by_size)
    free = F.col("size") - (_retained(F.col("size"), percent, F.ceil) - F.col("listed"))
    return (
        inverted.select("value", "id", "size", below.alias("below"), above.alias("above"))
        .where((100 * F.col("below") >= percent * F.col("size")) | (100 * F.col("size") >= percent * F.col("above")))
        .select("value", "id", "size", F.count("*").over(Window.partitionBy("id", "size")).alias("listed"))
        .select("value", "id", "size", free.alias("free"))
        .where(100 * F.col("free") >= percent * F.col("size"))
    )


def _first_pairs(members: DataFrame) -> DataFrame:
    """Every list member with two hubs of its list, and how many lists say so.

    Hubs are the members with the fewest shingles that no one else has. The
    text that others were copied from has no changes of its own, so it is
    found first, and most copies are linked to it.
    """
    changed = (1 - F.col("free") / F.col("size")).alias("changed")
    first = F.min(F.struct(changed, "id", "size"))
    second = F.min(F.struct(F.round(changed, 2), F.xxhash64("id"), "id", "size"))
    hubs = F.array_distinct(F.array(F.struct("first.id", "first.size"), F.struct("second.id", "second.size")))
    in_list = Window.partitionBy("value")
    members = members.select("id", "size", first.over(in_list).alias("first"), second.over(in_list).alias("second"))
    members = members.select("id", "size", hubs.alias("hubs"))
    hub, me = F.col("hub"), F.col("id")
    is_hub = F.exists("hubs", lambda h: h["id"] == F.col("id"))
    return (
        members.select("id", "size", F.explode("hubs").alias("hub"), is_hub.alias("is_hub"))
        .where((hub["id"] < me) | ((hub["id"] > me) & ~F.col("is_hub")))
        .select(
            F.greatest(hub["id"], me).alias("src"),
            F.least(hub["id"], me).alias("dst"),
            F.col("size").alias("a"),
            hub["size"].alias("b"),
        )
        .groupBy("src", "dst")
        .agg(F.count("*").alias("shared"), F.max("a").alias("a"), F.max("b").alias("b"))
    )


def _apart(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Members of lists whose components differ: ``label`` is a member's component, ``main`` the smallest in its list."""
    labelled = members.join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "value", "id", "size", "free", F.coalesce("component", "id").alias("label")
    )
    in_list = Window.partitionBy("value")
    lists = labelled.select(
        "*",
        F.min("label").over(in_list).alias("main"),
        F.max("label").over(in_list).alias("last"),
        F.count("*").over(in_list).alias("length"),
    )
    return stored(lists.where("main <> last").drop("last"), "apart")


def _short_list_pairs(apart: DataFrame, percent: int) -> DataFrame:
    """Members of different components that meet in short lists, and in how many."""
    short = apart.where(F.col("length") <= SHORT_LIST)
    return (
        short.where("label <> main").alias("a")
        .join(
            short.alias("b"),
            F.expr(
                "a.value = b.value and a.label <> b.label and (b.label = a.main or a.id < b.id)"
                f" and least(a.free, b.free) * {100 + percent} >= {percent} * (a.size + b.size)"
            ),
        )
        .select(
            F.greatest("a.id", "b.id").alias("src"),
            F.least("a.id", "b.id").alias("dst"),
            F.col("a.size").alias("a"),
            F.col("b.size").alias("b"),
        )
        .groupBy("src", "dst")
        .agg(F.count("*").alias("shared"), F.max("a").alias("a"), F.max("b").alias("b"))
    )


def _with_partners(members: DataFrame, percent: int) -> DataFrame:
    """The list members for which their list has a partner of another component that may be similar enough.

    What a set can share at most leaves it a narrow range of smaller partners,
    and the smaller of two similar sets must be able to share most of itself.
    Sizes are compared in steps of 2 percent, so a list of any length is
    described by a few hundred steps.
    """
    step = lambda size: F.floor(32 * F.log2(size))
    most = F.floor(F.col("free") * (100 + percent) / percent - F.col("size"))
    sized = members.select(
        "*",
        step(F.col("size")).alias("step"),
        step(F.ceil(percent * F.col("size") / 100)).alias("from"),
        step(F.greatest(F.lit(1), F.least(F.col("size"), most))).alias("to"),
        (F.col("free") * (100 + percent) >= 2 * percent * F.col("size")).alias("may_be_smaller"),
    )
    smaller = (
        sized.where("may_be_smaller")
        .groupBy("value", "step")
        .agg(F.min("label").alias("first"), F.max("label").alias("last"))
        .groupBy("value")
        .agg(F.collect_list(F.struct("step", "first", "last")).alias("smaller"))
    )
    fits = lambda s: s["step"].between(F.col("from"), F.col("to")) & ((s["first"] != F.col("label")) | (s["last"] != F.col("label")))
    larger = stored(sized.join(smaller, "value").withColumn("is_larger", F.exists("smaller", fits)).drop("smaller"), "sized")
    wanted = (
        larger.where("is_larger")
        .select("value", F.explode(F.sequence("from", "to")).alias("step"))
        .groupBy("value")
        .agg(F.collect_set("step").alias("wanted"))
    )
    return (
        larger.join(wanted, "value")
        .where(F.col("is_larger") | (F.col("may_be_smaller") & F.array_contains("wanted", F.col("step"))))
        .select(members.columns)
    )


def _in_cells(group: DataFrame) -> DataFrame:
    """The members of bands, each in all cells where it is compared.

    Members outside the main component are asked against all others of a band,
    a block of the ones with a block of the others at a time.
    """
    blocks = group.groupBy("main", "band").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"),
        F.ceil(F.sum(F.when(F.col("asks"), F.col("size"))) / BLOCK_SHINGLES).alias("asking_blocks"),
        F.min("label").alias("first"),
        F.max("label").alias("last"),
    )
    # A band without members that ask, or of one component alone, has no link to find.
    blocks = blocks.where("asking_blocks > 0 and first <> last").drop("first", "last")
    # A row of blocks holds the members of one part, a column is asked by those of one part.
    cell = lambda block, column: F.struct(block.alias("block"), column.alias("column"))
    across = F.transform(F.sequence(F.lit(0), F.col("asking_blocks") - 1), lambda k: cell(F.col("my_block"), k))
    down = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: cell(k, F.col("my_column")))
    return (
        group.join(blocks, ["main", "band"])
        .withColumn("my_block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("my_column", F.when(F.col("asks"), F.pmod(F.xxhash64("id", F.lit(1)), "asking_blocks")))
        .withColumn("cells", F.when(F.col("asks"), F.array_union(across, down)).otherwise(across))
        .select("main", "band", "id", "label", "my_block", "my_column", "cells")
    )


def _by_cell(placed: DataFrame, docs: DataFrame, *columns: str):
    """The members of each cell with these columns of their documents."""
    rows = placed.join(_needed(placed.select("id"), docs, *columns), "id")
    kept = ["main", "band", "id", "label", *columns, "my_block", "my_column"]
    return rows.select(*kept, F.explode("cells").alias("cell")).select(*kept, "cell.*").groupBy("main", "band", "block", "column")


def _others_and_asking(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the members of a cell's row and of those that ask in its column."""
    others = pc.equal(cell["my_block"], cell["block"])
    asking = pc.fill_null(pc.equal(cell["my_column"], cell["column"]), False)
    return np.flatnonzero(others.to_numpy()), np.flatnonzero(asking.to_numpy())


def _long_list_links(
    apart: DataFrame, docs: DataFrame, sketches: DataFrame, words: int, percent: int, rank: np.ndarray
) -> DataFrame:
    """Links (src, dst) between members of different components that meet in long lists.

    Lists with the same main component are one group, in which only sets of
    like size can be similar. So a group falls into bands whose sizes double,
    and a set is also in the band of the smallest partner it can have. In each
    band the bits of all members are compared first, then the whole sets of
    those that may have a partner.
    """
    members = (
        _with_partners(apart.where(F.col("length") > SHORT_LIST), percent)
        .groupBy("main", "id", "size", "label")
        .agg(F.max(F.col("label") != F.col("main")).alias("asks"))
    )
    band = lambda size: F.floor(F.log2(size))
    bands = F.sequence(band(F.ceil(percent * F.col("size") / 100)), band(F.col("size")))
    group = stored(members.withColumn("band", F.explode(bands)), "groups")
    kind = group.schema["id"].dataType.simpleString()

    def may_link(table: pa.Table) -> pa.Table:
        labels, sizes = table["label"].to_pandas().to_numpy(), table["n_shingles"].to_numpy()
        others, asking = _others_and_asking(table)
        odd = table["odd"].to_pylist()
        room = min(map(len, odd))
        bits = np.stack([_folded(o, room) for o in odd])
        found = np.zeros(len(odd), bool)
        other_bits, other_sizes, other_labels = bits[others], sizes[others], labels[others]
        for i in asking:
            near = _may_be_near(other_bits, bits[i], other_sizes + sizes[i], percent) & (other_labels != labels[i])
            found[others[near]] = True
            found[i] |= near.any()
        return table.select(["main", "band", "id"]).filter(pa.array(found))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, labels = table["id"], table["label"].to_pandas().to_numpy()
        sets = [v for _, v in _shingle_sets(table["text"].combine_chunks(), words, rank)]
        others, asking = _others_and_asking(table)
        src, dst = [], []
        if len(others) and len(asking):
            sizes = np.array([len(sets[i]) for i in others])
            values, owner = np.concatenate([sets[i] for i in others]), np.repeat(np.arange(len(others)), sizes)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
        for i in asking if len(others) else ():
            low, high = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], "right")
            found = high - low
            at = np.arange(found.sum()) + np.repeat(low - np.cumsum(found) + found, found)
            both = np.bincount(owner[at], minlength=len(others))
            near = others[100 * both >= percent * (len(sets[i]) + sizes - both)]
            near = near[labels[near] != labels[i]]
            # One link to each other component is enough.
            near = near[np.unique(labels[near], return_index=True)[1]]
            src += [i] * len(near)
            dst += near.tolist()
        return pa.table({"src": ids.take(pa.array(src, pa.int64())), "dst": ids.take(pa.array(dst, pa.int64()))})

    possible = _by_cell(_in_cells(group), sketches, "n_shingles", "odd").applyInArrow(
        may_link, group.select("main", "band", "id").schema
    )
    group = stored(group.join(possible.distinct(), ["main", "band", "id"], "left_semi"), "near-groups")
    # Texts take a third of the room of their shingles, so tasks make the sets anew.
    return _by_cell(_in_cells(group), docs, "text").applyInArrow(compare, f"src {kind}, dst {kind}")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by near-equal texts.

    ``docs`` has ``doc_id`` and ``text``. Words are runs without white space,
    A-Z in lower case. Two documents are linked when their sets of
    ``shingle_words``-word shingles overlap in at least ``percent`` percent of
    their union. Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links reach.

    A text shorter than one shingle is a single shingle; a null, empty or blank
    text has none and is linked with nothing. Repeated rows stay and share a
    component. A row without an id joins the component of an equal text, else
    its component is null.
    """
    counts = word_counts(docs, per_document=False)
    rank = (63 * np.log2(1 + counts) / np.log2(2 + counts.sum())).astype(np.uint64)
    sketches = stored(_sketches(docs, shingle_words, percent, rank), "sketches")

    whole = ["code_1", "code_2", "n_shingles"]
    classes = sketches.where("n_shingles > 0").groupBy(*whole).agg(F.min("doc_id").alias("class_id"))
    representatives = classes.select(F.col("class_id").alias("doc_id"), *whole)
    inverted = sketches.join(representatives, ["doc_id", *whole], "left_semi").select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.explode("sketch").alias("value")
    )
    members = stored(_list_members(inverted, percent), "members")

    def links(pairs: DataFrame) -> DataFrame:
        likely = pairs.where(_may_reach(F.col("shared"), F.col("a"), F.col("b"), percent)).select("src", "dst")
        possible = _possible(stored(likely, "likely-pairs"), sketches, percent)
        return _confirmed(stored(possible, "pairs"), docs, shingle_words, percent, rank)

    first = components(links(_first_pairs(members)))
    apart = _apart(members, first)
    short = links(_short_list_pairs(apart, percent))
    long = _long_list_links(apart, docs, sketches, shingle_words, percent, rank)
    found = components(first.toDF("src", "dst").unionAll(short).unionAll(long))
    return (
        sketches.select("doc_id", *whole)
        .join(classes, whole, "left")
        .join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
    )


def _with_own_key(docs: DataFrame) -> DataFrame:
    """The rows under ``_row``, with a ``_key`` that only rows of equal text can share.

    That is the id where it is the row's own. Rows without an id, or with one
    that other rows have too, get a large number made from their text.
    """
    kind = docs.schema["doc_id"].dataType
    made = F.lit(1 << 62) + F.pmod(F.xxhash64("_row.text"), F.lit(1 << 62))
    own = F.col("_row.doc_id")
    own, made = (own.cast("long"), made) if isinstance(kind, T.IntegralType) else (own.cast("string"), F.concat(F.lit("\uffff"), made))
    shared = docs.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_rows")).where("_rows > 1 and _id is not null")
    # From a table of known size Spark sends few ids to the texts and does not shuffle these.
    shared = stored(shared, "shared-ids")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    is_made = F.col("_id").isNotNull() | own.isNull()
    return rows.join(shared, F.col("_row.doc_id") == F.col("_id"), "left").select(
        "_row", is_made.alias("_made"), F.when(is_made, made).otherwise(own).alias("_key")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep exactly one row of each group of near-equal texts; columns stay as they are.

    That is the row with the smallest id. Rows without an id and rows that share
    one are told apart by their text and go before others. Texts without words
    are in no group, but of repeated rows one stays.
    """
    rows = _with_own_key(docs)
    groups = near_duplicates(rows.select(F.col("_key").alias("doc_id"), "_row.text"), shingle_words, percent)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_key")).distinct()
    kept = rows.join(stored(dropped, "dropped-ids"), "_key", "left_anti")
    once = kept.where("_made").dropDuplicates(["_key"])
    return kept.where("not _made").unionByName(once).select("_row.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Two-word shingles at 80 percent over the documents table, with the row to keep of each group."""
    groups = near_duplicates(read_table(spark, root, "documents"), shingle_words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
