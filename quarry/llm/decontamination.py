"""Find benchmark items in a corpus, word for word or paraphrased.

Documents are read as overlapping passages, and so are items longer than a
passage. Passages and items become TF-IDF vectors over the items' words, and a
randomised singular value decomposition gives the directions in which both
vary. Items with a part close to a passage in that latent space are candidates.
A candidate counts when most of the item occurs there in order (longest common
subsequence of words), or when a fair part does and the item's answer is there
too. Both must hold within a stretch hardly longer than the item: the words of
a short question lie scattered over many an innocent passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.corpus import BUCKETS, word_counts
from quarry.llm.tokens import PUNCTUATION, Tokens, token_blocks
from quarry.sources.tables import read_table

PASSAGE = 64
STRIDE = 32
# Candidates have this cosine, or for short items this share of the cosine that a passage with the item has at least.
MIN_COSINE = 0.3
CONTAINED = 0.5
COPIED = 0.8
PARAPHRASED = 0.6
ANSWERED = 0.8
# A match may be longer than its item by this share of the item's words, or by one word.
SLACK = 0.25
# So many of its rarest words stand for the answer of an item that has none of its own.
RAREST_WORDS = 5

# Item parts that share one latent space, and spaces that one pass over the corpus looks at.
SPACE_PARTS = 200
PASS_SPACES = 10
# Word pairs whose counts travel together.
STRIPE = 1 << 12
EXTRA_DIRECTIONS = 24
POWER_STEPS = 2


@dataclass
class Space:
    """Items with the words they use, the latent directions of those words, and the place, length and item of every part."""

    item_ids: list
    codes: list[np.ndarray]
    answers: list[np.ndarray]
    words: np.ndarray
    weights: np.ndarray
    directions: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    item_of_part: np.ndarray

    @cached_property
    def holders(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The items that have each word with its share of them, repeats included: bounds by word, items, shares."""
        item = np.repeat(np.arange(len(self.codes)), [len(c) for c in self.codes])
        word = np.searchsorted(self.words, np.concatenate(self.codes))
        pairs, times = np.unique(word * len(self.codes) + item, return_counts=True)
        word, item = pairs // len(self.codes), pairs % len(self.codes)
        return np.searchsorted(word, np.arange(len(self.words) + 1)), item, times / np.array([len(c) for c in self.codes])[item]


def _passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and end of every passage; together they cover every whole text."""
    sizes = np.diff(bounds)
    count = np.where(sizes > 0, np.maximum(1, -(-(sizes - (PASSAGE - STRIDE)) // STRIDE)), 0)
    row = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[row] + STRIDE * number
    return row, start, np.minimum(start + PASSAGE, bounds[row + 1])


def _known_words(codes: np.ndarray, start: np.ndarray, end: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passage and column of the words that items have, each once per passage, in order."""
    at = np.minimum(np.searchsorted(words, codes), len(words) - 1)
    known = np.flatnonzero(words[at] == codes)
    low, high = np.searchsorted(known, start), np.searchsorted(known, end)
    size = high - low
    passage = np.repeat(np.arange(len(start)), size)
    place = np.arange(len(passage)) + np.repeat(low - np.cumsum(size) + size, size)
    pairs = np.sort(passage * len(words) + at[known[place]])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs // len(words), pairs % len(words)


def _present(passage: np.ndarray, column: np.ndarray, count: int, space: Space) -> np.ndarray:
    """For each passage and item, the share of the item whose words are among those of the passage."""
    bounds, items, shares = space.holders
    size = np.diff(bounds)[column]
    at = np.arange(size.sum()) + np.repeat(bounds[column] - np.cumsum(size) + size, size)
    place = np.repeat(passage, size) * len(space.codes) + items[at]
    return np.bincount(place, shares[at], count * len(space.codes)).reshape(count, -1)


def _longest_common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one big-integer step per word of ``b``."""
    where: dict[int, int] = {}
    for i, code in enumerate(a.tolist()):
        where[code] = where.get(code, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for code in b.tolist():
        if code in where:
            hit = row & where[code]
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _matched_share(item: np.ndarray, answer: np.ndarray, near: np.ndarray) -> float:
    """The share of the item that one compact stretch of ``near`` has in order; 0 if that is too little."""
    if _longest_common(item, near) < PARAPHRASED * len(item):
        return 0.0
    slack = max(1, int(SLACK * len(item)))
    best = 0.0
    # Every stretch as long as the item lies whole in one of these windows.
    for at in range(0, max(1, len(near) - len(item)), slack):
        window = near[at : at + len(item) + slack]
        share = _longest_common(item, window) / len(item)
        if share > best and (share >= COPIED or share >= PARAPHRASED and np.isin(answer, window).mean() >= ANSWERED):
            best = share
    return best


def _matches(block: Tokens, space: Space) -> Iterator[tuple[int, int, float, float]]:
    """Row, item number, cosine and matched share of the items found in a block, best passage first."""
    if not len(block.codes):
        return
    row, start, end = _passages(block.bounds)
    longest = max(map(len, space.codes))
    wide_start, wide_end = np.maximum(start - longest, block.bounds[row]), np.minimum(end + longest, block.bounds[row + 1])
    weighted = np.column_stack([space.weights[:, None] * space.directions, space.weights**2]).astype(np.float32)
    best: dict[tuple[int, int], tuple[float, float]] = {}

    def known(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _known_words(block.codes[low.min() : high.max()], low - low.min(), high - low.min(), space.words)

    for lo in range(0, len(row), 500):
        # No more of an item can be there in order than the share of its words that are there at all.
        c, d = wide_start[lo : lo + 500], wide_end[lo : lo + 500]
        there = _present(*known(c, d), len(c), space) >= PARAPHRASED - 1e-3
        some = np.flatnonzero(there.any(axis=1))
        if not len(some):
            continue
        a, b = start[lo + some], end[lo + some]
        vectors = np.zeros((len(some), len(space.words)), np.float32)
        vectors[known(a, b)] = 1
        latent = vectors @ weighted
        latent, length = latent[:, :-1], np.sqrt(np.maximum(latent[:, -1:], 1e-9))
        cosine = latent @ space.places.T / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        likely = (cosine >= np.minimum(MIN_COSINE, CONTAINED * space.lengths / length)) & there[some][:, space.item_of_part]
        for p, part in zip(*np.nonzero(likely)):
            r, item = row[lo + some[p]], space.item_of_part[part]
            around = len(space.codes[item])
            near = block.codes[max(block.bounds[r], a[p] - around) : min(block.bounds[r + 1], b[p] + around)]
            share = _matched_share(space.codes[item], space.answers[item], near)
            if share:
                best[r, item] = max(best.get((r, item), (0.0, 0.0)), (share, float(cosine[p, part])))
    for (r, item), (share, cosine) in sorted(best.items()):
        yield int(r), int(item), cosine, share


def _encoded(items: list, idf: np.ndarray) -> list[tuple]:
    """Item id, words and answer words of every item that has words.

    Without an answer, or when it is the whole item, the rarest words must be
    in a paraphrase instead: they tell the item from others like it.
    """
    texts, answers = (list(_codes(pa.array([i[name] for i in items], pa.string()))) for name in ("text", "answer"))

    def rarest(text: np.ndarray) -> np.ndarray:
        words = np.unique(text)
        return words[np.argsort(-_idf_of(words, idf), kind="stable")[:RAREST_WORDS]]

    return [
        (i.item_id, text, answer if len(answer) and not np.array_equal(answer, text) else rarest(text))
        for i, text, answer in zip(items, texts, answers)
        if len(text)
    ]


def _idf_of(codes: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return idf[(codes & np.uint64(BUCKETS - 1)).astype(np.int64)]


def _pair_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """In how many passages of the corpus each two of the words occur together, as a symmetric matrix.

    Tasks count the pairs of their passages in half a matrix. Its stripes are
    added up by number, so the driver receives a single half matrix however
    large the corpus is.
    """
    before = np.arange(len(words) + 1) * np.arange(1, len(words) + 2) // 2

    def stripes(half: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for lo in range(0, len(half), STRIPE):
            if half[lo : lo + STRIPE].any():
                yield lo // STRIPE, half[lo : lo + STRIPE]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = np.zeros(before[-1], np.int32)
        for batch in batches:
            for block in token_blocks(batch.column(0), PUNCTUATION):
                _, start, end = _passages(block.bounds)
                passage, column = _known_words(block.codes, start, end, words)
                row, apart = before[column], 0
                while (same := passage[apart:] == passage[: len(passage) - apart]).any():
                    pairs = row[apart:][same] + column[: len(column) - apart][same]
                    np.add.at(half, pairs, np.ones(len(pairs), half.dtype))
                    apart += 1
        for number, part in stripes(half):
            yield pa.record_batch([pa.array([number]), pa.array([part.tobytes()], pa.binary())], ["stripe", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(part.as_buffer(), np.int32)
                total[number] = total.get(number, 0) + part.astype(np.int64)
        for number, part in total.items():
            yield pa.record_batch([pa.array([number]), pa.array([part.astype(np.float32).tobytes()], pa.binary())], ["stripe", "counts"])

    schema = "stripe long, counts binary"
    found = docs.select("text").mapInArrow(count, schema).repartition("stripe").mapInArrow(add_up, schema).toArrow()
    half = np.zeros(before[-1], np.float32)
    for number, part in zip(found["stripe"].to_pylist(), found["counts"]):
        part = np.frombuffer(part.as_buffer(), np.float32)
        half[number * STRIPE : number * STRIPE + len(part)] = part
    out = np.zeros((len(words), len(words)), np.float32)
    for k in range(len(words)):
        out[k, : k + 1] = out[: k + 1, k] = half[before[k] : before[k + 1]]
    return out


def _fit_space(items: list[tuple], docs: DataFrame, idf: np.ndarray) -> Space:
    """Latent space of some items, from their vectors and those of all passages of the corpus.

    Randomised decomposition: random directions are multiplied by the products
    of all vectors a few times and made orthogonal. For the passages these
    products follow from the counts of word pairs, so one pass over the corpus
    is enough. The projection shortens items and can move some away from their
    passages, so the cosine limit is low.
    """
    ids, codes, answers = (list(x) for x in zip(*items))
    words = np.unique(np.concatenate(codes))
    weights = _idf_of(words, idf)
    item_of_part, start, end = _passages(np.cumsum([0, *map(len, codes)]))
    vectors = np.zeros((len(start), len(words)))
    vectors[_known_words(np.concatenate(codes), start, end, words)] = 1.0
    vectors *= weights
    space = Space(ids, codes, answers, words, weights, np.zeros((0, 0)), np.zeros((0, 0)), np.linalg.norm(vectors, axis=1), item_of_part)

    together = _pair_counts(docs, words)
    # Items and passages have the same say, however many passages there are.
    together *= np.sum(vectors**2) / max(np.sum(weights**2 * together.diagonal()), 1e-9)
    basis = np.random.default_rng(11).standard_normal((len(words), min(len(words), len(vectors) + EXTRA_DIRECTIONS)))
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(basis)[0]
        passages = weights[:, None] * (together @ (weights[:, None] * basis).astype(np.float32))
        basis = vectors.T @ (vectors @ basis) + passages
    space.directions = np.linalg.qr(basis)[0].astype(np.float32)
    places = vectors @ space.directions
    space.places = places / np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
    return space


def _codes(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in token_blocks(texts, PUNCTUATION):
        for a, b in zip(block.bounds[:-1], block.bounds[1:]):
            yield block.codes[a:b]


def _spaces(docs: DataFrame, items: DataFrame) -> Iterator[list[Space]]:
    """Latent spaces for all items, as many at a time as one pass over the corpus compares."""
    total = docs.count()
    found = word_counts(docs, per_document=True, breaks=PUNCTUATION)
    idf = np.log((total + 1) / (np.minimum(found, total) + 1)) + 0.01
    if "answer" not in items.columns:
        items = items.withColumn("answer", F.regexp_extract("text", r"([^.!?\n]+)[.!?\s]*$", 1))
    items = items.where("text is not null").select("item_id", "text", "answer").distinct()
    groups = -(-items.count() // SPACE_PARTS)
    spaces = []
    for k in range(groups):
        mine = _encoded(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == k).orderBy("item_id", "text").collect(), idf)
        parts = np.cumsum([len(_passages(np.array([0, len(codes)]))[0]) for _, codes, _ in mine])
        for _, together in groupby(zip(parts.tolist(), mine), lambda item: (item[0] - 1) // SPACE_PARTS):
            spaces.append(_fit_space([item for _, item in together], docs, idf))
            if len(spaces) == PASS_SPACES:
                yield spaces
                spaces = []
    if spaces:
        yield spaces


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``cosine`` and ``matched`` (share of the item's words) for every item found.

    ``docs`` has ``doc_id`` and ``text``; ``items`` has ``item_id``, ``text``
    and perhaps ``answer``, by default the last of several sentences or the
    rarest words of a single one. Words compare without
    case and punctuation. Null and empty texts match nothing. Repeated rows
    are each reported.
    """
    kinds = [docs.schema["doc_id"], items.schema["item_id"]]
    schema = T.StructType([*kinds, T.StructField("cosine", T.DoubleType()), T.StructField("matched", T.DoubleType())])
    out = docs.sparkSession.createDataFrame([], schema)
    for spaces in _spaces(docs, items):

        def find(batches: Iterator[pa.RecordBatch], spaces=spaces) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in token_blocks(batch.column("text"), PUNCTUATION):
                    hits = [(block.first + r, s.item_ids[i], c, m) for s in spaces for r, i, c, m in _matches(block, s)]
                    if hits:
                        rows, ids, cosines, shares = zip(*hits)
                        yield pa.record_batch(
                            [batch.column("doc_id").take(pa.array(rows)), pa.array(ids), pa.array(cosines), pa.array(shares)],
                            ["doc_id", "item_id", "cosine", "matched"],
                        )

        out = out.unionAll(docs.select("doc_id", "text").mapInArrow(find, schema))
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents in which no benchmark item is found, columns unchanged."""
    clean = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    for spaces in _spaces(docs, items):

        def keep(batches: Iterator[pa.RecordBatch], spaces=spaces) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = np.ones(batch.num_rows, bool)
                for block in token_blocks(batch.column("text"), PUNCTUATION):
                    for space in spaces:
                        good[[block.first + r for r, *_ in _matches(block, space)]] = False
                yield batch.filter(pa.array(good))

        clean = clean.mapInArrow(keep, clean.schema)
    return clean.select("_row.*")


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Items of the benchmark table found in the documents table."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
