"""Token ids of the whole corpus in a compact binary format.

Ids are packed by Simple-8b: each 64-bit word holds as many neighbouring ids
as fit in 60 bits at one width, and four bits select the width. Ids too large
for that are escapes: their word holds a place in a separate list. Every block
of 512 ids starts a new word at a recorded offset, so blocks encode and decode
side by side with array operations and a reader can start at any block.

The files are Parquet with one row per chunk of neighbouring documents, which
lets Spark write them from many tasks to any store and commit them as a whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources.tables import read_table

BLOCK = 512
CHUNK = 1 << 16
END_ID = 1

# Ids in a word and bits of each, by selector. Selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of every block, and the escaped ids."""
    n = len(ids)
    ids = ids.astype(np.uint64)
    large = np.flatnonzero(ids >> np.uint64(60))
    escapes = ids[large]
    value = ids.copy()
    value[large] = np.arange(len(large), dtype=np.uint64)
    place = np.arange(n)
    left = np.minimum((place // BLOCK + 1) * BLOCK, n) - place
    # One row per block, with zeros behind its end, which fit any width.
    padded = np.zeros(-(-n // BLOCK) * BLOCK, np.uint64)
    padded[:n] = ids
    rows = np.pad(padded.reshape(-1, BLOCK), ((0, 0), (0, COUNTS.max())))
    selector = np.zeros((len(rows), BLOCK), np.uint8)
    for s in range(14, 0, -1):
        fits, length = rows < np.uint64(1 << int(WIDTHS[s])), 1
        while length < COUNTS[s]:
            # From runs of one length to runs of up to twice that.
            step = min(length, COUNTS[s] - length)
            fits, length = fits[:, :-step] & fits[:, step:], length + step
        selector[fits[:, :BLOCK]] = s
    selector = selector.reshape(-1)[:n]
    taken = np.minimum(COUNTS[selector], left)
    # All blocks step through their words together.
    at = np.arange(0, n, BLOCK)
    end = np.minimum(at + BLOCK, n)
    starts = []
    while len(at):
        starts.append(at)
        at = at + taken[at]
        at, end = at[at < end], end[at < end]
    start = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    chosen = selector[start]
    words = chosen.astype(np.uint64)
    for s in np.unique(chosen):
        mine = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s]):
            mine = mine[k < taken[start[mine]]]
            words[mine] |= value[start[mine] + k] << np.uint64(4 + k * WIDTHS[s])
    return words, np.searchsorted(start, np.arange(0, n, BLOCK)), escapes


def unpack(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` was given."""
    selector = (words & np.uint64(15)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(COUNTS[selector])])
    block = np.searchsorted(blocks, np.arange(len(words)), "right") - 1
    start = before[:-1] - before[blocks][block] + block * BLOCK if len(words) else before[:-1]
    left = np.minimum((block + 1) * BLOCK, n) - start
    out = np.zeros(n, np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            mine = mine[k < left[mine]]
            value = (words[mine] >> np.uint64(4 + k * WIDTHS[s])) & mask
            out[start[mine] + k] = value if s else escapes[value.astype(np.int64)]
    return out


# Steps of tokenizers that ignore case and read a run of letters apart from what follows it.
FOLDING = ["NFC", "Replace", "Lowercase"]
SPLITTING = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Western letters and the ASCII punctuation after them; an apostrophe can belong to the next letters.
LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class Lookup(dict[str, bytes]):
    """Values that are made when they are first asked for. Beyond ``limit`` all are forgotten."""

    def __init__(self, make: Callable[[str], bytes], limit: int) -> None:
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


@dataclass
class WordCache:
    """Encodes texts word by word, asking the tokenizer only for words it has not seen lately.

    That gives the same ids as encoding the text at once, for a tokenizer that
    drops white space and never joins words across it. Texts with a special
    token's string, or with control characters that only Python takes for white
    space, are encoded at once.

    ``encode_letters`` is for tokenizers that also ignore case and split words
    after their letters. It encodes lower-case letters, which many words share.
    """

    encode: Callable[[list[str]], list[list[int]]]
    encode_letters: Callable[[list[str]], list[list[int]]] | None = None
    limit: int = 400_000

    def __post_init__(self) -> None:
        # Letters cost most to encode, so most of the room is theirs.
        self.known = Lookup(self._word, self.limit * 3 // 4)
        self.letters = Lookup(lambda letters: array("I", self.encode_letters([letters])[0]).tobytes(), self.limit * 5 // 4)
        self.marks = Lookup(lambda marks: self._whole(marks) if marks else b"", self.limit)

    def ids(self, text: str) -> np.ndarray:
        if "<|" in text or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return np.array(self.encode([text])[0], np.uint32)
        if self.encode_letters and text.isascii():
            text = text.lower()
        return np.frombuffer(b"".join(map(self.known.__getitem__, text.split())), np.uint32)

    def _word(self, word: str) -> bytes:
        if self.encode_letters and (split := LETTERS.fullmatch(word)):
            return self.letters[split[1].lower()] + self.marks[split[2]]
        return self._whole(word)

    def _whole(self, word: str) -> bytes:
        return array("I", self.encode([word])[0]).tobytes()


_caches: dict[int, WordCache] = {}


def _reads_letters_apart(tokenizer_json: str) -> bool:
    """Whether the tokenizer has exactly the steps for which letters can be encoded by themselves."""
    steps = json.loads(tokenizer_json)
    folding = (steps["normalizer"] or {}).get("normalizers", [])
    splitting = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        [step["type"] for step in folding] == FOLDING
        and folding[1]["pattern"] == {"Regex": r"\s+"}
        and [step["type"] for step in splitting] == ["Split", "ByteLevel"]
        and (splitting[0]["pattern"], splitting[0]["behavior"], splitting[0]["invert"]) == ({"Regex": SPLITTING}, "Removed", True)
        and not splitting[1]["add_prefix_space"]
        and not splitting[1]["use_regex"]
        and all(token["special"] and token["content"].startswith("<|") for token in steps["added_tokens"])
    )


def _cache(tokenizer_json: str) -> WordCache:
    """One cache per Python worker, which serves many tasks."""
    key = hash(tokenizer_json)
    if key not in _caches:
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenize, to_bytes = tokenizer.model.tokenize, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

        def encode(texts: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        def encode_letters(words: list[str]) -> list[list[int]]:
            # Nothing is left to fold or split in lower-case letters, and ASCII letters stand for their bytes.
            return [[x.id for x in tokenize(w if w.isascii() else to_bytes.pre_tokenize_str(w)[0][0])] for w in words]

        _caches[key] = WordCache(encode, encode_letters if _reads_letters_apart(tokenizer_json) else None)
    return _caches[key]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every whole text, add ``end_id`` and write all ids in ascending ``doc_id`` order.

    ``tokenizer_file`` is a JSON file of the tokenizers library; its content
    travels with the job. Null and empty texts have the end id alone. Rows
    without an id come first; repeated rows are written as often as they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache = _cache(tokenizer_json)
        part, ahead, ids, sizes, rows = TaskContext.get().partitionId(), 0, [], [], []

        def chunk() -> pa.RecordBatch:
            words, blocks, escapes = pack(np.concatenate(ids))
            one = lambda x, kind: pa.array([x], kind)
            return pa.record_batch(
                [
                    one(part, pa.int32()),
                    one(ahead, pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), pa.concat_arrays(rows)),
                    one(sizes, pa.list_(pa.int64())),
                    one(words.astype("<u8").tobytes(), pa.binary()),
                    one(blocks.tolist(), pa.list_(pa.int32())),
                    one(escapes.view(np.int64).tolist(), pa.list_(pa.int64())),
                ],
                ["part", "ahead", "doc_ids", "sizes", "words", "blocks", "escapes"],
            )

        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                ids.append(np.append(cache.ids(text.as_py() or ""), np.uint32(end_id)))
                sizes.append(len(ids[-1]))
                rows.append(batch.column("doc_id").slice(i, 1))
                if sum(sizes) >= CHUNK or len(sizes) >= 1000:
                    yield chunk()
                    ahead, ids, sizes, rows = ahead + sum(sizes), [], [], []
        if sizes:
            yield chunk()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"part int, ahead long, doc_ids array<{kind}>, sizes array<long>, words binary, blocks array<int>, escapes array<long>"
    )
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (unsigned 32-bit, little-endian)."""
    chunks = spark.read.parquet(path)
    parts = chunks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda name: batch.column(name)[i]
                sizes = get("sizes").values.to_numpy()
                at = np.concatenate([[0], np.cumsum(sizes)])
                words = np.frombuffer(get("words").as_buffer(), "<u8")
                escapes = get("escapes").values.to_numpy().view(np.uint64)
                ids = unpack(words, get("blocks").values.to_numpy(), escapes, int(at[-1])).astype("<u4")
                rows = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.record_batch(
                    [get("doc_ids").values, pa.array(get("start").as_py() + at[:-1]), rows], ["doc_id", "start", "ids"]
                )

    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    return (
        # One row per writing task, so it goes to the files instead of shuffling them.
        chunks.join(F.broadcast(starts), "part")
        .select("doc_ids", "sizes", "words", "blocks", "escapes", (F.col("base") + F.col("ahead")).alias("start"))
        .mapInArrow(decode, f"doc_id {kind}, start long, ids binary")
    )


def token_files_job(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents table as token files, read them back, and return each document's place and checksum.

    The tokenizer is by default ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = work_dir(spark, "tokens")
    write_tokens(read_table(spark, root, "documents"), path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
