"""Remove passages that occur more than once in the corpus.

Texts are cut into sentences. Every run of several neighbouring sentences is
hashed and all runs of the corpus meet by hash; the first occurrence stays, and
sentences that any later occurrence covers are removed. One shared headline or
phrase is no run, so ordinary documents keep their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import Tokens, hash_spans, mix, token_blocks
from quarry.sources.tables import read_table

SENTENCES = 3
MIN_WORDS = 15
# Longer sentences are cut after the word with the smallest hash of every window of so many
# words, so that a long passage without full stops is cut alike wherever it stands, and often.
LONG_SENTENCE = 15
CUT_WINDOW = 6


@dataclass
class Sentences:
    """Sentences of a block: first word of each (and the end), bounds by row, and the runs that start at them."""

    first: np.ndarray
    bounds: np.ndarray
    run_at: np.ndarray
    run_end: np.ndarray


def _sentences(block: Tokens, sentences: int, min_words: int) -> Sentences:
    n = len(block.codes)
    if not n:
        return Sentences(np.zeros(1, np.int64), np.zeros(block.rows + 1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    ends = np.isin(block.data[block.end - 1], np.frombuffer(b".!?", np.uint8))
    breaks = np.concatenate([[0], np.cumsum(block.data == 10)])
    ends[:-1] |= breaks[block.start[1:]] > breaks[block.end[:-1]]
    last = block.bounds[1:][np.diff(block.bounds) > 0] - 1
    ends[last] = True
    number = np.cumsum(ends) - ends
    window = np.flatnonzero((np.bincount(number)[number] > LONG_SENTENCE)[: 1 - CUT_WINDOW] & (number[: 1 - CUT_WINDOW] == number[CUT_WINDOW - 1 :]))
    if len(window):
        ends[window + np.lib.stride_tricks.sliding_window_view(block.codes, CUT_WINDOW)[window].argmin(axis=1)] = True
    first = np.concatenate([[0], np.flatnonzero(ends) + 1])
    bounds = np.searchsorted(first, block.bounds)
    start = np.arange(len(first) - 1)
    end = np.maximum(start + sentences, np.searchsorted(first, first[:-1] + min_words))
    row_end = np.repeat(bounds[1:], np.diff(bounds))
    inside = end <= row_end
    return Sentences(first, bounds, start[inside], end[inside])


def _runs(docs: DataFrame, sentences: int, min_words: int) -> DataFrame:
    """doc_id, ``at`` (number of the first sentence) and a 128-bit code of every run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in token_blocks(batch.column("text")):
                s = _sentences(block, sentences, min_words)
                a, b = s.first[s.run_at], s.first[s.run_end]
                row = np.searchsorted(s.bounds, s.run_at, "right") - 1
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(block.first + row)),
                        pa.array((s.run_at - s.bounds[row]).astype(np.int32)),
                        pa.array(hash_spans(block.codes, a, b).view(np.int64)),
                        pa.array(hash_spans(mix(block.codes ^ np.uint64(0x5851F42D4C957F2D)), a, b).view(np.int64)),
                    ],
                    ["doc_id", "at", "code_1", "code_2"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, at int, code_1 long, code_2 long")


def remove_repeated_spans(docs: DataFrame, sentences: int = SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_sentences`` and ``n_removed`` of every document.

    A run has at least so many sentences and so many words. Words compare with
    A-Z in lower case and without regard to white space. The occurrence with
    the smallest id, then the earliest in the text, stays. Texts without
    repeated runs come back unchanged, null ones as null. An id stands for one
    text: repeated rows are one occurrence and are cut alike. A row without an
    id is never cut.
    """
    runs = _runs(docs.where("doc_id is not null"), sentences, min_words)
    place = F.struct("doc_id", "at")
    # A window needs the runs in one shuffle, where an aggregate and a join with it would need two.
    stays = F.min(place).over(Window.partitionBy("code_1", "code_2"))
    later = runs.withColumn("stays", stays).where(place != F.col("stays"))
    cuts = later.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("at").alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("cuts")
            texts, counts, removed = [], [], []
            for block in token_blocks(batch.column("text")):
                s = _sentences(block, sentences, min_words)
                run_end = dict(zip(s.run_at.tolist(), s.run_end.tolist()))
                for i in range(block.rows):
                    low, high = s.bounds[i], s.bounds[i + 1]
                    counts.append(high - low)
                    starts = lists[block.first + i].as_py()
                    gone = np.zeros(high - low, bool)
                    for at in starts or ():
                        gone[at : run_end[low + at] - low] = True
                    removed.append(int(gone.sum()))
                    if not starts:
                        texts.append(batch.column("text")[block.first + i].as_py())
                        continue
                    ends = np.append(block.start[s.first[low + 1 : high]], block.offsets[i + 1])
                    begins = np.append(block.offsets[i], ends[:-1])
                    texts.append(b"".join(block.data[a:b].tobytes() for a, b, g in zip(begins, ends, gone) if not g).decode())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_sentences", "n_removed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text")
        .join(cuts, F.col("doc_id") == F.col("_id"), "left")
        .select("doc_id", "text", "cuts")
        .mapInArrow(cut, f"doc_id {kind}, text string, n_sentences long, n_removed long")
    )


def repeated_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents table without later copies of passages."""
    return remove_repeated_spans(read_table(spark, root, "documents"))
