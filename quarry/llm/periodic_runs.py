"""Stretches of text that repeat themselves: generated lists, stuck keys, looping models.

A run is a stretch of consecutive words with a smallest period q, at least
three periods long, that cannot be extended on either side. The search reads
the words in order and keeps one catcher per power of two: when a block of A
words is complete, its catcher watches the next words for the same block at a
distance of A to 2A. Every run holds such a block and its repetition at the
distance of its own period, so none is missed. What a catcher reports is a
square; comparing the words before and after it gives the whole run, and the
squares of one run merge.

Each word meets one catcher per level, so a text of n words takes n log n
steps. Arrays advance all words of a level together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import AS_IS, Tokens, token_blocks

_BASE = 0xD6E8FEB86659FD93
_RUN = "start long, length long, period long"


class _Words:
    """The words of neighbouring texts, with a prefix hash that compares stretches of any length."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray):
        self.codes = codes
        self.low = np.repeat(bounds[:-1], np.diff(bounds))
        self.high = np.repeat(bounds[1:], np.diff(bounds))
        self.powers = np.full(len(codes) + 1, _BASE, np.uint64)
        self.powers[0] = 1
        np.cumprod(self.powers, out=self.powers)
        self.prefix = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.powers[:-1], out=self.prefix[1:])

    def repeats(self, at: np.ndarray, period: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the words from ``at`` on come again one period later."""
        first = self.prefix[at + length] - self.prefix[at]
        return first * self.powers[period] == self.prefix[at + period + length] - self.prefix[at + period]

    def extend(self, at: np.ndarray, period: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the widest stretch with this period around each square."""
        row = at.copy()
        after = np.zeros_like(at)
        room = self.high[row] - at - period - size
        for step in _halves(room):
            more = np.minimum(after + step, room)
            after = np.where(self.repeats(at + size, period, more), more, after)
        before = np.zeros_like(at)
        room = at - self.low[row]
        for step in _halves(room):
            more = np.minimum(before + step, room)
            before = np.where(self.repeats(at - more, period, more), more, before)
        return at - before, at + period + size + after

    def exact(self, at: int, period: int, start: int, end: int) -> tuple[int, int]:
        """The same stretch from the words themselves, if the prefix hash took unequal words for equal."""
        codes = self.codes
        if np.array_equal(codes[start : end - period], codes[start + period : end]):
            return start, end
        low, high = self.low[at], self.high[at]
        breaks = low + np.flatnonzero(codes[low : high - period] != codes[low + period : high])
        k = np.searchsorted(breaks, at)
        return (breaks[k - 1] + 1 if k else low), (breaks[k] + period if k < len(breaks) else high)


def _halves(room: np.ndarray) -> list[int]:
    top = int(room.max(initial=0)).bit_length()
    return [1 << k for k in range(top, -1, -1)]


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of at least three periods, as rows (start, end, period) in order of start, then period.

    ``bounds[i]:bounds[i + 1]`` are the words of text i; no run crosses texts.
    """
    words = _Words(codes, bounds)
    found = np.zeros((0, 3), np.int64)
    reach = np.zeros(len(codes), np.int64)
    size, longest = 1, int(np.diff(bounds).max(initial=0))
    while 3 * size <= longest:
        word = np.arange(size, len(codes) - size + 1)
        catcher = (word // size - 1) * size
        hit = np.flatnonzero(codes[word] == codes[catcher])
        word, catcher = word[hit], catcher[hit]
        # Inside a run of smaller period, a square only repeats that run several times.
        hit = (catcher >= words.low[word]) & (word + size <= words.high[word]) & (reach[catcher] < word + size)
        word, catcher = word[hit], catcher[hit]
        hit = words.repeats(catcher, word - catcher, size)
        at, period = catcher[hit], (word - catcher)[hit]
        if len(at):
            start, end = words.extend(at, period, size)
            runs = np.stack([start, end, period, at], axis=1)[end - start >= 3 * period]
            runs = runs[np.unique(runs[:, :3], axis=0, return_index=True)[1]]
            sure = [(*words.exact(at, q, s, e), q) for s, e, q, at in runs]
            new = np.array([r for r in sure if r[1] - r[0] >= 3 * r[2]], np.int64).reshape(-1, 3)
            if len(new):
                found = np.unique(np.concatenate([found, new]), axis=0)
                np.maximum.at(reach, new[:, 0], new[:, 1])
                np.maximum.accumulate(reach, out=reach)
        size *= 2
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(block: Tokens, runs: np.ndarray) -> list[bytes]:
    """Every text with one space between words and each run cut to its first period."""
    change = np.zeros(len(block.codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    out = []
    for i in range(block.rows):
        words = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().split()
        stays = kept[block.bounds[i] : block.bounds[i + 1]]
        out.append(b" ".join(words if stays.all() else [words[k] for k in np.flatnonzero(stays)]))
    return out


def periodic_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """The repeating stretches of every text, and the text without the repetitions.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    runs without white space and compare exactly. Returns one row per input
    row, repeated rows and null ids included: ``doc_id``; ``runs``, an array of
    (start, length, period) in words for every run of at least three periods
    and ``min_words`` words, by start, then period; and ``collapsed``, the
    words joined by one space, each run cut to its first period. A null, empty
    or blank text has no runs and an empty collapsed text. Texts of any length
    are searched whole; a text is the unit of work.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in token_blocks(batch.column("text"), fold=AS_IS):
                runs = find_runs(block.codes, block.bounds)
                runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
                row = np.searchsorted(block.bounds, runs[:, 0], "right") - 1
                fields = [runs[:, 0] - block.bounds[row], runs[:, 1] - runs[:, 0], runs[:, 2]]
                items = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
                at = np.searchsorted(row, np.arange(block.rows + 1)).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(block.first, block.rows),
                        pa.ListArray.from_arrays(pa.array(at), items),
                        pa.array(_collapsed(block, runs), pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<{_RUN.replace(' long', ': long')}>>, collapsed string"
    )


def run_report(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """One row per document: its number of runs, its most repeated run, and checksums of the rest.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a
    period) describe the run with the most repetitions, the earliest and then
    the shortest period among equals; null without runs. ``runs_sha256`` covers
    all runs and ``collapsed_sha256`` the collapsed text, so that two versions
    of a corpus compare without their texts.
    """
    most = F.reduce(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (
        periodic_runs(docs, min_words)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            most.alias("most"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
        .select(
            "doc_id",
            "n_runs",
            "most.start",
            "most.length",
            "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"),
            "runs_sha256",
            "collapsed_sha256",
        )
    )
