"""Passages that repeat a few words over and over, found with string synchronising sets.

A run is a stretch of words with a period: words that far apart are the same.
Runs of at least four periods are found at dyadic scales. Scale t is for periods
from t to 2t - 1. There, a position is selected if the smallest hash of the
windows of t words that start within t words of it lies at either end, so the
choice depends on the next 2t words alone. Equal words make equal choices, and a
run repeats its selected positions at each period. Neighbouring selected
positions with the same 2t words propose their distance as a period, and the
words around them tell how far the run goes.

Windows with a period of t / 4 or less would be selected too often. They lie in
runs that smaller scales have found, are left out, and lose no run: one of a
longer period always has other windows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import BASE, SPACE, Block, hash_spans, mix, text_blocks, word_spans

#: Runs hold at least this many periods; the scales' limits follow from it.
PERIODS = 4
NEVER = np.uint64(2**64 - 1)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words in a row, from ``at`` on in steps of 1 or -1, equal the word a period later."""
    reach, going, width = np.zeros(len(at), np.int64), np.arange(len(at)), 4
    while len(going):
        place = (at[going] + step * reach[going])[:, None] + step * np.arange(width)
        last = len(words) - 1
        same = words[np.clip(place, 0, last)] == words[np.clip(place + period[going][:, None], 0, last)]
        whole = same.all(axis=1)
        reach[going] += np.where(whole, width, same.argmin(axis=1))
        going, width = going[whole], 2 * width
    return reach


def _inside(runs: np.ndarray, scale: int, n: int) -> np.ndarray:
    """Whether each window of ``scale`` words lies in a run with a period of at most a quarter of it."""
    start, length, period = runs[:, (runs[2] * PERIODS <= scale) & (runs[1] >= scale)]
    change = np.bincount(start, minlength=n + 1) - np.bincount(start + length - scale + 1, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of at least four periods: rows of starts, lengths and smallest periods.

    ``words`` are 64-bit hashes that begin and end with a value of their own, as
    does every text in them; ``longest`` is the number of words of the longest.
    """
    runs, windows, scale = np.empty((3, 0), np.int64), words, 1
    while PERIODS * scale <= longest:
        n = len(words) - 2 * scale + 1
        ranked = np.where(_inside(runs, scale, len(windows)), NEVER, windows)
        doublings = [1 << i for i in range(scale.bit_length() - 1)]
        smallest = reduce(lambda low, by: np.minimum(low[:-by], low[by:]), doublings, ranked)
        smallest = np.minimum(smallest[:n], ranked[scale:])
        chosen = np.flatnonzero((smallest != NEVER) & ((smallest == ranked[:n]) | (smallest == ranked[scale:])))
        windows = mix(windows[:n] * np.uint64(BASE) + windows[scale:])

        chosen = chosen[np.argsort(windows[chosen], kind="stable")]
        gap = np.diff(chosen)
        gap[(windows[chosen[1:]] != windows[chosen[:-1]]) | (gap < scale) | (gap >= 2 * scale)] = 0
        # Equal gaps in a row belong to one run; only its first and last position are followed up.
        first = np.flatnonzero((gap > 0) & (gap != np.append(0, gap[:-1])))
        last = np.flatnonzero((gap > 0) & (gap != np.append(gap[1:], 0)))
        period = gap[first]
        start = chosen[first] - _reach(words, chosen[first] - 1, period, -1)
        end = chosen[last] + period + _reach(words, chosen[last], period, 1)
        found = np.array([start, end - start, period])[:, end - start >= PERIODS * period]
        runs = np.concatenate([runs, np.unique(found, axis=1)], axis=1)
        scale *= 2
    return runs


def _texts_of(block: Block, starts: np.ndarray, ends: np.ndarray, row: np.ndarray) -> pa.Array:
    """Each row's text made of the given words with one space between."""
    inner = np.append(False, row[1:] == row[:-1])[: len(row)]
    edge = np.zeros(len(block.data) + 1, np.int8)
    np.add.at(edge, starts - inner, 1)  # with the white space before
    np.add.at(edge, ends, -1)
    data = block.data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    data[SPACE[data]] = 32
    offsets = np.zeros(len(block) + 1, np.int64)
    np.cumsum(np.bincount(row, ends - starts + inner, len(block)), out=offsets[1:])
    return pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def block_runs(block: Block, min_words: int) -> pa.StructArray:
    """Each row's runs, and its text without their repeats."""
    starts, ends, rows = word_spans(block)
    sizes = np.diff(rows)
    row = np.repeat(np.arange(len(block)), sizes)
    # A value of its own stands before each text and at the end.
    words = np.empty(len(starts) + len(block) + 1, np.uint64)
    walls = rows + np.arange(len(block) + 1)
    words[walls] = mix(np.arange(len(walls), dtype=np.uint64) + np.uint64(BASE))
    words[np.arange(len(starts)) + row + 1] = hash_spans(block.data, starts, ends)

    runs = find_runs(words, int(sizes.max(initial=0)))
    start, length, period = runs[:, runs[1] >= min_words]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    owner = np.searchsorted(walls, start, "right") - 1

    change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    kept = np.delete(np.cumsum(change[: len(words)]) == 0, walls)
    counts = np.zeros(len(block) + 1, np.int32)
    np.cumsum(np.bincount(owner, minlength=len(block)), out=counts[1:])
    values = pa.StructArray.from_arrays([pa.array(x) for x in (start - walls[owner] - 1, length, period)], fields=list(RUN))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(counts), values), _texts_of(block, starts[kept], ends[kept], row[kept])], ["runs", "collapsed"]
    )


def with_runs(docs: DataFrame, min_words: int = 6) -> DataFrame:
    """Find the stretches of each text in which the same words repeat at least four times in a row.

    Adds ``periodic`` to ``docs`` (which needs text; a column of that name is
    replaced): a struct of ``runs``, an array of (start, length, period) in
    words, and ``collapsed``, the text's words with one space between, each run
    cut to its first period. A run has at least ``min_words`` words and goes as
    far as its period does; runs may overlap. They come in the order of start,
    then period. Words are what ASCII white space separates and are compared by
    64-bit hashes.

    Null, empty and blank texts have no runs and an empty collapsed text.
    Repeated rows get equal results; an empty table gives an empty table.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def periodic(texts: pa.Array) -> pa.Array:
        none = pa.array([], pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())]))
        return pa.concat_arrays([none, *(block_runs(block, min_words).cast(none.type) for block in text_blocks(texts))])

    return docs.withColumn("periodic", periodic("text"))
