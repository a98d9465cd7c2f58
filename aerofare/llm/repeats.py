"""Find every stretch of text that occurs elsewhere, for a fixed stretch length.

A stretch is a window of so many units (words or bytes). Each window is keyed by its
anchor, the phrase in it with the smallest hash; equal windows have equal anchors, and
neighbouring windows mostly share one, so that a run of them travels as a single row.
Windows need comparing only within an anchor:

1. runs whose anchor occurs once, in them and elsewhere, are dropped;
2. runs of equal content form a class, settled by a count or a smallest document;
3. where an anchor has several classes, one text of each goes to a group task that
   compares windows by an index of its own (see ``phrase_repeats`` and ``byte_repeats``);
4. anchors with more text than fits a task are keyed by the whole window instead, and
   Spark aggregates those.

Where an anchor repeats on and on, as in a text of one letter, its run is cut into pieces of
bounded length, most of them equal. No step pairs documents, and no task holds more than a
bounded group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.llm.words import Tile, mix, prefix_hashes, span_hashes, tiles
from aerofare.workspace import stored

#: Text of one anchor that a group task takes; an anchor with more is keyed by whole windows.
GROUP_BYTES = 1 << 22
#: Windows that travel as one row at most.
RUN_WINDOWS = 512
#: Runs whose windows are listed at once.
LISTED_RUNS = 1_000
#: Text that a group task indexes at once, from whole anchors.
BLOCK_BYTES = 1 << 21


@dataclass
class Units:
    """Units of some texts end to end: byte spans, codes, and where each text begins."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


@dataclass
class Windows:
    """Windows of a block of runs: first unit, run, and the run's anchor and document order.

    ``data`` holds the bytes of all runs, ``begins`` where each begins.
    """

    data: np.ndarray
    begins: np.ndarray
    units: Units
    at: np.ndarray
    run: np.ndarray
    anchor: np.ndarray
    order: np.ndarray


@dataclass(frozen=True)
class Stretch:
    """What counts as a repeat: ``units`` cuts a tile, a window has ``size`` of them.

    ``anchor`` units make the phrase that keys a window. With ``earlier`` only windows
    that also occur in a document of smaller order count, else all that occur twice.
    ``compare`` marks the repeated windows of a block.
    """

    units: Callable[[Tile], Units]
    size: int
    anchor: int
    earlier: bool
    compare: Callable[[Windows], np.ndarray]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First unit and text of every window that lies within one text."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[text], text


def _runs(stretch: Stretch, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "run", "doc_order", "row", "start", "stop", "inner"]
    for batch in batches:
        for tile in tiles(batch.column(2)):
            units = stretch.units(tile)
            at, text = window_starts(units.offsets, stretch.size)
            if not len(at):
                continue
            hashed = prefix_hashes(units.codes)
            phrase = np.arange(len(units.codes) - stretch.anchor + 1)
            phrases = span_hashes(hashed, phrase, phrase + stretch.anchor)
            low = np.uint64((1 << len(phrases).bit_length()) - 1)
            found = _least((phrases & ~low) | phrase.astype(np.uint64), stretch.size - stretch.anchor + 1)[at] & low
            least = phrases[found]
            new, moved = np.ones(len(at), bool), np.ones(len(at), bool)
            np.not_equal(found[1:], found[:-1], out=moved[1:])
            new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            within = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
            first = np.flatnonzero(within % RUN_WINDOWS == 0)
            last = np.append(first[1:], len(at)) - 1
            begin, end = at[first], at[last] + stretch.size
            rows = pa.array(tile.first + text[first])
            yield pa.record_batch([
                pa.array(least[first].view(np.int64)), pa.array(span_hashes(hashed, begin, end).view(np.int64)),
                batch.column(0).take(rows), batch.column(1).take(rows),
                pa.array((units.starts[begin] - tile.offsets[text[first]]).astype(np.int32)),
                pa.array((units.ends[end - 1] - tile.offsets[text[first]]).astype(np.int32)),
                pa.array(np.add.reduceat(moved, first, dtype=np.int64) > 1),
            ], names)


def _ranges(stretch: Stretch, windows: Windows, marked: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run, first and last byte of each series of marked windows, from the run's begin."""
    at, run = windows.at[marked], windows.run[marked]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (run[1:] != run[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    own = run[first]
    return own, windows.units.starts[at[first]] - base[own], windows.units.ends[at[last] + stretch.size - 1] - base[own]


def _block(stretch: Stretch, table: pa.Table) -> Iterator[tuple[Tile, Windows]]:
    """All windows of a table of runs, as one tile of texts."""
    content = table["content"].combine_chunks().cast(pa.large_binary())
    _, offsets, data = content.buffers()
    offsets = np.frombuffer(offsets, np.int64)[content.offset : content.offset + len(content) + 1]
    tile = Tile(0, np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])
    units = stretch.units(tile)
    at, run = window_starts(units.offsets, stretch.size)
    anchor, order = (table[c].to_numpy() for c in ("anchor", "doc_order"))
    return tile, Windows(tile.data, tile.offsets, units, at, run, anchor[run], order[run])


def _compare(stretch: Stretch, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of runs that arrive in the order of their anchors."""
    def settle(table: pa.Table) -> pa.RecordBatch:
        tile, windows = _block(stretch, table)
        run, start, stop = _ranges(stretch, windows, np.flatnonzero(stretch.compare(windows)), tile.offsets)
        rows = pa.array(run)
        return pa.record_batch([*(table[c].take(rows).combine_chunks() for c in ("anchor", "run")), pa.array(start, pa.int32()), pa.array(stop, pa.int32())], ["anchor", "run", "start", "stop"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield settle(table.slice(0, whole))
                held = table.slice(whole).to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield settle(pa.Table.from_batches(held))


def _single(stretch: Stretch, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a window, keyed by its whole content."""
    for batch in (whole.slice(at, LISTED_RUNS) for whole in batches for at in range(0, len(whole), LISTED_RUNS)):
        table = pa.Table.from_batches([batch])
        tile, windows = _block(stretch, table)
        keys = span_hashes(prefix_hashes(windows.units.codes), windows.at, windows.at + stretch.size)
        rows = pa.array(windows.run)
        start, stop = (side - tile.offsets[windows.run] for side in (windows.units.starts[windows.at], windows.units.ends[windows.at + stretch.size - 1]))
        yield pa.record_batch([*(batch.column(c).take(rows) for c in ("anchor", "run", "doc_order")), pa.array(keys.view(np.int64)), pa.array(start, pa.int32()), pa.array(stop, pa.int32())], ["anchor", "run", "doc_order", "window", "start", "stop"])


def with_keys(documents: DataFrame) -> DataFrame:
    """(doc_order, row, text): the id, nulls last, and a hash that tells rows of one id apart."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_order"), F.xxhash64("doc_id", "text").alias("row"), "text")


def repeated_ranges(spark: SparkSession, documents: DataFrame, stretch: Stretch, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(doc_order, row, ranges): byte ranges of each text covered by repeated windows.

    ``documents`` comes from ``with_keys``. Ranges may overlap and have no order; texts
    without repeats have no row.
    """
    runs = stored(spark, documents.mapInArrow(partial(_runs, stretch), "anchor long, run long, doc_order long, row long, start int, stop int, inner boolean"), "runs")
    shared = runs.groupBy("anchor").agg(F.count("*").alias("times"), ((F.min("run") != F.max("run")) | F.bool_or("inner")).alias("mixed")).filter("times > 1 or mixed")
    runs = stored(spark, runs.drop("inner").join(shared.select("anchor", "mixed"), "anchor"), "shared-runs")

    first = F.min(F.struct("doc_order", "row", "start", "stop")).alias("first")
    classes = stored(spark, runs.groupBy("anchor", "run", "mixed").agg(first, F.count("*").alias("times")), "run-classes")
    mixed = classes.filter("mixed").select("anchor", "run", "first.*")
    wanted = mixed.groupBy("doc_order", "row").agg(F.collect_list(F.struct("anchor", "run", "start", "stop")).alias("runs"))
    text = F.col("text").cast("binary")
    cut = F.transform("runs", lambda r: F.struct(r.anchor.alias("anchor"), r.run.alias("run"), F.substring(text, r.start + 1, r.stop - r.start).alias("content")))
    texts = documents.join(wanted, ["doc_order", "row"]).select("doc_order", F.inline(cut))
    large = mixed.groupBy("anchor").agg(F.sum(F.col("stop") - F.col("start")).alias("size")).filter(F.col("size") > group_bytes).select("anchor")
    texts = stored(spark, texts, "run-texts")

    small = texts.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    matched = small.mapInArrow(partial(_compare, stretch), "anchor long, run long, start int, stop int")
    single = texts.join(large, "anchor", "left_semi").mapInArrow(partial(_single, stretch), "anchor long, run long, doc_order long, window long, start int, stop int")
    holders = single.groupBy("anchor", "window").agg(F.min("doc_order").alias("least"), F.count("*").alias("times"))
    again = F.col("doc_order") > F.col("least") if stretch.earlier else F.col("times") > 1
    matched = matched.union(single.join(holders, ["anchor", "window"]).filter(again).select("anchor", "run", "start", "stop"))
    matched = matched.groupBy("anchor", "run").agg(F.collect_list(F.struct("start", "stop")).alias("parts"))

    whole = F.col("doc_order") > F.col("first_order") if stretch.earlier else F.col("times") > 1
    parts = F.transform("parts", lambda p: F.struct((F.col("start") + p.start).alias("start"), (F.col("start") + p.stop).alias("stop")))
    known = classes.select("anchor", "run", F.col("first.doc_order").alias("first_order"), "times").join(matched, ["anchor", "run"], "left")
    ranges = runs.join(known, ["anchor", "run"]).select("doc_order", "row", F.when(whole, F.array(F.struct("start", "stop"))).otherwise(parts).alias("ranges"))
    return ranges.filter("ranges is not null").groupBy("doc_order", "row").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def covered(ranges: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` bytes lie in any (start, stop) of ``ranges``."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, ranges[:, 0], 1)
    np.add.at(depth, ranges[:, 1], -1)
    return np.cumsum(depth[:-1]) > 0


def equal_names(*keys: np.ndarray) -> np.ndarray:
    """A number for each row, equal for rows that agree in all ``keys``."""
    total = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + key.astype(np.uint64))
    return np.unique(total, return_inverse=True)[1]
