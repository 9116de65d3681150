"""Stretches of text that repeat themselves, word for word, found by recompression.

A run is a stretch with a smallest period that no neighbouring word continues.  Words become
numbers, and the sequence is compressed in alternating steps: blocks of one symbol become a
symbol for the letter and its count, then pairs of symbols from two complementary sets become
new symbols.  Equal stretches are compressed alike but for their ends.  So how far the text
matches itself from two places on is found by climbing the levels while symbols agree and
stepping down where they don't, in steps that grow with the logarithm of the match.

A run of at least four periods ``q`` covers a place of the grid of step ``3q`` together with the
place one period on.  Summed over all periods, the grids have few places (a harmonic sum), most
of which differ at once; from the others the exact ends follow by matching both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
TEXT_AT_ONCE = 8 << 20  # bytes of text handled together; longer texts are handled alone
RUNS = "array<struct<start: long, length: long, period: long>>"
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that spreads symbol numbers over 64 bits


@dataclass
class Side:
    """For matching in one direction: how many equal symbols follow, the symbol of the next level
    that begins here (or -1), and the first symbol of the level below."""

    equal: np.ndarray
    up: np.ndarray
    down: np.ndarray
    step: int


def _in_pairs(symbols: np.ndarray, phase: int) -> np.ndarray:
    """Places where a pair begins: a symbol of one set followed by one of the other."""
    mixed = (symbols.astype(np.uint64) + np.uint64(phase)) * _MIX
    second = (mixed >> np.uint64(61)) & np.uint64(1) == 1
    ways = [np.flatnonzero(~second[:-1] & second[1:]), np.flatnonzero(second[:-1] & ~second[1:])]
    return max(ways, key=len)


def _numbered(keys: np.ndarray, first: int) -> tuple[np.ndarray, int]:
    """Numbers from ``first`` on for ``keys``, equal ones alike, and the next free number."""
    different, own = np.unique(keys, return_inverse=True)
    return own + first, first + len(different)


class Grammar:
    """The levels of a compressed sequence, laid end to end.

    ``symbols`` must begin and end with symbols that occur nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        levels, starts = [symbols.astype(np.int64)], []
        free, phase, idle = int(symbols.max()) + 1, 0, 0
        while len(levels[-1]) > 2 and idle < 8:
            now = levels[-1]
            begins = np.concatenate([[0], np.flatnonzero(now[1:] != now[:-1]) + 1])
            if len(begins) < len(now):  # blocks
                counts = np.diff(np.append(begins, len(now)))
                above, many = now[begins], np.flatnonzero(counts > 1)
                above[many], free = _numbered(above[many] * (len(now) + 1) + counts[many], free)
                levels.append(above)
                starts.append(begins)
                now = above
            pairs = _in_pairs(now, phase)
            phase += 1
            if not len(pairs):
                idle += 1
                continue
            idle = 0
            above = now.copy()
            above[pairs], free = _numbered(now[pairs] * free + now[pairs + 1], free)
            alone = np.ones(len(now), bool)
            alone[pairs + 1] = False
            levels.append(above[alone])
            starts.append(np.flatnonzero(alone))
        self.symbols = np.concatenate(levels)
        self.right, self.left = self._side(levels, starts, 1), self._side(levels, starts, -1)

    def _side(self, levels: list[np.ndarray], starts: list[np.ndarray], step: int) -> Side:
        equal = np.ones(len(self.symbols), np.int64)
        up = np.full(len(self.symbols), -1, np.int64)
        down = np.full(len(self.symbols), -1, np.int64)
        base = 0
        for i, now in enumerate(levels):
            changes = np.flatnonzero(now[1:] != now[:-1])
            place = np.arange(len(now))
            if step > 0:
                ends = np.append(changes, len(now) - 1)
                equal[base:base + len(now)] = ends[np.searchsorted(ends, place)] - place + 1
            else:
                begins = np.append(0, changes + 1)
                equal[base:base + len(now)] = place - begins[np.searchsorted(begins, place, side="right") - 1] + 1
            if i < len(starts):
                above = base + len(now) + np.arange(len(starts[i]))
                edge = starts[i] if step > 0 else np.append(starts[i][1:], len(now)) - 1
                up[base + edge] = above
                down[above] = base + edge
            base += len(now)
        return Side(equal, up, down, step)

    def matching(self, a: np.ndarray, b: np.ndarray, side: Side) -> np.ndarray:
        """How many symbols agree from places ``a`` and ``b`` (all different) on, to one side."""
        begin, a, b = a, a.copy(), b.copy()
        ended = np.zeros(len(a), np.int64)
        active = np.arange(len(a))
        while len(active):
            x, y = a[active], b[active]
            up_x, up_y = side.up[x], side.up[y]
            climb = (up_x >= 0) & (up_y >= 0) & (self.symbols[up_x] == self.symbols[up_y])
            same = ~climb & (self.symbols[x] == self.symbols[y])
            ahead = np.where(same, np.minimum(side.equal[x], side.equal[y]), 0) * side.step
            sink = ~climb & ~same
            done = sink & (side.down[x] < 0)
            ended[active[done]] = np.abs(x[done] - begin[active[done]])
            a[active] = np.where(climb, up_x, np.where(sink, side.down[x], x + ahead))
            b[active] = np.where(climb, up_y, np.where(sink, side.down[y], y + ahead))
            active = active[~done]
        return ended


def _candidates(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid places and periods where the text agrees with itself one period on.

    Texts lie in ``words`` from the longest to the shortest, each with a mark of its own after it;
    ``ends`` holds the places of the marks.
    """
    lengths = np.diff(ends, prepend=-1) - 1
    places, periods = [], []
    for q in range(1, int(lengths[0]) // LEAST_PERIODS + 1):
        least = max(LEAST_WORDS, LEAST_PERIODS * q)
        long_enough = np.searchsorted(-lengths, -least, side="right")
        if not long_enough:
            break
        at = np.arange(0, ends[long_enough - 1] - q, least - q)
        at = at[words[at] == words[at + q]]
        if len(at):  # a neighbour must agree too
            before = np.maximum(at - 1, 0)
            at = at[(words[at + 1] == words[at + 1 + q]) | (words[before] == words[before + q])]
            places.append(at)
            periods.append(np.full(len(at), q))
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.empty(0, np.int64),) * 2


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of several texts, whose word numbers lie in ``words``, ``sizes`` words each.

    Returns the text of every run and an array of its start, length and period, in this order.
    """
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= LEAST_WORDS]
    nothing = np.empty(0, np.int64), np.empty((0, 3), np.int64)
    if not len(order):
        return nothing
    firsts = np.cumsum(sizes) - sizes
    marks = int(words.max()) + 1 + np.arange(len(order) + 1)
    laid = np.concatenate([part for i, t in enumerate(order) for part in (words[firsts[t]:firsts[t] + sizes[t]], marks[i:i + 1])])
    ends = np.cumsum(sizes[order] + 1) - 1
    at, period = _candidates(laid, ends)
    if not len(at):
        return nothing
    # Only texts with a candidate are compressed.
    text = np.searchsorted(ends, at)
    used = np.unique(text)
    begins = ends - sizes[order]
    kept = np.concatenate([marks[-1:], *[laid[begins[t]:ends[t] + 1] for t in used]])
    moved = np.cumsum(sizes[order[used]] + 1) - sizes[order[used]]  # where each used text begins now
    own = np.searchsorted(used, text)
    at = at - begins[text] + moved[own]
    inside = at + period < moved[own] + sizes[order[text]]
    at, period, own = at[inside], period[inside], own[inside]
    grammar = Grammar(kept)
    start = at - grammar.matching(at - 1, at - 1 + period, grammar.left)
    end = at + period + grammar.matching(at, at + period, grammar.right)
    enough = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.stack([own, start - moved[own], end - start, period], 1)[enough]
    found = found[np.lexsort(found.T[::-1])]  # by text, start, length and period
    # A run is also met with multiples of its period; the smallest counts.
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :3] != found[:-1, :3]).any(1)
    found = found[first]
    found[:, 0] = order[used[found[:, 0]]]
    found = found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]
    return found[:, 0], found[:, 1:]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts and their number in each."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words, sizes = split.flatten(), pc.list_value_length(split).to_numpy()
    blank = pc.equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)  # texts without a word
    sizes = sizes - np.add.reduceat(np.append(blank, False), np.cumsum(sizes) - sizes) if len(sizes) else sizes
    return words.filter(pa.array(~blank)), sizes.astype(np.int64)


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of every text, and its words without the repeats."""
    words, sizes = _words(texts)
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    text, runs = find_runs(numbers, sizes)
    firsts = np.cumsum(sizes) - sizes
    repeated = np.zeros(len(numbers) + 1, np.int64)
    begin = firsts[text] + runs[:, 0]
    np.add.at(repeated, begin + runs[:, 2], 1)
    np.add.at(repeated, begin + runs[:, 1], -1)
    keep = np.cumsum(repeated)[:-1] == 0
    kept = np.concatenate([[0], np.cumsum(keep)])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    left = pa.ListArray.from_arrays(pa.array(kept[ends], pa.int32()), words.filter(pa.array(keep)))
    parts = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32()), parts)
    return listed, pc.binary_join(left, " ")


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``TEXT_AT_ONCE`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // TEXT_AT_ONCE
    cuts = np.flatnonzero(np.diff(group, prepend=-1))
    for begin, end in zip(cuts, np.append(cuts[1:], len(sizes))):
        yield batch.slice(begin, end - begin)


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``runs`` (by start, then period) and ``collapsed`` for every row of ``docs``.

    Words are separated by ASCII white space, and a run has at least four periods and six words.
    ``collapsed`` has the words, joined by one space, without those that any run contains after
    its first period.  A null or empty text has no runs and collapses to an empty one; repeated
    rows are answered as often as they occur, and an empty table gives an empty result.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _portions(batch):
                runs, collapsed = _collapse(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), runs, collapsed], [id_column, "runs", "collapsed"])

    rows = docs.select(id_column, F.col(text_column).cast("string").alias(f"_{text_column}"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(collapse, f"`{id_column}` {kind}, runs {RUNS}, collapsed string")
