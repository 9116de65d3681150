"""Packing documents into training sequences by minimum bin slack.

Only lengths matter to packing, and there are at most as many lengths as a sequence has
places.  So the packing is planned from the histogram of lengths, whatever the corpus size:
the longest length left opens a sequence, a bitset subset-sum search over the lengths left
finds the fullest feasible completion, and that combination is used as often as its lengths
last.  Pieces then look up their place by their length and their number among pieces of that
length, which is counted in ranges and never by one task.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tokens import encoder, tokenizer_path
from starloom.session import ensure_checkpoint_dir

CAPACITY = 2048
END_ID = 0
NUMBERED_TOGETHER = 20_000


def fullest(capacity: int, counts: dict[int, int]) -> dict[int, int]:
    """The lengths, with multiplicities, whose sum comes nearest to ``capacity`` from below.

    Bit ``s`` of a bitset says that sum ``s`` can be reached.  Longer lengths are added first,
    and the search ends once the capacity is met, so short pieces are kept for later.
    """
    mask = (1 << (capacity + 1)) - 1
    reached, trail = 1, []
    for length in sorted((x for x, n in counts.items() if n > 0 and x <= capacity), reverse=True):
        left, take = min(counts[length], capacity // length), 1
        while left > 0:
            take = min(take, left)
            trail.append((length, take, reached))
            reached |= (reached << (length * take)) & mask
            left, take = left - take, take * 2
        if reached >> capacity:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, take, before in reversed(trail):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


@dataclass
class PackingPlan:
    """Places for pieces by length and number; one entry per length and combination."""

    length: np.ndarray
    first: np.ndarray  # number of the entry's first piece among those of its length
    per_sequence: np.ndarray
    sequence: np.ndarray  # first sequence of the combination
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        span = np.int64(1) << 44
        entry = np.searchsorted(self.length * span + self.first, length * span + number, side="right") - 1
        ahead = number - self.first[entry]
        sequence = self.sequence[entry] + ahead // self.per_sequence[entry]
        return sequence, self.offset[entry] + ahead % self.per_sequence[entry] * length


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> PackingPlan:
    """Plan sequences for ``histogram`` (pieces by length, none above ``capacity``)."""
    left = {length: n for length, n in histogram.items() if n > 0}
    used = dict.fromkeys(left, 0)
    rows, sequences = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(capacity - longest, left)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[x] // n for x, n in chosen.items()), 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], n, sequences, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequences += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return PackingPlan(*table.T, sequences)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every document's pieces.

    Every text ends with id 0, so null and empty texts are one piece of length 1.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = array("q"), [array(kind) for kind in "iqiq"]
            for row, ids in enumerate(encoder(tokenizer).encode(batch.column(1))):
                data = ids.tobytes() + END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    own = data[at:at + 4 * capacity]
                    rows.append(row)
                    for column, value in zip(found, (piece, at // 4, len(own) // 4, zlib.crc32(own))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.array(rows, np.int64))), *[pa.array(np.array(c)) for c in found]],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(pieces, f"doc_id {rows.schema[0].dataType.simpleString()}, piece int, start long, "
                                   "length int, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """A row per piece of every document with its place: ``sequence_id`` and ``offset``.

    Documents longer than ``capacity`` tokens are cut, others stay whole.  Repeated rows are
    packed as often as they occur.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tokenizer = tokenizer or tokenizer_path("word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer, capacity).checkpoint()
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_packing(histogram, capacity)
    parts = max(1, sum(histogram.values()) // NUMBERED_TOGETHER)
    pieces = pieces.withColumn("__part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    earlier = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = (pieces.groupBy("length", "__part").agg(F.count(F.lit(1)).alias("__n"))
              .select("length", "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    own = Window.partitionBy("length", "__part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("__own", F.row_number().over(own) - 1)
                .join(before, ["length", "__part"])
                .withColumn("__number", F.col("__before") + F.col("__own")))

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(lengths.to_numpy(np.int64), numbers.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (numbered.withColumn("__place", place("length", "__number"))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    "__place.sequence_id", "__place.offset"))
