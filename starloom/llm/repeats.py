"""Removing passages that repeat across a corpus, with enhanced suffix arrays.

A passage counts as repeated if it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or before in the same one.

Suffixes are sorted only at anchors.  In every window of ``length`` bytes the anchor is the
first place whose 16 bytes hash lowest, so equal windows have equal anchors, and neighbouring
windows share theirs.  Windows with one anchor travel as one stretch of text to the bucket of
the anchor's 16 bytes, where all their repeats meet.

In a bucket the suffixes that start at equal anchors are sorted, and a stack scan over the
lengths of common prefixes lists the tree of prefix intervals.  Each interval is a group of
occurrences with the same text to the right.  How its members differ to the left decides which
of them repeat an earlier one, and how far: all occurrences are compared, not just neighbours.

Equal stretches are collapsed before the shuffle and again in the bucket, so thousands of
copies of a document or passage cost one stretch per task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import input_bytes

ANCHOR = 16
TEXT_AT_ONCE = 12 << 20
BUCKET_BYTES = 2 << 20
_SPAN = "id long, tie int, start int, end int"

# A stretch: the document's order (id, tie), where it starts there, its bytes, the anchor's place in them.
Stretch = tuple[int, int, int, bytes, int]


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, last window, place of the anchor."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3
    n = len(data) - ANCHOR + 1
    words = np.array(np.ndarray(n + 8, "<u8", data + b"\0", strides=(1,)))
    value = (words[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    place, reach, wanted = np.arange(n, dtype=np.int32), 1, length - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        left = value[:-step] <= value[step:]
        value = np.where(left, value[:-step], value[step:])
        place = np.where(left, place[:-step], place[step:])
        reach += step
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return starts, np.concatenate([starts[1:], [len(place)]]) - 1, place[starts].astype(np.int64)


def stretches(order: tuple[int, int], data: bytes, length: int) -> Iterator[Stretch]:
    for first, last, anchor in zip(*(x.tolist() for x in anchors(data, length))):
        yield *order, first, data[first:last + length], anchor - first


def collapse(found: list[Stretch]) -> tuple[list[Stretch], list[tuple]]:
    """The earliest of each group of equal stretches; the others are repeats from end to end."""
    kept: dict[bytes, Stretch] = {}
    repeats = []
    for stretch in found:
        other = kept.setdefault(stretch[3], stretch)
        if other[:3] != stretch[:3]:  # else it is the same place of a document that occurs twice
            if stretch[:3] < other[:3]:
                kept[stretch[3]], stretch = stretch, other
            repeats.append((*stretch[:3], stretch[2] + len(stretch[3])))
    return list(kept.values()), repeats


def common(x: bytes, y: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(x), len(y))
    differ = int.from_bytes(x[:n], "big") ^ int.from_bytes(y[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def prefix_intervals(suffixes: list[bytes]) -> Iterator[tuple[int, list[int]]]:
    """All groups of two or more suffixes that share a longest common prefix, with its length.

    A stack holds the intervals that are open while the sorted suffixes are scanned; an
    interval ends where the common prefix with the next suffix is shorter.
    """
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    stack: list[tuple[int, int]] = []  # (prefix length, first position)
    for at in range(1, len(order) + 1):
        shared = common(suffixes[order[at - 1]], suffixes[order[at]]) if at < len(order) else -1
        first = at - 1
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            yield length, order[first:at]
        if shared >= 0 and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def longest_earlier(members: list[int], before: list[bytes], rank: list[int]) -> dict[int, int]:
    """For each member, how much text to the left it shares with an earlier one at most.

    ``before`` holds the text to the left, read backwards.  Among members sorted by it, the
    best partner is the nearest earlier one on either side.
    """
    best: dict[int, int] = {}
    by_text = sorted(members, key=before.__getitem__)
    for side in (by_text, by_text[::-1]):
        stack: list[tuple[int, int]] = []  # (rank, text shared with the entry below)
        last = None
        for i in side:
            shared = 0 if last is None else common(before[last], before[i])
            while stack and stack[-1][0] > rank[i]:
                shared = min(shared, stack.pop()[1])
            if stack:
                best[i] = max(best.get(i, 0), shared)
            stack.append((rank[i], shared))
            last = i
    return best


def bucket_repeats(found: list[Stretch], length: int) -> list[tuple]:
    """Spans (id, tie, start, end) that repeat an earlier occurrence in the same bucket."""
    found, spans = collapse(found)
    by_anchor = defaultdict(list)
    for stretch in found:
        by_anchor[stretch[3][stretch[4]:stretch[4] + ANCHOR]].append(stretch)
    for group in by_anchor.values():
        if len(group) < 2:
            continue
        group.sort(key=lambda s: s[:3])
        after = [s[3][s[4]:] for s in group]
        before = [s[3][:s[4]][::-1] for s in group]
        rank = list(range(len(group)))
        for right, members in prefix_intervals(after):
            for i, left in longest_earlier(members, before, rank).items():
                if left + right >= length:
                    doc, tie, start, _, anchor = group[i]
                    spans.append((doc, tie, start + anchor - left, start + anchor + right))
    return spans


def merged(spans: list[tuple]) -> pd.DataFrame:
    """Spans with those that touch or overlap in one document joined."""
    out: list[list] = []
    for doc, tie, start, end in sorted(spans):
        if out and out[-1][0] == doc and out[-1][1] == tie and start <= out[-1][3]:
            out[-1][3] = max(out[-1][3], end)
        else:
            out.append([doc, tie, start, end])
    return pd.DataFrame(out, columns=["id", "tie", "start", "end"]).astype(
        {"id": "int64", "tie": "int32", "start": "int32", "end": "int32"})


def _packed(found: list[Stretch]) -> bytes:
    doc, tie, start, text, anchor = zip(*found)
    head = [np.array(doc, "<i8"), np.array(tie, "<i4"), np.array(start, "<i4"),
            np.array([len(t) for t in text], "<i4"), np.array(anchor, "<i4")]
    return zstandard.compress(b"".join([len(found).to_bytes(4, "little"), *(x.tobytes() for x in head), *text]), 3)


def _unpacked(data: bytes) -> Iterator[Stretch]:
    data = zstandard.decompress(data)
    n, at, columns = int.from_bytes(data[:4], "little"), 4, []
    for kind in ("<i8", "<i4", "<i4", "<i4", "<i4"):
        columns.append(np.frombuffer(data, kind, n, at).tolist())
        at += n * int(kind[2])
    for doc, tie, start, size, anchor in zip(*columns):
        yield doc, tie, start, data[at:at + size], anchor
        at += size


def _deal(length: int, buckets: int):
    """Per task: stretches packed by bucket, and repeats found on the way (bucket -1)."""
    def flush(docs: list[tuple]) -> pd.DataFrame:
        kept, repeats = collapse([s for doc, tie, data in docs for s in stretches((doc, tie), data, length)])
        dealt = defaultdict(list)
        for stretch in kept:
            anchor = stretch[3][stretch[4]:stretch[4] + ANCHOR]
            dealt[xxhash.xxh64_intdigest(anchor) % buckets].append(stretch)
        rows = [(bucket, _packed(own)) for bucket, own in dealt.items()]
        spans = merged(repeats)
        if len(spans):
            rows.append((-1, zstandard.compress(spans.to_records(index=False).tobytes(), 3)))
        return pd.DataFrame(rows, columns=["bucket", "data"])

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            for doc, tie, text in zip(frame["id"].tolist(), frame["tie"].tolist(), frame["text"]):
                held.append((doc, tie, text.encode("utf-8", "surrogatepass")))
                size += len(held[-1][2])
                if size >= TEXT_AT_ONCE:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)

    return deal


def _solve(length: int):
    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, held = None, []
        for frame in frames:
            for number, data in zip(frame["bucket"].tolist(), frame["data"]):
                if number == -1:
                    kind = [("id", "<i8"), ("tie", "<i4"), ("start", "<i4"), ("end", "<i4")]
                    yield pd.DataFrame(np.frombuffer(zstandard.decompress(data), kind))
                    continue
                if number != bucket and held:
                    yield merged(bucket_repeats(held, length))
                    held = []
                bucket = number
                held.extend(_unpacked(data))
        if held:
            yield merged(bucket_repeats(held, length))

    return solve


def _ordered(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with a total order: by id (null first), then by text hash."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.coalesce("doc_id", F.lit(-2**63).cast("long")).alias("id"),
                       F.hash(text).alias("tie"))


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte spans of ``docs`` that repeat earlier text: ``id``, ``tie``, ``start``, ``end``."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, (input_bytes(docs) or 0) // BUCKET_BYTES)
    dealt = (_ordered(docs).select("id", "tie", "text").where(F.octet_length("text") >= length)
             .mapInPandas(_deal(length, buckets), "bucket int, data binary"))
    return (dealt.withColumn("spread", F.when(F.col("bucket") == -1, F.xxhash64("data")).otherwise(F.col("bucket")))
            .repartition(partitions, "spread").sortWithinPartitions("bucket").select("bucket", "data")
            .mapInPandas(_solve(length), _SPAN))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """What is left of every row of ``docs`` once repeated passages are removed.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining
    UTF-8 bytes joined).  Null texts are empty.  Rows without an id come before all others.
    Repeated rows (same id and text) are one document and get the same result; rows with one
    id and different texts are documents in an order of their own.
    """
    spans = (repeated_spans(docs, length).groupBy("id", "tie")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))

    @F.pandas_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, starts, ends):
            data, at, runs, parts = text.encode("utf-8", "surrogatepass"), 0, 0, []
            for start, end in zip(first, last) if first is not None else ():
                if start > at or not runs:
                    parts.append(data[at:start])
                    runs += 1
                at = max(at, end)
            parts.append(data[at:])
            kept = b"".join(parts)
            rows.append((len(data), len(data) - len(kept), runs, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = _ordered(docs).join(spans, ["id", "tie"], "left")
    return joined.select("doc_id", cut("text", F.col("spans.start"), F.col("spans.end")).alias("c")).select("doc_id", "c.*")
