"""SimHash near-duplicates: 64-bit fingerprints linked within a few differing bits.

Candidates come from the pigeonring principle.  A fingerprint is cut into a ring of
segments.  When two fingerprints differ in at most ``max_bits`` bits, some segment starts a
chain whose first ``l`` segments together differ in at most ``l * max_bits / segments`` bits,
for every length ``l``.  With five segments and two bits the first two segments of such a
chain must be equal, so fingerprints meet only under the value of two neighbouring segments;
longer chains are tested before the full Hamming distance.

Equal fingerprints are collapsed before the search.  A bucket of many different
fingerprints is not compared pair by pair: each fingerprint also visits all values within
half the distance, and fingerprints that share such a value are linked, which finds the same
groups in time proportional to the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components, local_labels
from starloom.session import ensure_checkpoint_dir

SEGMENTS = 5
# From this many different fingerprints in a bucket, visiting neighbours costs less than pairs.
PAIRWISE_BUCKET = 512
_ROWS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words.

    Letters A-Z are lower-cased; a text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())],
                      dtype="<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _ROWS_AT_ONCE):
        block = hashes[at:at + _ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * counts > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed long (the same 64 bits)."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return signed(text)


def _segment_bounds(segments: int) -> list[tuple[int, int]]:
    edges = [64 * i // segments for i in range(segments + 1)]
    return list(zip(edges[:-1], edges[1:]))


def _masks(segments: int, first: int, length: int) -> np.uint64:
    """Bits of ``length`` neighbouring segments from ``first`` on around the ring."""
    bounds = _segment_bounds(segments)
    mask = 0
    for i in range(length):
        low, high = bounds[(first + i) % segments]
        mask |= ((1 << (high - low)) - 1) << low
    return np.uint64(mask)


def _near(x: np.ndarray, y: np.ndarray, first: np.ndarray, max_bits: int, segments: int) -> np.ndarray:
    """Positions whose chains from segment ``first`` keep every budget, the whole ring last."""
    differ, at = x ^ y, np.arange(len(x))
    for length in range(2, segments + 1):
        masks = np.array([_masks(segments, i, length) for i in range(segments)], np.uint64)
        keep = np.bitwise_count(differ & masks[first]) <= length * max_bits // segments
        differ, first, at = differ[keep], first[keep], at[keep]
    return at


def _label_by_pairs(prints, first, bucket, labels, max_bits, segments):
    """Compare rows of a bucket with the 1st, 2nd, ... row after them, all buckets at once."""
    rows, step = np.arange(len(prints)), 1
    while True:
        rows = rows[rows + step < len(prints)]
        rows = rows[bucket[rows] == bucket[rows + step]]
        if not len(rows):
            return labels
        near = rows[_near(prints[rows], prints[rows + step], first[rows], max_bits, segments)]
        if len(near):
            labels = local_labels(len(prints), near, near + step, labels)
        step += 1


def _label_by_visits(prints, labels):
    """Link values within two bits: they share a value at most one bit away from each."""
    flips = np.concatenate([[np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)])
    for part in range(16):  # one slice of the visited values at a time bounds memory
        seen, who = [], []
        for flip in flips:
            value = prints ^ flip
            mine = np.flatnonzero((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(60)
                                  == np.uint64(part))
            seen.append(value[mine])
            who.append(mine)
        value, owner = np.concatenate(seen), np.concatenate(who)
        order = np.argsort(value, kind="stable")
        value, owner = value[order], owner[order]
        same = np.flatnonzero(value[1:] == value[:-1])
        labels = local_labels(len(prints), owner[same], owner[same + 1], labels)
    return labels


def bucket_links(first: np.ndarray, key: np.ndarray, prints: np.ndarray, max_bits: int,
                 segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near within each bucket; rows come sorted by bucket."""
    cuts = np.flatnonzero((first[1:] != first[:-1]) | (key[1:] != key[:-1])) + 1
    starts = np.concatenate([[0], cuts])
    sizes = np.diff(np.concatenate([starts, [len(prints)]]))
    bucket = np.repeat(np.arange(len(starts)), sizes)
    wide = (sizes > PAIRWISE_BUCKET) & (max_bits == 2)
    labels = np.arange(len(prints))
    few = np.flatnonzero(~wide[bucket])
    own = _label_by_pairs(prints[few], first[few], bucket[few], np.arange(len(few)), max_bits, segments)
    labels[few] = few[own]
    for start, size in zip(starts[wide], sizes[wide]):
        own = _label_by_visits(prints[start:start + size], np.arange(size))
        labels[start:start + size] = start + own
    moved = np.flatnonzero(labels != np.arange(len(prints)))
    return prints[moved], prints[labels[moved]]


def _link_buckets(max_bits: int, segments: int):
    def solve(frames: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(frames, ignore_index=True)
        a, b = bucket_links(rows["first"].to_numpy(), rows["key"].to_numpy(),
                            rows["fp"].to_numpy().view(np.uint64), max_bits, segments)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of the bucket that may go on in the next batch
        for frame in frames:
            if not len(frame):
                continue
            last = (frame["first"] == frame["first"].iloc[-1]) & (frame["key"] == frame["key"].iloc[-1])
            goes_on = bool(last.all()) and bool(held) and (
                tuple(held[-1][["first", "key"]].iloc[-1]) == tuple(frame[["first", "key"]].iloc[-1]))
            if not goes_on:
                done = [*held, frame[~last]]
                if any(map(len, done)):
                    yield solve(done)
                held = []
            held.append(frame[last])
        if held:
            yield solve(held)

    return links


def link_fingerprints(prints: DataFrame, max_bits: int, segments: int = SEGMENTS) -> DataFrame:
    """Components of different fingerprints (column ``fp``) within ``max_bits`` bits.

    Returns ``fp``, ``group`` (any member's fingerprint) for those linked with another one.
    """
    if 2 * max_bits >= segments:
        raise ValueError("segments must exceed twice max_bits, so that two neighbours are equal")
    bits = [int(_masks(segments, i, 2).view(np.int64)) for i in range(segments)]
    keys = F.array(*[F.struct(F.lit(i).alias("first"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(bits)])
    spread = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.first", "k.key")
    links = (spread.repartition("first", "key").sortWithinPartitions("first", "key")
             .mapInPandas(_link_buckets(max_bits, segments), "a long, b long"))
    return connected_components(links).select(F.col("node").alias("fp"), F.col("component").alias("group"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fp`` (signed long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``max_bits``
    bits, the row itself included.  Null and empty texts have fingerprint 0 and link like any
    other.  Rows without a ``doc_id`` are kept; their component is the smallest id they reach,
    or null when no row of their group has one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")).checkpoint()
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = firsts.join(link_fingerprints(firsts.select("fp"), max_bits), "fp", "left")
    groups = groups.withColumn("group", F.coalesce("group", "fp"))
    least = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    members = groups.join(least, "group").select("fp", "component_id")
    return prints.join(members, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate group, all columns kept.

    The row with the group's smallest ``doc_id`` stays.  Rows without an id come last, so one
    of them stays only in a group where no row has an id; of repeated rows, one stays.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    no_id = F.lit(-2**63).cast("long")
    row_key = [F.coalesce("doc_id", no_id).alias("__id"),
               F.xxhash64(F.col("doc_id").isNull(), "text").alias("__text")]
    prints = docs.select("doc_id", *row_key, fingerprint_column(F.col("text"), shingle_words).alias("fp"))
    order = F.struct(F.col("doc_id").isNull(), "__id", "__text")
    firsts = prints.groupBy("fp").agg(F.min(order).alias("first")).checkpoint()
    linked = link_fingerprints(firsts.select("fp"), max_bits)
    kept = (firsts.join(linked, "fp", "left").groupBy(F.coalesce("group", "fp").alias("group"))
            .agg(F.min("first").alias("first")).select("first.__id", "first.__text"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"), *row_key)
    others = [f"__row.`{c}`" for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    one = (rows.join(kept, ["__id", "__text"], "left_semi").groupBy("__id", "__text")
           .agg(F.min_by("__row", F.xxhash64(*others)).alias("__row")))
    return one.select("__row.*")
