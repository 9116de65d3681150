"""Near-duplicate vectors by cosine, from int8 tile products with exact error bounds.

Unit vectors are rounded to int8 with a scale of their own.  The length of what rounding
removed bounds the error of any product, so a tile of approximate cosines tells which pairs
surely reach the threshold and which surely do not.  Only the pairs between are computed again
in double precision.

Vectors are sorted into tiles of nearby ones.  Two tiles are multiplied only if the angle
between their centres, less both radii, leaves room for a pair above the threshold; that bound
is exact, so no link is lost, and on clustered data most pairs of tiles fall away.  Tiles that
lie near each other form blocks, and a task multiplies all tiles of two blocks: a tile is sent
once per block near it, not once per tile.  A task never lists its pairs: it returns link counts
and a spanning set of links per vector.
Equal vectors are collapsed into one with a count first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components, local_labels
from starloom.session import ensure_checkpoint_dir

TILE_ROWS = 4_096
BLOCK_BYTES = 32 << 20  # vectors of one block in double precision; a task holds two blocks
LEAST_BLOCKS = 4  # few tiles still make several tasks
_SLACK = 1e-9  # covers rounding in the double-precision bounds themselves


def unit_rows(raw: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow or underflow."""
    scaled = raw.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values, the scale of each row, and the length of each row's rounding error."""
    scale = np.abs(units).max(axis=1) / 127
    values = np.rint(units / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(units - values * scale[:, None], axis=1)
    return values, scale, error


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float, within: bool = False
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of unit rows of ``x`` and ``y`` with cosine at or above ``threshold``.

    ``within`` says that ``y`` is ``x``; each pair is then found once.
    """
    (a, sa, ea), (b, sb, eb) = quantise(x), quantise(y)
    # Products of int8 values are whole numbers that float32 holds exactly up to 2**24.
    near = np.zeros((len(a), len(b)), np.float32 if a.shape[1] <= 1024 else np.float64)
    np.matmul(a.astype(near.dtype), b.astype(near.dtype).T, out=near)
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, with |x'| <= 1 + |x - x'|.
    bound = ea[:, None] + (1 + ea[:, None]) * eb[None, :].max() + _SLACK
    floor = (threshold - bound) / sa[:, None]
    i, j = np.nonzero(near * sb.astype(near.dtype)[None, :] >= (floor - 1e-5 * np.abs(floor)).astype(near.dtype))
    if within:
        i, j = i[i < j], j[i < j]
    approx = near[i, j] * sa[i] * sb[j]
    sure = approx - (ea[i] + (1 + ea[i]) * eb[j] + _SLACK) >= threshold
    open_pairs = np.flatnonzero(~sure)
    for at in range(0, len(open_pairs), 1 << 18):
        part = open_pairs[at:at + (1 << 18)]
        sure[part] = np.einsum("ij,ij->i", x[i[part]], y[j[part]]) >= threshold
    return i[sure], j[sure]


def _tile(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = frame.sort_values("id")
    return (rows["id"].to_numpy(), rows["copies"].to_numpy(),
            unit_rows(np.stack(rows["v"].to_numpy())))


def _multiply(near, threshold: float):
    """Links between the near tiles of two blocks, as counts and spanning links.

    ``near(i, js)`` tells which tiles ``js`` may hold a link with tile ``i``.  Every product is
    reduced at once, so a group holds its vectors and one product, however many links there are.
    """
    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        parts = {key: _tile(part) for key, part in frame.groupby(["block", "at"])}
        ids = np.concatenate([part[0] for part in parts.values()])
        starts = dict(zip(parts, np.cumsum([0] + [len(part[0]) for part in parts.values()])))
        blocks = sorted({block for block, _ in parts})
        counts, labels = np.zeros(len(ids), np.int64), None
        for key in (k for k in parts if k[0] == blocks[0]):
            # Blocks are runs of tiles, so every tile of the later block comes after these.
            others = [k for k in parts if k[0] == blocks[-1] and k[1] >= key[1]]
            for other in (k for k, open_ in zip(others, near(key[1], [k[1] for k in others])) if open_):
                (_, copies, x), (_, other_copies, y) = parts[key], parts[other]
                i, j = linked_pairs(x, y, threshold, within=key == other)
                if len(i):
                    at, to = starts[key], starts[other]
                    counts[at:at + len(x)] += np.bincount(i, other_copies[j], len(x)).astype(np.int64)
                    counts[to:to + len(y)] += np.bincount(j, copies[i], len(y)).astype(np.int64)
                    labels = local_labels(len(ids), i + at, j + to, labels)
        linked = np.flatnonzero(counts)
        to = ids[labels[linked]] if len(linked) else ids[linked]
        return pd.DataFrame({"id": ids[linked], "n": counts[linked], "to": to})

    return solve


def _nearest_centre(centres: np.ndarray):
    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                cosines = unit_rows(np.stack(frame["v"].to_numpy())) @ centres.T
                yield frame.assign(centre=cosines.argmax(axis=1).astype(np.int64),
                                   angle=np.arccos(np.clip(cosines.max(axis=1), -1, 1)))

    return assign


def _chain(between: np.ndarray) -> np.ndarray:
    """The place of every centre in a walk that always goes on to the nearest one left."""
    place, at = np.full(len(between), -1), 0
    for step in range(len(between)):
        place[at] = step
        at = int(np.where(place < 0, between[at], np.inf).argmin())
    return place


def _near_tiles(tiles: pd.DataFrame, between: np.ndarray, threshold: float):
    """A test whether tile ``i`` and each of tiles ``js`` may hold a link; ``i`` itself may."""
    limit = np.arccos(threshold) + 1e-6
    centre, radius = tiles["centre"].to_numpy(), tiles["radius"].to_numpy()

    def near(i: int, js) -> np.ndarray:
        js = np.asarray(js, np.int64)
        return (between[centre[i], centre[js]] - radius[js] - radius[i] <= limit) | (js == i)

    return near


def _pairs_of_blocks(tiles: np.ndarray, near, block_tiles: int):
    """For numbers of blocks, the tiles they bring into pairs with later blocks and themselves."""
    blocks = -(-len(tiles) // block_tiles)

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first in (i for frame in frames for i in frame["id"].tolist()):
            start = first * block_tiles
            mine = np.arange(start, min(start + block_tiles, len(tiles)))
            later = np.arange(start, len(tiles))
            open_ = np.stack([near(i, later) for i in mine])
            theirs = later[open_.any(axis=0) & (later > mine[-1])]
            partners = later // block_tiles
            found = [(mine, np.full(len(mine), first)), (theirs, theirs // block_tiles)]
            for i, row in zip(mine, open_):
                seconds = np.unique(partners[row & (partners > first)])
                found.append((np.full(len(seconds), i), seconds))
            at, second = (np.concatenate(c) for c in zip(*found))
            yield pd.DataFrame({"tile": tiles[at], "at": at, "block": at // block_tiles,
                                "pair": first * blocks + second})

    return pairs


def link_vectors(vectors: DataFrame, threshold: float = 0.95, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors``.

    ``n_links`` counts the other rows with cosine at or above ``threshold``; ``component_id``
    is the smallest ``vec_id`` reachable over links, the row itself included.  Rows whose
    ``embedding`` is null, empty, all zero, or holds a null or non-finite component link with
    nothing; vectors of different lengths never link.  Repeated rows count as rows of their own.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    v = F.col("embedding")
    # A null component makes the test null, which is not true.
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(v, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, v).alias("v"))
    element = vectors.schema["embedding"].dataType.elementType
    # Adding 0.0 makes -0.0 equal to 0.0.
    rows = rows.withColumn("v", F.transform("v", lambda x: x + F.lit(0).cast(element)))
    same = (rows.where(F.col("v").isNotNull()).groupBy("v")
            .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
            .select(F.xxhash64("v", "first").alias("id"), "v", "first", "copies").checkpoint())
    widths = [r[0] for r in same.select(F.size("v")).distinct().collect()]
    found = None
    for width in widths:
        part = _link_width(same.where(F.size("v") == width), threshold, tile_rows)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = found.checkpoint()
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    members = (same.join(counts, "id", "left").join(groups, same["id"] == groups["node"], "left")
               .withColumn("group", F.coalesce("component", "id")))
    least = members.groupBy("group").agg(F.min("first").alias("component_id"))
    members = members.join(least, "group").select(
        F.col("v").alias("__v"), "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.join(members, rows["v"] == members["__v"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("__v").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
                    .alias("component_id")))


def _link_width(same: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Links among different vectors of one length: ``id``, ``n`` (linked rows), ``to``."""
    spark = same.sparkSession
    total = same.count()
    wanted = max(1, round((total / tile_rows) ** 0.5))
    drawn = same.orderBy("id").limit(wanted).toPandas()
    centres = unit_rows(np.stack(drawn["v"].to_numpy()))
    placed = same.select("id", "v", "copies").mapInPandas(
        _nearest_centre(centres),
        f"id long, v {same.schema['v'].dataType.simpleString()}, copies long, centre long, angle double")
    sizes = F.broadcast(placed.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / tile_rows).alias("cuts")))
    tiled = (placed.join(sizes, "centre")  # one row per centre
             .withColumn("tile", F.xxhash64("centre", F.pmod("id", "cuts"))).checkpoint())
    tiles = tiled.groupBy("tile").agg(F.first("centre").alias("centre"), F.max("angle").alias("radius")).toPandas()
    between = np.arccos(np.clip(centres @ centres.T, -1, 1))
    tiles = tiles.assign(place=_chain(between)[tiles["centre"]]).sort_values(["place", "tile"], ignore_index=True)
    near = _near_tiles(tiles, between, threshold)
    fitting = BLOCK_BYTES // (8 * tile_rows * centres.shape[1])
    block_tiles = max(1, min(fitting, -(-len(tiles) // LEAST_BLOCKS)))
    # Pairs can grow with the square of the blocks, so tasks list them.
    pairs = spark.range(-(-len(tiles) // block_tiles)).mapInPandas(
        _pairs_of_blocks(tiles["tile"].to_numpy(), near, block_tiles), "tile long, at long, block long, pair long")
    return (tiled.select("id", "v", "copies", "tile").join(pairs, "tile")
            .groupBy("pair").applyInPandas(_multiply(near, threshold), "id long, n long, to long"))
