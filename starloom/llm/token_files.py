"""Token ids in compressed files: interleaved range coding with shared frequencies.

Token frequencies over the whole corpus are scaled to parts of 2**20 and shared by all blocks.
A block holds the ids of whole documents and is coded by itself with an asymmetric numeral
system (rANS): token ``i`` belongs to lane ``i mod lanes``, and all lanes take a step at once in
numpy.  The coder writes backwards, so the reader goes forwards.

A block is a byte string: a header, one checkpoint per section (lane states, place in the code
words, CRC-32 of the section's ids), then the code words.  Sections are decoded on their own
from their checkpoint, and blocks share nothing but the frequencies, so reading splits freely.
Blocks are rows of Parquet files, which Spark commits as a whole, so a task that is lost and
run again leaves no half-written file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tokens import encoder, tokenizer_path
from starloom.session import workspace_dir

PARTS_LOG = 20
LOWEST = 1 << 31  # lane states stay at or above this and below 2**63
LANES = 1024
SECTION_STEPS = 256
BLOCK_TOKENS = 1 << 19
END_ID = 0
MAGIC = b"RANS"
_HEADER = struct.Struct("<4sIIII")  # magic, tokens, lanes, sections, code words


@dataclass
class Frequencies:
    """Parts of 2**20 for each id that occurs, and their running sum."""

    parts: np.ndarray
    below: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Frequencies:
        """Scale counts so that every id that occurs keeps one part and all add up."""
        counts, total = np.asarray(counts, np.float64), 1 << PARTS_LOG
        used = counts > 0
        if used.sum() > total:
            raise ValueError("more different ids than parts")
        parts = np.where(used, 1 + np.floor(counts / max(counts.sum(), 1) * (total - used.sum())), 0).astype(np.int64)
        if len(parts):
            parts[np.argmax(parts)] += total - parts.sum()
        return cls(parts.astype(np.uint64), (np.cumsum(parts) - parts).astype(np.uint64))

    def owners(self) -> np.ndarray:
        """The id that owns each part."""
        return np.repeat(np.arange(len(self.parts), dtype=np.uint32), self.parts.astype(np.int64))


def encode_block(ids: np.ndarray, freq: Frequencies) -> bytes:
    lanes = int(min(LANES, max(1, len(ids) // 64)))
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, LOWEST, np.uint64)
    words: list[np.ndarray] = []
    marks, written = [], 0
    parts, below = freq.parts[ids], freq.below[ids]
    for step in range(steps - 1, -1, -1):
        f, b = parts[step * lanes:(step + 1) * lanes], below[step * lanes:(step + 1) * lanes]
        x = state[:len(f)]
        full = x >= (f << np.uint64(63 - PARTS_LOG))
        if full.any():
            words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            written += len(words[-1])
            x[full] >>= np.uint64(32)
        times = x // f
        x[:] = (times << np.uint64(PARTS_LOG)) + (x - times * f) + b
        if step % SECTION_STEPS == 0:
            own = ids[step * lanes:(step + SECTION_STEPS) * lanes].astype("<u4")
            marks.append((written, zlib.crc32(own.tobytes()), state.astype("<u8").tobytes()))
    head = _HEADER.pack(MAGIC, len(ids), lanes, len(marks), written)
    # Words were counted from the end; a reader counts from the start.
    table = b"".join(struct.pack("<II", written - at, crc) + states for at, crc, states in reversed(marks))
    return b"".join([head, table, *(w.tobytes() for w in reversed(words))])


def decode_block(data: bytes, freq: Frequencies, owners: np.ndarray, sections: range | None = None) -> np.ndarray:
    """The ids of a block, or of some of its sections; raises ValueError if a checksum fails."""
    magic, tokens, lanes, n_sections, n_words = _HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token block")
    size = 8 + 8 * lanes
    words = np.frombuffer(data, "<u4", n_words, _HEADER.size + n_sections * size).astype(np.uint64)
    out = []
    for section in range(n_sections) if sections is None else sections:
        mark = _HEADER.size + section * size
        at, crc = struct.unpack_from("<II", data, mark)
        state = np.frombuffer(data, "<u8", lanes, mark + 8).astype(np.uint64)
        first = section * SECTION_STEPS * lanes
        last = min(tokens, first + SECTION_STEPS * lanes)
        ids = np.empty(last - first, np.uint32)
        for start in range(0, last - first, lanes):
            n = min(lanes, last - first - start)
            x = state[:n]
            part = x & np.uint64((1 << PARTS_LOG) - 1)
            found = owners[part]
            ids[start:start + n] = found
            x[:] = freq.parts[found] * (x >> np.uint64(PARTS_LOG)) + part - freq.below[found]
            low = x < LOWEST
            n_low = np.count_nonzero(low)
            if n_low:
                x[low] = (x[low] << np.uint64(32)) | words[at:at + n_low]
                at += n_low
        if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
            raise ValueError(f"checksum of section {section} fails")
        out.append(ids)
    return np.concatenate(out) if out else np.empty(0, np.uint32)


def _tokenised(docs: DataFrame, tokenizer: str, kind: str) -> DataFrame:
    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.append(x, END_ID).astype(kind).tobytes() for x in encoder(tokenizer).encode(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(ids, f"doc_id {rows.schema[0].dataType.simpleString()}, ids binary")


def _count_ids(vocabulary: int, kind: str):
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(vocabulary, np.int64)
        for frame in frames:
            for ids in (np.frombuffer(data, kind) for data in frame["ids"]):
                if len(ids) * 8 > vocabulary:
                    np.add(counts, np.bincount(ids, minlength=vocabulary), out=counts)
                else:
                    np.add.at(counts, ids, 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"id": used, "n": counts[used]})

    return count


def _blocks(freq: Frequencies, kind: str):
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block, ids, docs, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pd.DataFrame:
            known = np.array([d is not None for d in docs], bool)
            return pd.DataFrame({
                "part": [part], "block": [block], "n_tokens": [size],
                "doc_ids": [np.array([d or 0 for d in docs], "<i8").tobytes()], "known": [known.tobytes()],
                "sizes": [np.array([len(x) for x in ids], "<u4").tobytes()],
                "code": [encode_block(np.concatenate(ids), freq)]})

        for frame in frames:
            for doc, data in zip(frame["doc_id"].astype(object), frame["ids"]):
                ids.append(np.frombuffer(data, kind))
                docs.append(None if pd.isna(doc) else int(doc))
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    yield row()
                    block, ids, docs, size = block + 1, [], [], 0
        if ids:
            yield row()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> Frequencies:
    """Write the ids of all ``docs`` to ``path`` in ascending order of ``doc_id``, null first.

    Every document ends with id 0; null and empty texts have only that.  Rows with one id are
    ordered by their ids' bytes.  Texts are tokenised once, into a table beside the files, with
    two bytes an id if the vocabulary allows and four if not.
    """
    spark, tokenizer = docs.sparkSession, tokenizer or tokenizer_path("byte_bpe_50k.json")
    vocabulary = max(encoder(tokenizer).highest_id, END_ID) + 1
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    _tokenised(docs, tokenizer, kind).write.option(
        "compression", "zstd").parquet(f"{path}/ids")
    staged = spark.read.parquet(f"{path}/ids")
    counted = staged.select("ids").mapInPandas(
        _count_ids(vocabulary, kind), "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(vocabulary, np.int64)
    for row in counted.collect():  # one row per id of the vocabulary
        counts[row["id"]] = row["n"]
    freq = Frequencies.from_counts(counts)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows of one id, or of none, spread over partitions by their ids' bytes.
    (staged.repartitionByRange(partitions, "doc_id", F.substring("ids", 1, 16)).sortWithinPartitions("doc_id", "ids")
     .mapInPandas(_blocks(freq, kind), "part int, block int, n_tokens long, doc_ids binary, known binary, sizes binary, code binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    spark.createDataFrame([(int(i), int(counts[i])) for i in np.flatnonzero(counts)], "id int, n long").coalesce(
        1).write.parquet(f"{path}/frequencies")
    return freq


def _read_blocks(freq: Frequencies):
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        owners = freq.owners()
        for frame in frames:
            for row in frame.itertuples():
                ids = decode_block(row.code, freq, owners)
                sizes = np.frombuffer(row.sizes, "<u4").astype(np.int64)
                ends = np.cumsum(sizes)
                docs = pd.Series(np.frombuffer(row.doc_ids, "<i8")).astype("Int64")
                yield pd.DataFrame({
                    "doc_id": docs.where(np.frombuffer(row.known, bool)), "start": row.before + ends - sizes,
                    "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - sizes, ends)]})

    return read


def read_token_files(spark, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document) and ``ids`` (unsigned 32-bit) of all documents."""
    used = spark.read.parquet(f"{path}/frequencies").collect()  # one row per id of the vocabulary
    counts = np.zeros(max((row["id"] for row in used), default=0) + 1, np.int64)
    for row in used:
        counts[row["id"]] = row["n"]
    blocks = spark.read.parquet(f"{path}/blocks")
    order = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    return blocks.join(before, ["part", "block"]).select("before", "doc_ids", "known", "sizes", "code").mapInPandas(
        _read_blocks(Frequencies.from_counts(counts)), "doc_id long, start long, ids binary")


def new_folder(spark) -> str:
    """An unused folder for token files in the shared workspace."""
    return f"{workspace_dir(spark)}/tokens-{uuid.uuid4().hex}"
