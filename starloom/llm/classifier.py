"""Quality classifier: a byte-level convolutional network in numpy.

Every byte of a text becomes one of 16 states: its kind (lower case, upper case, digit, space,
line end, sentence punctuation, other symbol, part of a non-ASCII character) and whether the
bytes that follow repeat others just before.  Learned filters look at four neighbouring
states.  Their responses are averaged over overlapping chunks that cover the whole document,
the strongest chunk counts for each filter, and a logistic unit combines the filters.

Four states fit into 16 bits, so a filter bank is a table with one row per combination and
scoring a byte is one look-up.  Training runs on a bounded sample of labelled documents;
scoring runs where the documents are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = 8
WIDTH = 4
STATES = 16
HOP = 128  # chunks are two hops long and overlap by one
MAX_TRAINING_DOCS = 3_000
MAX_TRAINING_BYTES = 1 << 16  # longer texts are left out of training, never of scoring
REPEAT_LAGS = range(3, 25)
_BYTES_AT_ONCE = 1 << 20


def _kinds() -> np.ndarray:
    kind = np.full(256, 6, np.uint8)
    kind[ord("a"):ord("z") + 1] = 0
    kind[ord("A"):ord("Z") + 1] = 1
    kind[ord("0"):ord("9") + 1] = 2
    kind[list(b" \t")] = 3
    kind[list(b"\n\r\v\f")] = 4
    kind[list(b".,;:'\"?()-")] = 5
    kind[128:] = 7
    return kind


_KIND = _kinds()


def state_codes(text: str | None) -> np.ndarray:
    """One 16-bit code for every place where a filter fits; short texts are padded."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw + b" " * max(0, WIDTH - len(raw)), np.uint8)
    states = _KIND[data]
    if len(data) >= 8:
        grams = np.array(np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,)))
        repeats = np.zeros(len(grams), bool)
        for lag in REPEAT_LAGS:
            if lag < len(grams):
                repeats[lag:] |= grams[lag:] == grams[:-lag]
        states[:len(grams)] |= repeats.view(np.uint8) << 3
    codes = states[:-3].astype(np.uint16)
    for i in range(1, WIDTH):
        codes |= states[i:len(states) - 3 + i].astype(np.uint16) << (4 * i)
    return codes


def _chunk_means(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Mean response of every filter in every chunk, one column per filter."""
    hops = -(-len(codes) // HOP)
    sums = np.empty((hops, len(table)), np.float32)
    for at in range(0, len(codes), _BYTES_AT_ONCE):
        part = codes[at:at + _BYTES_AT_ONCE]
        whole = len(part) // HOP * HOP
        for f, responses in enumerate(table):
            found = responses[part]
            own = sums[at // HOP:, f]
            own[:whole // HOP] = found[:whole].reshape(-1, HOP).sum(axis=1)
            if whole < len(part):
                own[whole // HOP] = found[whole:].sum()
    sizes = np.full(hops, HOP, np.float32)
    sizes[-1] = len(codes) - HOP * (hops - 1)
    if hops > 1:
        sums, sizes = sums[1:] + sums[:-1], sizes[1:] + sizes[:-1]
    return sums / sizes[:, None]


@dataclass
class ByteNetwork:
    """Filter weights by place and state, and the unit that combines the filters."""

    filters: np.ndarray  # (WIDTH, STATES, FILTERS)
    bias: np.ndarray
    combine: np.ndarray
    offset: float = 0.0

    def table(self) -> np.ndarray:
        """Responses of every filter (row) to every combination of four states."""
        total = self.bias.astype(np.float32).reshape([-1] + [1] * WIDTH)
        for place in reversed(range(WIDTH)):
            shape = [len(self.bias)] + [1] * WIDTH
            shape[WIDTH - place] = STATES
            total = total + self.filters[place].T.astype(np.float32).reshape(shape)
        return np.ascontiguousarray(np.maximum(total, 0).reshape(len(self.bias), -1))

    def score(self, text: str | None, table: np.ndarray) -> float:
        strongest = _chunk_means(table, state_codes(text)).max(axis=0)
        return float(1 / (1 + np.exp(-np.clip(strongest @ self.combine + self.offset, -30, 30))))


def untrained(seed: int = 0) -> ByteNetwork:
    """Random filters and an indifferent unit: every text scores 0.5."""
    rng = np.random.default_rng(seed)
    return ByteNetwork(rng.normal(0, 0.5, (WIDTH, STATES, FILTERS)), np.full(FILTERS, 0.1), np.zeros(FILTERS))


def train(texts: list[str | None], labels: list[int], seed: int = 0, steps: int = 250,
          batch: int = 32, rate: float = 0.03, decay: float = 1e-4) -> ByteNetwork:
    """Fit the network by Adam on small batches; half of each batch comes from either label.

    With one label only, or no rows, the untrained network is returned.
    """
    network, wanted = untrained(seed), np.asarray(labels, np.float64)
    by_label = [np.flatnonzero(wanted == k) for k in (0, 1)]
    if not all(map(len, by_label)):
        return network
    rng = np.random.default_rng(seed)
    network.combine = rng.normal(0, 0.5, FILTERS)
    codes = [state_codes(t) for t in texts]
    values = [network.filters, network.bias, network.combine, np.zeros(1)]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1):
        network.offset = float(values[3][0])
        table = network.table()
        to_table = np.zeros_like(table)
        to_combine, to_offset = np.zeros(FILTERS), 0.0
        for i in np.concatenate([rng.choice(own, batch // 2) for own in by_label]):
            means = _chunk_means(table, codes[i])
            best = means.argmax(axis=0)
            strongest = means[best, np.arange(FILTERS)]
            error = 1 / (1 + np.exp(-np.clip(strongest @ network.combine + network.offset, -30, 30))) - wanted[i]
            to_combine += error * strongest
            to_offset += error
            for f in range(FILTERS):
                chunk = codes[i][best[f] * HOP:(best[f] + 2) * HOP]
                np.add.at(to_table[f], chunk, error * network.combine[f] / len(chunk))
        to_table[table <= 0] = 0
        cube = to_table.reshape(FILTERS, *[STATES] * WIDTH)
        to_filters = np.stack([cube.sum(axis=tuple(a for a in range(1, WIDTH + 1) if a != WIDTH - place)).T
                               for place in range(WIDTH)])
        slopes = [to_filters, to_table.sum(axis=1), to_combine, np.array([to_offset])]
        for value, slope, m, v in zip(values, slopes, first, second):
            slope = slope / batch + decay * value
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    network.offset = float(values[3][0])
    return network


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept from training: a third of all, by id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> ByteNetwork:
    """Train on at most ``max_docs`` labelled documents, drawn by a hash of their id.

    Held-out documents, rows without a label and texts over ``MAX_TRAINING_BYTES`` are not
    drawn.  The driver sees only this sample.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = (known.select("doc_id", F.col("quality").alias("__label")).distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "__label").limit(max_docs))
    rows = (docs.select("doc_id", "text").where(F.octet_length(F.coalesce("text", F.lit(""))) <= MAX_TRAINING_BYTES)
            .join(F.broadcast(drawn), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"), "__label").limit(max_docs).toPandas())
    return train(rows["text"].tolist(), rows["__label"].tolist())


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Probability that a text is of quality 1; null is scored as an empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        table = network.table()
        return pd.Series([network.score(t, table) for t in texts], dtype=float)

    return score(text)


def keep_good(docs: DataFrame, network: ByteNetwork, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, all columns kept."""
    return docs.where(quality_score(F.col("text"), network) >= least)
