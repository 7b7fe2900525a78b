"""Text quality from a byte-level convolutional network, trained and run in NumPy.

Learned filters of 8 bytes slide over the whole text in steps of 4, so chunks
overlap by half and no byte is left out.  A filter's response is a sum of one
learned weight for each byte value at each place.  A second input tells each
chunk how much of the stretch before it repeats itself at a short distance,
which no filter over single chunks can see.  Every filter keeps its strongest
response anywhere in the text, and one logistic unit combines these maxima
into a probability.  Nothing but the text's bytes enters the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH, STEP = 8, 4
#: Longest distance in bytes at which a repeated chunk counts, and the chunks over which repeats are averaged.
ECHO_REACH, ECHO_SPAN = 40, 24
#: Chunks held in memory at once; longer texts go piece by piece.
PIECE = 1 << 15


def _echo(data: np.ndarray, chunks: int) -> np.ndarray:
    """For each chunk, the share of the chunks up to it whose 8 bytes also stand up to 40 bytes earlier."""
    words = np.ndarray((len(data) - WIDTH + 1,), "<u8", data, strides=(1,))
    here = words[::STEP][:chunks].copy()
    again = np.zeros(chunks, bool)
    for lag in range(1, min(ECHO_REACH, len(words) - 1) + 1):
        first = -(-lag // STEP)
        before = words[first * STEP - lag :: STEP][: chunks - first]
        again[first:] |= here[first:] == before
    total = np.cumsum(np.concatenate((np.zeros(ECHO_SPAN), again)))
    return ((total[ECHO_SPAN:] - total[:-ECHO_SPAN]) / ECHO_SPAN).astype(np.float32)


@dataclass
class ByteConvNet:
    """Weights of the network: by place, byte value and filter; of the repeats; and of the output unit."""

    filters: np.ndarray
    echo: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def start(cls, filters: int, seed: int) -> ByteConvNet:
        draw = np.random.default_rng(seed)
        weights = draw.normal(0, 0.1, (WIDTH, 256, filters)), draw.normal(0, 0.1, filters), np.zeros(filters)
        return cls(*(x.astype(np.float32) for x in (*weights, draw.normal(0, 0.3, filters), np.zeros(1))))

    def strongest(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's largest response over the text; the bytes and the repeats at that place."""
        data = np.frombuffer(text + bytes(max(WIDTH - len(text), -len(text) % STEP)), np.uint8)
        chunks = (len(data) - WIDTH) // STEP + 1
        repeats = _echo(data, chunks)
        best = np.full(len(self.bias), -np.inf, np.float32)
        place = np.zeros(len(best), np.int64)
        for low in range(0, chunks, PIECE):
            high = min(chunks, low + PIECE)
            found = repeats[low:high, None] * self.echo
            for k in range(WIDTH):
                found += np.take(self.filters[k], data[low * STEP + k :: STEP][: high - low], axis=0)
            top = found.argmax(axis=0)
            value = found[top, np.arange(len(best))]
            place = np.where(value > best, top + low, place)
            best = np.maximum(best, value)
        return best, data[place * STEP + np.arange(WIDTH)[:, None]], repeats[place]

    def score(self, text: bytes) -> float:
        """Probability that ``text`` is of good quality."""
        best, _, _ = self.strongest(text)
        return float(1 / (1 + np.exp(-(np.tanh(best + self.bias) @ self.output + self.offset[0]).astype(np.float64))))


def train(texts: list[bytes], labels: list[int], filters: int = 16, epochs: int = 8, batch: int = 32, seed: int = 7) -> ByteConvNet:
    """Fit the network by Adam on class-balanced cross-entropy.

    Only the chunk with the strongest response passes a gradient to its filter.
    """
    net = ByteConvNet.start(filters, seed)
    weights = [net.filters, net.echo, net.bias, net.output, net.offset]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    target = np.array(labels, np.float32)
    share = np.clip(target.mean() if len(target) else 0.5, 1e-3, 1 - 1e-3)
    weight = np.where(target == 1, 0.5 / share, 0.5 / (1 - share))
    draw, step, places = np.random.default_rng(seed), 0, np.arange(filters)
    for _ in range(epochs):
        order = draw.permutation(len(texts))
        for low in range(0, len(order), batch):
            chosen = order[low : low + batch]
            slopes = [np.zeros_like(w) for w in weights]
            for i in chosen:
                best, found, repeats = net.strongest(texts[i])
                hidden = np.tanh(best + net.bias)
                guess = 1 / (1 + np.exp(-(hidden @ net.output + net.offset[0])))
                slope = np.float32((guess - target[i]) * weight[i] / len(chosen))
                inner = slope * net.output * (1 - hidden * hidden)
                slopes[0][np.arange(WIDTH)[:, None], found, places] += inner
                slopes[1] += inner * repeats
                slopes[2] += inner
                slopes[3] += slope * hidden
                slopes[4] += slope
            step += 1
            for w, slope, m, s in zip(weights, slopes, mean, square):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return net


def is_held_out(key: Column) -> Column:
    """Whether a document is kept from training: a third of all keys, by CRC-32 of the key as text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, max_bytes: int = 32_768) -> ByteConvNet:
    """Train on labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are left
    out).  At most ``max_rows`` of them are used, drawn by a hash of their key;
    texts longer than ``max_bytes`` are left out.  This bounds what reaches the
    driver.  Keys are drawn before any text is read, so texts are not shuffled.
    Of documents that share a key the smallest text counts.  Without any
    labelled row the network stays as initialised.
    """
    usable = F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))
    order = ["_draw", "doc_id", "quality"]
    known = labels.where(usable).select(F.xxhash64("doc_id").alias("_draw"), "doc_id", "quality").distinct()
    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .where(F.octet_length("text") <= max_bytes)
        .join(F.broadcast(known.orderBy(*order).limit(max_rows)), "doc_id")
        .groupBy(*order)
        .agg(F.min("text").alias("text"))
        .collect()
    )
    rows.sort(key=lambda r: [r[c] for c in order])
    return train([r["text"].encode("utf-8", "replace") for r in rows], [r["quality"] for r in rows])


def with_quality(docs: DataFrame, net: ByteConvNet, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of each whole text.

    A null text counts as empty.  An empty text has the fixed score of a chunk
    of zero bytes.  Equal texts have equal scores.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array((net.score((x.as_py() or "").encode("utf-8", "replace")) for x in texts), pa.float64())

    return docs.withColumn(name, score(F.col(text)))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document in ``root``, by a network fitted on its labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    net = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return with_quality(docs.select("doc_id", "text"), net).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
