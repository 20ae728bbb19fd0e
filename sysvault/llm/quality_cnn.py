"""A byte-level convolutional network in numpy that scores the quality of whole texts.

The text's UTF-8 bytes are read in overlapping chunks that cover all of it. Each
learned filter looks at WIDTH neighbouring bytes and adds up one weight per byte
and place. Its largest response in a chunk is kept, the chunks' responses are
averaged, and a logistic layer turns them into one probability.

The network is fitted on a bounded, balanced sample of labelled documents. Only
the text enters a score. Defined results: null and empty texts are scored as one
chunk of padding, and labels that are null are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 4
STRETCHES, STRETCH_BYTES = 32, 2048  # what training sees of a very long text; scoring reads all of it
CHUNK = 256
_PIECE = 1 << 17


@dataclass
class ByteNetwork:
    """filters: (WIDTH, 256, n); bias: (n,); weight: (n,); offset: scalar."""

    filters: np.ndarray
    bias: np.ndarray
    weight: np.ndarray
    offset: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at every place of data but the last WIDTH - 1."""
        n = data.shape[-1] - WIDTH + 1
        total = self.filters[0][data[..., :n]]
        for k in range(1, WIDTH):
            total += self.filters[k][data[..., k : k + n]]
        return total

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of good quality for each text."""
        sums = np.zeros((len(texts), len(self.bias)))
        chunks = np.array([max(1, -(-len(t) // CHUNK)) for t in texts])
        pad = bytes(WIDTH - 1)
        part, starts, owners, at = [], [], [], 0

        def pool() -> None:
            if part:
                seen = self.responses(np.frombuffer(b"".join(part), np.uint8))
                np.add.at(sums, owners, np.maximum(np.maximum.reduceat(seen, starts, axis=0) + self.bias, 0))

        for i, text in enumerate(texts):
            for begin in range(0, max(1, len(text)), _PIECE):
                piece = text[begin : begin + _PIECE + WIDTH - 1] or b"\0"
                body = min(len(piece), _PIECE)
                piece += pad[: body + WIDTH - 1 - len(piece)]
                if at + len(piece) > 2 * _PIECE:
                    pool()
                    part, starts, owners, at = [], [], [], 0
                starts += range(at, at + body, CHUNK)
                owners += [i] * -(-body // CHUNK)
                part.append(piece)
                at += len(piece)
        pool()
        return 1 / (1 + np.exp(-(sums / chunks[:, None] @ self.weight + self.offset)))


def fit(texts: list[bytes], good: np.ndarray, filters: int = 12, epochs: int = 12, chunks: int = 12, seed: int = 5) -> ByteNetwork:
    """Fit by Adam on random stretches of at most `chunks` chunks, drawn anew for every pass."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        rng.normal(0, 0.1, (WIDTH, 256, filters)).astype(np.float32), np.zeros(filters, np.float32), rng.normal(0, 0.3, filters).astype(np.float32), 0.0
    )
    params = [net.filters, net.bias, net.weight, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for epoch in range(epochs):
        rate = 0.02 * (1 - epoch / epochs) + 0.001
        for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 48)):
            data, owner = [], []
            for i, row in enumerate(rows):
                begin = int(rng.integers(0, max(1, len(texts[row]) - CHUNK * chunks + 1)))
                text = texts[row][begin : begin + CHUNK * chunks]
                for c in range(0, max(1, len(text)), CHUNK):
                    data.append(text[c : c + CHUNK + WIDTH - 1].ljust(CHUNK + WIDTH - 1, b"\0"))
                    owner.append(i)
            data = np.frombuffer(b"".join(data), np.uint8).reshape(-1, CHUNK + WIDTH - 1)
            owner = np.array(owner)
            seen = net.responses(data)
            where = seen.argmax(axis=1)
            top = np.take_along_axis(seen, where[:, None, :], 1)[:, 0] + net.bias
            share = 1 / np.bincount(owner)[owner][:, None]
            pooled = np.zeros((len(rows), filters))
            np.add.at(pooled, owner, np.maximum(top, 0) * share)
            p = 1 / (1 + np.exp(-(pooled @ net.weight + params[3][0])))
            error = (p - good[rows]) / len(rows)
            back = (error[owner][:, None] * share * net.weight * (top > 0)).astype(np.float32)
            slopes = [np.zeros_like(net.filters), back.sum(0), pooled.T @ error + 1e-4 * net.weight, np.array([error.sum()])]
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (np.take_along_axis(data, where + k, 1), np.arange(filters)[None, :]), back)
            step += 1
            for q, g, (m, v) in zip(params, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                q -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            net.offset = float(params[3][0])
    return net


def _stretches(text: Column) -> Column:
    """The whole text up to STRETCHES x STRETCH_BYTES bytes; of a longer one, STRETCHES stretches spread evenly from its start to its end."""
    size = F.octet_length(text)
    starts = [1 + F.floor((size - STRETCH_BYTES) * i / (STRETCHES - 1)).cast("int") for i in range(STRETCHES)]
    spread = F.concat(*[F.substring(text, at, F.lit(STRETCH_BYTES)) for at in starts])
    return F.when(size <= STRETCHES * STRETCH_BYTES, text).otherwise(spread)


def training_sample(docs: DataFrame, labels: DataFrame, allowed: Column, per_label: int, id_col: str, text_col: str, label_col: str) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of at most per_label documents of either label, chosen by id hash."""
    spark = docs.sparkSession
    chosen = []
    for value in (0, 1):
        some = labels.where((F.col(label_col) == value) & allowed).select(F.col(id_col).cast("long").alias("id")).distinct()
        chosen += [(r["id"], value) for r in some.orderBy(F.xxhash64("id"), "id").limit(per_label).collect()]
    picked = F.broadcast(spark.createDataFrame(chosen, "id long, label int"))
    text = _stretches(F.col(text_col).cast("binary"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).join(picked, "id").where("text is not null").collect()
    rows.sort(key=lambda r: (r["id"], r["text"]))
    return [bytes(r["text"]) for r in rows], np.array([r["label"] for r in rows], float)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", per_label: int = 1500
) -> DataFrame:
    """doc_id, held_out, score, predicted for every row of docs.

    A third of all ids (crc32 of the id's digits, modulo 3, is 1) is held out:
    their labels are never learned from, so they can measure the scores.
    per_label bounds the training sample.
    """
    held_out = F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1
    texts, good = training_sample(docs, labels, ~held_out, per_label, id_col, text_col, label_col)
    net = fit(texts, good) if len(set(good)) == 2 else ByteNetwork(np.zeros((WIDTH, 256, 1), np.float32), np.zeros(1), np.zeros(1), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for i in range(0, batch.num_rows, 256):
                scores.append(net.score([t or b"" for t in batch.column(2).slice(i, 256).to_pylist()]))
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")
