"""Language identification with a bidirectional gated recurrent network over bytes.

A text is read in segments of 128 bytes.  Two recurrent layers, one in each
direction, give every position a probability for each language; the mean over
all positions is the document's.  The network is trained in numpy by
backpropagation through time on a bounded sample of labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspread.llm.bytetext import blocks, string_bytes

SEGMENT = 128
TRAINED = 64
UNKNOWN = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Gated recurrent layers in both directions with a softmax over ``labels`` at every position.

    Arrays carry the direction first: ``inputs`` [2, 256, 3H] (what each byte adds
    to update gate, reset gate and candidate), ``state`` [2, H, 3H], ``out`` [2H, K].
    """

    def __init__(self, labels: list[str], hidden: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        self.weights = {
            "inputs": rng.normal(0, 0.3, (2, 256, 3 * hidden)).astype("f4"),
            "state": rng.normal(0, hidden**-0.5, (2, hidden, 3 * hidden)).astype("f4"),
            "out": rng.normal(0, hidden**-0.5, (2 * hidden, len(labels))).astype("f4"),
            "bias": np.zeros(len(labels), "f4"),
        }

    def gradients(self, segments: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all positions and its gradients; ``segments`` [B, T] bytes, zero after a text's end."""
        w, h_size = self.weights, self.hidden
        size, steps = segments.shape
        read = np.stack([segments.T, segments.T[::-1]])
        h = np.zeros((2, size, h_size), "f4")
        kept, states = [], np.empty((steps, 2, size, h_size), "f4")
        for t in range(steps):
            a = np.stack([w["inputs"][d][read[d, t]] for d in (0, 1)])
            g = h @ w["state"]
            z, r = sigmoid(a[..., :h_size] + g[..., :h_size]), sigmoid(a[..., h_size : 2 * h_size] + g[..., h_size : 2 * h_size])
            c = np.tanh(a[..., 2 * h_size :] + r * g[..., 2 * h_size :])
            kept.append((h, z, r, c, g[..., 2 * h_size :]))
            h = states[t] = c + z * (h - c)
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        logits = both @ w["out"] + w["bias"]
        logits -= logits.max(axis=2, keepdims=True)
        p = np.exp(logits)
        p /= p.sum(axis=2, keepdims=True)
        mask = (segments.T > 0).astype("f4")
        total = max(1.0, mask.sum())
        loss = -(np.log(p[:, np.arange(size), labels] + 1e-9) * mask).sum() / total
        p[:, np.arange(size), labels] -= 1
        p *= (mask / total)[..., None]
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"] = np.einsum("tbh,tbk->hk", both, p, optimize=True)
        grads["bias"] = p.sum(axis=(0, 1))
        back = p @ w["out"].T
        dh = np.zeros((2, size, h_size), "f4")
        for t in range(steps - 1, -1, -1):
            dh = dh + np.stack([back[t, :, :h_size], back[steps - 1 - t, :, h_size:]])
            h, z, r, c, g = kept[t]
            dc = dh * (1 - z) * (1 - c * c)
            dz = dh * (h - c) * z * (1 - z)
            dr = dc * g * r * (1 - r)
            da = np.concatenate([dz, dr, dc], axis=2)
            dg = np.concatenate([dz, dr, dc * r], axis=2)
            for d in (0, 1):
                np.add.at(grads["inputs"][d], read[d, t], da[d])
            grads["state"] += h.transpose(0, 2, 1) @ dg
            dh = dh * z + dg @ w["state"].transpose(0, 2, 1)
        return float(loss), grads

    def train(self, segments: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 128, rate: float = 0.02) -> None:
        """Adam steps on batches that hold every label equally often."""
        rng = np.random.default_rng(11)
        rows = [np.flatnonzero(labels == k) for k in range(len(self.labels))]
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = np.concatenate([rng.choice(r, batch // len(rows) + 1) for r in rows])
            _, grads = self.gradients(segments[pick], labels[pick])
            norm = max(1.0, float(np.sqrt(sum((g * g).sum() for g in grads.values()))))
            now = rate * (1 - step / (steps + 1))
            for k, g in grads.items():
                g = g / norm
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= now * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)

    def positions(self, segments: np.ndarray) -> np.ndarray:
        """Probabilities [T, B, K] for every position of ``segments`` [T, B]."""
        size, steps, h_size = segments.shape[1], segments.shape[0], self.hidden
        w = self.weights
        logits = np.empty((steps, size, len(self.labels)), "f4")
        logits[:] = w["bias"]
        for d in (0, 1):
            # sigmoid(x) is (tanh(x / 2) + 1) / 2: halving the gates' weights leaves one tanh for each
            halves = np.repeat(np.array([0.5, 0.5, 1], "f4"), h_size)
            inputs = [np.ascontiguousarray(x) for x in np.split(w["inputs"][d] * halves, 3, axis=1)]
            state = [np.ascontiguousarray(x) for x in np.split(w["state"][d] * halves, 3, axis=1)]
            out = w["out"][d * h_size : (d + 1) * h_size]
            h = np.zeros((size, h_size), "f4")
            z, r, c, g = (np.empty_like(h) for _ in range(4))
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                read = segments[t]
                for gate, k in ((z, 0), (r, 1)):
                    np.take(inputs[k], read, axis=0, out=gate, mode="clip")
                    np.matmul(h, state[k], out=g)
                    gate += g
                    np.tanh(gate, out=gate)
                    gate += 1
                    gate *= 0.5
                np.take(inputs[2], read, axis=0, out=c, mode="clip")
                np.matmul(h, state[2], out=g)
                g *= r
                c += g
                np.tanh(c, out=c)
                h -= c
                h *= z
                h += c
                logits[t] += h @ out
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=2, keepdims=True)
        return logits

    def documents(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Mean probabilities [documents, K] over all bytes of each text; texts without bytes have zeros."""
        sizes = np.diff(starts)
        parts = -(-sizes // SEGMENT)
        first = np.cumsum(parts) - parts
        owner = np.repeat(np.arange(len(sizes)), parts)
        begin = starts[owner] + (np.arange(len(owner)) - first[owner]) * SEGMENT
        length = np.minimum(starts[owner + 1] - begin, SEGMENT)
        sums = np.zeros((len(sizes), len(self.labels)))
        for a in range(0, len(owner), 1024):
            at, own = begin[a : a + 1024] + np.arange(SEGMENT)[:, None], length[a : a + 1024]
            inside = np.arange(SEGMENT)[:, None] < own
            read = np.where(inside, data[np.minimum(at, len(data) - 1)], 0)
            found = np.einsum("tbk,tb->bk", self.positions(read), inside.astype("f4"))
            np.add.at(sums, owner[a : a + 1024], found)
        return sums / np.maximum(sizes, 1)[:, None]


def training_segments(labelled: DataFrame, per_label: int = 1500) -> tuple[list[str], np.ndarray, np.ndarray]:
    """About ``per_label`` segments for each language from anywhere in its texts: labels, bytes [N, T], label numbers.

    Rows are chosen by a hash of doc_id and text, so that a corpus of any size gives a
    sample of the same size.
    """
    rows = labelled.filter("text is not null and lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return [], np.zeros((0, TRAINED), np.uint8), np.zeros(0, np.int64)
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_label / 4 / n)]), F.col("lang"))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share * (1 << 20)
    place = F.pmod(F.xxhash64("doc_id", "k"), F.greatest(F.length("text") - TRAINED + 1, F.lit(1)))
    cut = rows.filter(drawn).withColumn("k", F.explode(F.array(*map(F.lit, range(4))))).select("lang", F.substring("text", (place + 1).cast("int"), F.lit(TRAINED)).alias("part"))
    found = sorted(cut.collect())
    labels = sorted({r["lang"] for r in found})
    segments = np.zeros((len(found), TRAINED), np.uint8)
    for i, r in enumerate(found):
        part = np.frombuffer(r["part"].encode()[:TRAINED], np.uint8)
        segments[i, : len(part)] = part
    return labels, segments, np.array([labels.index(r["lang"]) for r in found], np.int64)


def train_languages(labelled: DataFrame, per_label: int = 1500, steps: int = 300) -> ByteNetwork:
    """A network for the languages of ``labelled`` (``doc_id``, ``text``, ``lang``)."""
    labels, segments, numbers = training_segments(labelled, per_label)
    network = ByteNetwork(labels)
    if labels:
        network.train(segments, numbers, steps)
    return network


def _predictions(network: ByteNetwork, texts: pa.Array) -> Iterator[tuple[int, int, list[str], np.ndarray]]:
    """For ranges of texts: first, last, languages and scores."""
    data, starts = string_bytes(texts)
    for i, j in blocks(starts):
        names, scores = [UNKNOWN] * (j - i), np.zeros(j - i)
        if network.labels:
            means = network.documents(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
            best = means.argmax(axis=1)
            for k, text in enumerate(texts.slice(i, j - i)):
                if text.is_valid and any(map(str.isalpha, text.as_py())):
                    names[k], scores[k] = network.labels[best[k]], min(1.0, means[k, best[k]])
        yield i, j, names, scores


def predict_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the mean probability of that language) of every row.

    Texts that are null or have no letter are ``und`` with score 0, as is
    everything if the network has learned no language.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, names, scores in _predictions(network, batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")


def in_known_languages(docs: DataFrame, network: ByteNetwork, least_score: float = 0.4) -> DataFrame:
    """``docs``, whole rows, without texts that have no letter or in which no language reaches ``least_score``."""

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, _, scores in _predictions(network, batch.column("text")):
                yield batch.slice(i, j - i).filter(pa.array(scores >= least_score))

    return docs.mapInArrow(known, docs.schema)


def held_out(folds: int, fold: int):
    """Whether a row is kept from training: crc32 of its doc_id as text falls into ``fold`` of ``folds``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predictions for all rows by a network that has learned from four fifths of them; adds ``held_out``."""
    network = train_languages(docs.select("doc_id", "text", "lang").filter(~held_out(5, 0)))
    return predict_languages(docs, network).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
