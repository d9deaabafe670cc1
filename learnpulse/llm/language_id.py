"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in stretches of 64 bytes, once forwards and once
backwards, and labels every byte.  A document's probabilities are the mean over
all its bytes, so every part of a text counts and long texts need no cutting.

It is trained here, by backpropagation through time, on stretches from anywhere
in a sample of each language's documents, for longer the more languages there
are.  The trained weights are a few thousand numbers and travel with the tasks
that label all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from learnpulse.llm.wordhash import small_batches

UNDETERMINED = "und"
STRETCH = 64
HIDDEN = 8
#: The training sample: documents of each language, and stretches of each document.
SAMPLE_PER_LANGUAGE = 500
STRETCHES = 16
#: Training steps at least, and for each language.
STEPS = 250
STEPS_PER_LANGUAGE = 4
BATCH = 256
#: Stretches labelled at once, fewer where they have more languages to choose from.
_ROWS = 8192


@dataclass
class Network:
    """Weights by name; f and b are the two directions, x the bytes' part and u the state's."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, languages: list[str], rng: np.random.Generator) -> Network:
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        weights = {"bias": np.zeros(len(languages), np.float32)}
        for way in "fb":
            weights |= {way + "x": draw(256, 3 * HIDDEN), way + "u": draw(HIDDEN, 3 * HIDDEN), way + "o": draw(HIDDEN, len(languages))}
        return cls(languages, weights)

    def states(self, way: str, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The state after each byte of ``data`` (time x stretches), in the order of the text."""
        x, u = self.weights[way + "x"], self.weights[way + "u"]
        steps = range(len(data)) if way == "f" else range(len(data) - 1, -1, -1)
        state = np.zeros((data.shape[1], HIDDEN), np.float32)
        out = np.empty((*data.shape, HIDDEN), np.float32)
        for t in steps:
            inputs, held = x[data[t]], state @ u
            gates = np.tanh((inputs[:, : 2 * HIDDEN] + held[:, : 2 * HIDDEN]) * np.float32(0.5))
            gates *= np.float32(0.5)
            gates += np.float32(0.5)
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(inputs[:, 2 * HIDDEN :] + reset * held[:, 2 * HIDDEN :])
            if trace is not None:
                trace.append((t, state, keep, reset, new, held[:, 2 * HIDDEN :]))
            state = new + keep * (state - new)
            out[t] = state
        return out

    def probabilities(self, data: np.ndarray, traces: dict[str, list] | None = None) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Each byte's language probabilities, and the states they come from."""
        states = {way: self.states(way, data, None if traces is None else traces[way]) for way in "fb"}
        scores = states["f"] @ self.weights["fo"] + states["b"] @ self.weights["bo"] + self.weights["bias"]
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=-1, keepdims=True)
        return scores, states

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over all bytes, by backpropagation through time."""
        traces: dict[str, list] = {"f": [], "b": []}
        wrong, states = self.probabilities(data, traces)
        wrong[:, np.arange(len(labels)), labels] -= 1
        wrong /= np.float32(data.size)
        found = {"bias": wrong.sum(axis=(0, 1))}
        for way in "fb":
            u, out = self.weights[way + "u"], self.weights[way + "o"]
            found[way + "o"] = np.tensordot(states[way], wrong, axes=((0, 1), (0, 1)))
            of_x, of_u = np.zeros_like(self.weights[way + "x"]), np.zeros_like(u)
            later = np.zeros((data.shape[1], HIDDEN), np.float32)
            for t, state, keep, reset, new, held in reversed(traces[way]):
                here = later + wrong[t] @ out.T
                of_new = here * (1 - keep) * (1 - new * new)
                of_keep = here * (state - new) * keep * (1 - keep)
                of_reset = of_new * held * reset * (1 - reset)
                of_held = np.concatenate([of_keep, of_reset, of_new * reset], axis=1)
                np.add.at(of_x, data[t], np.concatenate([of_keep, of_reset, of_new], axis=1))
                of_u += state.T @ of_held
                later = here * keep + of_held @ u.T
            found |= {way + "x": of_x, way + "u": of_u}
        return found


def fit(stretches: list[bytes], labels: list[str], seed: int = 7) -> Network:
    """Train a network on labelled stretches with Adam; equal samples give equal networks."""
    languages, members = np.unique(np.array(labels, dtype=object), return_inverse=True)
    languages = languages.tolist()
    rng = np.random.default_rng(seed)
    network = Network.start(languages, rng)
    sample = np.frombuffer(b"".join(x.ljust(STRETCH) for x in stretches), np.uint8).reshape(-1, STRETCH)
    groups = np.split(np.argsort(members, kind="stable"), np.cumsum(np.bincount(members))[:-1])
    steps = max(STEPS, STEPS_PER_LANGUAGE * len(languages)) if len(languages) > 1 else 0
    mean = {name: np.zeros_like(w) for name, w in network.weights.items()}
    spread = {name: np.zeros_like(w) for name, w in network.weights.items()}
    for step in range(1, steps + 1):
        answers = rng.integers(0, len(languages), BATCH)
        data = np.ascontiguousarray(sample[[groups[answer][rng.integers(len(groups[answer]))] for answer in answers]].T)
        rate = 0.02 * (1 - step / (steps + 1))
        for name, gradient in network.gradients(data, answers).items():
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            spread[name] = 0.99 * spread[name] + 0.01 * gradient * gradient
            change = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
            network.weights[name] = (network.weights[name] - rate * change).astype(np.float32)
    return network


def label_texts(network: Network, column: pa.Array) -> np.ndarray:
    """Mean probabilities over all bytes of each text (texts x languages; zeros for an empty one)."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    sizes = np.diff(offsets)
    stretches = -(-sizes // STRETCH)
    total = np.zeros((len(column), len(network.languages)))
    if not sizes.any():
        return total
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    firsts = np.cumsum(stretches) - stretches
    to = np.repeat(firsts * STRETCH - (offsets[:-1] - offsets[0]), sizes) + np.arange(len(data))
    padded = np.full(int(stretches.sum()) * STRETCH, 32, np.uint8)
    padded[to] = data
    padded = padded.reshape(-1, STRETCH)
    owner = np.repeat(np.arange(len(column)), stretches)
    length = np.minimum(sizes[owner] - (np.arange(len(owner)) - firsts[owner]) * STRETCH, STRETCH)
    at_once = max(1, min(_ROWS, 16 * _ROWS // len(network.languages)))
    for start in range(0, len(padded), at_once):
        rows = slice(start, start + at_once)
        found, _ = network.probabilities(np.ascontiguousarray(padded[rows].T))
        found *= (np.arange(STRETCH)[:, None] < length[rows])[:, :, None]
        np.add.at(total, owner[rows], found.sum(axis=0))
    return total / np.maximum(sizes, 1)[:, None]


def training_sample(labelled: DataFrame) -> tuple[list[bytes], list[str]]:
    """Stretches from anywhere in up to SAMPLE_PER_LANGUAGE documents of every language, and their languages.

    Documents and places are chosen by hashes of the document's id, so reruns choose the same.
    """
    usable = labelled.where("lang is not null and text is not null and text <> ''")
    starts = F.greatest(F.octet_length("text") - STRETCH // 2, F.lit(1))
    at = lambda i: (F.pmod(F.xxhash64("doc_id", i), starts) + 1).cast("int")
    draw = lambda data: F.transform(F.sequence(F.lit(1), F.lit(STRETCHES)), lambda i: F.substring(data, at(i), F.lit(STRETCH)))
    drawn = F.get(F.transform(F.array(F.col("text").cast("binary")), draw), F.lit(0))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("lang", "doc_id", drawn.alias("drawn")).withColumn("place", place)
    rows = chosen.where(F.col("place") <= SAMPLE_PER_LANGUAGE).orderBy("lang", "place").select("lang", "drawn").collect()
    return [bytes(x) for row in rows for x in row["drawn"]], [row["lang"] for row in rows for _ in row["drawn"]]


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, by the text alone.

    ``learn_from`` says which rows may be learned from (doc_id, text, lang).  A
    text that is null or has no letter, or any text if there was nothing to
    learn from, is ``und`` with score 0.
    """
    stretches, labels = training_sample(docs.where(learn_from))
    network = fit(stretches, labels) if stretches else Network([UNDETERMINED], Network.start([UNDETERMINED], np.random.default_rng(0)).weights)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, UNDETERMINED], dtype=object)
        for batch in small_batches(batches, "text", 1 << 20):
            found = label_texts(network, batch.column("text"))
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False) & bool(stretches)
            best = np.where(lettered, found.argmax(axis=1), len(names) - 1)
            score = np.where(lettered, np.clip(found.max(axis=1), 0, 1), 0.0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    whole = F.coalesce("text", F.lit(""))
    inputs = docs.select("doc_id", whole.alias("text"), whole.rlike(r"\p{L}").alias("lettered"))
    return inputs.mapInArrow(rows, "doc_id long, lang_pred string, score double")
