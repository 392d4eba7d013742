"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives each word form a fixed random index vector and adds up, over the training
texts, the index vectors of the words around it: forms used alike get similar vectors, without
any matrix factorisation. A document is the mean of its word vectors, plus that of its words'
writing shapes and a few rates. A two-layer network scores it, and one temperature, fitted on
texts that the network did not see, calibrates its probabilities.

The tables have a fixed number of rows (words are hashed), so their size does not grow with the
corpus, and unknown words have vectors too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.llm.batches import id_and_text, slices, with_id

WORDS, SHAPES, DIM = 8192, 1024, 48
FEATURES = 2 * DIM + 3
WINDOW = 2
KNOWN_WORDS = 400_000
#: Labelled rows that a model is fitted on at most; they are chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")


def shape(word: str) -> str:
    """How a word is written: its letters as a, A or Aa, digits as 0, marks as they are."""
    def letters(m: re.Match) -> str:
        run = m[0]
        return "a" if run.islower() else "A" if run.isupper() else "Aa" if run.istitle() else "aA"
    return _DIGITS.sub("0", _LETTERS.sub(letters, word))[:12]


class Vocabulary(dict):
    """The hashed number of each word, and of its shape, as one integer."""

    def __missing__(self, word: str) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        plain = word.lower().encode()
        found = self[word] = (zlib.crc32(plain) % WORDS
                              + WORDS * (zlib.crc32(shape(word).encode()) % SHAPES))
        return found

    def numbers(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The word and shape numbers of a text, in order."""
        words = text.split()
        both = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return both % WORDS, both // WORDS


@lru_cache(maxsize=1)
def _vocabulary() -> Vocabulary:
    """One vocabulary per Python worker, which keeps the words of its earlier tasks."""
    return Vocabulary()


def index_vectors(rows: int, seed: int) -> np.ndarray:
    """Sparse random index vectors: each has four ones and four minus ones."""
    rng = np.random.default_rng(seed)
    out = np.zeros((rows, DIM), np.float32)
    places = np.argsort(rng.random((rows, DIM)), axis=1)[:, :8]
    np.put_along_axis(out, places[:, :4], 1, axis=1)
    np.put_along_axis(out, places[:, 4:], -1, axis=1)
    return out


def context_vectors(texts: DataFrame) -> np.ndarray:
    """The vector of each word number: its own index vector and the mean one of its neighbours,
    added up over all ``texts`` by Spark."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, index = _vocabulary(), index_vectors(WORDS, 1)
        total, seen = np.zeros((WORDS, DIM)), np.zeros(WORDS, np.int64)
        for part in slices(batches):
            for text in part.column("text").to_pylist():
                words, _ = vocabulary.numbers(text)
                for gap in range(1, WINDOW + 1):
                    for at, near in ((words[gap:], words[:-gap]), (words[:-gap], words[gap:])):
                        if len(at):
                            np.add.at(total, at, index[near])
                            seen += np.bincount(at, minlength=WORDS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(seen[used]), pa.array(list(total[used]))],
            ["word", "seen", "total"])

    parts = texts.mapInArrow(gather, "word bigint, seen bigint, total array<double>")
    sums = parts.groupBy("word").agg(F.sum("seen").alias("seen"), *(
        F.sum(F.col("total")[i]).alias(f"d{i}") for i in range(DIM))).toPandas()
    out = index_vectors(WORDS, 1)
    word, seen, *dims = (sums[c].to_numpy() for c in sums.columns)
    if len(word):
        mean = np.stack(dims, axis=1) / seen[:, None]
        out[word.astype(int)] += (mean * np.sqrt(DIM) / (1e-6 + np.linalg.norm(
            mean, axis=1, keepdims=True))).astype(np.float32)
    return out


def features(text: str, vocabulary: Vocabulary, words: np.ndarray,
             shapes: np.ndarray) -> np.ndarray:
    """The vector of one document; that of an empty text is zero."""
    word, form = vocabulary.numbers(text)
    if not len(word):
        return np.zeros(FEATURES, np.float32)
    repeated = np.mean(word[1:] == word[:-1]) if len(word) > 1 else 0.0
    distinct = len(np.unique(word)) / min(len(word), WORDS)
    return np.concatenate([
        words[word].mean(axis=0), np.bincount(form, minlength=SHAPES) @ shapes / len(form),
        [repeated, distinct, np.log1p(len(word)) / 10]]).astype(np.float32)


class Network(NamedTuple):
    """Standardised inputs, one hidden layer, one output, and the temperature of its logit."""
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner = np.maximum((x - self.mean) / self.scale @ self.hidden + self.hidden_bias, 0)
        return inner @ self.output + self.output_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, units: int = 32, epochs: int = 60,
                rate: float = 0.003, decay: float = 1e-3, seed: int = 7) -> Network:
    """Fit the network by Adam on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    x, y = x[order].astype(np.float64), y[order].astype(np.float64)
    cut = max(1, len(x) * 4 // 5)
    mean, scale = x[:cut].mean(axis=0), x[:cut].std(axis=0) + 1e-3
    parts = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], units)), np.zeros(units),
             rng.normal(0, np.sqrt(1 / units), units), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    z, step = (x - mean) / scale, 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(cut), max(1, cut // 64)):
            inner = np.maximum(z[rows] @ parts[0] + parts[1], 0)
            error = (1 / (1 + np.exp(-(inner @ parts[2] + parts[3]))) - y[rows]) / len(rows)
            back = np.outer(error, parts[2]) * (inner > 0)
            grads = [z[rows].T @ back + decay * parts[0], back.sum(axis=0),
                     inner.T @ error + decay * parts[2], np.array([error.sum()])]
            step += 1
            for p, g, m, v in zip(parts, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net = Network(mean, scale, parts[0], parts[1], parts[2], float(parts[3][0]))
    if cut == len(x):
        return net
    logits, truth = net.logits(x[cut:]), y[cut:]

    def loss(t: float) -> float:
        return float(np.mean(np.logaddexp(0, logits / t) - truth * logits / t))

    return net._replace(temperature=min(np.geomspace(0.25, 8, 61).tolist(), key=loss))


class QualityModel(NamedTuple):
    words: np.ndarray
    network: Network


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality",
                max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit a model on labelled documents: at most ``max_rows``, chosen by a hash of their id.

    Rows without a label are left out; a label is 1 for good texts and 0 for bad ones. Without any
    labelled document the model scores every text alike.
    """
    chosen = (labels.where(labels[label_col].isNotNull())
              .select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "id").checkpoint()
    words = context_vectors(texts.select("text"))
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, shapes = _vocabulary(), index_vectors(SHAPES, 2)
        for part in slices(batches):
            x = [features(t, vocabulary, sent.value, shapes)
                 for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").cast(pa.string()), part.column("label"), pa.array(x)],
                ["id", "label", "x"])

    rows = texts.mapInArrow(describe, "id string, label int, x array<float>").toPandas()
    if rows.empty:
        return QualityModel(words, Network(np.zeros(FEATURES), np.ones(FEATURES),
                                           np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), 0.0))
    rows = rows.sort_values("id")
    return QualityModel(words, fit_network(np.stack(rows["x"]), rows["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability of a good text.

    The whole text counts and nothing else does. A null text scores like an empty one, repeated
    rows are kept, an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, shapes = _vocabulary(), index_vectors(SHAPES, 2)
        words, network = sent.value
        for part in slices(batches):
            x = np.stack([features(t, vocabulary, words, shapes)
                          for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(network.probability(x))],
                [id_col, "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        score, with_id(docs, id_col, "score double"))


def keep_good_texts(docs: DataFrame, model: QualityModel, least: float = 0.3,
                    text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose text scores at least ``least``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        vocabulary, shapes = _vocabulary(), index_vectors(SHAPES, 2)
        words, network = sent.value
        return pd.Series(network.probability(np.stack(
            [features(t or "", vocabulary, words, shapes) for t in texts])), texts.index)

    return docs.where(score(docs[text_col]) >= least)
