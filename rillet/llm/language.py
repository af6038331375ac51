"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import map_rows, read_table
from rillet.llm.words import alnum_words

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Training texts per language, about; the whole training sample is bounded by it.
TEXTS_PER_LANGUAGE = 400
#: Characters of a training text that are used, from its middle.
TRAINING_CHARS = 1000
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numbers such as ½ and ² are none."""
    return any(map(str.isalpha, text))


def windows(text: str) -> np.ndarray:
    """The letters and digits of ``text`` as rows of ``WINDOW`` bytes, blank-padded."""
    data = b" " + b" ".join(alnum_words(text)) + b" "
    n = -(-len(data) // WINDOW)
    return np.frombuffer(data.ljust(n * WINDOW), np.uint8).reshape(n, WINDOW)


@dataclass
class ByteNetwork:
    """Filters of several widths over bytes, maximum over a window, then softmax."""

    languages: list[str]
    filters: list[np.ndarray]  # per width: (width, 256, FILTERS)
    output: np.ndarray  # (len(WIDTHS) * FILTERS + 1, languages)

    def __post_init__(self):
        self._pairs = None

    def __getstate__(self):
        return self.__dict__ | {"_pairs": None}

    def _pooled(self, rows: np.ndarray, where: bool = False):
        """Largest response of every filter in each window, and its position if asked for."""
        best, at = [], []
        for width, weights in zip(WIDTHS, self.filters):
            n = WINDOW - width + 1
            answer = weights[0][rows[:, :n]]
            for i in range(1, width):
                answer = answer + weights[i][rows[:, i:i + n]]
            if where:
                at.append(answer.argmax(axis=1))
            best.append(answer.max(axis=1))
        return np.concatenate(best, axis=1), at

    def _pooled_fast(self, rows: np.ndarray) -> np.ndarray:
        """As ``_pooled``, with one table lookup for every two bytes of a filter."""
        if self._pairs is None:
            two, three, four = self.filters
            pair = lambda x, y: (x[:, None] + y[None]).reshape(-1, FILTERS).astype(np.float32)
            self._pairs = (np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], 1),
                           three[2].astype(np.float32), pair(four[2], four[3]))
        first, third, last = self._pairs
        codes = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
        answer = first.take(codes, axis=0)
        answer[:, :WINDOW - 2, FILTERS:2 * FILTERS] += third.take(rows[:, 2:], axis=0)
        answer[:, :WINDOW - 3, 2 * FILTERS:] += last.take(codes[:, 2:], axis=0)
        return np.concatenate([answer[:, :, :FILTERS].max(axis=1), answer[:, :WINDOW - 2, FILTERS:2 * FILTERS].max(axis=1),
                               answer[:, :WINDOW - 3, 2 * FILTERS:].max(axis=1)], axis=1)

    def probabilities(self, rows: np.ndarray, block: int = 32) -> np.ndarray:
        """Language probabilities of every window."""
        pooled = np.concatenate([self._pooled_fast(rows[i:i + block]) for i in range(0, len(rows), block)])
        return softmax(np.maximum(pooled, 0) @ self.output[:-1] + self.output[-1])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text, by its windows' mean probability."""
        if not text or not has_letter(text) or not self.languages:
            return UNKNOWN, 0.0
        mean = self.probabilities(windows(text)).mean(axis=0)
        best = int(mean.argmax())
        return self.languages[best], float(min(mean[best], 1.0))


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 8, seed: int = 9) -> ByteNetwork:
    """Fits the network by Adam on windows of labelled texts.

    Only a filter's strongest position gets a gradient, so an update touches a few
    weights per window.  Without labelled letters the network knows no language.
    """
    random = np.random.default_rng(seed)
    pairs = [(w, y) for t, y in zip(texts, labels) if t and has_letter(t) for w in windows(t)]
    known = sorted({y for _, y in pairs})
    net = ByteNetwork(known, [random.normal(0, 0.3, (w, 256, FILTERS)) for w in WIDTHS],
                      random.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(known))))
    if not pairs:
        return net
    rows = np.stack([w for w, _ in pairs])
    of = np.array([known.index(y) for _, y in pairs])
    weight = (len(of) / (len(known) * np.bincount(of)))[of]
    params = [*net.filters, net.output]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(of)), max(1, len(of) // 64)):
            step += 1
            pooled, at = net._pooled(rows[batch], where=True)
            active = np.maximum(pooled, 0)
            error = softmax(active @ net.output[:-1] + net.output[-1])
            error[np.arange(len(batch)), of[batch]] -= 1
            error *= weight[batch, None] / len(batch)
            back = (error @ net.output[:-1].T) * (pooled > 0)
            grads = []
            for k, width in enumerate(WIDTHS):
                grad = np.zeros_like(net.filters[k])
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(width):
                    byte = np.take_along_axis(rows[batch], at[k] + i, axis=1)
                    np.add.at(grad[i], (byte, np.arange(FILTERS)[None]), part)
                grads.append(grad)
            grads.append(np.vstack([active.T @ error, error.sum(axis=0)]))
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def learn_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork:
    """Trains on a bounded sample of ``text`` and non-null ``lang``.

    About ``per_language`` texts of every language are drawn by a hash of the text, so
    reruns agree, and of each the middle ``TRAINING_CHARS`` characters are used.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return train([], [])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (draw < int(1_000_000 * min(1.0, per_language / n))))
    start = F.greatest(F.lit(1), F.floor((F.length("text") - TRAINING_CHARS) / 2).cast("int"))
    sample = sorted((r["t"], r["lang"]) for r in
                    labelled.where(chosen).select(F.substring("text", start, F.lit(TRAINING_CHARS)).alias("t"), "lang").collect())
    return train([t for t, _ in sample], [y for _, y in sample])


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``).

    The whole text counts: its windows' probabilities are averaged.  Null texts and
    texts without a letter are ``und`` with score 0; so is everything when the
    network was trained without labels.  Other columns are ignored.
    """
    def predict(rows: dict) -> list:
        found = [network.predict(t) for t in rows["text"]]
        return [rows["doc_id"], [x for x, _ in found], [s for _, s in found]]

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                    predict, "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, network: ByteNetwork, least_score: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose text is in one of the network's languages.

    Texts that are null, have no letter or fit every language equally badly go.  A
    null ``lang`` gets the predicted one; all other columns stay.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([network.predict(t) for t in texts], columns=["lang", "score"])

    # Not deterministic for the optimizer, so that it runs once for the filter and the column.
    return (docs.withColumn("_found", predict.asNondeterministic()(F.col("text")))
            .where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= least_score))
            .withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found"))


def fold(folds: int):
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents, learned from two of three folds."""
    docs = read_table(spark, sf_dir, "documents")
    network = learn_languages(docs.where(fold(3) != 1).select("text", "lang"))
    return (identify_languages(docs, network)
            .select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score"))
