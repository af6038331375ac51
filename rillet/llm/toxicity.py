"""Toxic documents by a weighted finite-state grammar over clauses.

Every word has a class and a weight.  Five transducers, composed to one, read the classes of a
clause: reported speech and negation take the edge off the insults and threats behind
them, a target sharpens them, and the last two machines say what the clause is in the end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.language import fold
from rillet.llm.tables import map_rows, read_table, stash
from rillet.llm.transducers import Transducer, compose
from rillet.llm.words import alnum_words

#: Closed word classes of the grammar, in English, German, French and Spanish.
TARGETS = frozenset("you your yours he she they them du dich dein ihr euch tu toi vous ton votre tú ti usted ustedes".encode().split())
NEGATIONS = frozenset("not no never isn aren wasn nicht kein keine nie pas jamais aucun nunca jamás ni".encode().split())
REPORTS = frozenset("said says called reported quoted wrote sagte nannte schrieb dit appelé écrit dijo llamó escribió".encode().split())
THREATS = frozenset("kill hurt destroy beat shoot töten schlagen tuer frapper matar golpear".encode().split())

CLOSED = {w: kind for kind, words in (("target", TARGETS), ("threat", THREATS), ("report", REPORTS), ("negation", NEGATIONS)) for w in words}

#: Labelled texts that the insults are learned from, about.
TRAINING_TEXTS = 20_000
#: Bytes of a word's beginning that can mark an insult in any inflection.
STEMS = (4, 5, 6, 7)
_CLAUSE = re.compile(r"[.!?;:\n]+")
#: What a matched clause can be.
PATHS = ("insult", "targeted insult", "negated insult", "reported insult", "threat")
_KNOWN_WORDS = 1_000_000

#: Behind a word of reporting, insults are reported ones and threats are harmless.
REPORTED = Transducer({(0, "report"): (1, "other"), (1, "insult"): (1, "reported insult"), (1, "threat"): (1, "other")})
#: Behind a negation, insults are negated ones and threats are harmless.
NEGATED = Transducer({(0, "negation"): (1, "other"), (1, "insult"): (1, "negated insult"), (1, "threat"): (1, "other")})
#: Behind a target, insults and threats are aimed at it.
TARGETED = Transducer({(0, "target"): (1, "target"), (1, "insult"): (1, "targeted insult"), (1, "threat"): (1, "targeted threat")})
#: A threat (state 1) needs a target before or behind it (state 2) to mark the end of the clause.
THREAT = Transducer({(0, "threat"): (1, "other"), (1, "target"): (2, "target"), (0, "targeted threat"): (2, "other"),
                     (1, "targeted threat"): (2, "other"), (2, "end"): (0, "threat")})
#: The first insult says what the clause is, whatever follows; a target behind it still counts.
INSULT = Transducer({(0, kind): (i + 1, "other") for i, kind in enumerate(PATHS[:4])} | {(1, "target"): (2, "other")}
                    | {(i + 1, end): (0, kind) for i, kind in enumerate(PATHS[:4]) for end in ("end", "threat")})
CLASSES = ("insult", "threat", "target", "negation", "report", "other", "end")
CLAUSE = reduce(lambda a, b: compose(a, b, CLASSES), (REPORTED, NEGATED, TARGETED, THREAT, INSULT))


def forms(word: bytes) -> list[bytes]:
    """The word itself (with a closing blank) and its stems."""
    return [word + b" ", *(word[:n] for n in STEMS if len(word) > n)]


@dataclass
class Grammar:
    """Insult weights by form, and a weight for every path through the transducers."""

    insults: dict[bytes, float]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(PATHS) + 1))
    _words: dict[bytes, tuple[str, float]] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_words": {}}

    def word(self, word: bytes) -> tuple[str, float]:
        """The class of a word and its weight: 0 unless it threatens or insults (the largest of its forms)."""
        found = self._words.get(word)
        if found is None:
            if len(self._words) > _KNOWN_WORDS:
                self._words.clear()
            insult = max([self.insults.get(f, 0.0) for f in forms(word)])
            found = self._words[word] = (CLOSED[word], float(word in THREATS)) if word in CLOSED else ("insult" if insult else "other", insult)
        return found

    def clause(self, words: list[bytes]) -> tuple[int, float] | None:
        """Runs one clause through the transducers: its path and the largest weight in it, if it matches."""
        state, most = 0, 0.0
        for word in words:
            kind, weight = self.word(word)
            state, _ = CLAUSE.arcs[state, kind]
            most = max(most, weight)
        path = CLAUSE.arcs[state, "end"][1]
        return (PATHS.index(path), most) if path in PATHS else None

    def paths(self, text: str | None) -> np.ndarray:
        """Total weight of the matched clauses on every path, on a logarithmic scale."""
        total = np.zeros(len(PATHS))
        if any(self.word(w)[1] for w in set(alnum_words(text))):
            for part in _CLAUSE.split(text):
                if part and (match := self.clause(alnum_words(part))):
                    total[match[0]] += match[1]
        return np.log1p(total)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.paths(text) @ self.weights[:-1] + self.weights[-1], -30, 30))))


def learn_insults(labelled: DataFrame, least_texts: int = 5, least_odds: float = 3.0) -> dict[bytes, float]:
    """Word forms that stand almost only in toxic texts, with their log-odds.

    A form needs ``least_texts`` toxic texts.  All that have them are kept: their number
    follows that of the labelled texts, which is bounded.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Counter(), Counter()]

        def flush() -> pa.RecordBatch:
            keys = list(found[0] | found[1])
            out = pa.RecordBatch.from_pydict({"form": pa.array(keys, pa.binary()), "clean": [found[0][k] for k in keys],
                                              "toxic": [found[1][k] for k in keys]}, schema=schema)
            found[0].clear()
            found[1].clear()
            return out

        schema = pa.schema([("form", pa.binary()), ("clean", pa.int64()), ("toxic", pa.int64())])
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                found[toxic.as_py()].update({f for w in set(alnum_words(text.as_py())) for f in forms(w)})
                if len(found[0]) > 500_000:
                    yield flush()
        yield flush()

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    counts = (labelled.select("text", "toxic").mapInArrow(count, "form binary, clean long, toxic long")
              .groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    base = log((totals.get(0, 0) + 1) / (totals.get(1, 0) + 1))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) + base
    chosen = counts.where(F.col("toxic") >= least_texts).withColumn("odds", odds).where(F.col("odds") >= least_odds)
    return {bytes(r["form"]): r["odds"] for r in chosen.collect()}


def learn_grammar(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> Grammar:
    """Learns insults and path weights from labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are left out).  About
    ``texts`` of them, drawn by a hash, are used.  Insults come from one half of them
    and path weights from the other, so that chance finds do not count as proof.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, texts / max(labels.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    labelled = stash(docs.where(draw < int(share * 1_000_000)).select("doc_id", F.col("text").cast("string").alias("text"))
                .join(labels, "doc_id").where("text is not null"), "labelled-texts")
    second = F.pmod(F.xxhash64("text"), F.lit(2)) == 1
    first_look = Grammar(learn_insults(labelled.where(~second), least_texts=3))
    rows = (map_rows(labelled.where(second), lambda r: [[first_look.paths(t).tolist() for t in r["text"]], r["toxic"]],
                     "paths array<double>, toxic int").groupBy("paths", "toxic").count().toPandas())
    grammar = Grammar(learn_insults(labelled))
    if len(rows):
        x = np.column_stack([np.stack(rows["paths"]), np.ones(len(rows))])
        grammar.weights = logistic(x, rows["toxic"].to_numpy(float), rows["count"].to_numpy(float))
    # Matches never speak for a clean text.
    grammar.weights[:-1] = np.maximum(grammar.weights[:-1], 0.1)
    return grammar


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1, steps: int = 25) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last column is the constant."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (weight * (p - y)) + ridge * w
        w -= np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge * np.eye(len(w)), grad)
    return w


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    The score (0 to 1) grows with the matched clauses of the whole text.  Null and
    empty texts match nothing and get the score of a text without matches; other
    columns are ignored.
    """
    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                    lambda rows: [rows["doc_id"], [grammar.score(t) for t in rows["text"]]],
                    "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four of five folds."""
    docs = read_table(spark, sf_dir, "documents")
    grammar = learn_grammar(docs, read_table(spark, sf_dir, "labels").where(fold(5) != 0))
    return (score_toxicity(docs, grammar)
            .select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted"))
