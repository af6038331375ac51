"""Credentials in texts: fixed formats, and formats inferred from them."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.grammar import Automaton, infer
from rillet.llm.tables import map_rows, read_table

#: Known formats: an assignment to a telling name, an access key, a hexadecimal run;
#: with the group that holds the credential, its least length, and texts of which one
#: (in lower case) stands in every match.
FORMATS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
               2, 12, ("passw", "secret", "token", "key")),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18, ("akia",)),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16, ()),
}
#: Kind of the spans that only the inferred automata find.
INFERRED = "format"
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_DIGIT, _ALPHA = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
#: Texts that the automata are learned from, about, and strings of each kind at most.
TRAINING_TEXTS = 20_000
EXAMPLES = 1500
#: Share of held-out credentials that may score below their kind's threshold.
MISSED = 0.05


def known_spans(text: str) -> list[tuple[int, int, str, int, int]]:
    """Matches of ``FORMATS``: start, end, kind, and where the credential itself stands."""
    lower = text.encode("utf-8", "replace").lower()
    found = []
    for kind, (pattern, group, least, marks) in FORMATS.items():
        if marks and not any(m.encode() in lower for m in marks):
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), m.end(), kind, m.start(group), m.end(group)))
    return found


def candidates(text: str) -> list[tuple[int, int]]:
    """Unbroken strings that could be a credential: long, with letters and digits."""
    if not _DIGIT.search(text):
        return []
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0]) and _ALPHA.search(m[0])]


@dataclass
class SecretFormats:
    """An automaton per kind of credential and one for ordinary strings.

    ``least`` is the lead over ordinary strings that a credential of each kind must have.
    """

    kinds: dict[str, Automaton] = field(default_factory=dict)
    ordinary: Automaton | None = None
    least: dict[str, float] = field(default_factory=dict)

    def lead(self, value: str) -> float:
        """How much likelier the string is as a credential than as an ordinary string, per character."""
        if not self.kinds:
            return 0.0
        return max(a.score(value) for a in self.kinds.values()) - self.ordinary.score(value)

    def fits(self, value: str) -> bool:
        """Whether the string scores like a credential of some kind."""
        if not self.kinds:
            return False
        ordinary = self.ordinary.score(value)
        return any(a.score(value) - ordinary >= self.least[k] for k, a in self.kinds.items())

    def spans(self, text: str | None) -> list[dict]:
        """All credentials of a text, by start and then by kind."""
        if not text:
            return []
        known = known_spans(text)
        out = [(s, list(FORMATS).index(k), e, k, self.lead(text[a:b])) for s, e, k, a, b in known]
        for start, end in candidates(text):
            if all(end <= s or start >= e for s, e, *_ in known) and self.fits(text[start:end]):
                out.append((start, len(FORMATS), end, INFERRED, self.lead(text[start:end])))
        return [{"kind": k, "start": s, "end": e, "score": lead} for s, _, e, k, lead in sorted(out)]


def _unseen_scores(examples: list[str]) -> list[tuple[str, float]]:
    """Examples with their scores by automata inferred without them.

    Every fifth is held out in turn; of many examples one such part is enough, and a
    few serve for both.
    """
    if len(examples) < 10:
        automaton = infer(examples)
        return [(v, automaton.score(v)) for v in examples]
    out = []
    for part in range(5 if len(examples) < 500 else 1):
        automaton = infer([v for i, v in enumerate(examples) if i % 5 != part])
        out += [(v, automaton.score(v)) for v in examples[part::5]]
    return out


def learn_formats(docs: DataFrame, texts: int = TRAINING_TEXTS, examples: int = EXAMPLES) -> SecretFormats:
    """Infers the formats from the credentials that ``FORMATS`` labels in a sample of ``text``.

    The sample holds about ``texts`` texts, drawn by a hash, and at most ``examples``
    strings of each kind are used.  A kind's threshold is what all but ``MISSED`` of its
    credentials reach when they are held out.  Other candidates serve as ordinary strings,
    except those that score like held-out credentials: they may be credentials themselves.
    """
    docs = docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
    share = min(1.0, texts / max(docs.count(), 1))
    kinds = [*FORMATS, INFERRED]

    def label(rows: dict) -> list:
        out = [[], []]
        for text in rows["text"]:
            known = known_spans(text)
            found = [(k, text[a:b]) for _, _, k, a, b in known]
            found += [(INFERRED, text[a:b]) for a, b in candidates(text) if all(b <= s or a >= e for s, e, *_ in known)]
            for kind, value in found:
                out[0].append(kind)
                out[1].append(value[:200])
        return out

    labelled = map_rows(docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)), label,
                        "kind string, value string").distinct()
    by = {k: [r["value"] for r in labelled.where(F.col("kind") == k).orderBy(F.xxhash64("value"), "value").limit(examples).collect()]
          for k in kinds}
    ordinary = by.pop(INFERRED)
    credentials = {k: v for k, v in by.items() if v}
    if not credentials:
        return SecretFormats()
    automata = {k: infer(v) for k, v in credentials.items()}
    unseen = {k: _unseen_scores(v) for k, v in credentials.items()}
    low = {k: np.quantile([x for _, x in scores], [MISSED, 0.5]) for k, scores in unseen.items()}
    # As far again below the low scores as those are below the median.
    usual = {k: 2 * least - median for k, (least, median) in low.items()}
    ordinary = infer([v for v in ordinary if all(a.score(v) < usual[k] for k, a in automata.items())])
    # A credential is never likelier to be an ordinary string.
    least = {k: max(0.0, float(np.quantile([x - ordinary.score(v) for v, x in scores], MISSED))) for k, scores in unseen.items()}
    return SecretFormats(automata, ordinary, least)


def find_secrets(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) of every row of ``docs``.

    Positions are code points of ``text``, the end exclusive.  Every match of a known
    format is a span; further strings are spans if the automata score them like a
    credential.  Null and empty texts have none; other columns are ignored.
    """
    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                    lambda rows: [rows["doc_id"], [formats.spans(t) for t in rows["text"]]],
                    "doc_id long, spans array<struct<kind:string,start:long,end:long,score:double>>")


def mask_secrets(docs: DataFrame, formats: SecretFormats, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced; all other rows and columns stay."""
    def masked(text: str | None) -> str | None:
        if text is None:
            return None
        out, at = [], 0
        for span in formats.spans(text):
            if span["start"] >= at:
                out += [text[at:span["start"]], mask]
            at = max(at, span["end"])
        return "".join(out) + text[at:]

    @F.pandas_udf("string")
    def mask_all(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t) for t in texts], dtype=object)

    return docs.withColumn("text", mask_all(F.col("text")))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in all documents, as counts, a digest of the known formats and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = find_secrets(docs, learn_formats(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMATS),
                        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] != INFERRED)), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))
