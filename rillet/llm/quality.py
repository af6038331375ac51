"""Text quality from a document classifier and the standing of its site."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.boosting import BoostedTrees, boost
from rillet.llm.tables import map_rows, read_table, stash

#: Labelled texts that the classifier is trained on, about.
TRAINING_TEXTS = 10_000
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"!?()-")
_DIGITS, _CAPITALS = b"0123456789", bytes(range(65, 91))


def text_features(text: str | None) -> list[float]:
    """Length, variety, symbols, digits, capitals, line repeats and word length of a text."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), data.split(b"\n")
    size = max(len(data), 1)
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    return [np.log1p(len(words)), len(set(words)) / max(len(words), 1) ** 0.9, share(_SIGNS), share(_DIGITS), share(_CAPITALS),
            1 - len(set(lines)) / len(lines), size / (len(words) + 1), data.count(b".") / (len(words) + 1)]


def learn_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> BoostedTrees | None:
    """Trains on about ``texts`` labelled texts, drawn by a hash; None without labels.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other rows are left out).
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = min(1.0, texts / max(labels.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    rows = map_rows(docs.select("doc_id", F.col("text").cast("string").alias("text")).where(drawn).join(labels, "doc_id"),
                    lambda r: [r["doc_id"], [text_features(t) for t in r["text"]], r["quality"]],
                    "doc_id long, x array<double>, y int").toPandas().sort_values("doc_id", kind="stable")
    if not len(rows):
        return None
    return boost(np.stack(rows["x"]), rows["y"].to_numpy(float), np.ones(len(rows)), trees=40, depth=3)


def _shrunk(evidence: DataFrame, level: list[str], prior: Column) -> DataFrame:
    """Adds the ``level``'s posterior mean to the posteriors of the groups above it.

    The prior's weight comes from the spread of the groups: the more they differ
    beyond what their sizes explain, the less a group is drawn to the prior.
    """
    groups = evidence.groupBy(*level).agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.first(prior).alias("prior"))
    mean = F.col("good") / F.col("n")
    within = F.col("prior") * (1 - F.col("prior"))
    spread = groups.agg(F.sum(F.col("n") * (mean - F.col("prior")) ** 2).alias("seen"), F.sum(within).alias("chance"),
                        F.sum(F.col("n") * within).alias("scale"), F.sum("n").alias("all")).select(
        (F.greatest(F.col("seen") - F.col("chance"), F.lit(0.0)) / F.greatest("all", F.lit(1))).alias("between"),
        (F.col("scale") / F.greatest("all", F.lit(1))).alias("within"))
    row = spread.first()
    weight = min(max((row["within"] or 0.0) / max(row["between"] or 0.0, 1e-9), 1.0), 1e6)
    return groups.select(*level, ((F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)).alias("posterior"))


def score_quality(docs: DataFrame, trees: BoostedTrees | None, site: Column, path: Column, threshold: float = 0.5) -> DataFrame:
    """Quality of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_score`` (the classifier's alone), ``site_score`` and
    ``path_score`` (posterior share of good texts), ``score`` (0 to 1) and ``kept``.
    ``site`` and ``path`` are columns of ``docs``; null is a group of its own.  Site
    posteriors are drawn to the share of good texts overall and path posteriors to
    their site's, the more so the fewer texts there are.  The score adds the path's
    lead over the overall share to the text's log-odds.  Null and empty texts are
    scored as empty; without a classifier every text scores 0.5.
    """
    def judge(rows: dict) -> list:
        x = np.array([text_features(t) for t in rows["text"]])
        p = 1 / (1 + np.exp(-np.clip(trees.predict(x), -8, 8))) if trees else np.full(len(x), 0.5)
        return [rows["doc_id"], rows["site"], rows["path"], p.tolist()]

    judged = stash(map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                                        F.coalesce(site.cast("string"), F.lit("")).alias("site"),
                                        F.coalesce(path.cast("string"), F.lit("")).alias("path")),
                            judge, "doc_id long, site string, path string, text_score double"), "judged")
    paths = stash(judged.groupBy("site", "path").agg(F.count("*").alias("n"), F.sum("text_score").alias("good")), "path-evidence")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    sites = _shrunk(paths, ["site"], F.lit(total)).withColumnRenamed("posterior", "site_score")
    both = _shrunk(paths.join(sites, "site"), ["site", "path"], F.col("site_score")).withColumnRenamed("posterior", "path_score")
    odds = lambda p: F.log(F.greatest(p, F.lit(1e-6)) / F.greatest(1 - p, F.lit(1e-6)))
    lead = odds(F.col("path_score")) - odds(F.lit(total))
    return (judged.join(both.join(sites, "site"), ["site", "path"])
            .withColumn("score", 1 / (1 + F.exp(-(odds(F.col("text_score")) + lead))))
            .select("doc_id", "text_score", "site_score", "path_score", "score", (F.col("score") >= threshold).alias("kept")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents; the source is the site, and its languages are the paths."""
    docs = read_table(spark, sf_dir, "documents")
    return score_quality(docs, learn_quality(docs, read_table(spark, sf_dir, "labels")), F.col("source"), F.col("lang"))
