"""Near-duplicate vectors by exact comparison inside overlapping clusters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.blocks import map_blocks, matrix
from rillet.llm.graph import components
from rillet.llm.tables import map_rows, read_table, stash

#: Vectors in a cluster, about, and the most cluster centres that are drawn.
CLUSTER = 1000
CENTRES = 20_000
#: Members of a cluster that one side of a comparison holds at most, about.
PART = 5000
#: Vectors whose links are counted by brute force to measure the recall.
AUDITED = 2000
#: Vectors that get a made-up partner to choose the overlap.
TRIED = 500


def _unit(rows: dict) -> list:
    """Unit vectors in double precision, with a digest; null where there is no direction."""
    units, keys = [], []
    for vector, label in zip(rows["embedding"], rows["label"]):
        x = np.array(vector if vector else [0.0], float)  # a null component becomes NaN
        norm = np.linalg.norm(x / top) * top if (top := np.abs(x).max()) > 0 and np.isfinite(top) else 0.0
        if label is None or not norm or not np.isfinite(x).all():
            units.append(None)
            keys.append(None)
        else:
            units.append(x / norm)
            keys.append(xxhash.xxh3_128_digest(units[-1].tobytes()))
    return [rows["vec_id"], rows["label"], units, keys]


def _vectors(table: pa.Table) -> np.ndarray:
    column = table["unit"]
    return matrix(column, len(column[0]))


def _compare(least: float):
    """Counts links between the two sides of a block, unless the pair met in an earlier cluster."""
    def compare(table: pa.Table) -> dict[str, np.ndarray]:
        ids, copies, side, shard = (table[c].to_numpy() for c in ("id", "copies", "side", "shard"))
        x, shards = _vectors(table), matrix(table["shards"], len(table["shards"][0])).T
        earlier = shards < shard
        mine, theirs = np.where(earlier, shards, -1), np.where(earlier, shards, -2)
        one, two = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in range(0, len(one), 256):
            rows = one[at:at + 256]
            near = x[rows] @ x[two].T >= least
            if side[0] == 2:
                near &= rows[:, None] < two
            some, others = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            near, rows, cols = near[np.ix_(some, others)], rows[some], two[others]
            for a in mine:
                for b in theirs:
                    near &= a[rows, None] != b[cols]
            links[rows] += near @ copies[cols]
            links[cols] += copies[rows] @ near
            for i, found in zip(rows, near):
                groups = np.unique(group[np.append(cols[found], i)])
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]
        root = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(root, group, ids)
        linked = links > 0
        return {"id": ids[linked], "n_links": links[linked], "root": root[group][linked]}

    return compare


def _apart(x: np.ndarray, least: float) -> np.ndarray:
    """Vectors of which no two are within ``least``, and all others are near one of them."""
    kept = x[:0]
    for at in range(0, len(x), 512):
        part = x[at:at + 512]
        part = part[~(part @ kept.T >= least).any(axis=1)]
        near, left = part @ part.T >= least, np.ones(len(part), bool)
        for i in range(len(part)):
            if left[i]:
                left[i + 1:] &= ~near[i, i + 1:]
        kept = np.concatenate([kept, part[left]])
    return kept


def _centres(classes: DataFrame, least: float) -> dict[int, np.ndarray]:
    """Cluster centres for every label: vectors drawn by a hash, at most about ``CENTRES``.

    No two are within ``least``, so that a large group of near vectors stays together.
    """
    counts = {r["label"]: r["count"] for r in classes.groupBy("label").count().collect()}
    size = max(CLUSTER, sum(counts.values()) / CENTRES)
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    drawn = classes.where(draw < int(1_000_000 / size) + 1).select("label", "id", "unit").toPandas().sort_values("id")
    centres = {k: _apart(np.stack(v["unit"]), least) for k, v in drawn.groupby("label")}
    return {k: centres.get(k) for k in counts}


def near_vectors(vectors: DataFrame, least: float = 0.93, overlap: int = 4, least_recall: float = 0.95) -> DataFrame:
    """Links vectors of the same label whose cosine is at least ``least``.

    Needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Returns per
    row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest vec_id reachable) and ``kept``.  A vector that is null, empty, zero or holds
    a null or non-finite component, and one without label, links with nothing.  Vectors
    shorter than the longest one count as filled up with zeros.

    Equal vectors are one class.  Every class goes to its ``overlap`` nearest clusters, and
    all members of a cluster are compared, in blocks of bounded size.  A pair counts in the
    first cluster that it shares.  The overlap is doubled beforehand until made-up partners
    at a cosine of ``least`` share a cluster in ``least_recall`` of all cases, and afterwards
    if the links of ``AUDITED`` vectors, counted by brute force, were found less often.
    """
    rows = stash(map_rows(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                                         F.col("label").cast("long").alias("label")), _unit,
                          "vec_id long, label long, unit array<double>, key binary"), "unit-vectors")
    shortest, longest = rows.agg(F.min(F.size("unit")), F.max(F.size("unit"))).first()
    if shortest != longest:
        rows = rows.withColumn("unit", F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("unit"))))
    classes = stash(rows.where("key is not null").groupBy("label", "key")
                    .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit")), "vector-classes")
    centres = _centres(classes, least)
    widest = max([len(c) for c in centres.values() if c is not None], default=1)
    while overlap < widest and _meeting(classes, centres, least, overlap) < least_recall:
        overlap *= 2
    while True:
        found = _links(classes, centres, least, overlap)
        if overlap >= widest or (recall := _recall(classes, found, least)) is None or recall >= least_recall:
            break
        overlap *= 2
    grouped = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    of_class = (classes.select("label", "key", "id", "copies").join(counts, "id", "left")
                .join(grouped.withColumnRenamed("node", "id"), "id", "left")
                .select("label", "key", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component_id", "id").alias("component_id")))
    return (rows.select("vec_id", "label", "key").join(of_class, ["label", "key"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _shards(units: np.ndarray, centres: np.ndarray | None, overlap: int) -> np.ndarray:
    """The nearest clusters of every vector; a single one where all would share them."""
    if centres is None or len(centres) <= overlap:
        return np.zeros((len(units), 1), np.int64)
    return np.argsort(-(units @ centres.T), axis=1, kind="stable")[:, :overlap]


def _blocks(classes: DataFrame, centres: dict[int, np.ndarray], overlap: int) -> DataFrame:
    """The members of all clusters, dealt to blocks in which every two of a cluster's parts meet.

    ``side`` is 0 and 1 for the two parts of a block, and 2 where a part meets itself.
    """
    def assign(r: dict) -> list:
        shards = [_shards(np.array([unit]), centres[label], overlap)[0].tolist() for label, unit in zip(r["label"], r["unit"])]
        return [r["label"], r["id"], r["copies"], r["unit"], shards]

    members = (stash(map_rows(classes.drop("key"), assign, "label long, id long, copies long, unit array<double>, shards array<long>"), "clusters")
               .withColumn("shard", F.explode("shards")))
    parts = (members.groupBy("label", "shard").agg(F.count("*").alias("n")).where("n > 1")
             .select("label", "shard", F.ceil(F.col("n") / PART).alias("parts")))
    return (members.join(F.broadcast(parts), ["label", "shard"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select(F.xxhash64("label", "shard", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "id", "copies", "unit",
                    "shards", "shard", F.expr("case when part = other then 2 when part < other then 0 else 1 end").alias("side")))


def _links(classes: DataFrame, centres: dict[int, np.ndarray], least: float, overlap: int) -> DataFrame:
    """Per class and block, where there are any: links counted there, and the smallest id it is joined with."""
    return stash(map_blocks(_blocks(classes, centres, overlap), _compare(least), "id long, n_links long, root long"), "vector-links")


def _sample(classes: DataFrame, n: int):
    return classes.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(n).select("id", "label", "unit", "copies").toPandas()


def _meeting(classes: DataFrame, centres: dict[int, np.ndarray], least: float, overlap: int) -> float:
    """How often a vector shares a cluster with a partner just within range, towards another vector."""
    sample = _sample(classes, TRIED)
    x = np.stack(sample["unit"])
    away = np.roll(x, 1, axis=0)
    away = away - (away * x).sum(axis=1)[:, None] * x
    away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
    partner = least * x + np.sqrt(1 - least**2) * away
    met = []
    for label, at in sample.groupby("label").indices.items():
        a, b = (_shards(v[at], centres[label], overlap) for v in (x, partner))
        met += (a[:, :, None] == b[:, None]).any(axis=(1, 2)).tolist()
    return float(np.mean(met))


def _recall(classes: DataFrame, found: DataFrame, least: float) -> float | None:
    """Mean share of its links that a vector got, over those of ``AUDITED`` classes that have any.

    Links are counted by brute force against all vectors, without equal ones.  None
    where no audited vector has a link: that says nothing about the others.
    """
    sample = _sample(classes, AUDITED)
    if not len(sample):
        return None
    queries, labels, ids = np.stack(sample["unit"]), sample["label"].to_numpy(), sample["id"].to_numpy()

    def count(r: dict) -> list:
        near = (queries @ np.array(r["unit"]).T >= least) & (labels[:, None] == np.array(r["label"])) & (ids[:, None] != np.array(r["id"]))
        n = near @ np.array(r["copies"])
        return [ids[n > 0].tolist(), n[n > 0].tolist()]

    true = map_rows(classes.select("id", "label", "copies", "unit"), count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    got = found.groupBy("id").agg(F.sum("n_links").alias("found"))
    return true.join(got, "id", "left").agg(F.avg(F.coalesce("found", F.lit(0)) / F.col("n"))).first()[0]


def embedding_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all embeddings of equal label, at a cosine of 0.93."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
