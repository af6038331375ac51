"""Near-duplicate documents by an inverted join on MinHash signature coordinates."""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.blocks import link_groups, matrix
from rillet.llm.graph import components
from rillet.llm.tables import join_large, join_small, map_rows, read_table, stash
from rillet.llm.words import blank_words, shingles

COORDINATES = 32
#: Chance that a pair exactly at the similarity threshold is not proposed.
MISS_CHANCE = 2e-6


def match_threshold(similarity: float, coordinates: int = COORDINATES, miss: float = MISS_CHANCE) -> int:
    """The largest number of equal coordinates that a pair at ``similarity`` reaches
    with probability ``1 - miss`` at least."""
    below, t = 0.0, 0
    while True:
        below += comb(coordinates, t) * similarity**t * (1 - similarity) ** (coordinates - t)
        if below > miss:
            return max(t, 1)
        t += 1


def _signer(size: int):
    factors = np.random.default_rng(20).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(rows: dict) -> list:
        counts, keys, signatures = [], [], []
        for text in rows["text"]:
            found = shingles(blank_words(text), size)
            counts.append(len(found))
            if not len(found):
                keys.append(None)
                signatures.append(None)
                continue
            least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
            for at in range(0, len(found), 1 << 14):
                np.minimum(least, (found[at:at + (1 << 14), None] * factors).min(axis=0), out=least)
            keys.append(xxhash.xxh3_128_digest(found.tobytes()))
            signatures.append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
        return [rows["doc_id"], counts, keys, signatures]

    return sign


def _set_maker(size: int):
    return lambda rows: [rows["doc_id"], [shingles(blank_words(t), size).view(np.int64) for t in rows["text"]]]


def _proposals(signed: DataFrame, least_equal: int) -> DataFrame:
    """Per text, the coordinate values it has to be compared under.

    Two texts with ``least_equal`` equal coordinates also share one among each
    text's rarest values, so the most frequent ``least_equal - 1`` are skipped, and
    values that only one text has can match nothing.
    """
    posts = signed.select("rep", F.posexplode("signature").alias("at", "value"))
    shared = posts.groupBy("at", "value").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("rep")
    return (join_large(posts, shared, ["at", "value"])
            .withColumn("k", F.count("*").over(own))
            .withColumn("rank", F.row_number().over(own.orderBy("n", "at", "value")))
            .where(F.col("rank") <= F.col("k") - least_equal + 1)
            .select("rep", "at", "value"))


def _meet(least_equal: int):
    """Which members of a posting list agree in enough coordinates."""
    def alike(members: pa.Table) -> np.ndarray:
        values = matrix(members["signature"], COORDINATES)
        equal = np.zeros((len(values), len(values)), np.uint8)
        for column in values.T:
            equal += column[:, None] == column
        return equal >= least_equal

    return alike


def _similar(percent: int, columns: int = 4096):
    """Which members reach the similarity threshold on their full sets.

    Common shingles are counted by a product of membership matrices, over a few
    thousand shingles at a time.  Shingles of one member only cannot be common.
    """
    def alike(members: pa.Table) -> np.ndarray:
        found = members["found"].combine_chunks()
        sizes = np.diff(found.offsets.to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        _, place, count = np.unique(found.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = count[place] > 1
        new = np.cumsum(count > 1) - 1
        owner, place = owner[shared], new[place[shared]]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        common = np.zeros((len(sizes), len(sizes)), np.float32)
        for at in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
            lo, hi = np.searchsorted(place, (at, at + columns))
            part = np.zeros((len(sizes), min(columns, int(place[-1]) + 1 - at)), np.float32)
            part[owner[lo:hi], place[lo:hi] - at] = 1
            common += part @ part.T
        return 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))

    return alike


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose word-shingle sets have a Jaccard similarity of at least
    ``percent`` / 100.

    Needs ``doc_id`` (integer) and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id
    reachable over links) and ``kept`` (the row is that document).  Texts that are
    null or have no words link with nothing; a text with fewer words than a shingle
    counts as one shingle.  Rows without doc_id get no component and are kept.

    Texts with equal shingle sets become one class first.  Classes are posted under
    each (coordinate, value) of their MinHash signature, and the members of a posting
    list that agree in enough coordinates form a family.  The full sets are compared
    within each family.  Both comparisons run in blocks of bounded size.  Links
    between classes are found with probability 1 - ``MISS_CHANCE`` at least, and none
    is below the threshold.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stash(map_rows(docs, _signer(shingle_words),
                            "doc_id long, n_shingles long, set_key binary, signature array<int>"), "signatures")
    classes = stash(signed.where("set_key is not null and doc_id is not null").groupBy("set_key")
                    .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")), "classes")
    least_equal = match_threshold(percent / 100)
    posts = stash(_proposals(classes, least_equal), "postings")
    members = join_large(posts, classes.select("rep", "signature"), "rep").withColumnRenamed("rep", "id")
    families = stash(components(link_groups(members, ["at", "value"], _meet(least_equal)))
                     .select(F.col("node").alias("doc_id"), F.col("component_id").alias("family")), "families")
    sets = map_rows(join_small(docs, families.select("doc_id"), "left_semi").dropDuplicates(["doc_id"]),
                    _set_maker(shingle_words), "doc_id long, found array<long>")
    compared = stash(join_large(sets, families, "doc_id").withColumnRenamed("doc_id", "id"), "shingle-sets")
    grouped = components(link_groups(compared, ["family"], _similar(percent)))

    of_class = (join_large(classes.select("set_key", "rep"), grouped.withColumnRenamed("node", "rep"), "rep", "left")
                .select("set_key", F.coalesce("component_id", "rep").alias("component_id")))
    return (join_large(signed.drop("signature"), of_class, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all documents, on two-word shingles at a similarity of 0.8."""
    return near_copies(read_table(spark, sf_dir, "documents"), shingle_words=2, percent=80)
