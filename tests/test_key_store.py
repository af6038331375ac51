"""A key store that several loaders share."""

from pyspark.sql import functions as F
from rillet.streaming.keystore import KeyStore


def keys(spark, names):
    return spark.createDataFrame([(n,) for n in names], "key string")


def owned(df):
    return sorted(r["key"] for r in df.collect())


def test_each_key_has_one_owner(spark, scratch):
    store = KeyStore(spark, f"{scratch}/store", keys(spark, ["a", "b", "b", None]), buckets=4)
    other = KeyStore(spark, f"{scratch}/store")
    assert owned(store.claim(keys(spark, ["a", "c", "d"]), "one")) == ["c", "d"]
    assert owned(other.claim(keys(spark, ["b", "c", "e", " c"]), "two")) == [" c", "e"]
    # A repeated claim gives the same keys, from a restarted loader too.
    assert owned(KeyStore(spark, f"{scratch}/store").claim(keys(spark, ["a", "c", "d"]), "one")) == ["c", "d"]
    assert {(r["key"], r["loader"]) for r in other.read().collect()} == {
        ("a", None), ("b", None), ("c", "one"), ("d", "one"), ("e", "two"), (" c", "two")}


def test_a_loader_that_was_overtaken_gives_way(spark, scratch, monkeypatch):
    slow, fast = (KeyStore(spark, f"{scratch}/store") for _ in range(2))
    commit = slow._commit

    def overtaken(version, state):
        monkeypatch.setattr(slow, "_commit", commit)
        assert owned(fast.claim(keys(spark, ["x", "y"]), "fast")) == ["x", "y"]
        return commit(version, state)

    monkeypatch.setattr(slow, "_commit", overtaken)
    assert owned(slow.claim(keys(spark, ["y", "z"]), "slow")) == ["z"]
    assert {(r["key"], r["loader"]) for r in slow.read().collect()} == {("x", "fast"), ("y", "fast"), ("z", "slow")}


def test_only_buckets_that_may_hold_a_key_are_read(spark, scratch):
    known = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    store = KeyStore(spark, f"{scratch}/store", known, buckets=32)
    segments = store._latest()[1]["segments"]
    assert len(store.places(keys(spark, ["k17"]), segments)) == 1
    assert len(store.places(keys(spark, [f"new{i}" for i in range(100)]), segments)) <= 3
    # Small segments are merged, and nothing is lost.
    for i in range(6):
        store.claim(keys(spark, [f"later{i}", "k5"]), "one")
    assert len(store._latest()[1]["segments"]) <= 4
    assert store.read().count() == store.read().distinct().count() == 20_006
