"""Operators on small hand-built rows, including the edge cases of each."""

import pytest
from pyspark.sql import functions as F

from rillet.columns import BATCH, KEY
from rillet.operators import aggregates, dedup, filters, keys, windows
from rillet.operators.filters import Clause, FilterConfigError
from tests.fixtures import flat, seqs

SEC = 1000


def batches10(spark):
    return windows.assign_batches(flat(spark), 10 * SEC)


@pytest.mark.parametrize("clauses,expected", [
    ([Clause("kind", "equals", "view")], [2, 5]),
    ([Clause("note", "begins with", "al")], [1, 3, 7]),
    ([Clause("note", "ends with", "ta")], [4, 5]),
    ([Clause("note", "is null")], [6]),
    ([Clause("note", "is not null")], [1, 2, 3, 4, 5, 7, 8]),
    ([Clause("note", "is not empty")], [1, 3, 4, 5, 7, 8]),
    ([Clause("amount", "greater than", 7)], [2, 4, 6, 8]),
    ([Clause("amount", "greater than", "7")], [2, 4, 6, 8]),
    # Left to right: (view OR click) AND amount > 6; SQL precedence would add 5.
    ([Clause("kind", "equals", "view"), Clause("kind", "equals", "click", "OR"),
      Clause("amount", "greater than", 6, "AND")], [2, 4, 7]),
    ([Clause("kind", "equals", "view"), Clause("note", "begins with", "al", "OR")],
     [1, 2, 3, 5, 7]),
    ([Clause("note", "begins with", "")], [1, 2, 3, 4, 5, 7, 8]),
])
def test_filter_chain(spark, clauses, expected):
    assert seqs(filters.filter_chain(flat(spark), clauses)) == expected


def test_filter_numeric_literal_against_text_column(spark):
    df = flat(spark).withColumn("amount_text", F.col("amount").cast("string"))
    assert seqs(filters.filter_greater_than(df, "amount_text", 7)) == [2, 4, 6, 8]


def test_filter_rejects_bad_configuration(spark):
    with pytest.raises(FilterConfigError):
        filters.filter_chain(flat(spark), [Clause("kind", "contains", "x")])
    with pytest.raises(FilterConfigError):
        filters.filter_chain(flat(spark), [Clause("kind", "equals", "view"),
                                           Clause("kind", "equals", "click", "NONE")])
    with pytest.raises(FilterConfigError):
        filters.clauses_from_config({"count": 1, "column_1": "kind", "operator_1": "equals"})


def test_filter_config_parsing_uses_text_before_colon(spark):
    section = {"count": 2, "logicalOperator_1": "NONE", "column_1": "kind:string",
               "operator_1": "equals", "filterValue_1": "view", "logicalOperator_2": "OR",
               "column_2": "note:string", "operator_2": "begins with", "filterValue_2": "al"}
    assert seqs(filters.filter_chain(flat(spark), filters.clauses_from_config(section))) == \
        [1, 2, 3, 5, 7]


def test_key_by_escapes_and_legacy_form(spark):
    rows = [("u1", "Oslo"), ("a#b", "c"), ("a", "b#c"), ("u2", None), ("u2", "null"),
            ("u3", None), ("x\\", "y")]
    df = spark.createDataFrame(rows, "id string, city string").select(
        "id", F.struct(F.struct(F.col("city").alias("city")).alias("geo")).alias("who"))
    df = df.withColumn("who", F.when(F.col("id") == "u3", F.lit(None)).otherwise(F.col("who")))
    esc = [r[KEY] for r in keys.key_by(df, ["id", "who.geo.city"]).collect()]
    legacy = [r[KEY] for r in keys.key_by(df, ["id", "who.geo.city"], escape=False).collect()]
    assert esc == ["u1#Oslo", "a\\#b#c", "a#b\\#c", "u2#\\N", "u2#null", "u3#\\N", "x\\\\#y"]
    assert legacy == ["u1#Oslo", "a#b#c", "a#b#c", "u2#null", "u2#null", "u3#null", "x\\#y"]
    assert len(set(esc)) == len(esc)


def test_key_fields_end_at_first_colon():
    assert keys.parse_key_fields("a:string,b:string") == ["a"]
    assert keys.parse_key_fields("account,party.geo.city:string") == ["account", "party.geo.city"]


def _order(df):
    return [r["_seq"] for r in df.orderBy(BATCH, "pos").collect()]


def test_counts_and_reducers_per_batch(spark):
    df = batches10(spark)
    counts = {r[BATCH]: r["n"] for r in aggregates.count_per_batch(df, spark, 10 * SEC).collect()}
    assert counts == {10000: 4, 20000: 2, 30000: 0, 40000: 2}
    sums = {r[BATCH]: r["s"] for r in
            aggregates.reduce_batches(df, {"s": windows.Agg("sum", "amount")}).collect()}
    assert sums == {10000: 38, 20000: 30, 40000: 27}
    by_key = {(r[BATCH], r[KEY]): r["s"] for r in aggregates.reduce_by_key(
        keys.key_by_column(df, "uid"), {"s": "sum(amount)"}).collect()}
    assert by_key == {(10000, "a"): 10, (10000, "b"): 28, (20000, "a"): 30, (20000, "c"): None,
                      (40000, "a"): 7, (40000, "b"): 20}


def _window_counts(df):
    return {r[BATCH]: r["n"] for r in df.groupBy(BATCH).agg(F.count(F.lit(1)).alias("n")).collect()}


@pytest.mark.parametrize("length,slide,expected", [
    (20, 10, {10000: 4, 20000: 6, 30000: 2, 40000: 2, 50000: 2}),
    (20, 20, {20000: 6, 40000: 2}),
    (30, 20, {20000: 6, 40000: 4, 60000: 2}),
    (10, 20, {20000: 2, 40000: 2}),
])
def test_window_rows(spark, length, slide, expected):
    assert _window_counts(windows.window_rows(flat(spark), length * SEC, slide * SEC)) == expected
    agg = windows.window_aggregate(flat(spark), length * SEC, slide * SEC, [], {"n": windows.count()})
    assert {r[BATCH]: r["n"] for r in agg.collect()} == expected


def test_window_reducers(spark):
    df = keys.key_by_column(flat(spark), "uid")
    total = windows.window_aggregate(df, 30 * SEC, 20 * SEC, [], {"s": windows.Agg("sum", "amount")})
    assert {r[BATCH]: r["s"] for r in total.collect()} == {20000: 68, 40000: 57, 60000: 27}
    keyed = windows.window_aggregate(df, 30 * SEC, 20 * SEC, [KEY], {"s": windows.Agg("sum", "amount")})
    assert {(r[BATCH], r[KEY]): r["s"] for r in keyed.collect()} == {
        (20000, "a"): 40, (20000, "b"): 28, (20000, "c"): None, (40000, "a"): 37,
        (40000, "b"): 20, (40000, "c"): None, (60000, "a"): 7, (60000, "b"): 20}
    direct = windows.window_aggregate_exprs(df, 30 * SEC, 20 * SEC, [], {"s": "sum(amount)"})
    assert {r[BATCH]: r["s"] for r in direct.collect()} == {20000: 68, 40000: 57, 60000: 27}


def test_store_and_pending_anti_joins(spark):
    df = keys.key_by_column(flat(spark), "uid")
    known = spark.createDataFrame([("b",)], "row_key string")
    pending = spark.createDataFrame([("c", "x"), ("a", None)], "row_key string, event string")
    assert seqs(dedup.dedup_against_store(df, known)) == [1, 3, 5, 6, 7]
    assert seqs(dedup.dedup_against_pending(df, known, pending)) == [1, 3, 6, 7]
    nulls = df.withColumn(KEY, F.when(F.col("_seq") == 2, None).otherwise(F.col(KEY)))
    assert 2 in seqs(dedup.dedup_against_store(nulls, known))


def _idle_rows(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, k string, t bigint")
    return df.withColumn("_ts", F.timestamp_seconds("t")).withColumn("_seq", F.col("id"))


IDLE_ROWS = [(1, "a", 100), (2, "a", 100), (3, "b", 100), (4, "a", 108), (5, "a", 116),
             (6, "a", 124), (7, "a", 132), (8, "a", 140), (9, "b", 140)]


@pytest.mark.parametrize("bucket_s", [1, 7, 3600])
def test_idle_dedup_keeps_first_row_of_each_burst(spark, bucket_s):
    df = _idle_rows(spark, IDLE_ROWS)
    kept = dedup.idle_dedup(df, ["k"], 10, bucket_s=bucket_s)
    assert sorted(r["id"] for r in kept.collect()) == [1, 3, 9]


def test_idle_dedup_edges(spark):
    rows = [(1, "a", 0), (2, "a", 10), (3, "a", 21), (4, "", 0), (5, "", 5), (6, None, 0),
            (7, None, 50)]
    kept = dedup.idle_dedup(_idle_rows(spark, rows), ["k"], 10, bucket_s=4)
    # A gap of exactly the timeout is a duplicate; '' and null are ordinary keys.
    assert sorted(r["id"] for r in kept.collect()) == [1, 3, 4, 6, 7]


def test_gap_sessions(spark):
    rows = [(1, "a", 0), (2, "a", 1800), (3, "a", 3601), (4, "a", 3700), (5, "b", 10)]
    df = _idle_rows(spark, rows).withColumn("amount", F.col("id").cast("double"))
    for bucket in (60, 3600, 86400):
        out = dedup.gap_sessions(df, ["k"], 1800, "amount", bucket_s=bucket)
        got = sorted((r["k"], r["n"], r["total"]) for r in out.collect())
        assert got == [("a", 2, 3.0), ("a", 2, 7.0), ("b", 1, 5.0)]


def test_fold_by_key_matches_native_max_row(spark):
    df = keys.key_by_column(windows.assign_batches(flat(spark), 10 * SEC), "uid").repartition(3)
    native = aggregates.max_row_by_key(df, "amount", "_seq")

    def keep_larger(pdf):
        ordered = pdf.sort_values(["amount", "_seq"], ascending=[False, True], na_position="last")
        return ordered.head(1)

    folded = aggregates.fold_by_key(df, [BATCH, KEY], keep_larger)
    assert seqs(folded) == seqs(native)


def test_repartition_even_job_balances_every_hour(spark, data_dir):
    from rillet.jobs.storage import repartition_even

    spread = repartition_even(spark, f"{data_dir}/sf0.01")
    hours = spread.groupBy(F.date_trunc("hour", "ingest_time").alias("h"), F.spark_partition_id().alias("p")).count()
    sizes = hours.groupBy("h").agg(F.count("*").alias("parts"), F.max("count").alias("most"), F.min("count").alias("least"))
    assert sizes.where("most - if(parts = 4, least, 0) > 1").count() == 0


def test_repartition_even_is_exact_under_skew(spark):
    from rillet.operators.partitioning import repartition_even, storage_level
    df = spark.range(0, 1001).select(F.lit("hot").alias("k"), "id")
    spread = repartition_even(df, 4)
    sizes = [r["n"] for r in spread.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert sorted(sizes) == [250, 250, 250, 251]
    assert spread.count() == 1001
    with pytest.raises(ValueError):
        storage_level("MEMORY_SOMETIMES")
    assert storage_level("memory_and_disk_ser") is not None


def test_exact_percentiles_match_nearest_rank_across_partitions(spark):
    import math
    import random

    from rillet.operators.sketches import exact_percentiles

    rng = random.Random(7)
    rows = [("hot", rng.randrange(0, 500)) for _ in range(3000)] + \
           [("cold", rng.randrange(-50, 50)) for _ in range(7)] + [("cold", None)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {r["g"]: (r["n"], r["p50"], r["p99"], r["top"]) for r in
               exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99, "top": 1.0}).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for g in ("hot", "cold"):
        values = sorted(v for k, v in rows if k == g and v is not None)
        n = len(values)
        want = (n, values[math.ceil(0.5 * n) - 1], values[math.ceil(0.99 * n) - 1], values[-1])
        assert got[g] == want, (g, got[g], want)
