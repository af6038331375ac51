"""Shares of good documents per site."""

import math

import pytest

from rillet.llm.site_quality import QUALITY_BY_SITE_SQL, quality_by_site, site_shares
from tests.oracle import duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_shares_match_sql(spark, data_dir, tables):
    found = {(r["site"], r["path"]): (r["n"], r["raw_share"], r["share"]) for r in quality_by_site(spark, f"{data_dir}/{tables}").collect()}
    con = duck(f"{data_dir}/{tables}")
    con.execute(f"CREATE OR REPLACE VIEW site_documents AS SELECT * FROM read_parquet('{data_dir}/{tables}/site_documents.parquet')")
    expected = {r[:2]: r[2:] for r in con.sql(QUALITY_BY_SITE_SQL).fetchall()}
    assert found.keys() == expected.keys() and len(found) > 10
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for k in found for a, b in zip(found[k], expected[k]))


def test_shares_lie_between_the_raw_and_the_wider_one(spark):
    schema = "site string, path string, good boolean, n int"
    rows = [("A.example", "x", True, 1), ("a.example", None, True, 1), ("b.example", "x", False, 1), (None, "x", True, 1), ("b.example", "y", None, 1)]
    found = {(r["site"], r["path"]): r["share"] for r in site_shares(spark.createDataFrame(rows, schema)).collect()}
    assert found.keys() == {("a.example", None), ("a.example", "x"), ("b.example", None), ("b.example", "x")}
    assert 2 / 3 < found["a.example", None] < found["a.example", "x"] < 1 and 0 < found["b.example", "x"] < found["b.example", None] < 2 / 3
    assert site_shares(spark.createDataFrame([], schema)).count() == 0
