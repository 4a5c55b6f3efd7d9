"""Rejected lines that are only written differently come back into silver."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import assert_matches_sql, assert_same_rows, spark_rows
from tillroll.operators import repairs
from tillroll.operators.cleaning import clean_sales
from tillroll.plans import cleaning
from tillroll.schemas import RAW_LINE_SCHEMA, SILVER_COLUMNS


@pytest.mark.parametrize("folder,con", [("sf001", "duck001"), ("odd", "duck_odd")])
def test_reinstated_rows_match_sql(spark, request, folder, con):
    got = cleaning.reinstate_rejects(spark, request.getfixturevalue(folder))
    assert_matches_sql(got, request.getfixturevalue(con), cleaning.REINSTATE_REJECTS_SQL)


def test_job_merges_repairs_keeps_quarantine_and_repeats(spark, sf0001, tmp_path):
    root = str(tmp_path / "reinstated")
    raw = spark.read.parquet(f"{sf0001}/pos_lines.parquet")
    first = spark_rows(cleaning.reinstate_rejects(spark, sf0001, root))
    silver = spark.read.parquet(f"{root}/silver")
    rejected, before = spark.read.parquet(f"{root}/quarantine").count(), cleaning.reject_report(spark, sf0001).count()
    assert first and 0 < rejected < before
    # every row that no repaired line replaced is as it was
    others = silver.where("not reinstated").select(*SILVER_COLUMNS)
    assert others.exceptAll(clean_sales(raw)).isEmpty()
    assert_same_rows(spark_rows(cleaning.reinstate_rejects(spark, sf0001, root)), first)


# made-up spellings: (date, price, whether the line is valid, whether only as repaired)
SPELLINGS = [
    ("2024-03-05", "1.50", True, False), (" 2024-3-5\t", " 1.50 ", True, False),
    ("05/03/2024", "1.50", True, True), ("\t20240305 ", "1,5", True, True), ("2024-03-05", "\t1.50", True, True),
    ("2024-03-05", ",50", True, True), ("31/02/2024", "1.50", False, False), ("5/3/2024", "1.50", False, False),
    ("20241305", "1.50", False, False), ("2024-03-05", "1,500", False, False), ("2024-03-05", "1.234,50", False, False),
    ("2024-03-05", "-1,50", False, False), ("2024-03-05", "1,5,0", False, False), (None, "1,50", False, False),
    ("05/03/2024", None, False, False), ("", "", False, False),
]


def made_up_lines(spark, rows):
    """Lines of (transaction_id, purchase_date, unit_price, source_file), equal in all else."""
    return spark.createDataFrame(
        [(i, day, 1, "Panamá", "PA-1", "Té", "Bebidas", "2", price, "app", "cash", file) for i, day, price, file in rows],
        RAW_LINE_SCHEMA)


def test_accepted_spellings(spark):
    raw = made_up_lines(spark, [(n, day, price, "a") for n, (day, price, _, _) in enumerate(SPELLINGS)])
    got = {r.transaction_id: r.reinstated for r in repairs.silver_with_repairs(raw).collect()}
    assert got == {n: repaired for n, (_, _, valid, repaired) in enumerate(SPELLINGS) if valid}
    rejected = repairs.still_rejected(raw).select("transaction_id", "purchase_date_text", "unit_price_text")
    assert {tuple(r) for r in rejected.collect()} == {(n, d, p) for n, (d, p, valid, _) in enumerate(SPELLINGS) if not valid}


def test_repaired_lines_compete_by_the_usual_rule(spark):
    rows = [(1, "2024-03-05", "1.50", "a"), (1, "05/03/2024", "9,50", "b"),  # the later file wins
            (2, "2024-03-05", "1.50", "b"), (2, "05/03/2024", "9,50", "a"),
            (3, "05/03/2024", "1,50", "a"), (3, "2024-03-05", "1.50", "a"),  # equal but for the spelling
            (None, "05/03/2024", "1,50", "a"), (None, "05/03/2024", "1,40", "a")]  # null ids are one id
    silver = repairs.silver_with_repairs(made_up_lines(spark, rows))
    got = {(r.transaction_id, r.unit_price, r.reinstated) for r in silver.collect()}
    assert got == {(1, 9.5, True), (2, 1.5, False), (3, 1.5, False), (None, 1.4, True)}
    assert repairs.silver_with_repairs(made_up_lines(spark, [])).where(F.lit(True)).isEmpty()
