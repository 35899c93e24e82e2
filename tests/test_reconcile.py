"""Reconciliation: worked examples, properties and DuckDB statements of the same results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import reconcile as R
from tallyspark.sources.tables import LEDGER_SCHEMA
from tests.oracle import assert_same_rows, duck

D = Decimal


def _lines(spark, rows):
    return spark.createDataFrame(
        [(n, "G1", "AAB", dt.date.fromisoformat(d) if d else None, None if a is None else D(a),
          None if g is None else D(g)) for n, d, a, g in rows], LEDGER_SCHEMA)


@pytest.fixture(scope="module")
def worked(spark):
    x = _lines(spark, [("N1", "2025-01-01", "60", "10.80"), ("N1", "2025-01-01", "40", "7.20"),
                       ("N2", "2025-01-01", "200", "36"), ("N3", "2025-01-02", "300", "54"),
                       ("N4", "2025-01-02", "400", "72"), ("N6", "2025-01-03", None, "2"),
                       ("N7", "2025-01-04", "700", "126"), ("N8", "2025-01-06", "80", None),
                       (None, "2025-01-06", "999", "1")])
    y = _lines(spark, [("N1", "2025-01-01", "100", "18"), ("N2", "2025-01-01", "250", "45"),
                       ("N3", "2025-01-02", "249.99", "45"), ("N5", "2025-01-02", "500", "90"),
                       ("N6", "2025-01-03", "10", "3"), ("N7", "2025-01-05", "700", "126"),
                       ("N8", "2025-01-06", "80", "14")])
    return x, y


def test_exclusive_worked_example(worked):
    x, y = worked
    classified = R.classify_ledgers(x, y)
    cats = {(r.invoice_no, str(r.invoice_date)): r.category for r in classified.collect()}
    assert cats == {("N1", "2025-01-01"): "Type A", ("N2", "2025-01-01"): "Type B",
                    ("N3", "2025-01-02"): "Type C", ("N4", "2025-01-02"): "Type E",
                    ("N5", "2025-01-02"): "Type D", ("N6", "2025-01-03"): "Type A",
                    ("N7", "2025-01-04"): "Type E", ("N7", "2025-01-05"): "Type D",
                    ("N8", "2025-01-06"): "Type A"}
    totals = {r.category: (r.invoice_count, r.total_amount_x, r.total_amount_y)
              for r in R.category_totals(classified).collect()}
    assert totals == {"Type A": (3, D("130.00"), D("225.00")), "Type B": (1, D("236.00"), D("295.00")),
                      "Type C": (1, D("354.00"), D("294.99")), "Type D": (2, None, D("1416.00")),
                      "Type E": (2, D("1298.00"), None)}


def test_as_written_worked_example(worked):
    x, y = worked
    xi, yi = R.consolidate_invoices(x), R.consolidate_invoices(y)
    detail = R.classify_as_written(xi, yi)
    got = sorted((r.category, r.invoice_no) for r in detail.collect())
    want = sorted([("Type A", n) for n in ("N1", "N6", "N8")] + [("Type B", n) for n in ("N1", "N2", "N3", "N6", "N8")]
                  + [("Type C", "N3")] + [("Type D", n) for n in ("N2", "N3", "N5")]
                  + [("Type E", n) for n in ("N2", "N3", "N4")])
    assert got == want
    totals = {r.category: (r.total_amount_x, r.total_amount_y)
              for r in R.category_totals_as_written(detail, xi, yi).collect()}
    assert totals == {"Type A": (D("390.00"), D("675.00")), "Type B": (D("3600.00"), D("4074.95")),
                      "Type C": (D("354.00"), D("294.99")), "Type D": (D("1770.00"), D("2359.98")),
                      "Type E": (D("2124.00"), D("1769.97"))}


def test_swapping_ledgers_swaps_d_and_e(worked):
    x, y = worked
    a = {(r.invoice_no, str(r.invoice_date)): r.category for r in R.classify_ledgers(x, y).collect()}
    b = {(r.invoice_no, str(r.invoice_date)): r.category for r in R.classify_ledgers(y, x).collect()}
    swap = {"Type D": "Type E", "Type E": "Type D"}
    assert b == {k: swap.get(v, v) for k, v in a.items()}


def test_run_length_examples(spark):
    df = spark.createDataFrame([("AAB",), ("Supplier#000000079",), ("",), (None,)], "s string")
    got = [(r.e, r.m) for r in df.select(R.run_length_encode("s").alias("e"), R.masked_id("s").alias("m")).collect()]
    assert got == [("A2B1", "7961c17c1ca51f27da4eddd2cf99b61d"),
                   ("S1u1p2l1i1e1r1#1077191", "b84c6596b471bf23eaa73a556d40ee4e"),
                   ("", "d41d8cd98f00b204e9800998ecf8427e"), (None, None)]


def test_masking_needs_no_python_worker(spark, sf01):
    plan = R.masked_party_day_totals(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("query,sql", [
    (R.reconcile_invoices, R.RECONCILE_INVOICES_SQL),
    (R.reconcile_category_totals, R.CATEGORY_TOTALS_SQL),
    (R.reconcile_invoices_as_written, R.AS_WRITTEN_DETAIL_SQL),
    (R.reconcile_category_totals_as_written, R.AS_WRITTEN_TOTALS_SQL),
    (R.ledger_invoice_totals, R.INVOICE_TOTALS_SQL),
    (R.ledger_party_day_totals, R.PARTY_DAY_TOTALS_SQL),
    (R.masked_party_day_totals, R.MASKED_PARTY_DAY_TOTALS_SQL),
    (R.supplier_id_run_length, R.SUPPLIER_RUN_LENGTH_SQL),
    (R.ledger_key_quarantine, R.KEY_QUARANTINE_SQL),
    (R.ledger_duplicate_lines, R.DUPLICATE_LINES_SQL),
    (R.invoice_date_mismatches, R.DATE_MISMATCHES_SQL),
    (R.supplier_mismatch_ranking, R.SUPPLIER_MISMATCH_RANKING_SQL),
    (R.reconcile_monthly_totals, R.MONTHLY_TOTALS_SQL),
    (R.reconcile_tolerance_sweep, R.TOLERANCE_SWEEP_SQL),
    (R.buyer_supplier_gap_summary, R.GAP_SUMMARY_SQL),
    (R.reconcile_tax_mismatches, R.TAX_MISMATCHES_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables), duck(tables), sql)


def test_monthly_upsert_equals_full_run(spark, odd):
    assert_same_rows(R.reconcile_monthly_upsert(spark, odd), duck(odd), R.MONTHLY_UPSERT_SQL)


def test_approx_distinct_within_bound(spark, sf01):
    got = {r.supplier_gstin: r.distinct_invoices for r in R.approx_distinct_invoices_per_supplier(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(R.DISTINCT_INVOICES_EXACT_SQL).fetchall())
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(2, 0.05 * v)


def test_amount_quantiles_within_rank_bound(spark, sf01):
    import math
    got = {(r.side, r.category): r for r in R.approx_amount_quantiles_by_category(spark, sf01).collect()}
    exact = {(s, c): (n, vals) for s, c, n, vals in duck(sf01).execute(R.AMOUNT_QUANTILES_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for key, (n, vals) in exact.items():
        row = got[key]
        assert row.n == n
        slack = max(1, 0.01 * n)
        for p, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, a in enumerate(vals) if a == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_classification_conserves_totals(spark, sf01):
    x, y = R.read_ledgers(spark, sf01)
    xi = R.consolidate_invoices(x)
    classified = R.classify_invoices(xi, R.consolidate_invoices(y))
    assert classified.groupBy(*R.INVOICE_KEY).count().where("count > 1").count() == 0
    s_cat = classified.agg(F.sum("total_amount_x")).first()[0]
    s_led = xi.agg(F.sum("total_amount")).first()[0]
    assert s_cat == s_led


def test_single_month_runs_match_the_backfill(spark, odd, scratch):
    x, y = R.read_ledgers(spark, odd)
    months = [r[0] for r in R.invoice_months(x, y).orderBy("invoice_month").collect()]
    for m in months[::-1] + months[:2]:
        R.upsert_month(x, y, m, f"{scratch}/by_month")
    R.upsert_months(x, y, f"{scratch}/backfill")
    a = sorted(map(tuple, R.read_monthly_table(spark, f"{scratch}/by_month").collect()), key=str)
    b = sorted(map(tuple, R.read_monthly_table(spark, f"{scratch}/backfill").collect()), key=str)
    assert a == b


def test_month_without_invoices_loses_its_rows(spark, odd, scratch):
    x, y = R.read_ledgers(spark, odd)
    first, second = [r[0] for r in R.invoice_months(x, y).orderBy("invoice_month").limit(2).collect()]
    for month in (first, second):
        R.upsert_month(x, y, month, scratch)
    R.upsert_month(x.limit(0), y.limit(0), first, scratch)
    assert {r.invoice_month for r in R.read_monthly_table(spark, scratch).collect()} == {second}


def test_rerun_replaces_detail_and_summary(spark, odd, scratch):
    x, y = R.read_ledgers(spark, odd)
    for _ in range(2):
        R.run_reconciliation(x, y, f"{scratch}/detail", f"{scratch}/summary")
    detail = spark.read.parquet(f"{scratch}/detail")
    assert detail.count() == detail.select(*R.INVOICE_KEY).distinct().count()
    summary = {r.category: r.invoice_count for r in spark.read.parquet(f"{scratch}/summary").collect()}
    assert summary == {r.category: r.invoice_count for r in R.category_totals(R.classify_ledgers(x, y)).collect()}


def test_line_break_in_ledger_csv_is_part_of_the_value(spark, scratch):
    R.write_ledger_csv(_lines(spark, [("A\n1", "2024-01-05", "10", "1"), ("A2", None, None, None)]), f"{scratch}/csv")
    found, malformed = R.load_ledger_csv(spark, f"{scratch}/csv", f"{scratch}/table")
    assert {r.invoice_no for r in found.collect()} == {"A\n1", "A2"} and malformed.count() == 0
