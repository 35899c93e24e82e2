"""COVID analytics, department extract and scorecards against DuckDB statements."""

from __future__ import annotations

import math
import os

import pytest
from tallyspark.plans import covid as C
from tallyspark.plans import department as DP
from tests.oracle import duck


def test_top_states_come_in_date_order(spark, sf01):
    dates = [r.Date for r in C.covid_top_positivity_states(spark, sf01).collect()]
    assert dates == sorted(dates)


def test_positivity_ties_and_zero_denominators(spark):
    rows = [("2020-04-01", "A", 100, 10), ("2020-04-01", "B", 200, 20), ("2020-04-01", "C", 100, 5),
            ("2020-04-02", "A", 0, 5), ("2020-04-02", "B", 50, 1), ("2020-04-03", "A", 100, None)]
    df = spark.createDataFrame(rows, "Date string, State string, TotalSamples long, Positive long") \
        .selectExpr("cast(Date as date) Date", "State", "TotalSamples", "Positive")
    got = sorted((str(r.Date), r.State) for r in C.top_positivity_states(df).collect())
    assert got == [("2020-04-01", "A"), ("2020-04-01", "B"), ("2020-04-02", "B")]


def test_foreign_share_examples(spark):
    df = spark.createDataFrame([(1, 9), (2, 8), (0, 20)], "ConfirmedForeignNational long, ConfirmedIndianNational long")
    pct = [r.ConfirmedForeignNationalPer for r in C.foreign_share_percent(df).collect()]
    frac = [r.confirmedforeignnational_per for r in C.foreign_share_fraction(df).collect()]
    assert pct == [33.33, 66.67, 0.0]
    assert frac == [0.025, 0.05, 0.0]


def test_positivity_median_within_rank_bound(spark, sf01):
    got = {r.Date: r for r in C.approx_positivity_median_by_date(spark, sf01).collect()}
    exact = {d: (n, v) for d, n, v in duck(sf01).execute(C.POSITIVITY_MEDIAN_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for d, (n, vals) in exact.items():
        assert got[d].n == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[d].median_rate]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_export_round_trips(spark, sf01, scratch):
    staff = DP.read_table(spark, sf01, "staff_directory")
    n = DP.export_staff_csv(staff, f"{scratch}/export")
    assert n == staff.count()
    back = DP.read_staff_export(spark, f"{scratch}/export")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, staff.collect()), key=str)


def test_department_filter_is_exact(spark):
    df = spark.createDataFrame([(1, "a", "IT"), (2, "b", "Finance"), (3, "c", "Finance"), (4, "d", "finance"),
                                (5, "e", None), (6, "f", " Finance")], "id long, name string, dept string")
    assert sorted(r.id for r in DP.filter_equals(df, "dept", "Finance").collect()) == [2, 3]
    assert {r.dept: r.staff_count for r in DP.count_by(df).collect()} == {
        "IT": 1, "Finance": 2, "finance": 1, None: 1, " Finance": 1}
