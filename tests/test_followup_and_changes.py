"""Suggested matches, tax credit, extract changes and regional COVID figures."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from tallyspark.operators.changes import apply_changes, extract_changes
from tallyspark.operators.nearest import nearest_match
from tallyspark.plans import covid_regions as CR
from tallyspark.plans import department as DP
from tallyspark.plans import reconcile_followup as RF
from tallyspark.sources.tables import read_ledgers, read_table
from tests.oracle import assert_same_rows, duck

CASES = [
    (RF.reconcile_suggested_matches, RF.SUGGESTED_MATCHES_SQL),
    (RF.reconcile_tax_credit, RF.TAX_CREDIT_SQL),
    (DP.staff_extract_changes, DP.STAFF_EXTRACT_CHANGES_SQL),
    (CR.covid_seven_day_positivity, CR.SEVEN_DAY_POSITIVITY_SQL),
    (CR.covid_new_cases, CR.NEW_CASES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables), duck(tables), sql)


def test_nearest_match_equals_trying_every_pair(spark):
    """One key holds most rows, with ties in every rank of the order."""
    rng = random.Random(11)

    def rows(n):
        return [(rng.choice(["big"] * 9 + ["small", None]), dt.date(1970, 1, 1) + dt.timedelta(rng.randrange(-40, 60)),
                 rng.choice([None, Decimal(rng.randrange(-6000, 6000)) / 100]), f"n{rng.randrange(50)}") for _ in range(n)]

    left, right = [(*r, i) for i, r in enumerate(rows(400))], rows(400)
    schema = "party string, date date, amount decimal(18,2), name string"
    found = nearest_match(spark.createDataFrame(left, schema + ", id long"), spark.createDataFrame(right, schema),
                          ["party"], "date", "amount", 5, Decimal("50.00"), "name")
    want = {}
    for party, date, amount, _, i in left:
        near = [(abs((d - date).days), abs(a - amount), d, n, (d - date).days, a - amount) for p, d, a, n in right
                if party is not None and p == party and None not in (a, amount) and abs((d - date).days) <= 5 and abs(a - amount) <= 50]
        if near:
            _, _, d, n, apart, gap = min(near)
            want[i] = (apart, gap, (d, n))
    assert {r.id: (r.days_apart, r.gap, tuple(r.match)) for r in found.collect()} == want


def test_search_joins_on_number_and_time_not_on_supplier(spark, sf01):
    plan = RF.reconcile_suggested_matches(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "_bucket" in join and "_number" in join and "supplier_gstin" in join


def test_swapping_ledgers_swaps_the_tax_columns(spark, sf01):
    x, y = read_ledgers(spark, sf01)
    one, other = ({(r.gstin, r.invoice_month): r for r in RF.tax_credit(*pair).collect()} for pair in ((x, y), (y, x)))
    assert one.keys() == other.keys()
    for key, r in one.items():
        assert (r.tax_booked, r.tax_backed, r.tax_at_risk) == (other[key].tax_filed, other[key].tax_backed, other[key].tax_unclaimed)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_turn_one_extract_into_the_other(spark, data_root, folder):
    today, before = (read_table(spark, f"{data_root}/{folder}", name).select("id", "name", "dept") for name in ("staff_directory", "staff_previous"))
    changes = extract_changes(today, before)
    assert Counter(map(tuple, apply_changes(before, changes).collect())) == Counter(map(tuple, today.collect()))
    swapped = {(*r[:3], {"added": "removed", "removed": "added"}[r.change], r.copies) for r in extract_changes(before, today).collect()}
    assert swapped == set(map(tuple, changes.collect())) and swapped
    assert extract_changes(today, today).isEmpty()


def test_changes_of_another_extract_are_refused(spark):
    before = spark.createDataFrame([(1, "a")], "id long, name string")
    changes = spark.createDataFrame([(2, "b", "removed", 1)], "id long, name string, change string, copies long")
    with pytest.raises(Exception, match="does not hold"):
        apply_changes(before, changes).collect()


def test_new_cases_add_up_to_the_last_total(spark, sf01):
    kept = CR.latest_by_region(read_table(spark, sf01, "covid_cases"), ["Confirmed", "Cured", "Deaths"]).collect()
    last = {}
    for r in sorted(kept, key=lambda r: r.Date):
        if r.Confirmed is not None:
            last[r.region] = r.Confirmed
    total = Counter()
    for r in CR.covid_new_cases(spark, sf01).collect():
        total[r.region] += r.new_confirmed or 0
    assert {k: v for k, v in total.items() if v} == {k: v for k, v in last.items() if v}
