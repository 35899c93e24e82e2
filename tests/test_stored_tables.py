"""Tables kept from run to run: the run log, the strike table and versioned loads."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tallyspark.plans import strikes as S
from tallyspark.plans import workforce as W
from tallyspark.sources.run_tables import RunTables
from tests.oracle import assert_same_rows, duck

MESSAGES = "message_id long, ts timestamp, emp_id long, flagged boolean, received_at timestamp"


def test_a_stopped_run_is_invisible_and_a_repeated_one_adds_nothing(spark, scratch):
    table = RunTables(spark, f"{scratch}/kept")
    assert table.all("rows") is None and table.latest("rows") is None
    one, two = (spark.createDataFrame([(n,)], "n long") for n in (1, 2))
    assert table.add({"rows": one, "notes": one}, "monday")
    broken = two.selectExpr("raise_error('stopped midway') as n")
    with pytest.raises(Exception, match="stopped midway"):
        table.add({"rows": two, "notes": broken}, "tuesday")
    assert [r.n for r in table.all("rows").collect()] == [1]
    assert table.add({"rows": two, "notes": two}, "tuesday") and not table.add({"rows": two, "notes": two}, "tuesday")
    assert sorted(r.n for r in table.all("rows").collect()) == [1, 2]
    assert [r.n for r in table.latest("notes").collect()] == [2]
    assert [entry.run for entry in table.log()] == ["monday", "tuesday"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strike_update_matches_duckdb(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(S.strike_table_daily_update(spark, tables), duck(tables), S.STRIKE_TABLE_DAILY_UPDATE_SQL)


def test_strike_updates_in_any_number_of_steps_give_the_same_counts(spark, scratch):
    """Messages arrive day by day, with redelivered copies, and every update is repeated.  All messages are made up."""
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    sent = [(i, start, rng.choice([1, 2, 3, 99, None]), rng.choice([True, True, False, None]), start + dt.timedelta(hours=i)) for i in range(60)]
    copies = [(*row[:4], row[4] + dt.timedelta(hours=30)) for row in rng.sample(sent, 20)]
    employees = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "emp_id long, name string")
    active = spark.createDataFrame([(3,), (4,)], "emp_id long")
    table = RunTables(spark, f"{scratch}/strikes")
    table.add({"strikes": spark.createDataFrame([(2, 7, sent[10][4]), (50, 3, start)], S.STRIKES)})
    for hours in (24, 48, 200):
        seen = [r for r in sent + copies if r[4] <= start + dt.timedelta(hours=hours)]
        messages = spark.createDataFrame(seen, MESSAGES)
        S.update_strike_table(table, messages, employees, active)
        before = sorted(map(tuple, table.latest("strikes").collect()))
        assert sorted(map(tuple, S.update_strike_table(table, messages, employees, active).collect())) == before
    want = Counter({2: 7, 50: 3, 3: 0, 4: 0})
    for i, _, emp, flagged, received in sent:
        want[emp] += bool(flagged and (emp in (1, 3) or emp == 2 and received > sent[10][4]))
    assert {r.emp_id: r.strike_count for r in table.latest("strikes").collect()} == {k: v for k, v in want.items() if v or k in (3, 4)}


def test_seeding_and_merging_change_only_what_they_should(spark, scratch):
    table = RunTables(spark, f"{scratch}/strikes")
    table.add({"strikes": spark.createDataFrame([(1, 3), (2, 0)], "emp_id long, strike_count long")})
    S.seed_strike_table(table, spark.createDataFrame([(1,), (3,)], "emp_id long"))
    tally = spark.createDataFrame([(3, 4), (9, 1)], "emp_id long, strike_count long")
    for _ in range(2):
        assert sorted(map(tuple, S.merge_tally(table, tally).collect())) == [(1, 3), (2, 0), (3, 4), (9, 1)]


def test_a_failed_load_leaves_the_employee_table_readable(spark, scratch):
    good = spark.createDataFrame([(1, "a", 1)], "emp_id long, name string, seq long")
    W.load_employees(good, f"{scratch}/employees")
    with pytest.raises(Exception, match="stopped midway"):
        W.load_employees(good.selectExpr("emp_id", "raise_error('stopped midway') as name", "seq + 1 as seq"), f"{scratch}/employees")
    assert [tuple(r) for r in W.load_employees(good.limit(0), f"{scratch}/employees").collect()] == [(1, "a", 1)]
