"""Results must not depend on the session's time zone or adaptive settings."""

from __future__ import annotations

import pytest

from tallyspark.plans import covid as C
from tallyspark.plans import reconcile as R
from tallyspark.plans import workforce as W
from tests.oracle import assert_same_rows, duck


@pytest.fixture()
def other_settings(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("query,sql", [
    (C.covid_late_files, C.LATE_FILES_SQL),
    (C.covid_latest_reports, C.LATEST_REPORTS_SQL),
    (W.message_dedupe, W.MESSAGE_DEDUPE_SQL),
    (R.reconcile_category_totals, R.CATEGORY_TOTALS_SQL),
], ids=["late_files", "latest_reports", "message_dedupe", "category_totals"])
def test_queries_ignore_session_zone(other_settings, sf01, query, sql):
    assert_same_rows(query(other_settings, sf01), duck(sf01), sql)


def test_daily_senders_use_utc_days(other_settings, sf01):
    got = {r.day for r in W.approx_daily_active_senders(other_settings, sf01).collect()}
    assert got == {d for d, _ in duck(sf01).execute(W.DAILY_ACTIVE_SENDERS_EXACT_SQL).fetchall()}
