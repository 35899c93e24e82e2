"""What to do about invoices that do not reconcile: likely counterparts, and the tax at risk.

* :func:`suggested_matches` looks for the filed return behind each invoice that only the purchase
  register holds: same parties, a number that differs in letter case or outer spaces, a date a few
  days off, an amount within the tolerance.
* :func:`tax_credit` states per buyer and month how much booked tax the suppliers' returns back.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.scalar import month_start, normalized_label
from tallyspark.operators.nearest import nearest_match
from tallyspark.plans.reconcile import INVOICE_KEY, MONEY, TOLERANCE, classify_ledgers, consolidate_invoices
from tallyspark.session import new_run_dir
from tallyspark.sources.sinks import write_parquet
from tallyspark.sources.tables import read_ledgers

# How far apart the dates of an invoice and its likely counterpart may lie.
MAX_DAYS_APART = 5


def unmatched_invoices(classified: DataFrame) -> DataFrame:
    """Invoices that only one ledger holds, with the amount that ledger gives them."""
    return (classified.where(F.col("category").isin("Type D", "Type E"))
            .select(*INVOICE_KEY, "category", F.coalesce("amount_x", "amount_y").alias("amount")))


def suggested_matches(unmatched: DataFrame, max_days: int = MAX_DAYS_APART, max_gap: Decimal = TOLERANCE) -> DataFrame:
    """For each Type E invoice with a candidate among those of Type D, the most likely one.

    ``unmatched`` comes from :func:`unmatched_invoices`.  Parties must agree exactly.  One returned
    invoice may be proposed for several booked ones.
    """
    named = unmatched.withColumn("_number", normalized_label("invoice_no"))
    booked = named.where(F.col("category") == "Type E").select(*INVOICE_KEY, "_number", "amount")
    filed = named.where(F.col("category") == "Type D").select(*INVOICE_KEY, "_number", "amount")
    found = nearest_match(booked, filed, ["gstin", "supplier_gstin", "_number"], "invoice_date", "amount",
                          max_days, max_gap, tie="invoice_no")
    return found.select(*INVOICE_KEY, F.col("match.invoice_no").alias("invoice_no_y"),
                        F.col("match.invoice_date").alias("invoice_date_y"), "days_apart", F.col("gap").cast(MONEY).alias("amount_gap"))


def tax_credit(x_lines: DataFrame, y_lines: DataFrame) -> DataFrame:
    """Tax booked, filed, backed by both ledgers, at risk and unclaimed, per buyer and invoice month.

    An invoice is backed by the smaller of its two taxes.  A missing tax counts as zero.
    """
    def taxes(lines: DataFrame, name: str) -> DataFrame:
        return consolidate_invoices(lines).select(*INVOICE_KEY, F.coalesce("gst", F.lit(Decimal("0.00"))).alias(name))

    both = taxes(x_lines, "booked").join(taxes(y_lines, "filed"), INVOICE_KEY, "full_outer")
    backed = F.when(F.col("booked").isNotNull() & F.col("filed").isNotNull(), F.least("booked", "filed"))

    def total(value) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(Decimal("0.00"))).cast(MONEY)

    sums = both.groupBy("gstin", month_start("invoice_date").alias("invoice_month")).agg(
        total("booked").alias("tax_booked"), total("filed").alias("tax_filed"), total(backed).alias("tax_backed"))
    return (sums.withColumn("tax_at_risk", (F.col("tax_booked") - F.col("tax_backed")).cast(MONEY))
            .withColumn("tax_unclaimed", (F.col("tax_filed") - F.col("tax_backed")).cast(MONEY)))


# ---------------------------------------------------------------- queries over the raw tables

def reconcile_suggested_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely filed return for each invoice missing from the returns.

    The unmatched invoices, a small part of both ledgers, are stored first; both sides of the
    search read them from there instead of reconciling the ledgers twice.
    """
    path = f"{new_run_dir(spark, 'suggested_matches')}/unmatched"
    write_parquet(unmatched_invoices(classify_ledgers(*read_ledgers(spark, tables_dir))), path)
    return suggested_matches(spark.read.parquet(path))


def reconcile_tax_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly tax credit statement of every buyer."""
    return tax_credit(*read_ledgers(spark, tables_dir))


# ---------------------------------------------------------------- DuckDB statements of the same results

INVOICES_CTE = """
x AS (SELECT invoice_no, gstin, supplier_gstin, invoice_date, SUM(COALESCE(amount, 10)) AS amount, SUM(gst) AS gst
      FROM ledger_x WHERE invoice_no IS NOT NULL AND gstin IS NOT NULL AND supplier_gstin IS NOT NULL AND invoice_date IS NOT NULL
      GROUP BY ALL),
y AS (SELECT invoice_no, gstin, supplier_gstin, invoice_date, SUM(COALESCE(amount, 10)) AS amount, SUM(gst) AS gst
      FROM ledger_y WHERE invoice_no IS NOT NULL AND gstin IS NOT NULL AND supplier_gstin IS NOT NULL AND invoice_date IS NOT NULL
      GROUP BY ALL)"""

SUGGESTED_MATCHES_SQL = "WITH" + INVOICES_CTE + r""",
e AS (SELECT * FROM x ANTI JOIN y USING (invoice_no, gstin, supplier_gstin, invoice_date)),
d AS (SELECT * FROM y ANTI JOIN x USING (invoice_no, gstin, supplier_gstin, invoice_date))
SELECT e.invoice_no, e.gstin, e.supplier_gstin, e.invoice_date, d.invoice_no AS invoice_no_y, d.invoice_date AS invoice_date_y,
       d.invoice_date - e.invoice_date AS days_apart, d.amount - e.amount AS amount_gap
FROM e JOIN d ON d.gstin = e.gstin AND d.supplier_gstin = e.supplier_gstin
     AND lower(regexp_replace(d.invoice_no, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(e.invoice_no, '^\s+|\s+$', '', 'g'))
     AND abs(d.invoice_date - e.invoice_date) <= 5 AND abs(d.amount - e.amount) <= 50
QUALIFY ROW_NUMBER() OVER (PARTITION BY e.invoice_no, e.gstin, e.supplier_gstin, e.invoice_date
                           ORDER BY abs(d.invoice_date - e.invoice_date), abs(d.amount - e.amount), d.invoice_date, d.invoice_no) = 1"""

TAX_CREDIT_SQL = "WITH" + INVOICES_CTE + """,
b AS (SELECT gstin, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month, x.invoice_no IS NOT NULL AS in_x,
             y.invoice_no IS NOT NULL AS in_y, COALESCE(x.gst, 0) AS gx, COALESCE(y.gst, 0) AS gy
      FROM x FULL OUTER JOIN y USING (invoice_no, gstin, supplier_gstin, invoice_date)),
s AS (SELECT gstin, invoice_month, SUM(gx) AS booked, SUM(gy) AS filed,
             SUM(CASE WHEN in_x AND in_y THEN least(gx, gy) ELSE 0 END) AS backed
      FROM b GROUP BY ALL)
SELECT gstin, invoice_month, booked AS tax_booked, filed AS tax_filed, backed AS tax_backed,
       booked - backed AS tax_at_risk, filed - backed AS tax_unclaimed FROM s"""
