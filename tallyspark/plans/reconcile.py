"""GST invoice reconciliation between a buyer's purchase register (X) and supplier returns (Y).

Cleaning, per ledger: a null line amount becomes 10.00, lines with a null key are dropped,
and the remaining lines are summed per invoice key (invoice_no, gstin, supplier_gstin,
invoice_date).  Keys compare exactly; case and spaces matter.

Two classifications are offered:

* **exclusive** (the default): every invoice key gets exactly one category - A equal amounts,
  B a gap of at most the tolerance, C a larger gap, D only in Y, E only in X.  It is one
  full outer join on the invoice key; both inputs are already hash-partitioned on it by the
  consolidating aggregate, so the join adds no shuffle of its own.
* **as written**: five separate matches whose union can give an invoice several categories
  or none (B's band test always holds, the D/E anti-joins ignore the date), and a summary
  that joins both sides on category alone.  The summary's many-to-many join is computed
  from per-key sums and counts instead of materialising the product.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.scalar import masked_id, month_start, run_length_encode
from tallyspark.operators.cleaning import (derive_total, drop_null_keys, impute_constant,
                                           rows_with_null_keys)
from tallyspark.operators.ranking import top_n
from tallyspark.session import new_run_dir
from tallyspark.sources.sinks import replace_partitions, write_csv, write_parquet
from tallyspark.sources.files import CORRUPT, csv_scan
from tallyspark.sources.tables import LEDGER_SCHEMA, read_ledgers

# An invoice is identified by its number, buyer, supplier and date; the undated key drops the date.
INVOICE_KEY = ["invoice_no", "gstin", "supplier_gstin", "invoice_date"]
UNDATED_KEY = INVOICE_KEY[:3]
LINE_COLUMNS = INVOICE_KEY + ["amount", "gst"]
MONEY = "decimal(38,2)"
IMPUTED_AMOUNT = Decimal("10.00")
TOLERANCE = Decimal("50.00")
# Reconciliation categories, in report order.
CATEGORIES = ["Type A", "Type B", "Type C", "Type D", "Type E"]
# Amount tolerances compared by the tolerance sweep.
SWEEP_TOLERANCES = ["0.00", "1.00", "5.00", "10.00", "50.00", "100.00", "500.00"]


# ---------------------------------------------------------------- cleaning and consolidation

def consolidate_invoices(lines: DataFrame, impute: Decimal = IMPUTED_AMOUNT) -> DataFrame:
    """One row per invoice key: kept line count, summed amount and tax, and total = amount + tax.

    Repeated lines add up.  The tax sum is null when every line's tax is null, and so is
    the total.
    """
    kept = drop_null_keys(impute_constant(lines, "amount", impute), INVOICE_KEY)
    summed = kept.groupBy(*INVOICE_KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.sum("gst").cast(MONEY).alias("gst"),
    )
    return derive_total(summed)


def invoices_by_side(x_lines: DataFrame, y_lines: DataFrame) -> DataFrame:
    """Consolidated invoices of both ledgers with a ``side`` column ('x' or 'y')."""
    x = consolidate_invoices(x_lines).withColumn("side", F.lit("x"))
    y = consolidate_invoices(y_lines).withColumn("side", F.lit("y"))
    return x.unionByName(y)


def key_quarantine(x_lines: DataFrame, y_lines: DataFrame) -> DataFrame:
    """Lines rejected by cleaning because an invoice-key column is null, exactly as read."""
    x = rows_with_null_keys(x_lines, INVOICE_KEY).select(F.lit("x").alias("side"), *LINE_COLUMNS)
    y = rows_with_null_keys(y_lines, INVOICE_KEY).select(F.lit("y").alias("side"), *LINE_COLUMNS)
    return x.unionByName(y)


def duplicate_lines(x_lines: DataFrame, y_lines: DataFrame) -> DataFrame:
    """Raw lines occurring at least twice in their ledger (null equals null), with copies."""
    both = (x_lines.select(F.lit("x").alias("side"), *LINE_COLUMNS)
            .unionByName(y_lines.select(F.lit("y").alias("side"), *LINE_COLUMNS)))
    return (both.groupBy("side", *LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


# ---------------------------------------------------------------- exclusive classification

def _category(tolerance: Decimal) -> F.Column:
    gap = F.abs(F.col("amount_y") - F.col("amount_x"))
    return (F.when(F.col("_in_x").isNull(), F.lit("Type D"))
            .when(F.col("_in_y").isNull(), F.lit("Type E"))
            .when(gap == 0, F.lit("Type A"))
            .when(gap <= F.lit(tolerance), F.lit("Type B"))
            .otherwise(F.lit("Type C")))


def match_invoices(x_inv: DataFrame, y_inv: DataFrame) -> DataFrame:
    """Full outer join of consolidated invoices on the invoice key, with each side's amount and total."""
    x = x_inv.select(*INVOICE_KEY, F.col("amount").alias("amount_x"), F.col("total_amount").alias("total_amount_x"),
                     F.lit(True).alias("_in_x"))
    y = y_inv.select(*INVOICE_KEY, F.col("amount").alias("amount_y"), F.col("total_amount").alias("total_amount_y"),
                     F.lit(True).alias("_in_y"))
    return x.join(y, INVOICE_KEY, "full_outer")


def classify_invoices(x_inv: DataFrame, y_inv: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Exclusive categories: one row per invoice key found in either consolidated ledger."""
    return match_invoices(x_inv, y_inv).select(
        *INVOICE_KEY, _category(tolerance).alias("category"),
        "amount_x", "amount_y", "total_amount_x", "total_amount_y")


def classify_ledgers(x_lines: DataFrame, y_lines: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Consolidate both raw ledgers and classify every invoice key (exclusive categories)."""
    return classify_invoices(consolidate_invoices(x_lines), consolidate_invoices(y_lines), tolerance)


def _all_categories(spark: SparkSession) -> DataFrame:
    # Five fixed labels; broadcasting them is bounded by construction.
    return F.broadcast(spark.createDataFrame([(c,) for c in CATEGORIES], "category string"))


def category_totals(classified: DataFrame) -> DataFrame:
    """Exactly five rows: invoice count and rounded X and Y totals per category."""
    per_cat = classified.groupBy("category").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.round(F.sum("total_amount_x"), 2).cast(MONEY).alias("total_amount_x"),
        F.round(F.sum("total_amount_y"), 2).cast(MONEY).alias("total_amount_y"),
    )
    spark = classified.sparkSession
    return (_all_categories(spark).join(per_cat, "category", "left")
            .select("category", F.coalesce("invoice_count", F.lit(0)).cast("bigint").alias("invoice_count"),
                    "total_amount_x", "total_amount_y"))


def monthly_category_totals(classified: DataFrame) -> DataFrame:
    """Invoice count and X and Y totals per invoice month and category."""
    return (classified.withColumn("invoice_month", month_start("invoice_date"))
            .groupBy("invoice_month", "category")
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 F.sum("total_amount_x").cast(MONEY).alias("total_amount_x"),
                 F.sum("total_amount_y").cast(MONEY).alias("total_amount_y")))


def tolerance_sweep(classified: DataFrame, tolerances: Sequence[str] = SWEEP_TOLERANCES) -> DataFrame:
    """Category counts for several tolerances from one pass over the classified invoices.

    A, D and E do not depend on the tolerance; B and C split the non-zero gaps, so one
    aggregate with a conditional count per tolerance answers every tolerance at once.
    """
    gap = F.abs(F.col("amount_y") - F.col("amount_x"))
    both = F.col("amount_x").isNotNull() & F.col("amount_y").isNotNull()
    aggs = [F.count(F.when(F.col("category") == c, 1)).alias(c.replace(" ", "_")) for c in ("Type A", "Type D", "Type E")]
    for i, t in enumerate(tolerances):
        tv = F.lit(Decimal(t))
        aggs.append(F.count(F.when(both & (gap > 0) & (gap <= tv), 1)).alias(f"b{i}"))
        aggs.append(F.count(F.when(both & (gap > tv), 1)).alias(f"c{i}"))
    wide = classified.agg(*aggs)
    rows = []
    for i, t in enumerate(tolerances):
        tv = F.lit(Decimal(t)).cast("decimal(18,2)")
        for cat, col in (("Type A", "Type_A"), ("Type B", f"b{i}"), ("Type C", f"c{i}"),
                         ("Type D", "Type_D"), ("Type E", "Type_E")):
            rows.append(F.struct(tv.alias("tolerance"), F.lit(cat).alias("category"),
                                 F.col(col).cast("bigint").alias("invoice_count")))
    return wide.select(F.inline(F.array(*rows)))


def unreconciled_value() -> F.Column:
    """The value an invoice leaves unreconciled: the gap for B and C, the whole amount for D and E."""
    cat = F.col("category")
    return (F.when(cat.isin("Type B", "Type C"), F.abs(F.col("amount_y") - F.col("amount_x")))
            .when(cat == "Type E", F.abs(F.col("amount_x")))
            .when(cat == "Type D", F.abs(F.col("amount_y")))
            .otherwise(F.lit(Decimal("0.00"))))


def supplier_mismatches(classified: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` suppliers by unreconciled value (ties broken by supplier id)."""
    per_supplier = classified.groupBy("supplier_gstin").agg(
        F.sum(unreconciled_value()).cast(MONEY).alias("unreconciled_amount"),
        F.count(F.when(F.col("category") != "Type A", 1)).alias("mismatched_invoices"))
    ranked = top_n(per_supplier, n, [F.col("unreconciled_amount").desc(), F.col("supplier_gstin").asc()])
    return ranked.select("rank", "supplier_gstin", "unreconciled_amount", "mismatched_invoices")


def pair_gap_summary(classified: DataFrame) -> DataFrame:
    """Per buyer and supplier: invoices in each category and the amount each ledger holds."""
    counts = [F.count(F.when(F.col("category") == c, 1)).alias(c.lower().replace(" ", "_")) for c in CATEGORIES]
    return classified.groupBy("gstin", "supplier_gstin").agg(
        *counts,
        F.sum("amount_x").cast(MONEY).alias("amount_x"),
        F.sum("amount_y").cast(MONEY).alias("amount_y"))


def amount_quantiles(classified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 of consolidated amounts per side and category.

    Both sides are unpivoted in one pass; ``percentile_approx`` keeps a mergeable sketch,
    so a large category is summarised partially on every task before the shuffle.
    """
    sides = F.array(F.struct(F.lit("x").alias("side"), F.col("amount_x").alias("amount")),
                    F.struct(F.lit("y").alias("side"), F.col("amount_y").alias("amount")))
    long = (classified.select("category", F.inline(sides)).where(F.col("amount").isNotNull()))
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (long.groupBy("side", "category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("side", "category", "n", F.col("_q")[0].cast(MONEY).alias("p50"),
                    F.col("_q")[1].cast(MONEY).alias("p90")))


def date_mismatches(x_inv: DataFrame, y_inv: DataFrame) -> DataFrame:
    """X and Y invoices agreeing on number, parties and amount but not on date."""
    x = x_inv.select(*UNDATED_KEY, "amount", F.col("invoice_date").alias("date_x"))
    y = y_inv.select(*UNDATED_KEY, "amount", F.col("invoice_date").alias("date_y"))
    return (x.join(y, UNDATED_KEY + ["amount"], "inner").where(F.col("date_x") != F.col("date_y"))
            .select(*UNDATED_KEY, F.col("amount").cast(MONEY).alias("amount"), "date_x", "date_y"))


def tax_mismatches(x_inv: DataFrame, y_inv: DataFrame) -> DataFrame:
    """Invoices present in both ledgers with equal amounts but different tax.

    The categories compare amounts only, so an invoice can count as agreeing while its
    tax disagrees.  A null tax on one side and a value on the other counts as different.
    """
    x = x_inv.select(*INVOICE_KEY, "amount", F.col("gst").alias("gst_x"))
    y = y_inv.select(*INVOICE_KEY, F.col("amount").alias("amount_y"), F.col("gst").alias("gst_y"))
    both = x.join(y, INVOICE_KEY, "inner").where((F.col("amount") == F.col("amount_y"))
                                       & ~F.col("gst_x").eqNullSafe(F.col("gst_y")))
    return both.select(*INVOICE_KEY, "amount", "gst_x", "gst_y",
                       (F.col("gst_y") - F.col("gst_x")).cast(MONEY).alias("tax_gap"))


# ---------------------------------------------------------------- as-written classification

def classify_as_written(x_inv: DataFrame, y_inv: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """(invoice key, category) rows of the five overlapping matches.

    A, B and C come from one inner join on the invoice key (B's band test always holds, so B is
    every matched key).  D and E are anti-joins on the undated key and amount; AQE splits a
    skewed key of an anti-join, so a hot invoice key does not stall one task.
    """
    x = x_inv.select(*INVOICE_KEY, F.col("amount").alias("amount_x"))
    y = y_inv.select(*INVOICE_KEY, F.col("amount").alias("amount_y"))
    gap = F.col("amount_x") - F.col("amount_y")
    labels = F.array(F.when(F.col("amount_x") == F.col("amount_y"), F.lit("Type A")),
                     F.lit("Type B"),
                     F.when(F.abs(gap) > F.lit(tolerance), F.lit("Type C")))
    abc = (x.join(y, INVOICE_KEY, "inner")
           .select(*INVOICE_KEY, F.explode(F.filter(labels, lambda c: c.isNotNull())).alias("category")))
    d = (y_inv.select(*UNDATED_KEY, "amount", "invoice_date")
         .join(x_inv.select(*UNDATED_KEY, "amount"), UNDATED_KEY + ["amount"], "left_anti")
         .select(*INVOICE_KEY, F.lit("Type D").alias("category")))
    e = (x_inv.select(*UNDATED_KEY, "amount", "invoice_date")
         .join(y_inv.select(*UNDATED_KEY, "amount"), UNDATED_KEY + ["amount"], "left_anti")
         .select(*INVOICE_KEY, F.lit("Type E").alias("category")))
    return abc.unionByName(d).unionByName(e)


def category_totals_as_written(detail: DataFrame, x_inv: DataFrame, y_inv: DataFrame) -> DataFrame:
    """The summary that joins both sides on category alone, without building the product.

    Per category c, with RX the detail rows joined to X invoices on the undated key (number,
    buyer, supplier) and RY likewise,
    the product join yields ``sum_x(RX) * count(RY)`` and ``sum_y(RY) * count(RX)``.  Each
    side is first reduced to a sum and a row count per undated key, joined to the detail, and then
    to one row per category; only the five category rows meet in the final join.
    """
    def side(inv: DataFrame, tag: str) -> DataFrame:
        per_key = inv.groupBy(*UNDATED_KEY).agg(F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("n"))
        return (detail.select(*UNDATED_KEY, "category").join(per_key, UNDATED_KEY, "inner")
                .groupBy("category").agg(F.sum("s").alias(f"s{tag}"), F.sum("n").alias(f"n{tag}")))

    both = side(x_inv, "x").join(side(y_inv, "y"), "category", "inner")
    return both.select(
        "category",
        F.round(F.col("sx") * F.col("ny").cast("decimal(20,0)"), 2).cast(MONEY).alias("total_amount_x"),
        F.round(F.col("sy") * F.col("nx").cast("decimal(20,0)"), 2).cast(MONEY).alias("total_amount_y"))


# ---------------------------------------------------------------- party-day totals and masking

def party_day_totals(invoices: DataFrame, by: Sequence[str] = ("gstin", "supplier_gstin", "invoice_date")) -> DataFrame:
    """Amount, tax and total per buyer, supplier and date (per side when present)."""
    keys = (["side"] if "side" in invoices.columns else []) + list(by)
    return invoices.groupBy(*keys).agg(
        F.sum("amount").cast(MONEY).alias("amount"),
        F.sum("gst").cast(MONEY).alias("gst"),
        F.sum("total_amount").cast(MONEY).alias("total_amount"))


def mask_supplier_ids(totals: DataFrame, col: str = "supplier_gstin", out: str = "supplier_mask") -> DataFrame:
    """Replace the (already grouped) supplier id by the digest of its run-length encoding."""
    cols = [masked_id(col).alias(out) if c == col else F.col(c) for c in totals.columns]
    return totals.select(*cols)


def supplier_id_codes(x_lines: DataFrame, y_lines: DataFrame) -> DataFrame:
    """Run-length encoding and digest of every distinct supplier id in either raw ledger."""
    ids = (x_lines.select("supplier_gstin").unionByName(y_lines.select("supplier_gstin"))
           .where(F.col("supplier_gstin").isNotNull()).distinct())
    return ids.select("supplier_gstin", run_length_encode("supplier_gstin").alias("encoded"),
                      masked_id("supplier_gstin").alias("masked"))


# ---------------------------------------------------------------- ledgers delivered as CSV

def load_ledger_csv(spark: SparkSession, csv_path: str, table_path: str) -> tuple[DataFrame, DataFrame]:
    """Load headered ledger CSV with the declared schema into Parquet; returns (lines, malformed).

    Standard quoting (a quote inside a value is doubled); an empty unquoted field is null and
    a quoted empty field is an empty string.  One scan writes every record under a
    ``malformed`` partition, so malformed records are kept and reported, never dropped.
    """
    raw = csv_scan(spark, csv_path, LEDGER_SCHEMA, header=True, keep_corrupt=True, multi_line=True)
    flagged = raw.select(*LINE_COLUMNS, CORRUPT, F.col(CORRUPT).isNotNull().alias("malformed"))
    write_parquet(flagged, table_path, partition_by=["malformed"])
    stored = spark.read.parquet(table_path).withColumn("malformed", F.col("malformed").cast("boolean"))
    return (stored.where(~F.col("malformed")).select(*LINE_COLUMNS),
            stored.where(F.col("malformed")).select(CORRUPT))


def write_ledger_csv(lines: DataFrame, path: str) -> str:
    """Write ledger lines as headered standard CSV."""
    return write_csv(lines.select(*LINE_COLUMNS), path, header=True)


# ---------------------------------------------------------------- persisted jobs

def run_reconciliation(x_lines: DataFrame, y_lines: DataFrame, detail_path: str, summary_path: str,
                       tolerance: Decimal = TOLERANCE) -> tuple[str, str]:
    """Write the exclusive detail table, then the summary computed from the written detail.

    Both writes replace earlier output.  Summarising the written table instead of the
    lineage means the classification runs once and survives the loss of any executor.
    """
    detail = classify_ledgers(x_lines, y_lines, tolerance).select(
        *INVOICE_KEY, "category", "amount_x", "amount_y", "total_amount_x", "total_amount_y")
    write_parquet(detail, detail_path)
    written = x_lines.sparkSession.read.parquet(detail_path)
    write_parquet(category_totals(written), summary_path)
    return detail_path, summary_path


def classify_months(x_lines: DataFrame, y_lines: DataFrame, months=None, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """The exclusive classification of the given invoice months (every month when ``None``).

    The invoice key holds the date, so months are independent and any set of them can be
    classified in one pass.  The date range of the chosen months is stated as a range
    filter, which reaches the Parquet scan.
    """
    def in_months(df: DataFrame) -> DataFrame:
        if months is None:
            return df
        firsts = sorted({str(m) for m in months})
        lo, hi = F.lit(firsts[0]).cast("date"), F.add_months(F.lit(firsts[-1]).cast("date"), 1)
        return df.where((F.col("invoice_date") >= lo) & (F.col("invoice_date") < hi)
                        & month_start("invoice_date").isin([F.lit(m).cast("date") for m in firsts]))

    return (classify_ledgers(in_months(x_lines), in_months(y_lines), tolerance)
            .select(month_start("invoice_date").alias("invoice_month"), *INVOICE_KEY, "category",
                    "total_amount_x", "total_amount_y"))


def upsert_months(x_lines: DataFrame, y_lines: DataFrame, table_path: str, months=None,
                  tolerance: Decimal = TOLERANCE) -> None:
    """Merge the classification of some months into the detail table, replacing only those months.

    Dynamic partition overwrite swaps whole month folders in at job commit, so a run that
    stops midway leaves every month either as it was or fully replaced.  Each chosen month
    also gets one row without a category, so that a month whose invoices are all gone loses
    its earlier rows; :func:`read_monthly_table` leaves these rows out.
    """
    rows = classify_months(x_lines, y_lines, months, tolerance)
    if months is not None:
        marks = x_lines.sparkSession.createDataFrame([(str(m),) for m in months], "invoice_month string")
        rows = rows.unionByName(marks.select(F.col("invoice_month").cast("date")), allowMissingColumns=True)
    replace_partitions(rows, table_path, ["invoice_month"])


def upsert_month(x_lines: DataFrame, y_lines: DataFrame, month_first_day, table_path: str,
                 tolerance: Decimal = TOLERANCE) -> None:
    """The monthly run: classify one invoice month and replace that month in the detail table."""
    upsert_months(x_lines, y_lines, table_path, [month_first_day], tolerance)


def invoice_months(x_lines: DataFrame, y_lines: DataFrame) -> DataFrame:
    """Distinct first days of the months holding a cleanable invoice in either ledger."""
    def months(df: DataFrame) -> DataFrame:
        return drop_null_keys(df.select(*INVOICE_KEY), INVOICE_KEY).select(month_start("invoice_date").alias("invoice_month"))
    return months(x_lines).unionByName(months(y_lines)).distinct()


def read_monthly_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The monthly detail table with its partition column typed as a date."""
    t = spark.read.parquet(table_path).where(F.col("category").isNotNull())
    return t.select(F.col("invoice_month").cast("date").alias("invoice_month"), *INVOICE_KEY, "category",
                    "total_amount_x", "total_amount_y")


# ---------------------------------------------------------------- queries over the raw tables

def reconcile_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly reconciliation: write detail and summary tables, return the detail."""
    x, y = read_ledgers(spark, tables_dir)
    root = new_run_dir(spark, "reconcile_invoices")
    detail_path, _ = run_reconciliation(x, y, f"{root}/detail", f"{root}/summary")
    return spark.read.parquet(detail_path).select(*INVOICE_KEY, "category", "total_amount_x", "total_amount_y")


def reconcile_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much invoice value agrees, nearly agrees, conflicts or is missing on either side."""
    x, y = read_ledgers(spark, tables_dir)
    return category_totals(classify_ledgers(x, y))


def reconcile_invoices_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five overlapping matches, written as headered CSV."""
    x, y = read_ledgers(spark, tables_dir)
    detail = classify_as_written(consolidate_invoices(x), consolidate_invoices(y))
    path = write_csv(detail, f"{new_run_dir(spark, 'reconcile_as_written')}/detail")
    return csv_scan(spark, path, "invoice_no string, gstin string, supplier_gstin string, invoice_date date, category string", multi_line=True)


def reconcile_category_totals_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older category summary (joined on category alone), written as headered CSV."""
    x, y = read_ledgers(spark, tables_dir)
    x_inv, y_inv = consolidate_invoices(x), consolidate_invoices(y)
    root = new_run_dir(spark, "reconcile_totals_as_written")
    detail_path = write_parquet(classify_as_written(x_inv, y_inv), f"{root}/detail")
    summary = category_totals_as_written(spark.read.parquet(detail_path), x_inv, y_inv)
    path = write_csv(summary, f"{root}/summary")
    return csv_scan(spark, path, "category string, total_amount_x decimal(38,2), total_amount_y decimal(38,2)")


def ledger_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ledger: one row per side and invoice key with line count, amount, tax and total."""
    x, y = read_ledgers(spark, tables_dir)
    return invoices_by_side(x, y).select("side", *INVOICE_KEY, "line_count", "amount", "gst", "total_amount")


def ledger_party_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount, tax and total per side, buyer, supplier and invoice date."""
    x, y = read_ledgers(spark, tables_dir)
    return party_day_totals(invoices_by_side(x, y))


def masked_party_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party-day totals with the supplier id replaced by the digest of its run-length encoding."""
    x, y = read_ledgers(spark, tables_dir)
    return mask_supplier_ids(party_day_totals(invoices_by_side(x, y)))


def supplier_id_run_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-length encoding and digest of every distinct supplier id in either ledger."""
    x, y = read_ledgers(spark, tables_dir)
    return supplier_id_codes(x, y)


def ledger_key_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected lines to a quarantine table and return them."""
    x, y = read_ledgers(spark, tables_dir)
    path = write_parquet(key_quarantine(x, y), f"{new_run_dir(spark, 'ledger_quarantine')}/quarantine")
    return spark.read.parquet(path)


def ledger_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines that occur more than once exactly, which consolidation would add together."""
    x, y = read_ledgers(spark, tables_dir)
    return duplicate_lines(x, y)


def invoice_date_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices agreeing on number, parties and amount across ledgers but not on date."""
    x, y = read_ledgers(spark, tables_dir)
    return date_mismatches(consolidate_invoices(x), consolidate_invoices(y))


def supplier_mismatch_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 suppliers with the most unreconciled invoice value, for follow-up."""
    x, y = read_ledgers(spark, tables_dir)
    return supplier_mismatches(classify_ledgers(x, y), 20)


def reconcile_tax_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose amounts agree across ledgers while their tax does not."""
    x, y = read_ledgers(spark, tables_dir)
    return tax_mismatches(consolidate_invoices(x), consolidate_invoices(y))


def reconcile_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive reconciliation totals per invoice month and category."""
    x, y = read_ledgers(spark, tables_dir)
    return monthly_category_totals(classify_ledgers(x, y))


def reconcile_tolerance_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category counts for a range of amount tolerances."""
    x, y = read_ledgers(spark, tables_dir)
    return tolerance_sweep(classify_ledgers(x, y))


def buyer_supplier_gap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each buyer and supplier pair's invoices reconcile, and the value each ledger holds."""
    x, y = read_ledgers(spark, tables_dir)
    return pair_gap_summary(classify_ledgers(x, y))


def approx_distinct_invoices_per_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct invoice numbers per supplier from a mergeable HyperLogLog++ sketch."""
    x, _ = read_ledgers(spark, tables_dir)
    return (x.where(F.col("supplier_gstin").isNotNull() & F.col("invoice_no").isNotNull())
            .groupBy("supplier_gstin")
            .agg(F.approx_count_distinct("invoice_no", 0.01).cast("bigint").alias("distinct_invoices")))


def approx_amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of invoice amounts per category and side."""
    x, y = read_ledgers(spark, tables_dir)
    return amount_quantiles(classify_ledgers(x, y))


def reconcile_monthly_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile one invoice month after the other into a persistent detail table.

    The oldest and the newest month are then run again, which leaves the table unchanged.
    """
    x, y = read_ledgers(spark, tables_dir)
    table = f"{new_run_dir(spark, 'reconcile_monthly')}/detail"
    months = [r.invoice_month for r in invoice_months(x, y).orderBy("invoice_month").collect()]
    if not months:
        return classify_months(x, y)
    for month in [*months, months[0], months[-1]]:
        upsert_month(x, y, month, table)
    return read_monthly_table(spark, table)


# ---------------------------------------------------------------- DuckDB statements of the same results

_INVOICES_CTE = """
x_inv AS (
  SELECT invoice_no, gstin, supplier_gstin, invoice_date, COUNT(*) AS line_count,
         CAST(SUM(COALESCE(amount, 10.00)) AS DECIMAL(38,2)) AS amount,
         CAST(SUM(gst) AS DECIMAL(38,2)) AS gst,
         CAST(SUM(COALESCE(amount, 10.00)) + SUM(gst) AS DECIMAL(38,2)) AS total_amount
  FROM ledger_x
  WHERE invoice_no IS NOT NULL AND gstin IS NOT NULL AND supplier_gstin IS NOT NULL AND invoice_date IS NOT NULL
  GROUP BY invoice_no, gstin, supplier_gstin, invoice_date),
y_inv AS (
  SELECT invoice_no, gstin, supplier_gstin, invoice_date, COUNT(*) AS line_count,
         CAST(SUM(COALESCE(amount, 10.00)) AS DECIMAL(38,2)) AS amount,
         CAST(SUM(gst) AS DECIMAL(38,2)) AS gst,
         CAST(SUM(COALESCE(amount, 10.00)) + SUM(gst) AS DECIMAL(38,2)) AS total_amount
  FROM ledger_y
  WHERE invoice_no IS NOT NULL AND gstin IS NOT NULL AND supplier_gstin IS NOT NULL AND invoice_date IS NOT NULL
  GROUP BY invoice_no, gstin, supplier_gstin, invoice_date)"""

_CLASSIFIED_CTE = _INVOICES_CTE + """,
classified AS (
  SELECT COALESCE(x.invoice_no, y.invoice_no) AS invoice_no, COALESCE(x.gstin, y.gstin) AS gstin,
         COALESCE(x.supplier_gstin, y.supplier_gstin) AS supplier_gstin,
         COALESCE(x.invoice_date, y.invoice_date) AS invoice_date,
         CASE WHEN x.invoice_no IS NULL THEN 'Type D'
              WHEN y.invoice_no IS NULL THEN 'Type E'
              WHEN x.amount = y.amount THEN 'Type A'
              WHEN ABS(y.amount - x.amount) <= 50.00 THEN 'Type B'
              ELSE 'Type C' END AS category,
         x.amount AS amount_x, y.amount AS amount_y,
         x.total_amount AS total_amount_x, y.total_amount AS total_amount_y
  FROM x_inv x FULL OUTER JOIN y_inv y
    ON x.invoice_no = y.invoice_no AND x.gstin = y.gstin AND x.supplier_gstin = y.supplier_gstin
   AND x.invoice_date = y.invoice_date)"""

_AS_WRITTEN_CTE = _INVOICES_CTE + """,
as_written AS (
  SELECT x.invoice_no, x.gstin, x.supplier_gstin, x.invoice_date, 'Type A' AS category
  FROM x_inv x JOIN y_inv y USING (invoice_no, gstin, supplier_gstin, invoice_date) WHERE x.amount = y.amount
  UNION ALL
  SELECT x.invoice_no, x.gstin, x.supplier_gstin, x.invoice_date, 'Type B'
  FROM x_inv x JOIN y_inv y USING (invoice_no, gstin, supplier_gstin, invoice_date)
  UNION ALL
  SELECT x.invoice_no, x.gstin, x.supplier_gstin, x.invoice_date, 'Type C'
  FROM x_inv x JOIN y_inv y USING (invoice_no, gstin, supplier_gstin, invoice_date) WHERE ABS(x.amount - y.amount) > 50.00
  UNION ALL
  SELECT y.invoice_no, y.gstin, y.supplier_gstin, y.invoice_date, 'Type D' FROM y_inv y
  WHERE NOT EXISTS (SELECT 1 FROM x_inv x WHERE x.invoice_no = y.invoice_no AND x.gstin = y.gstin
                    AND x.supplier_gstin = y.supplier_gstin AND x.amount = y.amount)
  UNION ALL
  SELECT x.invoice_no, x.gstin, x.supplier_gstin, x.invoice_date, 'Type E' FROM x_inv x
  WHERE NOT EXISTS (SELECT 1 FROM y_inv y WHERE x.invoice_no = y.invoice_no AND x.gstin = y.gstin
                    AND x.supplier_gstin = y.supplier_gstin AND x.amount = y.amount))"""

RECONCILE_INVOICES_SQL = "WITH" + _CLASSIFIED_CTE + """
SELECT invoice_no, gstin, supplier_gstin, invoice_date, category, total_amount_x, total_amount_y FROM classified"""

CATEGORY_TOTALS_SQL = "WITH" + _CLASSIFIED_CTE + """,
cats(category) AS (VALUES ('Type A'), ('Type B'), ('Type C'), ('Type D'), ('Type E'))
SELECT c.category, CAST(COUNT(k.category) AS BIGINT) AS invoice_count,
       CAST(ROUND(SUM(k.total_amount_x), 2) AS DECIMAL(38,2)) AS total_amount_x,
       CAST(ROUND(SUM(k.total_amount_y), 2) AS DECIMAL(38,2)) AS total_amount_y
FROM cats c LEFT JOIN classified k ON k.category = c.category
GROUP BY c.category"""

AS_WRITTEN_DETAIL_SQL = "WITH" + _AS_WRITTEN_CTE + """
SELECT invoice_no, gstin, supplier_gstin, invoice_date, category FROM as_written"""

AS_WRITTEN_TOTALS_SQL = "WITH" + _AS_WRITTEN_CTE + """,
xk AS (SELECT invoice_no, gstin, supplier_gstin, SUM(total_amount) AS s, COUNT(*) AS n FROM x_inv GROUP BY ALL),
yk AS (SELECT invoice_no, gstin, supplier_gstin, SUM(total_amount) AS s, COUNT(*) AS n FROM y_inv GROUP BY ALL),
rx AS (SELECT category, SUM(s) AS sx, SUM(n) AS nx FROM as_written JOIN xk USING (invoice_no, gstin, supplier_gstin) GROUP BY category),
ry AS (SELECT category, SUM(s) AS sy, SUM(n) AS ny FROM as_written JOIN yk USING (invoice_no, gstin, supplier_gstin) GROUP BY category)
SELECT category, CAST(ROUND(sx * ny, 2) AS DECIMAL(38,2)) AS total_amount_x,
       CAST(ROUND(sy * nx, 2) AS DECIMAL(38,2)) AS total_amount_y
FROM rx JOIN ry USING (category)"""

INVOICE_TOTALS_SQL = "WITH" + _INVOICES_CTE + """
SELECT 'x' AS side, invoice_no, gstin, supplier_gstin, invoice_date, line_count, amount, gst, total_amount FROM x_inv
UNION ALL
SELECT 'y', invoice_no, gstin, supplier_gstin, invoice_date, line_count, amount, gst, total_amount FROM y_inv"""

PARTY_DAY_TOTALS_SQL = "WITH" + _INVOICES_CTE + """,
inv AS (SELECT 'x' AS side, * FROM x_inv UNION ALL SELECT 'y', * FROM y_inv)
SELECT side, gstin, supplier_gstin, invoice_date,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS amount, CAST(SUM(gst) AS DECIMAL(38,2)) AS gst,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_amount
FROM inv GROUP BY side, gstin, supplier_gstin, invoice_date"""

# Run-length encoding without back-references: number the characters, group each run by
# (position - rank within the same character), then concatenate character and run length.
_RUN_LENGTH_CTE = """
ids AS (SELECT DISTINCT supplier_gstin AS sid FROM (SELECT supplier_gstin FROM ledger_x UNION ALL
        SELECT supplier_gstin FROM ledger_y) WHERE supplier_gstin IS NOT NULL),
chars AS (SELECT sid, i, substring(sid, i, 1) AS ch FROM ids, generate_series(1, length(sid)) AS g(i)),
grouped AS (SELECT sid, i, ch, i - ROW_NUMBER() OVER (PARTITION BY sid, ch ORDER BY i) AS grp FROM chars),
runs AS (SELECT sid, ch, MIN(i) AS first_i, COUNT(*) AS n FROM grouped GROUP BY sid, ch, grp),
encoded AS (SELECT sid, string_agg(ch || CAST(n AS VARCHAR), '' ORDER BY first_i) AS enc FROM runs GROUP BY sid),
codes AS (SELECT ids.sid, COALESCE(encoded.enc, '') AS enc FROM ids LEFT JOIN encoded USING (sid))"""

SUPPLIER_RUN_LENGTH_SQL = "WITH" + _RUN_LENGTH_CTE + """
SELECT sid AS supplier_gstin, enc AS encoded, md5(enc) AS masked FROM codes"""

MASKED_PARTY_DAY_TOTALS_SQL = "WITH" + _INVOICES_CTE + "," + _RUN_LENGTH_CTE + """,
inv AS (SELECT 'x' AS side, * FROM x_inv UNION ALL SELECT 'y', * FROM y_inv),
pdt AS (SELECT side, gstin, supplier_gstin, invoice_date,
               CAST(SUM(amount) AS DECIMAL(38,2)) AS amount, CAST(SUM(gst) AS DECIMAL(38,2)) AS gst,
               CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_amount
        FROM inv GROUP BY side, gstin, supplier_gstin, invoice_date)
SELECT side, gstin, md5(codes.enc) AS supplier_mask, invoice_date, amount, gst, total_amount
FROM pdt JOIN codes ON codes.sid = pdt.supplier_gstin"""

KEY_QUARANTINE_SQL = """
SELECT 'x' AS side, * FROM ledger_x
WHERE invoice_no IS NULL OR gstin IS NULL OR supplier_gstin IS NULL OR invoice_date IS NULL
UNION ALL
SELECT 'y' AS side, * FROM ledger_y
WHERE invoice_no IS NULL OR gstin IS NULL OR supplier_gstin IS NULL OR invoice_date IS NULL"""

DUPLICATE_LINES_SQL = """
SELECT side, invoice_no, gstin, supplier_gstin, invoice_date, amount, gst, COUNT(*) AS copies
FROM (SELECT 'x' AS side, * FROM ledger_x UNION ALL SELECT 'y' AS side, * FROM ledger_y)
GROUP BY side, invoice_no, gstin, supplier_gstin, invoice_date, amount, gst
HAVING COUNT(*) >= 2"""

DATE_MISMATCHES_SQL = "WITH" + _INVOICES_CTE + """
SELECT x.invoice_no, x.gstin, x.supplier_gstin, x.amount, x.invoice_date AS date_x, y.invoice_date AS date_y
FROM x_inv x JOIN y_inv y
  ON x.invoice_no = y.invoice_no AND x.gstin = y.gstin AND x.supplier_gstin = y.supplier_gstin AND x.amount = y.amount
WHERE x.invoice_date <> y.invoice_date"""

SUPPLIER_MISMATCH_RANKING_SQL = "WITH" + _CLASSIFIED_CTE + """,
per_supplier AS (
  SELECT supplier_gstin,
         CAST(SUM(CASE WHEN category IN ('Type B', 'Type C') THEN ABS(amount_y - amount_x)
                       WHEN category = 'Type E' THEN ABS(amount_x)
                       WHEN category = 'Type D' THEN ABS(amount_y) ELSE 0 END) AS DECIMAL(38,2)) AS unreconciled_amount,
         COUNT(*) FILTER (WHERE category <> 'Type A') AS mismatched_invoices
  FROM classified GROUP BY supplier_gstin)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY unreconciled_amount DESC, supplier_gstin ASC) AS INTEGER) AS rank,
       supplier_gstin, unreconciled_amount, mismatched_invoices
FROM per_supplier ORDER BY rank LIMIT 20"""

TAX_MISMATCHES_SQL = "WITH" + _INVOICES_CTE + """
SELECT x.invoice_no, x.gstin, x.supplier_gstin, x.invoice_date, x.amount, x.gst AS gst_x, y.gst AS gst_y,
       CAST(y.gst - x.gst AS DECIMAL(38,2)) AS tax_gap
FROM x_inv x JOIN y_inv y USING (invoice_no, gstin, supplier_gstin, invoice_date)
WHERE x.amount = y.amount AND x.gst IS DISTINCT FROM y.gst"""

MONTHLY_TOTALS_SQL = "WITH" + _CLASSIFIED_CTE + """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month, category, COUNT(*) AS invoice_count,
       CAST(SUM(total_amount_x) AS DECIMAL(38,2)) AS total_amount_x,
       CAST(SUM(total_amount_y) AS DECIMAL(38,2)) AS total_amount_y
FROM classified GROUP BY 1, 2"""

MONTHLY_UPSERT_SQL = "WITH" + _CLASSIFIED_CTE + """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month, invoice_no, gstin, supplier_gstin,
       invoice_date, category, total_amount_x, total_amount_y
FROM classified"""

TOLERANCE_SWEEP_SQL = "WITH" + _CLASSIFIED_CTE + """,
tol(tolerance) AS (VALUES (0.00), (1.00), (5.00), (10.00), (50.00), (100.00), (500.00)),
cats(category) AS (VALUES ('Type A'), ('Type B'), ('Type C'), ('Type D'), ('Type E')),
swept AS (
  SELECT t.tolerance,
         CASE WHEN k.category IN ('Type A', 'Type D', 'Type E') THEN k.category
              WHEN ABS(k.amount_y - k.amount_x) <= t.tolerance THEN 'Type B' ELSE 'Type C' END AS category
  FROM classified k, tol t)
SELECT CAST(t.tolerance AS DECIMAL(18,2)) AS tolerance, c.category,
       (SELECT COUNT(*) FROM swept s WHERE s.tolerance = t.tolerance AND s.category = c.category) AS invoice_count
FROM tol t, cats c"""

GAP_SUMMARY_SQL = "WITH" + _CLASSIFIED_CTE + """
SELECT gstin, supplier_gstin,
       COUNT(*) FILTER (WHERE category = 'Type A') AS type_a, COUNT(*) FILTER (WHERE category = 'Type B') AS type_b,
       COUNT(*) FILTER (WHERE category = 'Type C') AS type_c, COUNT(*) FILTER (WHERE category = 'Type D') AS type_d,
       COUNT(*) FILTER (WHERE category = 'Type E') AS type_e,
       CAST(SUM(amount_x) AS DECIMAL(38,2)) AS amount_x, CAST(SUM(amount_y) AS DECIMAL(38,2)) AS amount_y
FROM classified GROUP BY gstin, supplier_gstin"""

# Exact counts and quantiles; the approximate queries are checked against these within
# their stated error bounds.
DISTINCT_INVOICES_EXACT_SQL = """
SELECT supplier_gstin, COUNT(DISTINCT invoice_no) AS distinct_invoices FROM ledger_x
WHERE supplier_gstin IS NOT NULL AND invoice_no IS NOT NULL GROUP BY supplier_gstin"""

AMOUNT_QUANTILES_EXACT_SQL = "WITH" + _CLASSIFIED_CTE + """,
long AS (SELECT 'x' AS side, category, amount_x AS amount FROM classified WHERE amount_x IS NOT NULL
         UNION ALL SELECT 'y', category, amount_y FROM classified WHERE amount_y IS NOT NULL)
SELECT side, category, COUNT(*) AS n, list(amount ORDER BY amount) AS sorted_amounts FROM long GROUP BY side, category"""
