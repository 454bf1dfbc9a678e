"""Reports on rentals over time: copies out at once, films rented together, payments
against rentals, and how long renters stay.

Rentals and payments are the large tables. One copy, film, renter or missing key may hold a
large share of them, so rows are counted per key before they meet other tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import elapsed_micros
from tidewater.operators import intervals
from tidewater.operators.sets import most_similar_groups
from tidewater.session import read_table, shared_dir

EPOCH = "1970-01-01 00:00:00"


def _micros(moment: str) -> Column:
    return elapsed_micros(F.lit(EPOCH).cast("timestamp_ntz"), F.col(moment))


def _moment(micros: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{EPOCH}' + make_dt_interval(0, 0, 0, CAST({micros} AS DECIMAL(24, 6)) / 1000000)")


def peak_copies_out(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film and store: copies held, the most copies out at the same moment, and when first.

    A copy is out from ``rental_date`` to just before ``return_date``; overlapping rentals of
    one copy count once, so a copy keyed in twice does not raise the peak. Rentals that end
    before they start never run, and open ones never end. Films never out have a peak of 0.
    """
    out = rental.select("inventory_id", _micros("rental_date").alias("start"), _micros("return_date").alias("end"))
    copies = inventory.select("inventory_id", F.struct("film_id", "store_id").alias("title"))
    changes = intervals.merged_changes(out, "inventory_id", "start", "end").join(copies, "inventory_id")
    peaks = intervals.peak(changes, "title")
    held = copies.groupBy("title").agg(F.count("*").alias("copies"))
    return held.join(peaks, "title", "left").select(
        "title.film_id", "title.store_id", "copies", F.coalesce("peak", F.lit(0)).cast("long").alias("peak_out"),
        _moment("peak_at").alias("peak_at"))


PEAK_COPIES_OUT_SQL = """
WITH runs AS (
  SELECT i.film_id, i.store_id, r.inventory_id, r.rental_date AS t0, COALESCE(r.return_date, TIMESTAMP 'infinity') AS t1
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE r.return_date IS NULL OR r.return_date > r.rental_date),
moments AS (
  SELECT a.film_id, a.store_id, a.t0, COUNT(DISTINCT b.inventory_id) AS n
  FROM (SELECT DISTINCT film_id, store_id, t0 FROM runs) a
  JOIN runs b ON b.film_id = a.film_id AND b.store_id = a.store_id AND b.t0 <= a.t0 AND a.t0 < b.t1
  GROUP BY a.film_id, a.store_id, a.t0),
peaks AS (
  SELECT film_id, store_id, MAX(n) AS peak_out, ARG_MAX(t0, (n, -epoch_us(t0))) AS peak_at
  FROM moments GROUP BY film_id, store_id)
SELECT i.film_id, i.store_id, COUNT(*) AS copies, COALESCE(MAX(peak_out), 0) AS peak_out, MAX(peak_at) AS peak_at
FROM inventory i LEFT JOIN peaks p ON p.film_id = i.film_id AND p.store_id = i.store_id
GROUP BY i.film_id, i.store_id
"""


def also_rented(rental: DataFrame, inventory: DataFrame, k: int = 5) -> DataFrame:
    """Per film, the ``k`` other films whose renters overlap most with its own.

    Similarity is the number of renters two films share, divided by the renters of either.
    A renter counts once per film. Equally similar films may come in any order.
    """
    shared_dir(rental.sparkSession)
    renters = rental.select("inventory_id", "customer_id").join(inventory.select("inventory_id", "film_id"), "inventory_id")
    return most_similar_groups(renters, "film_id", "customer_id", k).select(
        "film_id", "rank", F.col("other").alias("other_film_id"), F.col("shared").alias("shared_renters"), "similarity")


def payment_reconciliation(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """What was paid for each rental id found in either table, null included.

    ``other_payer`` counts the payments made by someone else than the renter; it is null for
    ids without a rental. Both tables are added up per rental and customer, where a renter's
    own payments meet the rental, and then per rental, so no join is needed and the payments
    without a rental id are summed before they come together.
    """
    none = F.lit(None)
    rented = rental.select("rental_id", "customer_id", F.lit(1).alias("rented"), none.cast("decimal(5,2)").alias("amount"),
                           F.lit(0).alias("paying"))
    paid = payment.select("rental_id", "customer_id", F.lit(0).alias("rented"), "amount", F.lit(1).alias("paying"))
    per_customer = rented.unionByName(paid).groupBy("rental_id", "customer_id").agg(
        F.max("rented").alias("rented"), F.sum("paying").alias("payments"), F.sum("amount").alias("paid"))
    own = F.sum(F.when(F.col("rented") == 1, F.col("payments")).otherwise(0))
    known = F.max("rented") == 1
    return per_customer.groupBy("rental_id").agg(
        known.alias("known"), F.sum("payments").alias("payments"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(15,2)").alias("paid"),
        F.when(known, F.sum("payments") - own).alias("other_payer"))


PAYMENT_RECONCILIATION_SQL = """
SELECT COALESCE(r.rental_id, p.rental_id) AS rental_id, r.rental_id IS NOT NULL AS known,
       COUNT(p.payment_id) AS payments, CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(15, 2)) AS paid,
       CASE WHEN r.rental_id IS NOT NULL THEN COUNT(*) FILTER (WHERE p.customer_id <> r.customer_id) END AS other_payer
FROM rental r FULL JOIN payment p ON p.rental_id = r.rental_id
GROUP BY r.rental_id, p.rental_id
"""


def film_payback(film: DataFrame, inventory: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Whether and when each film's payments earned back what its copies cost.

    Payments of one moment count together. ``paid_back_at`` is the first moment at which the
    payments so far reach the cost, even if later refunds undo that; it is null if they never do.
    Films without a copy are left out, and so are payments for unknown rentals or copies.
    """
    held = inventory.groupBy("film_id").agg(F.count("*").alias("copies"))
    cost = (F.col("copies").cast("decimal(10,0)") * F.col("replacement_cost")).cast("decimal(15,2)")
    films = film.select("film_id", "replacement_cost").join(held, "film_id").select("film_id", "copies", cost.alias("cost"))
    paid = (payment.select("rental_id", _micros("payment_date").alias("at"), "amount")
            .join(rental.select("rental_id", "inventory_id"), "rental_id")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id"))
    sums = intervals.running_total(paid, "film_id", "at", "amount").join(films.select("film_id", "cost"), "film_id")
    earned = sums.groupBy("film_id").agg(F.sum("amount").alias("earned"), F.min(F.when(F.col("total") >= F.col("cost"), F.col("at"))).alias("at"))
    return films.join(earned, "film_id", "left").select(
        "film_id", "copies", "cost", F.coalesce("earned", F.lit(0)).cast("decimal(15,2)").alias("earned"), _moment("at").alias("paid_back_at"))


FILM_PAYBACK_SQL = """
WITH p AS (
  SELECT i.film_id, y.payment_date AS t, SUM(y.amount) AS amount
  FROM payment y JOIN rental r ON r.rental_id = y.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
  GROUP BY i.film_id, y.payment_date),
m AS (SELECT *, SUM(amount) OVER (PARTITION BY film_id ORDER BY t) AS total FROM p),
c AS (
  SELECT f.film_id, COUNT(*) AS copies, CAST(COUNT(*) * ANY_VALUE(f.replacement_cost) AS DECIMAL(15, 2)) AS cost
  FROM film f JOIN inventory i ON i.film_id = f.film_id GROUP BY f.film_id)
SELECT c.film_id, ANY_VALUE(copies) AS copies, ANY_VALUE(cost) AS cost, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(15, 2)) AS earned,
       MIN(t) FILTER (WHERE total >= cost) AS paid_back_at
FROM c LEFT JOIN m ON m.film_id = c.film_id GROUP BY c.film_id
"""


def cohort_retention(rental: DataFrame) -> DataFrame:
    """How many renters of each first month rent again in each later month.

    A renter is reduced to the set of months with a rental, which the calendar bounds, before
    cohorts are counted.
    """
    month = (F.year("rental_date") * 12 + F.month("rental_date") - 1).alias("month")
    per_renter = rental.where("rental_date IS NOT NULL AND customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.collect_set(month).alias("months"))
    active = per_renter.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", "month").agg(F.count("*").alias("renters"))
    sizes = counts.where("first = month").select("first", F.col("renters").alias("cohort_size"))
    name = F.format_string("%04d-%02d", F.expr("first div 12").cast("int"), F.col("first") % 12 + 1)
    return counts.join(sizes, "first").select(
        name.alias("cohort"), (F.col("month") - F.col("first")).alias("months_after"), "cohort_size", "renters")


COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', rental_date) AS m,
         date_trunc('month', MIN(rental_date) OVER (PARTITION BY customer_id)) AS c FROM rental),
sizes AS (SELECT c, COUNT(DISTINCT customer_id) AS cohort_size FROM active GROUP BY c)
SELECT strftime(a.c, '%Y-%m') AS cohort, CAST(date_diff('month', a.c, a.m) AS INTEGER) AS months_after,
       ANY_VALUE(cohort_size) AS cohort_size, COUNT(*) AS renters
FROM active a JOIN sizes s ON s.c = a.c GROUP BY a.c, a.m
"""


# ------------------------------------------------------------------ entry points

def run_peak_copies_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_copies_out(read_table(spark, tables_dir, "inventory"), read_table(spark, tables_dir, "rental"))


def run_also_rented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return also_rented(read_table(spark, tables_dir, "rental"), read_table(spark, tables_dir, "inventory"))


def run_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_reconciliation(read_table(spark, tables_dir, "rental"), read_table(spark, tables_dir, "payment"))


def run_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(read_table(spark, tables_dir, "rental"))


def run_film_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_payback(*(read_table(spark, tables_dir, name) for name in ("film", "inventory", "rental", "payment")))
