"""Film rental database reports, constraint checks, a clustered layout and a snapshot.

Tables: ``film, category, film_category, film_actor, inventory, renter, rental,
payment``. Rentals and payments are the large tables, so every report aggregates them
down to one row per copy (``inventory_id``) and then per film before joining the
smaller dimension tables; ``category`` has a fixed, small size and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import elapsed_micros
from tidewater.functions.numeric import div_round_half_away
from tidewater.functions.text import full_name
from tidewater.operators import quality
from tidewater.operators.relational import rows_at_group_max, top_levels
from tidewater.operators.sets import groups_containing_another
from tidewater.session import read_table, scratch_path
from tidewater.sources import jdbc, tables

FILM_TABLES = ("film", "category", "film_category", "film_actor", "inventory", "renter", "rental", "payment")
MICROS_PER_HOUR = 3_600_000_000


def _t(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def _category_names(category: DataFrame) -> DataFrame:
    return F.broadcast(category.select("category_id", F.col("name").alias("category_name")))


def _per_film(per_inventory: DataFrame, inventory: DataFrame, sums: dict[str, str], keys=()) -> DataFrame:
    """Roll per-copy sums up to per-film sums (copies of unknown films drop out)."""
    keys = list(keys)
    joined = per_inventory.join(inventory.select("inventory_id", "film_id"), "inventory_id")
    return joined.groupBy("film_id", *keys).agg(*[F.sum(c).alias(a) for c, a in sums.items()])


# ---------------------------------------------------------------------------- counts

def films_per_category(category: DataFrame, film_category: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Films per category name, largest first. With ``keep_empty`` every category
    appears (0 when it has no film); without it only categories with films."""
    per_id = film_category.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    how = "left" if keep_empty else "inner"
    joined = category.select("category_id", "name").join(per_id, "category_id", how)
    return (joined.groupBy("name").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("film_count"))
            .orderBy(F.col("film_count").desc(), F.col("name")))


FILMS_PER_CATEGORY_SQL = """
SELECT c.name, COUNT(fc.film_id) AS film_count
FROM category c LEFT JOIN film_category fc ON fc.category_id = c.category_id GROUP BY c.name
"""

FILMS_PER_CATEGORY_NONEMPTY_SQL = """
SELECT c.name, COUNT(*) AS film_count
FROM film_category fc JOIN category c ON fc.category_id = c.category_id GROUP BY c.name
"""


def top_rented_actors(film_actor: DataFrame, inventory: DataFrame, rental: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` actors whose films were rented most often, by actor id so namesakes
    stay apart. Rentals are counted per copy, then per film, before meeting the cast."""
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_film = _per_film(per_copy, inventory, {"n": "n"})
    per_actor = (film_actor.select("actor_id", "film_id", "first_name", "last_name").join(per_film, "film_id")
                 .groupBy("actor_id")
                 .agg(F.sum("n").alias("rental_count"),
                      F.min(F.struct("first_name", "last_name")).alias("nm")))
    return (per_actor.orderBy(F.col("rental_count").desc(), F.col("actor_id")).limit(k)
            .select("actor_id", full_name(F.col("nm.first_name"), F.col("nm.last_name")).alias("actor_name"),
                    F.col("rental_count").cast("long")))


TOP_RENTED_ACTORS_SQL = """
SELECT actor_id, actor_name, rental_count FROM (
  SELECT fa.actor_id, COALESCE(MIN(fa.first_name), '') || ' ' || COALESCE(MIN(fa.last_name), '') AS actor_name,
         COUNT(*) AS rental_count
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film_actor fa ON fa.film_id = i.film_id
  GROUP BY fa.actor_id)
ORDER BY rental_count DESC, actor_id LIMIT 10
"""


def top_revenue_category(payment, rental, inventory, film, film_category, category) -> DataFrame:
    """The category with the largest exact decimal payment total (refunds included)."""
    per_rental = (payment.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
                  .agg(F.sum("amount").alias("amt")))
    per_copy = (per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
                .groupBy("inventory_id").agg(F.sum("amt").alias("amt")))
    per_film = _per_film(per_copy, inventory, {"amt": "amt"}).join(film.select("film_id"), "film_id", "left_semi")
    per_cat = (per_film.join(film_category.select("film_id", "category_id"), "film_id")
               .join(_category_names(category), "category_id")
               .groupBy("category_name").agg(F.sum("amt").cast("decimal(15,2)").alias("total_amount")))
    return per_cat.orderBy(F.col("total_amount").desc(), F.col("category_name")).limit(1)


TOP_REVENUE_CATEGORY_SQL = """
SELECT c.name AS category_name, CAST(SUM(p.amount) AS DECIMAL(15, 2)) AS total_amount
FROM payment p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film f ON f.film_id = i.film_id JOIN film_category fc ON fc.film_id = f.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name ORDER BY total_amount DESC, category_name LIMIT 1
"""


def films_not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Titles of films with no copy (an anti join; equal titles give separate rows)."""
    return film.join(inventory.select("film_id"), "film_id", "left_anti").select("title")


FILMS_NOT_IN_INVENTORY_SQL = """
SELECT f.title FROM film f WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


def _category_films(film_category: DataFrame, category: DataFrame, name: str) -> DataFrame:
    wanted = F.broadcast(category.where(F.col("name") == name).select("category_id"))
    return film_category.join(wanted, "category_id", "left_semi")


def category_actors_with_ties(film_actor, film_category, category, name: str = "Children",
                              levels: int = 3) -> DataFrame:
    """Actors in the top ``levels`` distinct counts of distinct films of category
    ``name``; every actor tied at a kept level stays."""
    films = _category_films(film_category, category, name).select("film_id").distinct()
    counts = (film_actor.join(films, "film_id")
              .groupBy("actor_id")
              .agg(F.count_distinct("film_id").alias("film_count"),
                   F.min(F.struct("first_name", "last_name")).alias("nm")))
    kept = top_levels(counts, "film_count", levels)
    return kept.select(F.concat(F.col("nm.first_name"), F.lit(" "), F.col("nm.last_name")).alias("actor_name"),
                       F.col("film_count").cast("long"))


CHILDREN_ACTORS_WITH_TIES_SQL = """
WITH counts AS (
  SELECT fa.actor_id, MIN(fa.first_name) || ' ' || MIN(fa.last_name) AS actor_name,
         COUNT(DISTINCT fa.film_id) AS film_count
  FROM film_actor fa JOIN film_category fc ON fc.film_id = fa.film_id
  JOIN category c ON c.category_id = fc.category_id WHERE c.name = 'Children' GROUP BY fa.actor_id)
SELECT actor_name, film_count FROM (
  SELECT *, DENSE_RANK() OVER (ORDER BY film_count DESC) AS lvl FROM counts) WHERE lvl <= 3
"""


def category_actors_top(film_actor, film_category, category, name: str = "Children", k: int = 3) -> DataFrame:
    """Exactly ``k`` actors with the most film_category rows of category ``name`` over
    their credited films, ties cut by actor id."""
    rows = _category_films(film_category, category, name).select("film_id")
    counts = (film_actor.join(rows, "film_id").groupBy("actor_id")
              .agg(F.count(F.lit(1)).alias("film_count"), F.min(F.struct("first_name", "last_name")).alias("nm")))
    return (counts.orderBy(F.col("film_count").desc(), F.col("actor_id")).limit(k)
            .select("actor_id", "nm.first_name", "nm.last_name", F.col("film_count").cast("long")))


CHILDREN_ACTORS_TOP3_SQL = """
SELECT fa.actor_id, MIN(fa.first_name) AS first_name, MIN(fa.last_name) AS last_name, COUNT(*) AS film_count
FROM film_actor fa JOIN film_category fc ON fc.film_id = fa.film_id
JOIN category c ON c.category_id = fc.category_id WHERE c.name = 'Children'
GROUP BY fa.actor_id ORDER BY film_count DESC, fa.actor_id LIMIT 3
"""


def city_customer_activity(renter: DataFrame) -> DataFrame:
    """Renters per city split into active and inactive, most inactive first."""
    return (renter.where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 F.count_if(F.col("active") == 1).alias("active_customers"),
                 F.count_if(F.col("active") == 0).alias("inactive_customers"))
            .orderBy(F.col("inactive_customers").desc(), F.col("active_customers").desc(), F.col("city")))


CITY_CUSTOMER_ACTIVITY_SQL = """
SELECT city, COUNT(*) AS total_customers, COUNT(*) FILTER (WHERE active = 1) AS active_customers,
       COUNT(*) FILTER (WHERE active = 0) AS inactive_customers
FROM renter WHERE city IS NOT NULL GROUP BY city
"""


def _city_set(renter: DataFrame) -> DataFrame:
    """Renters in cities starting with lower-case 'a' or containing '-'."""
    return renter.where(F.col("city").like("a%") | F.col("city").contains("-")).select("customer_id", "city")


CITY_GROUP_A = 'Cities starting with "a"'
CITY_GROUP_HYPHEN = 'Cities with "-"'


def city_group_top_category(rental, inventory, film, film_category, category, renter) -> DataFrame:
    """Per city group (starting with 'a'; containing '-', the first group winning),
    the (city, category) pairs with the most returned-rental hours, ties all kept.
    Hours are summed exactly in microseconds and rounded once, halves away from zero."""
    returned = (rental.where(F.col("return_date").isNotNull())
                .select("inventory_id", "customer_id", elapsed_micros("rental_date", "return_date").alias("us")))
    in_cities = returned.join(_city_set(renter), "customer_id")
    per_copy = in_cities.groupBy("inventory_id", "city").agg(F.sum("us").alias("us"))
    per_film = (_per_film(per_copy, inventory, {"us": "us"}, ["city"])
                .join(film.select("film_id"), "film_id", "left_semi"))
    pairs = (per_film.join(film_category.select("film_id", "category_id"), "film_id")
             .join(_category_names(category), "category_id")
             .groupBy("city", "category_name").agg(F.sum("us").alias("us"))
             .select(F.when(F.col("city").like("a%"), F.lit(CITY_GROUP_A)).otherwise(F.lit(CITY_GROUP_HYPHEN))
                     .alias("city_group"), "category_name",
                     div_round_half_away(F.col("us"), F.lit(MICROS_PER_HOUR)).alias("total_hours")))
    return rows_at_group_max(pairs, "city_group", "total_hours").select("city_group", "category_name", "total_hours")


CITY_GROUP_TOP_CATEGORY_SQL = """
WITH pairs AS (
  SELECT CASE WHEN rr.city LIKE 'a%' THEN 'Cities starting with "a"' ELSE 'Cities with "-"' END AS city_group,
         c.name AS category_name,
         CAST(ROUND(SUM(CAST(epoch_us(r.return_date) - epoch_us(r.rental_date) AS DECIMAL(38, 0))) / 3600000000.0) AS BIGINT) AS total_hours
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
  JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
  JOIN renter rr ON rr.customer_id = r.customer_id
  WHERE r.return_date IS NOT NULL AND (rr.city LIKE 'a%' OR rr.city LIKE '%-%')
  GROUP BY rr.city, c.name, city_group)
SELECT city_group, category_name, total_hours FROM (
  SELECT *, RANK() OVER (PARTITION BY city_group ORDER BY total_hours DESC) AS rk FROM pairs) WHERE rk = 1
"""


def top_category_by_length(rental, inventory, film, film_category, category, renter) -> DataFrame:
    """The category whose rented films (returned or not) by renters in 'a%' or '%-%'
    cities add up to the largest total length (minutes, though named hours)."""
    rentals = rental.select("inventory_id", "customer_id").join(_city_set(renter), "customer_id", "left_semi")
    per_copy = rentals.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_film = _per_film(per_copy, inventory, {"n": "n"}).join(film.select("film_id", "length"), "film_id")
    per_cat = (per_film.join(film_category.select("film_id", "category_id"), "film_id")
               .join(_category_names(category), "category_id")
               .groupBy("category_name")
               .agg(F.sum(F.col("n") * F.col("length")).cast("long").alias("total_hours")))
    return (per_cat.orderBy(F.col("total_hours").desc_nulls_last(), F.col("category_name")).limit(1)
            .select(F.col("category_name").alias("name"), "total_hours"))


TOP_CATEGORY_BY_LENGTH_SQL = """
SELECT c.name, CAST(SUM(f.length) AS BIGINT) AS total_hours
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
JOIN renter rr ON rr.customer_id = r.customer_id
WHERE rr.city LIKE 'a%' OR rr.city LIKE '%-%'
GROUP BY c.name ORDER BY total_hours DESC NULLS LAST, c.name LIMIT 1
"""


def category_monthly_revenue(payment, rental, inventory, film_category, category) -> DataFrame:
    """Exact payment totals and counts per category and month of rental."""
    per_rental = (payment.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
                  .agg(F.sum("amount").alias("amt"), F.count(F.lit(1)).alias("n")))
    per_copy = (per_rental.join(rental.select("rental_id", "inventory_id",
                                              F.date_format("rental_date", "yyyy-MM").alias("month")), "rental_id")
                .groupBy("inventory_id", "month").agg(F.sum("amt").alias("amt"), F.sum("n").alias("n")))
    per_film = _per_film(per_copy, inventory, {"amt": "amt", "n": "n"}, ["month"])
    return (per_film.join(film_category.select("film_id", "category_id"), "film_id")
            .join(_category_names(category), "category_id")
            .groupBy("category_name", "month")
            .agg(F.sum("amt").cast("decimal(15,2)").alias("revenue"), F.sum("n").cast("long").alias("payments")))


CATEGORY_MONTHLY_REVENUE_SQL = """
SELECT c.name AS category_name, strftime(r.rental_date, '%Y-%m') AS month,
       CAST(SUM(p.amount) AS DECIMAL(15, 2)) AS revenue, COUNT(*) AS payments
FROM payment p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name, month
"""


def rental_overdue(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per store and month of rental: rentals, rentals returned later than the film's
    rental period (``return_date > rental_date + rental_duration days``), rentals not
    returned, and the late share of returned rentals in percent.

    The copy-to-film lookup (one row per copy) is joined first; the rentals then meet
    it once and are counted per store and month with partial aggregation.
    """
    copies = inventory.select("inventory_id", "store_id", "film_id").join(
        film.select("film_id", "rental_duration"), "film_id")
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    joined = rental.select("inventory_id", "rental_date", "return_date").join(copies, "inventory_id")
    returned = F.col("return_date").isNotNull()
    late = returned & (F.col("return_date") > due)
    return (joined.groupBy("store_id", F.date_format("rental_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("rentals"), F.count_if(late).alias("late"),
                 F.count_if(~returned).alias("not_returned"), F.count_if(returned).alias("__returned"))
            .select("store_id", "month", "rentals", "late", "not_returned",
                    F.when(F.col("__returned") > 0, F.round(100.0 * F.col("late") / F.col("__returned"), 2))
                    .alias("late_pct")))


RENTAL_OVERDUE_SQL = """
SELECT i.store_id, strftime(r.rental_date, '%Y-%m') AS month, COUNT(*) AS rentals,
       COUNT(*) FILTER (WHERE r.return_date > r.rental_date + to_days(f.rental_duration)) AS late,
       COUNT(*) FILTER (WHERE r.return_date IS NULL) AS not_returned,
       ROUND(100.0 * COUNT(*) FILTER (WHERE r.return_date > r.rental_date + to_days(f.rental_duration))
             / NULLIF(COUNT(r.return_date), 0), 2) AS late_pct
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
GROUP BY i.store_id, month
"""


def films_with_cast_superset(film_actor: DataFrame) -> DataFrame:
    """Films whose cast contains the whole cast of some other film."""
    return groups_containing_another(film_actor, "film_id", "actor_id")


FILMS_WITH_CAST_SUPERSET_SQL = """
WITH casts AS (SELECT DISTINCT film_id, actor_id FROM film_actor),
sizes AS (SELECT film_id, COUNT(*) AS n FROM casts GROUP BY film_id),
shared AS (
  SELECT a.film_id AS fa, b.film_id AS fb, COUNT(*) AS common
  FROM casts a JOIN casts b ON a.actor_id = b.actor_id AND a.film_id <> b.film_id GROUP BY a.film_id, b.film_id)
SELECT DISTINCT s.fa AS film_id FROM shared s JOIN sizes z ON z.film_id = s.fb WHERE s.common = z.n
"""


# ------------------------------------------------------------- checks and layouts

def constraint_rules(rental, payment, inventory, renter, film) -> list[tuple[DataFrame, quality.Rules]]:
    return [
        (rental, quality.Rules("rental", "rental_id", primary_key="rental_id",
                               not_null=["rental_date", "inventory_id", "customer_id", "staff_id"],
                               foreign_keys={"inventory_id": (inventory, "inventory_id"),
                                             "customer_id": (renter, "customer_id")})),
        (payment, quality.Rules("payment", "payment_id", primary_key="payment_id",
                                not_null=["amount", "customer_id", "payment_date"],
                                foreign_keys={"customer_id": (renter, "customer_id"),
                                              "rental_id": (rental, "rental_id")})),
        (inventory, quality.Rules("inventory", "inventory_id", primary_key="inventory_id",
                                  not_null=["film_id"], foreign_keys={"film_id": (film, "film_id")})),
    ]


def rental_constraint_check(rental, payment, inventory, renter, film, out_dir: str) -> DataFrame:
    """Write the rows that break a primary key, not-null or foreign key rule to
    ``<out_dir>/violations`` and load the valid rows of each table to
    ``<out_dir>/<table>`` regardless; return the violations table."""
    spark = rental.sparkSession
    found = None
    checks = constraint_rules(rental, payment, inventory, renter, film)
    for df, rules in checks:
        v = quality.violations(df, rules)
        found = v if found is None else found.unionByName(v)
    found.write.mode("overwrite").parquet(f"{out_dir}/violations")
    stored = spark.read.parquet(f"{out_dir}/violations")
    for df, rules in checks:
        quality.valid_rows(df, rules, stored).write.mode("overwrite").parquet(f"{out_dir}/{rules.table}")
    return stored


RENTAL_CONSTRAINT_CHECK_SQL = """
SELECT 'rental' AS table_name, 'primary_key' AS rule, 'rental_id' AS column_name, rental_id AS row_key, rental_id AS bad_value
FROM rental WHERE rental_id IS NULL OR rental_id IN (SELECT rental_id FROM rental GROUP BY rental_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'payment', 'primary_key', 'payment_id', payment_id, payment_id
FROM payment WHERE payment_id IS NULL OR payment_id IN (SELECT payment_id FROM payment GROUP BY payment_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'inventory', 'primary_key', 'inventory_id', inventory_id, inventory_id
FROM inventory WHERE inventory_id IS NULL OR inventory_id IN (SELECT inventory_id FROM inventory GROUP BY inventory_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'rental', 'not_null', 'rental_date', rental_id, NULL FROM rental WHERE rental_date IS NULL
UNION ALL SELECT 'rental', 'not_null', 'inventory_id', rental_id, NULL FROM rental WHERE inventory_id IS NULL
UNION ALL SELECT 'rental', 'not_null', 'customer_id', rental_id, NULL FROM rental WHERE customer_id IS NULL
UNION ALL SELECT 'rental', 'not_null', 'staff_id', rental_id, NULL FROM rental WHERE staff_id IS NULL
UNION ALL SELECT 'payment', 'not_null', 'amount', payment_id, NULL FROM payment WHERE amount IS NULL
UNION ALL SELECT 'payment', 'not_null', 'customer_id', payment_id, NULL FROM payment WHERE customer_id IS NULL
UNION ALL SELECT 'payment', 'not_null', 'payment_date', payment_id, NULL FROM payment WHERE payment_date IS NULL
UNION ALL SELECT 'inventory', 'not_null', 'film_id', inventory_id, NULL FROM inventory WHERE film_id IS NULL
UNION ALL SELECT 'rental', 'foreign_key', 'inventory_id', rental_id, inventory_id FROM rental r
  WHERE inventory_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
UNION ALL SELECT 'rental', 'foreign_key', 'customer_id', rental_id, customer_id FROM rental r
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = r.customer_id)
UNION ALL SELECT 'payment', 'foreign_key', 'customer_id', payment_id, customer_id FROM payment p
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = p.customer_id)
UNION ALL SELECT 'payment', 'foreign_key', 'rental_id', payment_id, rental_id FROM payment p
  WHERE rental_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
UNION ALL SELECT 'inventory', 'foreign_key', 'film_id', inventory_id, film_id FROM inventory i
  WHERE film_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM film f WHERE f.film_id = i.film_id)
"""


def rental_clustered_join(rental: DataFrame, inventory: DataFrame, warehouse: str, buckets: int,
                          suffix: str = "") -> DataFrame:
    """Store rentals and copies bucketed and sorted by ``inventory_id`` into the same
    number of buckets, then join the stored tables: both sides are already
    partitioned by the key, so the plan has no exchange. The merge-join hint keeps the
    bucketed plan even when one side is small enough to broadcast."""
    r = tables.write_clustered(rental.select("rental_id", "inventory_id", "rental_date"),
                               f"rental_by_copy{suffix}", f"{warehouse}/rental", ["inventory_id"], buckets)
    i = tables.write_clustered(inventory.select("inventory_id", "film_id"),
                               f"inventory_by_copy{suffix}", f"{warehouse}/inventory", ["inventory_id"], buckets)
    return r.join(i.hint("merge"), "inventory_id").select("rental_id", "inventory_id", "film_id", "rental_date")


RENTAL_CLUSTERED_JOIN_SQL = """
SELECT r.rental_id, r.inventory_id, i.film_id, r.rental_date
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
"""


FILM_DB_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in FILM_TABLES)


# ------------------------------------------------------------------ entry points

def run_films_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_per_category(*_t(spark, tables_dir, "category", "film_category"), keep_empty=True)


def run_films_per_category_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_per_category(*_t(spark, tables_dir, "category", "film_category"), keep_empty=False)


def run_top_rented_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rented_actors(*_t(spark, tables_dir, "film_actor", "inventory", "rental"))


def run_top_revenue_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_revenue_category(*_t(spark, tables_dir, "payment", "rental", "inventory", "film",
                                    "film_category", "category"))


def run_films_not_in_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_not_in_inventory(*_t(spark, tables_dir, "film", "inventory"))


def run_children_actors_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_actors_with_ties(*_t(spark, tables_dir, "film_actor", "film_category", "category"))


def run_children_actors_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_actors_top(*_t(spark, tables_dir, "film_actor", "film_category", "category"))


def run_city_customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_customer_activity(read_table(spark, tables_dir, "renter"))


def run_city_group_top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_group_top_category(*_t(spark, tables_dir, "rental", "inventory", "film", "film_category",
                                       "category", "renter"))


def run_top_category_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_category_by_length(*_t(spark, tables_dir, "rental", "inventory", "film", "film_category",
                                      "category", "renter"))


def run_category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_monthly_revenue(*_t(spark, tables_dir, "payment", "rental", "inventory",
                                        "film_category", "category"))


def run_rental_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rental_overdue(*_t(spark, tables_dir, "rental", "inventory", "film"))


def run_films_with_cast_superset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_with_cast_superset(read_table(spark, tables_dir, "film_actor"))


def run_rental_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rental_constraint_check(*_t(spark, tables_dir, "rental", "payment", "inventory", "renter", "film"),
                                   scratch_path(spark, "rental-checks"))


def run_rental_clustered_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    warehouse = scratch_path(spark, "rental-clustered")
    return rental_clustered_join(*_t(spark, tables_dir, "rental", "inventory"), warehouse, buckets,
                                 suffix="_" + warehouse.rsplit("-", 1)[-1])


def run_film_db_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jdbc.snapshot_tables(spark, jdbc.parquet_reader(spark, tables_dir), FILM_TABLES,
                                scratch_path(spark, "film-snapshot"))
