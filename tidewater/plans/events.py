"""Event-value distributions and per-user event series.

A user's series is its rows ordered by ``event_id``, then ``ts``, then ``value``
(NULLs last). Series operators are skew-safe: see ``tidewater.operators.sequences``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import negate_between
from tidewater.operators import sequences
from tidewater.operators.stats import exact_percentiles
from tidewater.session import read_table

SERIES_ORDER = ["event_id", "ts", "value"]


def distribution_profile(events: DataFrame, target: float = 60.0) -> DataFrame:
    """Where ``target`` sits in the distribution of non-null ``value``: mean, gap
    (target - mean), median, the smallest whole p whose p-th percentile exceeds the
    target with that percentile, the share above it and the population deviation.
    Percentiles are exact (linear interpolation) and computed all at once."""
    vals = events.select(F.col("value").cast("double").alias("value")).where(F.col("value").isNotNull())
    stats = vals.agg(F.avg("value").alias("mean"),
                     F.stddev_pop("value").alias("std"),
                     F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("value") > target).alias("above"))
    pct = exact_percentiles(vals, "value", [0.5] + [p / 100 for p in range(101)])
    median = pct.where(F.col("idx") == 0).select(F.col("value").alias("median"))
    first = (pct.where((F.col("idx") >= 1) & (F.col("value") > target))
             .agg(F.min_by(F.struct((F.col("idx") - 1).cast("int").alias("p"), F.col("value").alias("v")),
                           F.col("idx")).alias("f")))
    return (stats.crossJoin(median).crossJoin(first)
            .select("mean", (F.lit(target) - F.col("mean")).alias("gap"), "median",
                    F.col("f.p").alias("first_pct"), F.col("f.v").alias("first_value"),
                    F.when(F.col("n") > 0, 100.0 * F.col("above") / F.col("n")).alias("pct_above"),
                    "std"))


VALUE_DISTRIBUTION_PROFILE_SQL = """
WITH v AS (SELECT CAST(value AS DOUBLE) AS value FROM events WHERE value IS NOT NULL),
q AS (SELECT quantile_cont(value, list_transform(range(101), lambda x: x / 100.0)) AS qs FROM v),
f AS (SELECT MIN(i) AS first_pct FROM q, range(101) t(i) WHERE qs[i + 1] > 60)
SELECT AVG(value) AS mean, 60 - AVG(value) AS gap, quantile_cont(value, 0.5) AS median,
       CAST((SELECT first_pct FROM f) AS INTEGER) AS first_pct,
       (SELECT qs[first_pct + 1] FROM q, f) AS first_value,
       100.0 * COUNT(*) FILTER (WHERE value > 60) / COUNT(*) AS pct_above, STDDEV_POP(value) AS std
FROM v
"""


def quantiles_approx(events: DataFrame, ps=(0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles in one pass; each result is an input value whose rank is
    within ``n / accuracy`` of the exact rank (0.01% of n by default)."""
    q = F.percentile_approx(F.col("value").cast("double"), list(ps), accuracy)
    names = [f"p{int(round(p * 100))}" for p in ps]
    return events.agg(q.alias("q")).select(*[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def negate_band(events: DataFrame, lo: float = 3, hi: float = 8) -> DataFrame:
    return events.select("event_id", negate_between("value", lo, hi).alias("value"))


NEGATE_VALUE_BAND_SQL = """
SELECT event_id, CASE WHEN value > 3 AND value < 8 THEN -value ELSE value END AS value FROM events
"""


def replace_user_max(events: DataFrame) -> DataFrame:
    return sequences.replace_group_max(events.select("event_id", "user_id", "value"), "user_id", "value")


REPLACE_SERIES_MAX_SQL = """
SELECT event_id, user_id, CASE WHEN value = MAX(value) OVER (PARTITION BY user_id) THEN 0.0 ELSE value END AS value
FROM events
"""


def max_after_zero(events: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Per user, the largest ``floor(value / 10)`` directly following a 0 element."""
    elems = events.select("user_id", *SERIES_ORDER, F.floor(F.col("value") / 10).cast("long").alias("element"))
    out = sequences.max_after_marker(elems, "user_id", SERIES_ORDER, "element", 0, chunk_size)
    return out.select("user_id", F.col("max_after").alias("max_after_zero"))


MAX_AFTER_ZERO_SQL = """
WITH s AS (SELECT user_id, CAST(floor(value / 10) AS BIGINT) AS e, event_id, ts, value FROM events),
l AS (SELECT user_id, e, LAG(e) OVER (PARTITION BY user_id ORDER BY event_id, ts NULLS LAST, value NULLS LAST, e NULLS LAST) AS p FROM s)
SELECT user_id, MAX(e) FILTER (WHERE p = 0) AS max_after_zero FROM l GROUP BY user_id
"""


def event_type_runs(events: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Run-length encoding of each user's series of event types."""
    return sequences.run_length_encode(events, "user_id", SERIES_ORDER, "event_type", chunk_size)


EVENT_TYPE_RUNS_SQL = """
WITH s AS (
  SELECT user_id, event_type, LAG(event_type) OVER w AS p, ROW_NUMBER() OVER w AS rn FROM events
  WINDOW w AS (PARTITION BY user_id ORDER BY event_id, ts NULLS LAST, value NULLS LAST, event_type NULLS LAST)),
f AS (SELECT *, SUM(CASE WHEN rn = 1 OR event_type IS DISTINCT FROM p THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT user_id, CAST(run AS BIGINT) AS run, MAX(event_type) AS event_type, COUNT(*) AS length FROM f GROUP BY user_id, run
"""


def event_type_first_seen(events: DataFrame) -> DataFrame:
    return sequences.first_seen_counts(events, "event_type", "event_id")


EVENT_TYPE_FIRST_SEEN_SQL = """
SELECT event_type, COUNT(*) AS n, MIN(event_id) AS first_event_id FROM events GROUP BY event_type
"""


def users_same_event_mix(events: DataFrame) -> DataFrame:
    return sequences.equal_multisets(events, "user_id", "event_type").select(
        F.col("items").alias("event_types"), F.col("entities").alias("users"))


USERS_SAME_EVENT_MIX_SQL = """
WITH c AS (SELECT user_id, event_type, COUNT(*) AS n FROM events WHERE event_type IS NOT NULL GROUP BY user_id, event_type),
m AS (SELECT user_id, flatten(list(list_transform(range(n), lambda x: event_type) ORDER BY event_type)) AS mix
      FROM c GROUP BY user_id)
SELECT mix AS event_types, COUNT(*) AS users FROM m GROUP BY mix HAVING COUNT(*) >= 2
"""


# ------------------------------------------------------------------ entry points

def _run(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_table(spark, tables_dir, "events"))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Read the events table and run ``{fn.__name__}``."
    return run


run_distribution_profile = _run(distribution_profile)
run_quantiles_approx = _run(quantiles_approx)
run_negate_band = _run(negate_band)
run_replace_user_max = _run(replace_user_max)
run_max_after_zero = _run(max_after_zero)
run_event_type_runs = _run(event_type_runs)
run_event_type_first_seen = _run(event_type_first_seen)
run_users_same_event_mix = _run(users_same_event_mix)
