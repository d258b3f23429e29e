"""Back-test history: the KPI table at every month end, from data up to that date.

Rebuilding the KPI table once per snapshot would scan the event tables once
per month.  Instead each event table is scanned once and reduced to
per-(customer, month) partial aggregates; a running window per customer
(exactly one row per snapshot, so no key is hot) turns them into the values
"up to snapshot d".  The only per-snapshot expansion is the customer grid,
bounded by the number of snapshot dates per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit import config
from churnkit.functions.dates import as_date
from churnkit.functions.text import like_any
from churnkit.operators.aggregates import critical_condition
from churnkit.plans.kpis import kpi_columns
from churnkit.plans.staging import staged_tables
from churnkit.schemas import RAW_CUSTOMERS, RAW_LABELS, RAW_TICKETS, RAW_USAGE
from churnkit.session import job_path

SNAPSHOT_COLUMNS = [
    "snapshot_date", "customer_id", "plan", "mrr", "customer_tenure_days", "total_tickets",
    "total_critical_tickets", "tickets_last_30d", "critical_ticket_ratio", "total_logins",
    "total_minutes", "avg_session_minutes", "distinct_features_used",
    "used_financial_features_flag", "days_since_last_login", "days_since_last_ticket",
    "days_since_last_interaction", "tickets_per_login", "churn_status",
]

FIRST_SNAPSHOT = dt.date(2024, 7, 31)
LAST_SNAPSHOT = dt.date(2025, 6, 30)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from ``first``'s month to ``last``'s month."""
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out


def _bucket(date_col: Column, snapshots: list[dt.date]) -> Column:
    """The first listed snapshot on or after a date."""
    found = F.when(date_col <= F.lit(snapshots[0]), F.lit(snapshots[0]))
    for day in snapshots[1:]:
        found = found.when(date_col <= F.lit(day), F.lit(day))
    return found


def snapshot_kpis(customers: DataFrame, tickets: DataFrame, usage: DataFrame, labels: DataFrame,
                  snapshots: list[dt.date], recent_days: int = config.RECENT_DAYS) -> DataFrame:
    """KPI rows per (snapshot date, customer) from events up to each date."""
    snapshots = sorted(set(snapshots))
    last = snapshots[-1]
    snap_array = F.array(*[F.lit(d) for d in snapshots])

    # Usage: one scan to (customer, feature, month) partials.
    used = usage.where(F.col("log_date").isNotNull() & (F.col("log_date") <= F.lit(last)))
    fin = like_any("feature_used", config.FINANCIAL_FEATURE_PATTERNS)
    per_feature = (used.groupBy("customer_id", "feature_used",
                                _bucket(F.col("log_date"), snapshots).alias("snapshot_date"))
                   .agg(F.count("usage_log_id").alias("rows"),
                        F.sum("minutes_on_feature").alias("mins"),
                        F.count("minutes_on_feature").alias("n_mins"),
                        F.max("log_date").alias("last_login"),
                        F.max(F.when(fin, 1).otherwise(0)).alias("flag")))
    usage_m = per_feature.groupBy("customer_id", "snapshot_date").agg(
        F.sum("rows").alias("rows"), F.sum("mins").alias("mins"),
        F.sum("n_mins").alias("n_mins"), F.max("last_login").alias("last_login"),
        F.max("flag").alias("flag"))
    new_features = (per_feature.where(F.col("feature_used").isNotNull())
                    .groupBy("customer_id", "feature_used")
                    .agg(F.min("snapshot_date").alias("snapshot_date"))
                    .groupBy("customer_id", "snapshot_date")
                    .agg(F.count(F.lit(1)).alias("new_features")))

    # Tickets: per (customer, month) partials and per-snapshot recent counts.
    dated = tickets.where(F.col("opened_at").isNotNull() & (F.col("opened_at") <= F.lit(last)))
    tickets_m = (dated.groupBy("customer_id",
                               _bucket(F.col("opened_at"), snapshots).alias("snapshot_date"))
                 .agg(F.count("ticket_id").alias("n_tickets"),
                      F.count(F.when(critical_condition(), F.col("ticket_id"))).alias("n_crit"),
                      F.max("opened_at").alias("last_ticket")))
    per_day = dated.groupBy("customer_id", "opened_at").agg(F.count("ticket_id").alias("n"))
    candidates = F.filter(snap_array, lambda s: (F.date_sub(s, recent_days) <= F.col("opened_at"))
                          & (F.col("opened_at") <= s))
    recent = (per_day.select("customer_id", "n", F.explode(candidates).alias("snapshot_date"))
              .groupBy("customer_id", "snapshot_date").agg(F.sum("n").alias("recent")))

    # Grid: every customer at every snapshot; running totals per customer.
    grid = customers.select("customer_id", "company_name", "plan", "mrr", "contract_date",
                            F.explode(snap_array).alias("snapshot_date"))
    keys = ["customer_id", "snapshot_date"]
    partials = (usage_m.join(new_features, keys, "full").join(tickets_m, keys, "full")
                .join(recent, keys, "full"))
    ids = customers.select("customer_id").distinct()
    partials = partials.join(ids, "customer_id", "left_semi")
    w = (Window.partitionBy("customer_id").orderBy("snapshot_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (grid.select("customer_id", "snapshot_date").distinct()
               .join(partials, keys, "left")
               .select("customer_id", "snapshot_date",
                       F.sum("rows").over(w).alias("total_logins"),
                       F.sum("mins").over(w).alias("total_minutes"),
                       F.sum("n_mins").over(w).alias("n_mins"),
                       F.max("last_login").over(w).alias("last_login_date"),
                       F.max("flag").over(w).alias("used_financial_features_flag"),
                       F.sum("new_features").over(w).alias("distinct_features_used"),
                       F.sum("n_tickets").over(w).alias("total_tickets"),
                       F.sum("n_crit").over(w).alias("total_critical_tickets"),
                       F.max("last_ticket").over(w).alias("last_ticket_date"),
                       F.col("recent").alias("tickets_last_30d")))
    features = running.select(
        *keys, "total_logins", "total_minutes", "last_login_date",
        "used_financial_features_flag", "distinct_features_used", "total_tickets",
        "total_critical_tickets", "last_ticket_date", "tickets_last_30d",
        F.when(F.col("total_logins") > 0,
               F.try_divide(F.col("total_minutes").cast("double"), F.col("n_mins")))
        .alias("avg_session_minutes"),
        F.when(F.col("total_tickets") > 0,
               F.try_divide(F.col("total_critical_tickets").cast("double"),
                            F.col("total_tickets"))).alias("critical_ticket_ratio"))
    joined = (grid.where(F.col("contract_date").isNotNull()
                         & (F.col("contract_date") <= F.col("snapshot_date")))
              .join(features, keys, "left")
              .join(labels, "customer_id", "left"))
    return joined.select(F.col("snapshot_date"), *kpi_columns(F.col("snapshot_date"))) \
                 .select(*SNAPSHOT_COLUMNS)


def kpi_snapshots_frame(spark: SparkSession, source_dir: str,
                        snapshots: list[dt.date] | None = None,
                        recent_days: int = config.RECENT_DAYS) -> DataFrame:
    """Snapshot KPI rows of a source folder at the given dates (any, in any order), lazily."""
    staged = staged_tables(spark, source_dir)
    snapshots = snapshots or month_ends(FIRST_SNAPSHOT, LAST_SNAPSHOT)
    return snapshot_kpis(staged[RAW_CUSTOMERS], staged[RAW_TICKETS], staged[RAW_USAGE],
                         staged[RAW_LABELS], snapshots, recent_days)


def kpi_snapshots_monthly(spark: SparkSession, source_dir: str,
                          snapshot_dates: list | None = None,
                          first=FIRST_SNAPSHOT, last=LAST_SNAPSHOT) -> DataFrame:
    """Write the KPI table at each month end from ``first`` to ``last``, by date.

    Rerunning with some ``snapshot_dates`` replaces only those dates'
    partitions (dynamic partition overwrite); the whole table is returned.
    """
    all_dates = month_ends(as_date(first), as_date(last))
    wanted = sorted({dt.date.fromisoformat(str(d)) for d in snapshot_dates}) if snapshot_dates \
        else all_dates
    path = job_path(spark, source_dir, "kpi_snapshots")
    frame = kpi_snapshots_frame(spark, source_dir, all_dates).where(
        F.col("snapshot_date").isin(*wanted))
    (frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(path))
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


DRIFT_BINS = 10
DRIFT_FLOOR = 1e-4
DRIFT_ALERT = 0.2


def feature_drift_frame(snapshot_rows: DataFrame, features=None, bins: int = DRIFT_BINS,
                        floor: float = DRIFT_FLOOR, alert: float = DRIFT_ALERT) -> DataFrame:
    """Population stability of each model feature between consecutive snapshots.

    Bins are the exact quantile cut points (deciles by default) of the previous
    snapshot's values, NULL counted as 0 as the model sees it; a value falls in
    the bin of how many cut points lie below it.  With shares floored at
    ``floor``, PSI = sum over bins of (current - previous) * ln(current /
    previous); ``drifted`` is PSI >= ``alert``.
    """
    from churnkit.operators.stats import exact_quantiles, stable, unpivot_values
    features = list(features or config.MODEL_FEATURES)
    filled = snapshot_rows.select("snapshot_date", *[
        F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])
    values = stable(unpivot_values(filled, features, keep=["snapshot_date"]))
    probs = [i / bins for i in range(1, bins)]
    cuts = exact_quantiles(values, ["snapshot_date", "column_name"], probs).select(
        "snapshot_date", "column_name", "n",
        F.array(*[F.col(f"q{i}") for i in range(len(probs))]).alias("cuts"))
    # Consecutive snapshot pairs: a window over the distinct dates (a dozen rows).
    dates = values.select("snapshot_date").distinct()
    following = (dates.withColumn("next", F.lead("snapshot_date").over(
        Window.orderBy("snapshot_date"))).where(F.col("next").isNotNull())
        .select(F.col("snapshot_date").alias("prev_snapshot_date"),
                F.col("next").alias("snapshot_date")))
    # One row per (pair, feature) with the previous snapshot's cut points.
    pairs = following.join(cuts.withColumnRenamed("snapshot_date", "prev_snapshot_date"),
                           "prev_snapshot_date")
    vals = values.select(F.col("snapshot_date").alias("v_date"),
                         F.col("column_name").alias("v_col"), "value")

    def shares(side: str):
        date_col = "snapshot_date" if side == "cur" else "prev_snapshot_date"
        bounds = F.broadcast(pairs.select("snapshot_date", "prev_snapshot_date",
                                          "column_name", "cuts"))
        joined = vals.join(bounds, (vals["v_date"] == bounds[date_col])
                           & (vals["v_col"] == bounds["column_name"]))
        binned = joined.select("snapshot_date", "prev_snapshot_date", "column_name",
                               F.size(F.filter("cuts", lambda c: c < F.col("value")))
                               .alias("bin"))
        return binned.groupBy("snapshot_date", "prev_snapshot_date", "column_name", "bin").agg(
            F.count(F.lit(1)).alias(f"n_{side}"))

    grid = pairs.select("snapshot_date", "prev_snapshot_date", "column_name",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    keys = ["snapshot_date", "prev_snapshot_date", "column_name"]
    counts = (grid.join(shares("cur"), [*keys, "bin"], "left")
              .join(shares("prev"), [*keys, "bin"], "left")
              .fillna(0, ["n_cur", "n_prev"]))
    totals = Window.partitionBy(*keys)
    cur = F.greatest(F.col("n_cur") / F.sum("n_cur").over(totals), F.lit(floor))
    prev = F.greatest(F.col("n_prev") / F.sum("n_prev").over(totals), F.lit(floor))
    psi = (counts.withColumn("term", (cur - prev) * F.log(cur / prev))
           .groupBy(*keys).agg(F.sum("n_prev").alias("rows_prev"),
                               F.sum("n_cur").alias("rows_cur"),
                               F.sum("term").alias("psi")))
    return psi.select("snapshot_date", F.col("column_name").alias("feature"),
                      "prev_snapshot_date", "rows_prev", "rows_cur", "psi",
                      (F.col("psi") >= F.lit(alert)).alias("drifted"))


def kpi_feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month drift (PSI) of each model feature across the monthly KPI snapshots."""
    return feature_drift_frame(kpi_snapshots_frame(spark, source_dir))
