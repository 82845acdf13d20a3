"""Checks on landed data, run before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import exchange_zone, local_day, run_date_to_day, utc_day
from tickerlake.operators.indicators import ticker_window
from tickerlake.operators.performance import positive
from tickerlake.schemas import QUOTE_BARS

INT32_MAX = 2147483647
#: Median distance from the median of a normal distribution, in standard deviations.
DEVIATIONS = 0.6745


def _count_if(cond, weight="n"):
    return F.sum(F.when(cond, F.col(weight)).otherwise(F.lit(0))).cast("long")


def _valid(x):
    return x.isNotNull() & ~F.isnan(x)


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Defect counts per ``(run_date, Ticker)`` over every landed bar.

    Rows are first collapsed to distinct rows with a multiplicity (grouping
    treats NULL = NULL and NaN = NaN), which de-duplicates map-side; the
    per-ticker totals are then weighted sums, so a ticker holding a large
    share of the rows is reduced by partial aggregation before its shuffle.
    """
    distinct_rows = bars.groupBy(*QUOTE_BARS.fieldNames()).agg(F.count(F.lit(1)).alias("n"))
    o, h, l, c, v = (F.col(x) for x in ("Open", "High", "Low", "Close", "Volume"))
    nan_price = F.isnan(o) | F.isnan(h) | F.isnan(l) | F.isnan(c)
    report = distinct_rows.groupBy("run_date", "Ticker").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        _count_if(c.isNull()).alias("null_close"),
        _count_if(F.coalesce(nan_price, F.lit(False))).alias("nan_price"),
        _count_if(v.isNull() | (v == 0)).alias("bad_volume"),
        _count_if(F.coalesce(v > INT32_MAX, F.lit(False))).alias("wide_volume"),
        _count_if(_valid(h) & _valid(l) & (h < l)).alias("inverted_range"),
        F.countDistinct("batch_id").alias("batches"),
    )
    return report.select("run_date", "Ticker", "rows",
                         (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
                         "null_close", "nan_price", "bad_volume", "wide_volume",
                         "inverted_range", "batches")


def snapshot_inventory(outcomes: DataFrame, bronze: DataFrame) -> DataFrame:
    """One row per landed run: requests, acceptance, rejects, bronze size, late batches.

    A batch is late when one of its requests was made on a UTC day after the
    run date (runs that spill past midnight still belong to their run date).
    """
    late = utc_day("requested_at") > run_date_to_day("run_date")
    per_run = outcomes.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct(F.when(F.col("accepted"), F.col("Ticker"))).alias("accepted_tickers"),
        F.sum(F.when(F.col("accepted"), 0).otherwise(1)).cast("long").alias("rejected_requests"),
        F.countDistinct(F.when(late, F.col("batch_id"))).alias("late_batches"),
    )
    sizes = bronze.groupBy("run_date").agg(F.count(F.lit(1)).alias("bronze_rows"),
                                           F.min("Date").alias("first_bar"),
                                           F.max("Date").alias("last_bar"))
    return (per_run.join(sizes, "run_date", "left")
                   .select("run_date", "requests", "accepted_tickers", "rejected_requests",
                           F.coalesce("bronze_rows", F.lit(0)).cast("long").alias("bronze_rows"),
                           "first_bar", "last_bar", "late_batches"))


def snapshot_revisions(bronze: DataFrame) -> DataFrame:
    """Bars whose values changed from the previous run that held them.

    Equal means both NULL or the same value, in each of Open, High, Low,
    Close and Volume. The first run holding a bar never yields a row.
    """
    w = Window.partitionBy("Ticker", "Date").orderBy("run_date")
    fields = ["Open", "High", "Low", "Close", "Volume"]
    prev = bronze.select("Ticker", "Date", "run_date", *fields,
                         F.lag("run_date").over(w).alias("prev_run_date"),
                         *[F.lag(f).over(w).alias(f"_prev_{f}") for f in fields])
    same = None
    for f in fields:
        eq = F.col(f).eqNullSafe(F.col(f"_prev_{f}"))
        same = eq if same is None else same & eq
    changed = prev.where(F.col("prev_run_date").isNotNull() & ~same)
    return changed.select("Ticker", "Date", "run_date", "prev_run_date",
                          F.col("_prev_Close").alias("old_close"), F.col("Close").alias("new_close"),
                          F.col("_prev_Volume").alias("old_volume"), F.col("Volume").alias("new_volume"))


def exchange_session_gaps(history: DataFrame, snapshot: DataFrame, run_date: str) -> DataFrame:
    """Per exchange and local trading day, how many tickers have a bar in one run and in any run.

    Covers the twelve months up to the run. A session that the run missed
    altogether stays, with 0 tickers. Both frames need only ``Ticker`` and
    ``Date`` and may repeat bars: each is one small row per ticker and day
    before anything is shuffled.
    """
    bars = (history.select("Ticker", "Date", F.lit(0).alias("fetched"))
            .unionByName(snapshot.select("Ticker", "Date", F.lit(1).alias("fetched"))))
    zone, run_day = exchange_zone("Ticker"), run_date_to_day(F.lit(run_date))
    known = (bars.select("Ticker", local_day("Date", zone).alias("Date"), "fetched")
             .where((F.col("Date") > F.add_months(run_day, -12)) & (F.col("Date") <= run_day))
             .groupBy("Ticker", "Date").agg(F.max("fetched").alias("fetched")))
    city = F.translate(F.substring_index(zone, "/", -1), "_", " ")
    return (known.groupBy(city.alias("exchange"), "Date")
            .agg(F.sum("fetched").alias("tickers"), F.count("Ticker").alias("known_tickers")))


def price_outliers(changes: DataFrame, cutoff: float = 3.5) -> DataFrame:
    """Each bar's relative move, and whether it lies far out of line for its ticker.

    The score is the distance from the ticker's median move in units of the
    median distance, scaled to standard deviations of a normal distribution; one
    wild price hardly shifts either median. A move needs two finite closes above
    0 in a row. Scores are NULL where half of the moves are the same.
    """
    before = F.lag("Close").over(ticker_window())
    each = Window.partitionBy("Ticker")
    usable = positive("Close") & positive("_before")
    moves = changes.withColumn("_before", before).withColumn("move", F.when(usable, F.col("Close") / F.col("_before") - 1))
    distances = moves.withColumn("_distance", F.abs(F.col("move") - F.median("move").over(each)))
    spread = F.median("_distance").over(each)
    scored = distances.withColumn("_spread", spread).withColumn(
        "score", F.when(F.col("_spread") > 0, DEVIATIONS * F.col("_distance") / F.col("_spread")))
    return scored.select("Ticker", "Date", "Close", "move", "score", F.coalesce(F.col("score") > cutoff, F.lit(False)).alias("outlier"))
