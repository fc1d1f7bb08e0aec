"""Structured Streaming jobs over the line feed.

The feed is a folder of Parquet files of order-line events, read as a
stream with its fixed schema.  Redelivered events are exact copies that
share an ``event_id``; every job drops them with streaming deduplication,
whose state lives in the checkpoint, so a restart neither loses nor doubles
an event.  ``distinct_events`` can instead bound that state to a
redelivery window when copies are known to arrive within it.

* ``ingest_lines``: exactly-once append into a lines table (the file sink
  commits each micro-batch through its metadata log).
* ``run_daily_metrics``: daily completed revenue, orders, active customers
  and ticket.  Each micro-batch writes its lines into (arrival, month, batch)
  partitions and recomputes the daily rows of only the months it touched,
  reading just those partitions, so exact distinct counts stay exact and a
  replayed batch rewrites the same partitions.  Lines arriving more than the
  allowed lateness after their sale are kept apart and count only after
  ``correct_late_lines``.
* ``run_product_leaderboard`` and ``run_regional_totals``: running
  aggregates in complete mode.

The small result tables are published as versions, so readers always see one
whole result, and a replayed batch publishes the same one again.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import REGIONS, is_status, safe_ratio
from ..operators.metrics import stamp
from ..sources import sinks
from ..sources.schemas import SHOP_LINE_FEED

FEED_PATTERN = "shop_line_feed*.parquet"
LATENESS = "1 day"
#: How a stored line arrived: in time, late, or late and counted by a correction.
TIMELY, LATE, MERGED = "timely", "late", "merged"
LINE_SCHEMA = ("event_id string, order_id long, customer_id long, revenue decimal(21,2), day date, arrival string, "
               "month string, batch long")


def read_feed(spark: SparkSession, source_dir: str, pattern: str = FEED_PATTERN,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream, oldest files first: everything in ``source_dir`` that
    matches ``pattern``, be it a single file or a folder of files."""
    r = spark.readStream.schema(SHOP_LINE_FEED)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(f"{source_dir}/{pattern}")


def distinct_events(lines: DataFrame, redelivery_within: str | None = None) -> DataFrame:
    """Drops redelivered copies (same event_id).

    By default copies are dropped however late they come, which keeps every
    event id in the state store.  With ``redelivery_within`` (for example
    ``"2 days"``) only copies arriving within that delay of the first one are
    guaranteed to be dropped, and the state holds just that window of ids.
    """
    if redelivery_within is None:
        return lines.dropDuplicates(["event_id"])
    return (lines.withWatermark("arrived_at", redelivery_within)
            .dropDuplicatesWithinWatermark(["event_id"]))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def counted_lines(lines: DataFrame, check_price: bool = True) -> DataFrame:
    cond = is_status("status") & (F.col("quantity") > 0)
    if check_price:
        cond = cond & (F.col("unit_price") >= 0)
    return lines.where(cond)


def run_query(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def ingest_lines(stream: DataFrame, dest: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Appends each distinct event to the Parquet table at ``dest`` exactly once."""
    w = (distinct_events(stream).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", dest))
    return run_query(w, available_now)


def daily_from_lines(lines: DataFrame) -> DataFrame:
    """Daily revenue, distinct orders, distinct non-null customers, ticket."""
    agg = lines.groupBy("day").agg(
        F.sum("revenue").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("active_customers"))
    return agg.withColumn("ticket", F.when((F.col("revenue") != 0) & (F.col("orders") != 0),
                                           safe_ratio("revenue", "orders")))


def late_rule(lateness: str = LATENESS) -> Column:
    return F.col("arrived_at") > F.col("ts") + F.expr(f"INTERVAL {lateness}")


def run_daily_metrics(stream: DataFrame, dest: str, checkpoint: str,
                      lateness: str = LATENESS, available_now: bool = True) -> StreamingQuery:
    """Keeps the daily metrics under ``dest`` current from the feed; see the
    module notes."""
    daily = sinks.VersionWriter(stream.sparkSession, f"{dest}/daily")

    def process(batch: DataFrame, batch_id: int) -> None:
        day = utc_day(F.col("ts"))
        rows = counted_lines(batch).select(
            "event_id", "order_id", "customer_id", (F.col("unit_price") * F.col("quantity")).alias("revenue"),
            day.alias("day"), F.when(late_rule(lateness), LATE).otherwise(TIMELY).alias("arrival"),
            F.date_format(day, "yyyy-MM").alias("month"), F.lit(batch_id).cast("long").alias("batch"))
        # Dealt by day, so that many tasks write a month with many lines.
        write_lines(rows.repartition("day"), dest)
        written = sinks.matching(batch.sparkSession, f"{dest}/lines/arrival={TIMELY}/month=*/batch={batch_id}")
        refresh_months(daily, dest, {path.split("/month=")[1].split("/")[0] for path in written})

    w = (distinct_events(stream).writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint))
    return run_query(w, available_now)


def write_lines(rows: DataFrame, dest: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("arrival", "month", "batch").parquet(f"{dest}/lines"))


def read_lines(spark: SparkSession, dest: str, arrivals: tuple[str, ...], months=("*",)) -> DataFrame:
    """Stored lines of some arrivals and months; only their folders are listed."""
    folders = [path for a in arrivals for m in months
               for path in sinks.matching(spark, f"{dest}/lines/arrival={a}/month={m}")]
    if not folders:
        return spark.createDataFrame([], LINE_SCHEMA)
    return spark.read.schema(LINE_SCHEMA).option("basePath", f"{dest}/lines").parquet(*folders)


def refresh_months(daily: sinks.VersionWriter, dest: str, months: set[str]) -> None:
    """Computes all days of some months anew and publishes the daily table."""
    if not months:
        return
    spark = daily.spark
    rows = daily_from_lines(read_lines(spark, dest, (TIMELY, MERGED), sorted(months)))
    if sinks.holds_data(spark, daily.dest):
        rest = sinks.read_published(spark, daily.dest, "data")
        rows = rows.unionByName(rest.where(~F.date_format("day", "yyyy-MM").isin(sorted(months))))
    daily.publish({"data": rows})


def read_daily_metrics(spark: SparkSession, dest: str) -> DataFrame:
    return sinks.read_published(spark, f"{dest}/daily", "data").select(
        "day", "revenue", "orders", "active_customers", "ticket")


def correct_late_lines(spark: SparkSession, dest: str) -> DataFrame:
    """Counts the late lines kept under ``dest`` in the daily metrics from now on.

    Returns one row per day with late lines: their number, the live revenue and
    orders without them, and the day's corrected metrics.  An order or customer
    with both kinds of lines counts once.  Correcting again changes nothing, and
    the stream keeps the corrections when it goes on.
    """
    late = read_lines(spark, dest, (LATE,))
    write_lines(late.withColumn("arrival", F.lit(MERGED)), dest)
    months = {path.split("/month=")[1] for path in sinks.matching(spark, f"{dest}/lines/arrival={MERGED}/month=*")}
    refresh_months(sinks.VersionWriter(spark, f"{dest}/daily"), dest, months)
    timely = F.col("arrival") == TIMELY
    live = read_lines(spark, dest, (TIMELY, LATE), sorted(months)).groupBy("day").agg(
        F.count(F.when(~timely, 1)).alias("late_lines"),
        F.coalesce(F.sum(F.when(timely, F.col("revenue"))), F.lit(0)).cast("decimal(31,2)").alias("live_revenue"),
        F.count_distinct(F.when(timely, F.col("order_id"))).alias("live_orders")).where("late_lines > 0")
    return live.join(read_daily_metrics(spark, dest), "day") if months else live.withColumns(
        {"revenue": F.col("live_revenue"), "orders": F.col("live_orders"), "active_customers": F.lit(0).cast("long"),
         "ticket": F.lit(None).cast("double")})


def run_product_leaderboard(stream: DataFrame, products: DataFrame, dest: str, checkpoint: str,
                            n: int = 10, available_now: bool = True) -> StreamingQuery:
    """Running top ``n`` product names by completed units, published under
    ``dest`` on every micro-batch (ties by name descending)."""
    from ..operators.products import product_leaderboard
    names = products.select(F.col("id").alias("product_id"), "name")
    totals = (counted_lines(distinct_events(stream), check_price=False)
              .join(names, "product_id")
              .groupBy("name").agg(F.sum("quantity").cast("long").alias("quantity")))

    board = sinks.VersionWriter(stream.sparkSession, dest)

    def process(batch: DataFrame, batch_id: int) -> None:
        board.publish({"data": product_leaderboard(batch, n)})

    w = (totals.writeStream.outputMode("complete").foreachBatch(process)
         .option("checkpointLocation", checkpoint))
    return run_query(w, available_now)


def run_regional_totals(stream: DataFrame, customers: DataFrame, dest: str, checkpoint: str,
                        regions=REGIONS, available_now: bool = True) -> StreamingQuery:
    """Running completed revenue per stored customer region (trimmed), published
    under ``dest`` on every micro-batch as a metric table that expires: exactly
    one row per listed region."""
    regs = customers.select(F.col("id").alias("customer_id"),
                            F.trim(F.col("region")).alias("region"))
    totals = (counted_lines(distinct_events(stream)).join(regs, "customer_id")
              .where(F.col("region").isin(list(regions)))
              .groupBy("region")
              .agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue")))

    store = sinks.VersionWriter(stream.sparkSession, dest)

    def process(batch: DataFrame, batch_id: int) -> None:
        # One row per listed region at most.
        found = {r["region"]: r["revenue"] for r in batch.collect()}
        rows = store.spark.createDataFrame([(r, found.get(r, Decimal(0))) for r in regions],
                                           "region string, revenue decimal(31,2)")
        store.publish({"data": stamp(rows, dt.datetime.now(dt.timezone.utc))})

    w = (totals.writeStream.outputMode("complete").foreachBatch(process)
         .option("checkpointLocation", checkpoint))
    return run_query(w, available_now)


def batch_daily_metrics(feed: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """The same daily metrics computed from the feed as a table."""
    rows = counted_lines(distinct_events(feed)).where(~late_rule(lateness))
    lines = rows.select("order_id", "customer_id",
                        (F.col("unit_price") * F.col("quantity")).alias("revenue"),
                        utc_day(F.col("ts")).alias("day"))
    return daily_from_lines(lines)


# Reference SQL (DuckDB): the final tables of the streams, computed in batch.
_FEED_LINES = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM shop_line_feed),
ok AS (SELECT * FROM ev WHERE lower(trim(status)) = 'completed' AND quantity > 0)
"""

STREAM_LINE_INGEST_SQL = "SELECT DISTINCT ON (event_id) * FROM shop_line_feed"

STREAM_DAILY_METRICS_SQL = _FEED_LINES + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, sum(unit_price * quantity) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers,
       CASE WHEN sum(unit_price * quantity) <> 0
            THEN CAST(sum(unit_price * quantity) AS DOUBLE) / count(DISTINCT order_id) END AS ticket
FROM ok WHERE unit_price >= 0 AND NOT (arrived_at > ts + INTERVAL 1 DAY)
GROUP BY 1
"""

LATE_LINE_CORRECTIONS_SQL = _FEED_LINES + """
, l AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day, unit_price * quantity AS revenue,
               arrived_at > ts + INTERVAL 1 DAY AS late FROM ok WHERE unit_price >= 0)
SELECT day, count(*) FILTER (WHERE late) AS late_lines, coalesce(sum(revenue) FILTER (WHERE NOT late), 0) AS live_revenue,
       count(DISTINCT order_id) FILTER (WHERE NOT late) AS live_orders, sum(revenue) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers,
       CASE WHEN sum(revenue) <> 0 THEN CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_id) END AS ticket
FROM l GROUP BY 1 HAVING late_lines > 0
"""

STREAM_PRODUCT_LEADERBOARD_SQL = _FEED_LINES + """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, name DESC) AS INTEGER) AS rank, name, quantity
FROM (SELECT p.name, sum(ok.quantity)::BIGINT AS quantity FROM ok JOIN shop_product p
      ON p.id = ok.product_id GROUP BY 1)
ORDER BY quantity DESC, name DESC LIMIT 10
"""

STREAM_REGIONAL_TOTALS_SQL = _FEED_LINES + """
, r(region) AS (VALUES ('Sudeste'), ('Sul'), ('Nordeste'), ('Centro-Oeste'), ('Norte')),
t AS (SELECT trim(c.region) AS region, sum(ok.unit_price * ok.quantity) AS revenue
      FROM ok JOIN shop_customer c ON c.id = ok.customer_id WHERE ok.unit_price >= 0 GROUP BY 1)
SELECT r.region, coalesce(t.revenue, 0) AS revenue FROM r LEFT JOIN t USING (region)
"""
