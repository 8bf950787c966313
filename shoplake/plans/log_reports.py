"""Reports on app logs: activity, new devices, pages, sessions, displays and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.localtime import DEFAULT_TZ, HOUR_MS, local_hour_text, offset_ms
from shoplake.operators import applogs, visits
from shoplake.operators.components import connected_components
from shoplake.operators.concurrency import peaks_per_slot
from shoplake.operators.ordering import count_ahead, join_per_key
from shoplake.plans import logs as L
from shoplake.sources.tables import read_db_changes, read_log_lines

FUNNEL_STEPS = ["home", "good_detail", "cart", "trade", "payment"]  # shopping steps, in order
CLICK_PAGE = "good_detail"
CLICK_WINDOW_MS = 600_000
# Last local day of the reporting period; pass None to use the last day with a log.
PERIOD_END = "2026-03-08"


def daily_active_devices(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    logs = L.valid_log_rows(spark, root, tz)
    return logs.groupBy("day", "vc", "ch").agg(F.countDistinct("mid").alias("devices"),
                                               F.count(F.lit(1)).alias("logs"))


def new_devices_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    logs = L.repaired_logs(spark, root, tz)
    return logs.groupBy("day").agg(
        F.countDistinct(F.when(F.col("raw_is_new") == "1", F.col("mid"))).alias("claimed"),
        F.countDistinct(F.when(F.col("is_new") == "1", F.col("mid"))).alias("repaired"),
        F.countDistinct("mid").alias("active"))


def device_retention(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, days: int = 7,
                     period_end: str | None = PERIOD_END) -> DataFrame:
    """Per cohort of devices first genuinely new on a day, how many are active
    ``day_n`` days later, for day_n 0..days-1 within the period.

    The period ends on ``period_end`` or, when None, on the last day with a log.
    """
    logs = L.valid_log_rows(spark, root, tz)
    cohorts = applogs.first_new_days(logs).withColumnRenamed("first_new_day", "cohort_day")
    active = logs.select("mid", "day").distinct()
    end = F.lit(period_end).cast("date") if period_end else logs.select(F.max("day")).scalar()
    sizes = cohorts.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = (sizes.select("cohort_day", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day_n"))
            .where(F.date_add(F.col("cohort_day"), F.col("day_n")) <= end))
    back = (active.join(cohorts, "mid", "inner")
            .withColumn("day_n", F.datediff(F.col("day"), F.col("cohort_day")))
            .where((F.col("day_n") >= 0) & (F.col("day_n") < days))
            .groupBy("cohort_day", "day_n").agg(F.count(F.lit(1)).alias("retained")))
    return (grid.join(back, ["cohort_day", "day_n"], "left")
            .select("cohort_day", F.col("day_n").cast("int").alias("day_n"), "cohort_size",
                    F.coalesce(F.col("retained"), F.lit(0)).cast("long").alias("retained")))


def hourly_page_views(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    pages = L.page_views(spark, root, tz).withColumn("hour", local_hour_text(F.col("ts"), tz))
    return pages.groupBy("hour", "page_id").agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("mid").alias("devices"),
        F.sum(F.coalesce(F.col("during_time"), F.lit(0))).cast("long").alias("dur_sum"))


def entry_page_bounce_rate(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                           timeout_ms: int = visits.BOUNCE_TIMEOUT_MS) -> DataFrame:
    flagged = visits.with_bounce_flag(L.page_views(spark, root, tz), timeout_ms).where("is_entry")
    agg = flagged.groupBy("day", "page_id").agg(F.count(F.lit(1)).alias("entries"),
                                                F.sum(F.col("is_bounce").cast("long")).alias("bounces"))
    return agg.withColumn("bounce_rate", (F.col("bounces") / F.col("entries")).cast("double"))


def page_transitions(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    pages = L.page_views(spark, root, tz).where(F.coalesce(F.col("last_page_id"), F.lit("")) != "")
    return (pages.groupBy("day", F.col("last_page_id").alias("from_page"), F.col("page_id").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("moves"), F.countDistinct("mid").alias("devices")))


def session_summary(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return visits.sessions(L.page_views(spark, root, tz))


def conversion_funnel_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                            steps: list[str] | None = None) -> DataFrame:
    """Devices per local day reaching each step of an ordered page sequence.

    A step's earliest reach is the device's first row of that step's page after
    its reach of the previous step, in (ts, seq) order. Each step is a partial
    aggregate over that page's rows only, joined to the previous step's one row
    per (device, day), so no device's rows are gathered in one task.
    """
    steps = steps or FUNNEL_STEPS
    pages = L.page_views(spark, root, tz).select("mid", "day", "page_id", "seq", F.struct("ts", "seq").alias("_pos"))
    reached = []
    prev = None
    for i, page in enumerate(steps, start=1):
        rows = pages.where(F.col("page_id") == page)
        if prev is not None:
            rows = join_per_key(rows, prev.withColumnRenamed("_at", "_prev"), ["mid", "day"], "seq")
            rows = rows.where(F.col("_pos") > F.col("_prev"))
        prev = rows.groupBy("mid", "day").agg(F.min("_pos").alias("_at"))
        reached.append(prev.groupBy("day").agg(F.count(F.lit(1)).alias("devices")).withColumn("step", F.lit(i)))
    counts = reached[0]
    for r in reached[1:]:
        counts = counts.unionByName(r)
    grid = pages.select("day").distinct().select(
        "day", F.explode(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(p).alias("page_id"))
                                   for i, p in enumerate(steps, start=1)])).alias("_s"))
    return (grid.select("day", F.col("_s.step").alias("step"), F.col("_s.page_id").alias("page_id"))
            .join(counts, ["day", "step"], "left")
            .select("day", F.col("step").cast("int"), "page_id",
                    F.coalesce(F.col("devices"), F.lit(0)).cast("long").alias("devices")))


def display_impressions(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    d = applogs.display_elements(L.valid_log_rows(spark, root, tz))
    return d.groupBy("day", "item", "display_type").agg(F.count(F.lit(1)).alias("impressions"),
                                                        F.countDistinct("mid").alias("devices"))


def display_click_through(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                          window_ms: int = CLICK_WINDOW_MS) -> DataFrame:
    """Displays followed by the same device opening that product within the window.

    Displays and detail-page opens are merged per (device, item) and a
    range-framed count over (ts, ts + window], per time bucket, finds opens ahead
    of each display.
    """
    logs = L.valid_log_rows(spark, root, tz)
    d = applogs.display_elements(logs).select("day", "mid", "item", "ts", F.lit(0).alias("_click"),
                                              F.lit(1).alias("_disp"))
    clicks = (logs.where((F.col("page_id") == CLICK_PAGE) & F.col("page_item").isNotNull())
              .select(F.lit(None).cast("date").alias("day"), "mid", F.col("page_item").alias("item"), "ts",
                      F.lit(1).alias("_click"), F.lit(0).alias("_disp")))
    merged = d.where(F.col("item").isNotNull()).unionByName(clicks).withColumn("_is_click", F.col("_click") == 1)
    flagged = (count_ahead(merged, ["mid", "item"], "ts", "_is_click", 1, window_ms, out="_ahead")
               .where(F.col("_disp") == 1)
               .select("day", "item", (F.coalesce(F.col("_ahead"), F.lit(0)) > 0).cast("long").alias("_hit")))
    unmatchable = d.where(F.col("item").isNull()).select("day", "item", F.lit(0).cast("long").alias("_hit"))
    agg = flagged.unionByName(unmatchable).groupBy("day", "item").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("_hit").alias("clicked"))
    return agg.withColumn("ctr", (F.col("clicked") / F.col("impressions")).cast("double"))


def app_start_stats(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    starts = L.valid_log_rows(spark, root, tz).where("has_start")
    return starts.groupBy("vc", F.col("start_entry").alias("entry")).agg(
        F.count(F.lit(1)).alias("starts"), F.countDistinct("mid").alias("devices"),
        F.avg("loading_time").alias("avg_loading_ms"), F.max("loading_time").alias("max_loading_ms"))


def error_summary(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    errs = L.valid_log_rows(spark, root, tz).where("has_err")
    return errs.groupBy("day", "error_code", "vc").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("mid").alias("devices"),
        F.max(F.char_length("error_msg")).cast("int").alias("max_msg_chars"))


def device_activity_outliers(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                             threshold: int = 30) -> DataFrame:
    """Devices whose busiest minute has at least ``threshold`` logs."""
    logs = L.valid_log_rows(spark, root, tz)
    per_min = logs.groupBy("mid", F.floor(F.col("ts") / 60000).alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    per_dev = per_min.groupBy("mid").agg(
        F.max("n").alias("max_per_minute"),
        F.sum((F.col("n") >= threshold).cast("long")).alias("busy_minutes"),
        F.sum("n").alias("total_logs"))
    total = logs.select(F.count(F.lit(1))).scalar()
    return (per_dev.where(F.col("max_per_minute") >= threshold)
            .withColumn("share", (F.col("total_logs") / total).cast("double")))


def arrival_lag_report(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    logs = L.valid_log_rows(spark, root, tz)
    lag = F.unix_millis(F.col("landed_at")) - F.col("ts")
    return (logs.withColumn("lag_ms", lag).withColumn("hour", local_hour_text(F.col("ts"), tz))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("logs"), F.max("lag_ms").alias("max_lag_ms"),
                                 F.sum((F.col("lag_ms") > 2000).cast("long")).alias("over_2s"),
                                 F.sum((F.col("lag_ms") > 60000).cast("long")).alias("over_1min"),
                                 F.sum((F.col("lag_ms") < 0).cast("long")).alias("negative")))


def late_log_rows(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, delay_ms: int = 2000,
                  block: int = 1 << 20) -> DataFrame:
    """Logs whose ts is below the running maximum ts of earlier (lower seq)
    valid logs minus ``delay_ms``: what a watermark with that delay drops.

    The running maximum is a two-level prefix scan over blocks of ``block``
    consecutive offsets: a per-block maximum, carried forward over the small
    block table, plus a running maximum inside each block.
    """
    logs = L.valid_log_rows(spark, root, tz).select("seq", "mid", "ts", "landed_at")
    b = logs.withColumn("_blk", F.floor(F.col("seq") / F.lit(block)))
    inside = Window.partitionBy("_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.max("ts").over(inside))
    blocks = b.groupBy("_blk").agg(F.max("ts").alias("_bmax"))
    carried = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_blk", F.max("_bmax").over(carried).alias("_before"))
    j = b.join(blocks, "_blk", "inner")
    prior = F.greatest(F.col("_in"), F.col("_before"))
    return (j.withColumn("_prior", prior)
            .where(F.col("ts") < F.col("_prior") - delay_ms)
            .select("seq", "mid", "ts", (F.col("_prior") - F.col("ts")).alias("lag_ms"),
                    (F.unix_millis(F.col("landed_at")) - F.col("ts")).alias("landed_lag_ms")))


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message texts delivered at two or more distinct offsets, per topic.

    Lines can be several KB, so a first pass groups 64-bit hashes of the text
    (a narrow shuffle) to find candidate texts; only rows of candidates are then
    grouped by their exact text. Equal texts always share a hash, and a hash
    collision only adds a candidate that the exact pass discards.
    """
    def per_topic(df: DataFrame, topic: str) -> DataFrame:
        return df.select(F.lit(topic).alias("topic"), "seq", "landed_at", "line",
                         F.xxhash64("line").alias("_h"))
    both = per_topic(read_log_lines(spark, root), "log").unionByName(per_topic(read_db_changes(spark, root), "change"))
    candidates = (both.groupBy("topic", "_h").agg(F.countDistinct("seq").alias("_n"))
                  .where(F.col("_n") >= 2).select("topic", "_h"))
    agg = both.join(candidates, ["topic", "_h"], "left_semi").groupBy("topic", "line").agg(
        F.min("seq").alias("first_seq"), F.countDistinct("seq").alias("deliveries"),
        (F.unix_millis(F.max("landed_at")) - F.unix_millis(F.min("landed_at"))).alias("spread_ms"))
    return agg.where(F.col("deliveries") >= 2).select("topic", "first_seq", "deliveries", "spread_ms", "line")


def approx_daily_unique_devices(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                                rsd: float = 0.01) -> DataFrame:
    """Distinct devices per day and channel from a HyperLogLog++ sketch per group."""
    logs = L.valid_log_rows(spark, root, tz)
    return logs.groupBy("day", "ch").agg(F.approx_count_distinct("mid", rsd).alias("devices"))


def approx_top_displayed_items(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, k: int = 20) -> DataFrame:
    """The ``k`` most displayed items. Counts are exact partial aggregates, which
    meet any error bound, and the top ``k`` is a distributed take-ordered."""
    d = applogs.display_elements(L.valid_log_rows(spark, root, tz)).where(F.col("item").isNotNull())
    counts = d.groupBy("item").agg(F.count(F.lit(1)).alias("impressions"))
    return counts.orderBy(F.col("impressions").desc(), F.col("item").asc()).limit(k)


def approx_page_dwell_quantiles(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                                accuracy: int = 10_000) -> DataFrame:
    pages = L.page_views(spark, root, tz).where(F.col("during_time").isNotNull())
    q = F.percentile_approx("during_time", [0.5, 0.95], accuracy)
    return (pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("page_id", "n", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p95")))


def device_user_stitching(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Connected groups of devices and logged-in users that share logs; the least user id names the person."""
    logs = L.valid_log_rows(spark, root, tz)
    edges = logs.where(F.coalesce(F.col("uid"), F.lit("")) != "").select(
        F.concat(F.lit("d"), "mid").alias("device"), F.concat(F.lit("u"), "uid").alias("user"))
    nodes = connected_components(edges, "device", "user").withColumn("name", F.expr("substr(node, 2)"))
    device = F.col("node").startswith("d")
    people = nodes.groupBy("component").agg(
        F.min(F.when(~device, F.col("name"))).alias("person_id"), F.count_if(device).alias("group_devices"),
        F.count_if(~device).alias("group_users"))
    return (nodes.where(device).join(people, "component")
            .select(F.col("name").alias("mid"), "person_id", "group_devices", "group_users"))


def visitor_stats_by_page_hour(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                               timeout_ms: int = visits.BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Visitor measures of the sessions that begin on each page in each local hour, pages ranked per hour."""
    pages = L.page_views(spark, root, tz)
    measures = ["sv_ct", "uv_ct", "uj_ct", "pv_ct", "dur_sum"]

    def by_entry(rows: DataFrame, ts: str, page: str, **given) -> DataFrame:
        return rows.select(local_hour_text(F.col(ts), tz).alias("hour"), F.col(page).alias("page_id"),
                           *[given.get(m, F.lit(0)).cast("bigint").alias(m) for m in measures])

    entries = visits.with_bounce_flag(pages, timeout_ms).where("is_entry")
    parts = by_entry(entries, "ts", "page_id", sv_ct=F.lit(1), uj_ct=F.col("is_bounce"))
    parts = parts.unionByName(by_entry(visits.daily_unique_visits(pages, tz), "ts", "page_id", uv_ct=F.lit(1)))
    parts = parts.unionByName(by_entry(visits.sessions(pages), "start_ts", "landing_page", pv_ct=F.col("pages"), dur_sum=F.col("dur_sum")))
    order = [F.col("sv_ct").desc(), F.col("uj_ct").asc(), F.col("page_id").asc_nulls_last()]
    return parts.groupBy("hour", "page_id").agg(*[F.sum(m).alias(m) for m in measures]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("hour").orderBy(*order)))


def peak_devices_online(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Devices on a page in each local hour, and the most at the same millisecond.

    A view without a usable duration lasts for its first millisecond.
    """
    views = applogs.page_rows(L.valid_log_rows(spark, root, tz), displays_as_pages=True)
    lasts = F.greatest(F.coalesce("during_time", F.lit(0)), F.lit(0))
    # An end beyond the number range counts as "for ever".
    end = F.least(F.coalesce(F.try_add("ts", lasts), F.lit(1 << 62)), F.lit(1 << 62))
    peaks = peaks_per_slot(views.select("mid", F.col("ts").alias("start"), end.alias("end")), "mid", HOUR_MS, offset_ms(tz))
    return peaks.select(local_hour_text(F.col("slot_start"), tz).alias("hour"), F.col("active").alias("devices"),
                        F.col("peak").alias("peak_devices"), F.col("peak_at").alias("peak_ts"))
