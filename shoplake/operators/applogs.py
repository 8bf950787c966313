"""App logs: parse, validate, repair the new-visitor flag and split by kind.

A log line is one JSON object with ``common`` (device attributes), ``ts`` (epoch
ms) and either a ``start`` object (an app launch) or a ``page`` object (a page
view) with optional ``displays`` (items shown on the page). Lines are parsed
once into a VARIANT; typed fields are read from it and the raw line is kept so
unknown fields pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import jsonv as J
from shoplake.functions.localtime import DEFAULT_TZ, local_day
from shoplake.operators.ordering import join_per_key

# Displayed items as read from a log: the fields of each element, as text. A typed
# read keeps the parse inside generated code (no per-element lambda).
DISPLAY_TYPE = "array<struct<item:string,display_type:string,pos_id:string>>"
# The fields of a log line, all taken in one pass over it.
LOG_FIELDS = f"""struct<
    common:struct<mid:variant,is_new:string,vc:string,ch:string,ar:string,uid:variant>, ts:variant, start:variant,
    page:struct<page_id:string,last_page_id:string,during_time:variant,item:string>, displays:{DISPLAY_TYPE},
    err:struct<error_code:variant,msg:string>>"""
# Reasons a log line is quarantined, in the order they are tested.
LOG_REJECT_REASONS = ("not_json", "no_common", "no_mid", "no_ts", "no_body")


def parse_app_logs(raw: DataFrame) -> DataFrame:
    """Typed view of raw log messages (``seq``, ``landed_at``, ``line``).

    Every input row is kept; ``reason`` is null for a valid log and otherwise the
    first failing check of ``LOG_REJECT_REASONS``.
    """
    parsed = J.with_object(raw, LOG_FIELDS)
    d = F.col("_doc")
    common, page, start, err = d["common"], d["page"], d["start"], d["err"]
    mid = J.string_of(common["mid"])
    has_start = J.non_empty_object(start)
    has_page = page.isNotNull()
    reason = (F.when(J.not_object(), F.lit("not_json"))
              .when(common.isNull(), F.lit("no_common"))
              .when(F.coalesce(mid, F.lit("")) == "", F.lit("no_mid"))
              .when(~J.is_integer(d["ts"]), F.lit("no_ts"))
              .when(~(has_start | has_page), F.lit("no_body")))
    return parsed.select(
        "seq", "landed_at", "line",
        reason.alias("reason"),
        mid.alias("mid"),
        J.integer_of(d["ts"]).alias("ts"),
        common["is_new"].alias("is_new"),
        common["vc"].alias("vc"),
        common["ch"].alias("ch"),
        common["ar"].alias("ar"),
        J.string_of(common["uid"]).alias("uid"),
        has_start.alias("has_start"),
        has_page.alias("has_page"),
        page["page_id"].alias("page_id"),
        page["last_page_id"].alias("last_page_id"),
        J.integer_of(page["during_time"]).alias("during_time"),
        page["item"].alias("page_item"),
        d["displays"].alias("displays"),
        J.text_at(start, "$.entry").alias("start_entry"),
        J.integer_of(J.field(start, "$.loading_time")).alias("loading_time"),
        err.isNotNull().alias("has_err"),
        J.integer_of(err["error_code"]).alias("error_code"),
        err["msg"].alias("error_msg"),
    )


def rejected_logs(parsed: DataFrame) -> DataFrame:
    """Quarantine: one row per invalid line with its first failing reason."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "reason", "line")


def valid_logs(parsed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Logs of a known device and event time with their local ``day``.

    A log with neither a launch nor a page, such as a lone error report, is valid;
    only the split has no output for it (see ``logs_with_body``).
    """
    known = F.col("reason").isNull() | (F.col("reason") == "no_body")
    return parsed.where(known).withColumn("day", local_day(F.col("ts"), tz))


def logs_with_body(valid: DataFrame) -> DataFrame:
    """The valid logs that the split can place: those with a launch or a page."""
    return valid.where(F.col("has_start") | F.col("has_page"))


def first_new_days(valid: DataFrame) -> DataFrame:
    """Per device, the local day of its first log claiming to be new.

    The first claim in (ts, seq) order has the least ts, and a day is a function
    of ts, so a partial (map-side) aggregate gives it without ordering rows.
    """
    return (valid.where(F.col("is_new") == "1")
            .groupBy("mid").agg(F.min("day").alias("first_new_day")))


def repair_new_visitor(valid: DataFrame, logs: DataFrame | None = None) -> DataFrame:
    """Reset ``is_new`` to "0" on any day after the device's first "1" day.

    The first day is that of ``logs``, where ``valid`` holds only some of them.

    ``raw_is_new`` keeps the claim as sent. Only logs that claim to be new are
    compared with their device's first day; all others pass by without a shuffle.
    """
    flagged = valid.withColumn("raw_is_new", F.col("is_new"))
    claims = F.coalesce(F.col("is_new") == "1", F.lit(False))
    checked = join_per_key(flagged.where(claims), first_new_days(valid if logs is None else logs), ["mid"], "seq")
    repaired = F.when(F.col("day") == F.col("first_new_day"), F.lit("1")).otherwise(F.lit("0"))
    return checked.withColumn("is_new", repaired).select(flagged.columns).unionByName(flagged.where(~claims))


def has_displays(df: DataFrame | None = None) -> Column:
    return F.coalesce(F.size(F.col("displays")) > 0, F.lit(False))


def log_kind() -> Column:
    """'start' for a launch, 'display' for a page with items shown, else 'page'."""
    return (F.when(F.col("has_start"), F.lit("start"))
            .when(has_displays(), F.lit("display"))
            .otherwise(F.lit("page")))


SPLIT_COLUMNS = ["seq", "pos", "kind", "mid", "ts", "is_new", "vc", "ch", "ar",
                 "page_id", "last_page_id", "during_time", "item", "display_type"]


def split_logs(logs: DataFrame) -> DataFrame:
    """One row per start, per display element (``pos`` 1-based) and per plain page.

    Displays are flattened with one generator, so the split needs no shuffle.
    """
    kind = log_kind()
    tagged = logs.withColumn("kind", kind)
    elems = F.when(F.col("kind") == "display", F.col("displays"))
    exploded = tagged.select("*", F.posexplode_outer(elems).alias("_p", "_elem"))
    return exploded.select(
        "seq",
        F.when(F.col("kind") == "display", F.col("_p") + 1).otherwise(F.lit(0)).cast("int").alias("pos"),
        "kind", "mid", "ts", "is_new", "vc", "ch", "ar",
        "page_id", "last_page_id", "during_time",
        F.col("_elem.item").alias("item"),
        F.col("_elem.display_type").alias("display_type"),
        *[c for c in logs.columns if c in ("day", "uid", "landed_at", "page_item", "raw_is_new", "line")],
    )


def page_rows(logs: DataFrame, displays_as_pages: bool = False) -> DataFrame:
    """Page views: valid logs with a page and neither a launch nor displays.

    With ``displays_as_pages`` a page that shows items counts as a page view as
    well, so it also feeds visits, bounces and visitor measures.
    """
    pages = logs.where(F.col("has_page") & ~F.col("has_start"))
    return pages if displays_as_pages else pages.where(~has_displays())


def is_entry() -> Column:
    """A session entry: the previous page is absent, null or empty."""
    return F.coalesce(F.col("last_page_id"), F.lit("")) == ""


def display_elements(logs: DataFrame) -> DataFrame:
    """One row per element of non-empty ``displays`` of logs without a launch."""
    src = logs.where(~F.col("has_start") & has_displays())
    return src.select("*", F.posexplode("displays").alias("_p", "_elem")).select(
        *[c for c in logs.columns if c != "displays"],
        (F.col("_p") + 1).cast("int").alias("pos"),
        F.col("_elem.item").alias("item"),
        F.col("_elem.display_type").alias("display_type"),
        F.col("_elem.pos_id").alias("pos_id"),
    )
