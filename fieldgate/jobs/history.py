"""Where each person belonged over time, from landed records and topic messages together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldgate.functions.stamps import utc_date
from fieldgate.jobs.records import INTAKE_RULES, person_records
from fieldgate.jobs.topic import person_topic
from fieldgate.operators.timeline import MOST_ROWS, SLICE, carry_over, slices_after, slices_before, time_slices
from fieldgate.operators.validate import validate
from fieldgate.session import kept
from fieldgate.sources.topic import decode_persons


def office_events(*sources: DataFrame) -> DataFrame:
    """(person_id, event_ts, office): one event per person and time, from sources with the columns
    event_id, person_id, office, age, event_ts and received.

    Only valid events with an id, a person, a time and an office count; office
    codes are trimmed and upper-cased.  Of an event's versions the one received
    last counts (then the latest, the greatest office and person), and of
    events at one time the greatest id.
    """
    code = F.upper(F.trim("office"))
    versions = []
    for source in sources:
        valid = validate(source, INTAKE_RULES).ok.filter("event_id IS NOT NULL AND person_id IS NOT NULL AND event_ts IS NOT NULL")
        versions.append(valid.filter(code != "").select("event_id", F.struct("received", "event_ts", code.alias("office"), "person_id").alias("v")))
    rows = versions[0]
    for more in versions[1:]:
        rows = rows.unionByName(more)
    last = rows.groupBy("event_id").agg(F.max("v").alias("v")).select("event_id", "v.*")
    one = last.groupBy("person_id", "event_ts").agg(F.max(F.struct("event_id", "office")).alias("e"))
    return one.select("person_id", "event_ts", F.col("e.office").alias("office"))


def office_intervals(events: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """(person_id, office, valid_from, valid_to, events): each unbroken run of one office.

    A run lasts until the next one starts, so a person's intervals have no gaps
    and no overlaps.  Pass stored events, one per person and time.
    """
    key = "person_id"
    inside = Window.partitionBy(key, SLICE).orderBy("event_ts")
    sliced = carry_over(
        time_slices(events, key, "event_ts", most_rows), key,
        _office_before=(F.max_by("office", "event_ts"), F.last("_office_before").over(slices_before(key))),
        _events_before=(F.count("*"), F.sum("_events_before").over(slices_before(key))),
    )
    before = F.coalesce(F.lag("office").over(inside), F.col("_office_before"))
    place = F.row_number().over(inside) + F.coalesce("_events_before", F.lit(0))
    numbered = sliced.withColumns({"_before": before, "_place": place})
    starts = numbered.filter(~F.col("office").eqNullSafe(F.col("_before"))).select(key, SLICE, "office", "event_ts", "_place")
    starts = carry_over(
        starts, key,
        _next=(F.min(F.struct("event_ts", "_place")), F.first("_next").over(slices_after(key))),
    )
    following = F.coalesce(F.lead(F.struct("event_ts", "_place")).over(inside), F.col("_next"))
    totals = events.groupBy(key).agg((F.count("*") + 1).alias("_end"))
    runs = starts.withColumn("_following", following).join(totals, key)
    count = F.coalesce(F.col("_following._place"), F.col("_end")) - F.col("_place")
    return runs.select(key, "office", F.col("event_ts").alias("valid_from"), F.col("_following.event_ts").alias("valid_to"), count.cast("long").alias("events"))


def person_office_history(spark: SparkSession, root: str) -> DataFrame:
    """Office history of every person in person_records and person_topic."""
    landed = person_records(spark, root).withColumn("received", F.col("ingest_ts"))
    sent = decode_persons(person_topic(spark, root)).withColumnsRenamed({"event_time": "event_ts", "timestamp": "received"})
    columns = ["event_id", "person_id", "office", "age", "event_ts", "received"]
    return office_intervals(kept(office_events(landed.select(*columns), sent.select(*columns)), "office-events"))


def office_headcounts(intervals: DataFrame) -> DataFrame:
    """(office, day, joined, departed, headcount) for every day on which an office's people changed.

    A person counts where they belong at the end of a UTC day, so an interval
    covers the days from its start up to the day before its end, and offices
    held only within a day cancel out.  Persons are reduced to changes per
    office and day before anything is sorted.
    """
    days = intervals.select("person_id", "office", utc_date(F.col("valid_from")).alias("first"), utc_date(F.col("valid_to")).alias("end"))
    moves = days.filter("end IS NULL OR first < end").select(
        "person_id", "office", F.inline(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("move")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("move"))))
    )
    net = moves.filter("day IS NOT NULL").groupBy("person_id", "office", "day").agg(F.sum("move").alias("move"))
    daily = net.filter("move <> 0").groupBy("office", "day").agg(F.count_if(F.col("move") > 0).alias("joined"), F.count_if(F.col("move") < 0).alias("departed"))
    so_far = Window.partitionBy("office").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("headcount", F.sum(F.col("joined") - F.col("departed")).over(so_far))


def office_headcount_daily(spark: SparkSession, root: str) -> DataFrame:
    """Headcount of each office at the end of every day on which people joined or left it."""
    return office_headcounts(person_office_history(spark, root))
