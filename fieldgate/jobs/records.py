"""Data-quality jobs over the landed person records table.

Every job reads `person_records` from a table root and applies the intake
rule list (office notEmpty, then age notNull) or a job-specific one.  Each
job's reference SQL, where one states its result, sits beside it for tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldgate.functions.jsontext import row_to_json
from fieldgate.functions.rules import ERROR_COLUMN, any_violation, compile_checks
from fieldgate.functions.stamps import new_run_ts, utc_date
from fieldgate.operators.dedupe import drop_exact_repeats
from fieldgate.operators.enrich import add_fields
from fieldgate.operators.quantiles import exact_quantiles
from fieldgate.operators.validate import explode_violations, validate, violation_total_columns, violation_totals
from fieldgate.sources.tables import read_table

# The intake rule list: office must not be '', then age must not be NULL.
INTAKE_RULES = [("office", ["notEmpty"]), ("age", ["notNull"])]

# The run time the examples below inject, so their output is repeatable.
EXAMPLE_RUN_TS = datetime(2026, 4, 1, tzinfo=timezone.utc)


def person_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_records")


def _one_rule(spark: SparkSession, root: str, field: str, rules: list[str]) -> DataFrame:
    ko = validate(person_records(spark, root), [(field, rules)]).ko
    return explode_violations(ko, "event_id").select("event_id", "field", "error")


def rule_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose age is NULL: event_id, field, error."""
    return _one_rule(spark, root, "age", ["notNull"])


RULE_NOT_NULL_SQL = """
SELECT event_id, 'age' AS field, 'Field cannot be null' AS error
FROM person_records WHERE age IS NULL
"""


def rule_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose office is exactly '': event_id, field, error."""
    return _one_rule(spark, root, "office", ["notEmpty"])


RULE_NOT_EMPTY_SQL = """
SELECT event_id, 'office' AS field, 'Field cannot be empty' AS error
FROM person_records WHERE office = ''
"""


def rule_nested_field(spark: SparkSession, root: str) -> DataFrame:
    """Rules on address.city; a NULL address makes the city NULL."""
    return _one_rule(spark, root, "address.city", ["notEmpty", "notNull"])


RULE_NESTED_FIELD_SQL = """
SELECT event_id, 'address.city' AS field,
       CASE WHEN address.city = '' THEN 'Field cannot be empty' ELSE 'Field cannot be null' END AS error
FROM person_records WHERE address.city IS NULL OR address.city = ''
"""


def validate_collect_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of every row, in rule order: event_id, pos, field, error."""
    return explode_violations(validate(person_records(spark, root), INTAKE_RULES).ko, "event_id")


VALIDATE_COLLECT_ERRORS_SQL = """
SELECT event_id, CAST(0 AS INTEGER) AS pos, 'office' AS field, 'Field cannot be empty' AS error
FROM person_records WHERE office = ''
UNION ALL
SELECT event_id, CAST(CASE WHEN office = '' THEN 1 ELSE 0 END AS INTEGER) AS pos, 'age', 'Field cannot be null'
FROM person_records WHERE age IS NULL
"""


def validate_ok(spark: SparkSession, root: str) -> DataFrame:
    """The rows that break no intake rule, unchanged."""
    return validate(person_records(spark, root), INTAKE_RULES).ok


VALIDATE_OK_SQL = """
SELECT * FROM person_records WHERE office IS DISTINCT FROM '' AND age IS NOT NULL
"""


def validate_ko(spark: SparkSession, root: str) -> DataFrame:
    """The rows that break an intake rule, with failed_validations."""
    return validate(person_records(spark, root), INTAKE_RULES).ko


# Violation lists in DuckDB: one list per rule, concatenated in rule order.
_ERRORS_SQL = """list_concat(
         CASE WHEN office = '' THEN [{'field': 'office', 'error': 'Field cannot be empty'}]
              ELSE []::STRUCT(field VARCHAR, error VARCHAR)[] END,
         CASE WHEN age IS NULL THEN [{'field': 'age', 'error': 'Field cannot be null'}]
              ELSE []::STRUCT(field VARCHAR, error VARCHAR)[] END)"""

VALIDATE_KO_SQL = f"""
SELECT *, {_ERRORS_SQL} AS failed_validations
FROM person_records WHERE office = '' OR age IS NULL
"""


def violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Violations per (field, error) and their share of all input rows, from one aggregate."""
    totals = violation_totals(person_records(spark, root), INTAKE_RULES)
    return (
        totals.select("records", F.explode("by_rule").alias("r"))
        .filter(F.col("r.violations") > 0)
        .select(
            F.col("r.field").alias("field"),
            F.col("r.error").alias("error"),
            F.col("r.violations").alias("violations"),
            (F.col("r.violations") / F.col("records")).alias("share"),
        )
    )


VIOLATION_COUNTS_SQL = """
WITH v AS (
  SELECT 'office' AS field, 'Field cannot be empty' AS error FROM person_records WHERE office = ''
  UNION ALL
  SELECT 'age', 'Field cannot be null' FROM person_records WHERE age IS NULL)
SELECT field, error, count(*) AS violations,
       count(*) / (SELECT count(*) FROM person_records) AS share
FROM v GROUP BY field, error
"""


def _bad_flag(df: DataFrame) -> DataFrame:
    checks = compile_checks(df.schema, INTAKE_RULES)
    return df.withColumn("_bad", any_violation(checks))


def quality_by_office_day(spark: SparkSession, root: str) -> DataFrame:
    """Valid and rejected counts per office value and UTC event day."""
    df = _bad_flag(person_records(spark, root))
    return df.groupBy("office", utc_date(F.col("event_ts")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("_bad")).alias("valid"),
        F.count_if(F.col("_bad")).alias("rejected"),
    )


QUALITY_BY_OFFICE_DAY_SQL = """
SELECT office, CAST(timezone('UTC', event_ts) AS DATE) AS event_date, count(*) AS records,
       count(*) FILTER (WHERE office IS DISTINCT FROM '' AND age IS NOT NULL) AS valid,
       count(*) FILTER (WHERE office = '' OR age IS NULL) AS rejected
FROM person_records GROUP BY ALL
"""


def reject_rate_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: records, rejected and their ratio."""
    df = _bad_flag(person_records(spark, root))
    return (
        df.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("_bad")).alias("rejected"))
        .withColumn("reject_rate", F.col("rejected") / F.col("records"))
    )


REJECT_RATE_BY_FILE_SQL = """
SELECT source_file, count(*) AS records,
       count(*) FILTER (WHERE office = '' OR age IS NULL) AS rejected,
       (count(*) FILTER (WHERE office = '' OR age IS NULL)) / count(*) AS reject_rate
FROM person_records GROUP BY source_file
"""


def run_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row reconciliation: rows in, valid, rejected and violations by rule."""
    df = person_records(spark, root)
    checks = compile_checks(df.schema, INTAKE_RULES)
    empty_office, null_age = checks[0].predicate, checks[1].predicate
    totals = df.agg(*violation_total_columns(df.schema, INTAKE_RULES), F.count_if(empty_office & null_age).alias("both"))
    return totals.select(
        "records",
        "valid",
        "rejected",
        "violations",
        F.col("by_rule")[0]["violations"].alias("empty_office"),
        F.col("by_rule")[1]["violations"].alias("null_age"),
        "both",
        ((F.col("valid") + F.col("rejected")) == F.col("records")).alias("balanced"),
    )


RUN_QUALITY_SUMMARY_SQL = """
SELECT count(*) AS records,
       count(*) FILTER (WHERE office IS DISTINCT FROM '' AND age IS NOT NULL) AS valid,
       count(*) FILTER (WHERE office = '' OR age IS NULL) AS rejected,
       count(*) FILTER (WHERE office = '') + count(*) FILTER (WHERE age IS NULL) AS violations,
       count(*) FILTER (WHERE office = '') AS empty_office,
       count(*) FILTER (WHERE age IS NULL) AS null_age,
       count(*) FILTER (WHERE office = '' AND age IS NULL) AS both,
       true AS balanced
FROM person_records
"""


def top_reject_offices(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The office values with the most rejected rows (a top-k report)."""
    ko = validate(person_records(spark, root), INTAKE_RULES).ko
    counts = ko.filter(F.col("office").isNotNull()).groupBy("office").agg(F.count(F.lit(1)).alias("rejected"))
    first = counts.orderBy(F.col("rejected").desc(), F.col("office").asc()).limit(top)
    # at most `top` rows remain, so one ordered window over them is cheap
    w = Window.orderBy(F.col("rejected").desc(), F.col("office").asc())
    return first.select(F.row_number().over(w).alias("rank"), "office", "rejected")


TOP_REJECT_OFFICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rejected DESC, office ASC) AS INTEGER) AS rank, office, rejected
FROM (SELECT office, count(*) AS rejected FROM person_records
      WHERE (office = '' OR age IS NULL) AND office IS NOT NULL GROUP BY office)
ORDER BY rejected DESC, office ASC LIMIT 10
"""


def error_signature_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per distinct combination of violations."""
    ko = validate(person_records(spark, root), INTAKE_RULES).ko
    sig = F.array_join(F.transform(ERROR_COLUMN, lambda v: F.concat(v["field"], F.lit(":"), v["error"])), " | ")
    return ko.groupBy(sig.alias("signature")).agg(F.count(F.lit(1)).alias("rows"))


ERROR_SIGNATURE_COUNTS_SQL = """
SELECT concat_ws(' | ',
         CASE WHEN office = '' THEN 'office:Field cannot be empty' END,
         CASE WHEN age IS NULL THEN 'age:Field cannot be null' END) AS signature,
       count(*) AS rows
FROM person_records WHERE office = '' OR age IS NULL GROUP BY 1
"""


def add_fields_example(spark: SparkSession, root: str) -> DataFrame:
    """dt and ingest_ts set to the run time; ingest_ts is replaced in place."""
    fields = [("dt", "current_timestamp"), ("ingest_ts", "current_timestamp")]
    return add_fields(person_records(spark, root), fields, run_ts=EXAMPLE_RUN_TS)


ADD_FIELDS_SQL = """
SELECT event_id, person_id, name, age, office, email, address, tags, event_ts,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ingest_ts, source_file,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS dt
FROM person_records
"""


def stamp_run_time(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """event_id and dt, the run's timestamp (taken now unless injected)."""
    stamped = add_fields(person_records(spark, root).select("event_id"), [("dt", "current_timestamp")], run_ts or new_run_ts())
    return stamped


def rows_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Each record as the compact JSON text a message carries."""
    df = person_records(spark, root)
    return df.select(row_to_json(df).alias("value"))


def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct record, every column compared."""
    return drop_exact_repeats(person_records(spark, root))


DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM person_records"


def latest_event_per_id(spark: SparkSession, root: str) -> DataFrame:
    """Per event_id: the last received version, and how many versions and copies exist.

    Two aggregations, each partial on the map side: first per distinct row,
    so exact copies (retries) collapse before any shuffle however many there
    are, then per event_id over the distinct versions.  The chosen version
    is the smallest (-ingest time, source_file) struct.
    """
    df = person_records(spark, root)
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    pick = F.struct(
        (-F.unix_micros(F.col("ingest_ts"))).alias("_neg"), F.col("source_file"), F.col("ingest_ts")
    )
    per_id = distinct_rows.groupBy("event_id").agg(
        F.min(pick).alias("_pick"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("_copies").cast("long").alias("copies"),
    )
    return per_id.select(
        "event_id", F.col("_pick.ingest_ts").alias("ingest_ts"), F.col("_pick.source_file").alias("source_file"), "versions", "copies"
    )


LATEST_EVENT_PER_ID_SQL = """
WITH r AS (SELECT event_id, ingest_ts, source_file,
                  row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts DESC, source_file ASC) AS rn
           FROM person_records),
     v AS (SELECT event_id, count(*) AS versions FROM (SELECT DISTINCT * FROM person_records) GROUP BY event_id),
     c AS (SELECT event_id, count(*) AS copies FROM person_records GROUP BY event_id)
SELECT r.event_id, r.ingest_ts, r.source_file, v.versions, c.copies
FROM r JOIN v ON r.event_id IS NOT DISTINCT FROM v.event_id JOIN c ON r.event_id IS NOT DISTINCT FROM c.event_id
WHERE rn = 1
"""


def arrival_lag_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Arrival lag (seconds) per UTC event day: rows, exact p50 and p99, max."""
    df = person_records(spark, root).filter(F.col("event_ts").isNotNull())
    lagged = df.select(
        utc_date(F.col("event_ts")).alias("event_date"),
        ((F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)).alias("lag"),
    )
    q = exact_quantiles(lagged, ["event_date"], "lag", [0.5, 0.99], ["lag_p50", "lag_p99"])
    return q.select("event_date", "rows", "lag_p50", "lag_p99", F.col("max_value").alias("max_lag"))


ARRIVAL_LAG_BY_DAY_SQL = """
WITH l AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
                  (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000.0 AS lag
           FROM person_records WHERE event_ts IS NOT NULL)
SELECT event_date, count(*) AS rows,
       quantile_disc(lag, 0.5) AS lag_p50, quantile_disc(lag, 0.99) AS lag_p99, max(lag) AS max_lag
FROM l GROUP BY event_date
"""

# Text fields profiled by field_profile, in report order.
PROFILED_FIELDS = ["name", "office", "email", "source_file", "address.street", "address.city", "address.postcode"]


def field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fill profile of every text field: nulls, empty, blank, padded, distinct.

    The fields are unpivoted to (column_name, value) and counted per distinct
    value first, so a value that fills a third of the table collapses in the
    map-side partial aggregate; the second aggregate sees one row per value.
    """
    df = person_records(spark, root)
    pairs = F.array(
        *[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")) for name in PROFILED_FIELDS]
    )
    long = df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    blank = F.col("value").rlike(r"(?U)^\s+$")
    padded = ~blank & F.col("value").rlike(r"(?U)^\s|\s$")
    prof = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("_n")).otherwise(0)).alias("empty"),
        F.sum(F.when(blank, F.col("_n")).otherwise(0)).alias("blank"),
        F.sum(F.when(padded, F.col("_n")).otherwise(0)).alias("padded"),
        F.count("value").alias("distinct_values"),
    )
    return prof.select(
        "column_name", *[F.col(c).cast("long").alias(c) for c in ["rows", "nulls", "empty", "blank", "padded", "distinct_values"]]
    )


# Unicode White_Space, written out for DuckDB's regular expressions.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

FIELD_PROFILE_SQL = f"""
WITH long AS (
  SELECT 'name' AS column_name, name AS value FROM person_records
  UNION ALL SELECT 'office', office FROM person_records
  UNION ALL SELECT 'email', email FROM person_records
  UNION ALL SELECT 'source_file', source_file FROM person_records
  UNION ALL SELECT 'address.street', address.street FROM person_records
  UNION ALL SELECT 'address.city', address.city FROM person_records
  UNION ALL SELECT 'address.postcode', address.postcode FROM person_records),
f AS (
  SELECT column_name, value,
         regexp_full_match(value, '{_WS}+') AS blank,
         regexp_matches(value, '^{_WS}|{_WS}$') AS edge
  FROM long)
SELECT column_name, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value = '') AS empty,
       count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE NOT blank AND edge) AS padded,
       count(DISTINCT value) AS distinct_values
FROM f GROUP BY column_name
"""


def approx_distinct_persons_by_office(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct persons per office value (HyperLogLog++, ~1% error)."""
    return (
        person_records(spark, root)
        .groupBy("office")
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("person_id", 0.01).cast("double").alias("persons"))
    )


def approx_age_quantiles_by_office(spark: SparkSession, root: str) -> DataFrame:
    """Approximate age median, p90 and p99 per office (rank error under 0.1%)."""
    q = F.percentile_approx("age", [0.5, 0.9, 0.99], 10_000)
    agg = person_records(spark, root).groupBy("office").agg(F.count("age").alias("_n"), q.alias("_q"))
    return agg.filter(F.col("_n") > 0).select(
        "office", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def sample_rejects(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20260401) -> DataFrame:
    """A reproducible Bernoulli sample of rejected rows (a sampling report)."""
    return validate(person_records(spark, root), INTAKE_RULES).ko.sample(False, fraction, seed)


def reject_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC ingest day: records, rejected, the day's reject rate and the trailing 7-day rate.

    The daily aggregate is partial on the map side; the trailing window then
    runs over one row per day.
    """
    df = _bad_flag(person_records(spark, root))
    daily = df.groupBy(utc_date(F.col("ingest_ts")).alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("_bad")).alias("rejected")
    )
    # one row per calendar day, so a single ordered window is small
    last_week = Window.orderBy(F.unix_date("ingest_date")).rangeBetween(-6, 0)
    return daily.select(
        "ingest_date",
        "records",
        "rejected",
        (F.col("rejected") / F.col("records")).alias("reject_rate"),
        (F.sum("rejected").over(last_week) / F.sum("records").over(last_week)).alias("trailing_7d_rate"),
    )


REJECT_RATE_TREND_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date, count(*) AS records,
         count(*) FILTER (WHERE office = '' OR age IS NULL) AS rejected
  FROM person_records GROUP BY 1)
SELECT ingest_date, records, rejected, rejected / records AS reject_rate,
       sum(rejected) OVER w / sum(records) OVER w AS trailing_7d_rate
FROM d WINDOW w AS (ORDER BY ingest_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def reject_rate_trend_by_office(spark: SparkSession, root: str) -> DataFrame:
    """Per office as written and UTC ingest week (from Monday): reject rate next to the office's previous week."""
    week = F.trunc(utc_date(F.col("ingest_ts")), "week")
    weekly = _bad_flag(person_records(spark, root)).groupBy("office", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("_bad")).alias("rejected")
    )
    rated = weekly.withColumn("reject_rate", F.col("rejected") / F.col("records"))
    return rated.withColumn("previous_rate", F.lag("reject_rate").over(Window.partitionBy("office").orderBy("week_start")))


REJECT_RATE_TREND_BY_OFFICE_SQL = """
WITH w AS (
  SELECT office, CAST(date_trunc('week', timezone('UTC', ingest_ts)) AS DATE) AS week_start, count(*) AS records,
         count(*) FILTER (WHERE office = '' OR age IS NULL) AS rejected
  FROM person_records GROUP BY 1, 2)
SELECT *, rejected / records AS reject_rate,
       lag(rejected / records) OVER (PARTITION BY office ORDER BY week_start) AS previous_rate
FROM w
"""

# A clean office code: three capital letters.
CLEAN_OFFICE = "^[A-Z]{3}$"


def office_variants(spark: SparkSession, root: str) -> DataFrame:
    """Office spellings that are not clean but become a clean code once trimmed and upper-cased.

    One row per variant: office as written, the canonical code, the variant's
    rows and the rows already using the canonical code exactly.
    """
    counts = person_records(spark, root).groupBy("office").agg(F.count(F.lit(1)).alias("rows"))
    canonical = F.upper(F.trim(F.col("office")))
    variants = counts.filter(~F.col("office").rlike(CLEAN_OFFICE) & canonical.rlike(CLEAN_OFFICE)).select(
        "office", canonical.alias("canonical"), "rows"
    )
    clean = counts.filter(F.col("office").rlike(CLEAN_OFFICE)).select(
        F.col("office").alias("canonical"), F.col("rows").alias("canonical_rows")
    )
    return variants.join(clean, "canonical", "left").select(
        "office", "canonical", "rows", F.coalesce("canonical_rows", F.lit(0)).alias("canonical_rows")
    )


OFFICE_VARIANTS_SQL = """
WITH c AS (SELECT office, count(*) AS rows FROM person_records GROUP BY office)
SELECT v.office, upper(trim(v.office)) AS canonical, v.rows, coalesce(k.rows, 0) AS canonical_rows
FROM c v LEFT JOIN c k ON k.office = upper(trim(v.office)) AND regexp_full_match(k.office, '[A-Z]{3}')
WHERE NOT regexp_full_match(v.office, '[A-Z]{3}') AND regexp_full_match(upper(trim(v.office)), '[A-Z]{3}')
"""


def cross_file_retries(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered in more than one landing file: files, copies, first and last file."""
    per_file = person_records(spark, root).groupBy("event_id", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_file.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("_n").cast("long").alias("copies"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .filter(F.col("files") > 1)
    )


CROSS_FILE_RETRIES_SQL = """
SELECT event_id, count(DISTINCT source_file) AS files, count(*) AS copies,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM person_records GROUP BY event_id HAVING count(DISTINCT source_file) > 1
"""


# A record is late when it arrives more than this many seconds after its event.
LATE_AFTER_SECONDS = 86_400


def late_arrivals_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: records with an event time, late ones (over a day), late share, worst lag in hours."""
    df = person_records(spark, root).filter(F.col("event_ts").isNotNull())
    lag = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    per_file = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag > LATE_AFTER_SECONDS).alias("late"),
        F.max(lag).alias("_max"),
    )
    return per_file.select(
        "source_file",
        "records",
        "late",
        (F.col("late") / F.col("records")).alias("late_share"),
        (F.col("_max") / 3600.0).alias("max_lag_hours"),
    )


LATE_ARRIVALS_BY_FILE_SQL = """
WITH l AS (SELECT source_file, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000.0 AS lag
           FROM person_records WHERE event_ts IS NOT NULL)
SELECT source_file, count(*) AS records, count(*) FILTER (WHERE lag > 86400) AS late,
       (count(*) FILTER (WHERE lag > 86400)) / count(*) AS late_share, max(lag) / 3600.0 AS max_lag_hours
FROM l GROUP BY source_file
"""
