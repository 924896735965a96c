"""Jobs over raw landed lines (one row per physical line, before any intake).

They look at the landing as delivered: which files carry blank, malformed
or type-unfit lines, which files drift from the common set of keys, and
which files are byte-identical re-deliveries of another file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from fieldgate.sources.json_lines import CORRUPT, PARSE_OPTIONS
from fieldgate.functions.jsonshape import is_json_object
from fieldgate.sources.tables import read_table

_AGE_FITS = StructType([StructField("age", LongType()), StructField(CORRUPT, StringType())])


def person_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_lines")


def _is_blank(c: str = "line"):
    return F.col(c).rlike(r"^\s*$")


def _is_object(c: str = "line"):
    """True iff the text is one JSON object (surrounding whitespace allowed)."""
    return is_json_object(F.col(c))


def corrupt_lines_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: lines, blank, malformed and unfit-age counts."""
    df = person_lines(spark, root)
    blank = _is_blank()
    is_obj = _is_object()
    age_fits = F.from_json(F.col("line"), _AGE_FITS, PARSE_OPTIONS).getField(CORRUPT).isNull()
    return df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(~blank & ~is_obj).alias("malformed"),
        F.count_if(~blank & is_obj & ~age_fits).alias("unfit_age"),
    )


CORRUPT_LINES_BY_FILE_SQL = """
WITH l AS (
  SELECT file_name, line,
         trim(line, ' ' || chr(9) || chr(10) || chr(13)) = '' AS blank,
         coalesce(try(json_type(line)) = 'OBJECT', false) AS obj
  FROM person_lines)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE NOT blank AND NOT obj) AS malformed,
       count(*) FILTER (WHERE NOT blank AND CASE WHEN obj THEN coalesce(try(json_type(line, '$.age')), 'NULL')
                                                   NOT IN ('NULL', 'BIGINT', 'UBIGINT') ELSE false END) AS unfit_age
FROM l GROUP BY file_name
"""


def schema_drift_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Files whose parsed lines carry a different key set than all files together.

    Keys are counted per (file, key) first; the union of all keys is a single
    value, computed once and used for every file.
    """
    df = person_lines(spark, root).filter(~_is_blank() & _is_object())
    keyed = df.select(
        "file_name", F.map_keys(F.from_json("line", MapType(StringType(), StringType()))).alias("keys")
    )
    per_file_lines = keyed.groupBy("file_name").agg(F.count(F.lit(1)).alias("parsed_lines"))
    per_file_keys = (
        keyed.select("file_name", F.explode("keys").alias("key"))
        .groupBy("file_name", "key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("file_name")
        .agg(F.array_sort(F.collect_list("key")).alias("keys"))
    )
    union = per_file_keys.select(F.explode("keys").alias("key")).distinct().agg(
        F.array_sort(F.collect_list("key")).alias("_all")
    )
    files = per_file_lines.join(per_file_keys, "file_name", "left").withColumn("_all", union.scalar())
    out = files.select(
        "file_name",
        F.coalesce(F.col("keys"), F.array().cast("array<string>")).alias("keys"),
        F.array_sort(F.array_except("_all", F.coalesce(F.col("keys"), F.array().cast("array<string>")))).alias("missing"),
        "parsed_lines",
    )
    return out


def retry_file_detection(spark: SparkSession, root: str) -> DataFrame:
    """Files that repeat another file line for line; the smallest name is the original.

    Each file gets a fingerprint (line count and two sums of per-line hashes
    of (line_no, line)), computed with partial aggregates.  Files sharing a
    fingerprint are then checked line by line against the group's first name,
    so a hash collision can never report a false copy.
    """
    lines = person_lines(spark, root)
    fp = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash("line_no", "line").cast("decimal(38,0)")).alias("_h2"),
    )
    firsts = fp.groupBy("lines", "_h1", "_h2").agg(F.min("file_name").alias("copy_of"), F.count(F.lit(1)).alias("_files"))
    candidates = (
        fp.join(firsts.filter(F.col("_files") > 1), ["lines", "_h1", "_h2"])
        .filter(F.col("file_name") != F.col("copy_of"))
        .select("file_name", "copy_of", "lines")
    )
    # only lines of candidate copies and of their originals take part in the comparison
    a = lines.join(candidates.select("file_name"), "file_name", "left_semi").select(
        "file_name", "line_no", F.col("line").alias("_a")
    )
    b = lines.join(candidates.select(F.col("copy_of").alias("file_name")).distinct(), "file_name", "left_semi").select(
        F.col("file_name").alias("copy_of"), "line_no", F.col("line").alias("_b")
    )
    matched = (
        candidates.join(a, "file_name")
        .join(b, ["copy_of", "line_no"])
        .filter(F.col("_a") == F.col("_b"))
        .groupBy("file_name", "copy_of", "lines")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    return matched.filter(F.col("_same") == F.col("lines")).select("file_name", "copy_of", "lines")


RETRY_FILE_DETECTION_SQL = """
WITH f AS (SELECT file_name, count(*) AS lines,
                  string_agg(line_no::VARCHAR || chr(1) || line, chr(2) ORDER BY line_no) AS body
           FROM person_lines GROUP BY file_name),
     g AS (SELECT lines, body, min(file_name) AS copy_of FROM f GROUP BY lines, body)
SELECT f.file_name, g.copy_of, f.lines FROM f JOIN g USING (lines, body) WHERE f.file_name <> g.copy_of
"""


SCHEMA_DRIFT_BY_FILE_SQL = """
WITH p AS (SELECT file_name, line FROM person_lines
           WHERE coalesce(try(json_type(line)) = 'OBJECT', false)),
     k AS (SELECT file_name, unnest(try(json_keys(line))) AS key FROM p),
     fk AS (SELECT file_name, list_sort(list(DISTINCT key)) AS keys FROM k GROUP BY file_name),
     u AS (SELECT list_sort(list(DISTINCT key)) AS allk FROM k),
     n AS (SELECT file_name, count(*) AS parsed_lines FROM p GROUP BY file_name)
SELECT n.file_name, coalesce(fk.keys, []::VARCHAR[]) AS keys,
       list_sort(list_filter(u.allk, lambda x: NOT list_contains(coalesce(fk.keys, []::VARCHAR[]), x))) AS missing,
       n.parsed_lines
FROM n LEFT JOIN fk USING (file_name), u
"""
