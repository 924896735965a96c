"""JSON Lines sources.

A landing folder holds JSON Lines files.  Every non-blank line is one record;
a line that is not a JSON object becomes a record whose fields are all NULL
and whose raw text sits in `_corrupt_record`, and a value unfit for its type
reads as NULL and also sets `_corrupt_record`.  Blank lines give no record.

Lines are read with the text source and parsed with `from_json`, which uses
the same parser as the JSON source but keeps each record tied to its file
and line number, and is immune to the JSON source's filter pushdown, which
can drop malformed lines from filtered branches.

Line numbers are exact at any file size: the text source hands each file
split to a task in line order, so a small aggregate of line counts per split
gives every split its first line number, and no file is ever gathered into
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fieldgate.functions.jsonshape import is_json_object

CORRUPT = "_corrupt_record"
FILE_COLUMN = "_file_name"
LINE_COLUMN = "_line_no"

# Declared shape of a landed person record.
PERSON_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("person_id", LongType()),
        StructField("name", StringType()),
        StructField("age", LongType()),
        StructField("office", StringType()),
        StructField("email", StringType()),
        StructField(
            "address",
            StructType(
                [
                    StructField("street", StringType()),
                    StructField("city", StringType()),
                    StructField("postcode", StringType()),
                ]
            ),
        ),
        StructField("tags", ArrayType(StringType())),
        StructField("event_ts", TimestampType()),
    ]
)

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "timeZone": "UTC"}


def source_folder(path):
    """A trailing /* names every file directly in the folder; read it as the folder.

    A list of paths (files or folders) is read as one source.
    """
    if isinstance(path, (list, tuple)):
        return [source_folder(p) for p in path]
    return path[:-2] if path.endswith("/*") else path


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Lines of a text source (batch or stream) with the file metadata numbering needs.

    Columns discovered from `key=value` folders are kept after `value`.
    """
    return text.select(
        F.col("value"),
        *[F.col(c) for c in text.columns if c != "value"],
        F.col("_metadata.file_path").alias("_path"),
        # metadata names are URI-encoded, where a plus sign stands for itself
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias(FILE_COLUMN),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Give every line its 1-based number within its file.

    `raw` comes from with_file_metadata.  Rows of one file split arrive in
    order inside one task, so the position within a split plus the line
    counts of the file's earlier splits (a small aggregate, one row per
    split) is the line number.
    """
    raw = raw.withColumn("_rid", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    by_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(by_file), F.lit(0)))
    # One row per file split; Spark broadcasts it where its size allows, and the lines stay unshuffled.
    extra = [c for c in raw.columns if c not in ("value", "_path", FILE_COLUMN, "_block", "_rid")]
    return raw.join(splits, ["_path", "_block"]).select(
        FILE_COLUMN,
        (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("int").alias(LINE_COLUMN),
        "value",
        *extra,
    )


def read_lines(spark: SparkSession, path) -> DataFrame:
    """Raw lines with their file name and 1-based line number: _file_name, _line_no, value.

    Columns discovered from `key=value` folders follow `value`.
    """
    return number_lines(with_file_metadata(spark.read.text(source_folder(path))))


def blank(value: str = "value"):
    return F.col(value).rlike(r"^\s*$")


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """The schema Spark's JSON reader infers over all lines of the folder."""
    return spark.read.json(source_folder(path)).schema


def _with_corrupt(schema: StructType) -> StructType:
    if CORRUPT in schema.fieldNames():
        return schema
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])


def parse_lines(lines: DataFrame, schema: StructType, keep_corrupt_column: bool = True) -> DataFrame:
    """Parse non-blank lines against a schema, one record per line.

    Adds `_corrupt` (true iff the line is not an object or a value did not fit)
    after the provenance columns; keeps `_corrupt_record` only when asked.
    """
    full = _with_corrupt(schema)
    cols = [c for c in lines.columns if c != "value"]
    parsed = lines.filter(~blank()).select(*cols, "value", F.from_json("value", full, PARSE_OPTIONS).alias("_j"), is_json_object(F.col("value")).alias("_o"))
    out = parsed.select(*cols, *object_fields(F.col("value"), F.col("_o"), F.col("_j"), full)).withColumn(
        "_corrupt", F.col(CORRUPT).isNotNull()
    )
    if not keep_corrupt_column:
        out = out.drop(CORRUPT)
    return out


def object_fields(text, is_object, parsed, schema: StructType) -> list:
    """The fields of a from_json result, all NULL unless the text is a JSON object.

    `is_object` is a column of its own, from `is_json_object`, so that each text
    is tested once and not for every field.

    The parser keeps what it read before an error and ignores what follows
    the first value, so a line keeps its fields only when it is exactly one
    well-formed object; any other line is flagged with its whole text.
    """
    return [
        (F.when(is_object, parsed.getField(n)).otherwise(text) if n == CORRUPT else F.when(is_object, parsed.getField(n))).alias(n)
        for n in schema.fieldNames()
    ]


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    provenance: bool = False,
) -> DataFrame:
    """Read a folder of JSON Lines, one record per non-blank line.

    With no schema it is inferred over all lines (an extra pass, like Spark's
    JSON reader); inferred columns come in name order and `_corrupt_record`
    is present only when some line is corrupt.  With a declared schema there
    is no inference pass, and `_corrupt_record` is always present.  With
    provenance the record starts with `_file_name` and `_line_no`.
    """
    inferred = schema is None
    if inferred:
        schema = infer_schema(spark, path)
        keep = CORRUPT in schema.fieldNames()
        if not keep:  # inference is more lenient than the object test that rows go through
            text = spark.read.text(source_folder(path)).select("value")
            keep = not text.filter(~blank() & ~is_json_object(F.col("value"))).isEmpty()
    else:
        keep = True
    if provenance:
        lines = read_lines(spark, path)
    else:
        lines = spark.read.text(source_folder(path))
    # provenance and folder-discovered columns come from the read, not the JSON text
    taken = {c for c in lines.columns if c != "value"}
    schema = StructType([f for f in schema.fields if f.name not in taken])
    return parse_lines(lines, schema, keep_corrupt_column=keep).drop("_corrupt")


def split_quarantine(lines: DataFrame, schema: StructType = PERSON_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Parse lines with provenance; return (parsed rows, quarantined raw lines).

    A non-blank line is quarantined iff it is not a JSON object or some
    declared value does not fit its type.  Quarantined rows keep file, line
    number and the raw text; parsed rows continue without the raw text.
    """
    return split_parsed(parse_lines(lines, schema, keep_corrupt_column=True))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of parse_lines into (parsed rows, quarantined raw lines)."""
    good = parsed.filter(~F.col("_corrupt")).drop(CORRUPT, "_corrupt")
    bad = parsed.filter(F.col("_corrupt")).select(
        F.col(FILE_COLUMN).alias("file_name"), F.col(LINE_COLUMN).alias("line_no"), F.col(CORRUPT).alias("line")
    )
    return good, bad
