"""Erasing persons from landed files.

Only files that hold a line to erase are written anew, beside the landing
folder, and then take the old ones' places one by one.  Each of them is whole
at any moment, so a run that breaks off has lost nothing, and the next run
finishes the job.  All other files stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fieldgate.session import kept, new_workspace
from fieldgate.sources.json_lines import FILE_COLUMN, LINE_COLUMN, parse_lines, read_lines, source_folder

ERASED, REVIEW, KEPT = "erased", "review", "kept"
_PERSON = StructType([StructField("person_id", LongType())])


def line_fates(spark: SparkSession, landing: str, persons: DataFrame) -> DataFrame:
    """(file_name, line_no, line, fate) of every non-blank line of a landing folder.

    `persons` has a column person_id.  A line is `erased` if it names one of
    them, and needs `review` if it is not a JSON object or its person_id is no
    whole number of 64 bits, since nobody can tell whose it is.  Other lines are `kept`.
    """
    lines = read_lines(spark, landing).withColumn("_line", F.col("value"))
    read = parse_lines(lines, _PERSON, keep_corrupt_column=False)
    asked = persons.select("person_id", F.lit(True).alias("_asked")).filter("person_id IS NOT NULL").distinct()
    fate = F.when(F.col("_corrupt"), REVIEW).when(F.col("_asked"), ERASED).otherwise(KEPT)
    return read.join(asked, "person_id", "left").select(
        F.col(FILE_COLUMN).alias("file_name"), F.col(LINE_COLUMN).alias("line_no"), F.col("_line").alias("line"), fate.alias("fate")
    )


def _take_places(spark: SparkSession, staging: str, landing: str, names: list[str]) -> None:
    """Move the rewritten files over the landed ones; a file without lines left becomes an empty one."""
    jvm = spark.sparkContext._jvm
    conf, Path = spark.sparkContext._jsc.hadoopConfiguration(), jvm.org.apache.hadoop.fs.Path
    fs = Path(staging).getFileSystem(conf)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(Path(landing).getFileSystem(conf).getUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    written = {}
    for folder in fs.listStatus(Path(staging)):
        name = folder.getPath().getName()
        if name.startswith("file_name="):
            parts = [p.getPath() for p in fs.listStatus(folder.getPath()) if p.getPath().getName().startswith("part-")]
            written[jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(name.removeprefix("file_name="))] = parts[0]
    for name in names:
        if name not in written:
            written[name] = Path(staging, "empty")
            fs.create(written[name]).close()
        files.rename(written[name], Path(landing, name), overwrite)


def erase_persons(spark: SparkSession, landing: str, persons: DataFrame, review: str) -> DataFrame:
    """Erase the lines of `persons` from a landing folder; return every line's fate (file_name, line_no, fate).

    Lines that need review move to the folder `review`, one sub-folder per
    landing file, before any file is replaced; a repeated run writes the same
    ones again in place.  Line numbers are those before the run.  Kept lines keep
    their text and order; blank lines of rewritten files are dropped.  The
    folder must lie on storage where the shared folder of the session lies too.
    """
    landing = source_folder(landing).rstrip("/")
    fates = kept(line_fates(spark, landing, persons), "line-fates")
    touched = fates.filter(F.col("fate") != KEPT).select("file_name").distinct()
    names = sorted(r["file_name"] for r in touched.collect())  # names of files to replace, as for a listing
    if names:
        held = fates.filter(F.col("fate") == REVIEW).select("file_name", "line_no", "line")
        held.hint("rebalance", "file_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").json(review)
        staging = new_workspace(spark, "rewritten")
        rest = fates.join(touched, "file_name", "left_semi").filter(F.col("fate") == KEPT)
        # a file keeps its lines in order, so one task writes it, sorted with spilling
        rest.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line").write.partitionBy("file_name").text(staging)
        _take_places(spark, staging, landing, names)
    return fates.select("file_name", "line_no", "fate")
