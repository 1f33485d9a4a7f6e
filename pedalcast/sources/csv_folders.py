"""Reading folders of CSV files that don't share a header.

Spark binds the columns of several CSV files by position, so files are read as records of
numbered fields, each with the name of its file and a number that rises within it.  The first
record of a file is its header.

Quoted fields may hold commas, quotes and line breaks, so one task reads a file from start to
end.  Values are never trimmed or converted; an empty field is null.  Lines without any
character are no records.  Where a file's lines end in CR LF, such a break inside a field comes
back as LF.  Files without a single character don't count as files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = "*.csv"


class NoFilesError(FileNotFoundError):
    """Raised when a folder holds no CSV file."""


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, delivered_at): the CSV files in ``folder``, not in folders below it, and when they were written."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", PATTERN).load(folder)
    found = files.select(F.element_at(F.split("path", "/"), -1).alias("source_file"), F.col("modificationTime").alias("delivered_at"))
    if found.isEmpty():
        raise NoFilesError(f"There is no file {PATTERN} in {folder}")
    return found


def read_records(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """(record_id, source_file, fields) for every record of every file, headers included.

    ``fields`` has ``width`` entries; those past a record's end are null.
    """
    names = [f"c{k}" for k in range(width)]
    records = (
        spark.read.schema(", ".join(f"{n} string" for n in names))
        .options(header=False, multiLine=True, quote='"', escape='"', encoding="UTF-8", pathGlobFilter=PATTERN)
        .csv(folder)
    )
    # The name comes as in a URL, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return records.select(F.monotonically_increasing_id().alias("record_id"), name.alias("source_file"), F.array(*names).alias("fields"))


def _until_last(fields: Column) -> Column:
    """The fields up to the last that isn't null, with empty texts for nulls between them."""
    last = F.array_max(F.transform(fields, lambda x, i: F.when(x.isNotNull(), i + 1).otherwise(0)))
    return F.transform(F.slice(fields, F.lit(1), last), lambda x: F.coalesce(x, F.lit("")))


def headers(records: DataFrame) -> DataFrame:
    """(source_file, header_id, header_names): the first record of every file of :func:`read_records`."""
    first = records.groupBy("source_file").agg(F.min_by("fields", "record_id").alias("fields"), F.min("record_id").alias("header_id"))
    return first.select("source_file", "header_id", _until_last(F.col("fields")).alias("header_names"))
