"""Avro and CSV sinks and the CSV scan, with options that make round trips exact.

CSV conventions used throughout: comma by default, RFC 4180 quoting (a quote inside a
quoted field is doubled), outer spaces kept, an unquoted empty field is null and a
quoted empty field is the empty string. Spark's reader maps both empty forms to null
unless ``nullValue`` is something other than the empty string, so reads use
``NULL_MARK``, a text no real field holds, which leaves only unquoted empty fields null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coffer.session import shared_dir

# Spark ships the Avro file format inside spark-sql; its short name needs the
# separate spark-avro package, the class name does not.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Read-side null marker: only an unquoted empty field is replaced by it.
NULL_MARK = "\u0001\u0002null\u0002\u0001"

# Microsecond timestamps with offset, so TIMESTAMP columns survive CSV unchanged.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def csv_options(sep: str = ",") -> dict[str, str]:
    """Reader options for RFC 4180 files with nulls as unquoted empty fields."""
    return {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARK,
        "timestampFormat": TIMESTAMP_FORMAT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_csv(spark: SparkSession, path: str | list[str], sep: str = ",", schema=None, infer: bool = True, line_breaks: bool = False) -> DataFrame:
    """Scan delimited files with a header line.

    Column names come from the header. With ``schema`` the columns are bound by position
    to the declared types; otherwise types are inferred from all values when ``infer``.
    Blank lines are skipped; a header line repeated inside a file is a row. With
    ``line_breaks`` quoted text may hold them, but a file is then read by one task.
    """
    reader = spark.read.options(header="true", multiLine=str(line_breaks).lower(), **csv_options(sep))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true" if infer else "false")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", order_by: list[str] | None = None, single_part: bool = True) -> None:
    """Write ``df`` as a CSV directory with a header, replacing what is at ``path``.

    With ``order_by`` the rows are range-partitioned and sorted in parallel. With
    ``single_part`` as well, the sorted partitions are first saved as a reliable
    checkpoint in the shared folder, so that the one task writing the part only
    concatenates them in order; without that step ``coalesce(1)`` would pull the sort
    itself into that task. Nulls are written as unquoted empty fields and empty
    strings as ``""``. The CSV writer skips a row whose every field is null, so such
    rows do not survive a CSV round trip; tables with a non-null column are unaffected.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
        if single_part:
            shared_dir(df.sparkSession)
            out = out.checkpoint(eager=True)
    if single_part:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def write_avro(df: DataFrame, path: str) -> None:
    """Write ``df`` as an Avro directory, replacing what is at ``path``."""
    df.write.format(AVRO).mode("overwrite").save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO).load(path)
