"""CSV in the load dialect: header, commas, double quotes doubled, NULL as an empty unquoted field.

An empty string is written as ``""`` and read back as an empty string, apart
from NULL: the reader is given a NULL marker that never occurs in text, so
only an unquoted empty field becomes NULL. Leading and trailing spaces are
kept on both sides. Timestamps are written and read as
``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC with no zone, so microseconds survive.
Arrays are written as array literals (``functions.arrays.encode_text_array``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackledger.functions.arrays import encode_text_array

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_NULL_MARKER = "\u0000"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   multiline: bool = True) -> DataFrame:
    """Read CSV into declared types, binding columns by position and skipping the header.

    ``multiline`` allows line breaks inside quoted fields (such files cannot
    be split within a file; one task reads each file). CRLF and LF line ends
    are both accepted.
    """
    reader = spark.read.schema(schema).options(**_COMMON).option("nullValue", _NULL_MARKER)
    reader = reader.option("enforceSchema", "true").option("mode", "FAILFAST")
    return reader.option("multiLine", str(multiline).lower()).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header as text columns, for jobs that judge the values themselves."""
    return (spark.read.options(**_COMMON).option("nullValue", _NULL_MARKER)
            .option("multiLine", "true").csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header, inferring column types from every row (not a sample).

    Whole-number columns load as 64-bit integers, other numbers as double,
    timestamps as timestamps and the rest as text.
    """
    df = (spark.read.options(**_COMMON).option("nullValue", _NULL_MARKER)
          .option("inferSchema", "true").option("samplingRatio", "1.0")
          .option("multiLine", "true").csv(path))
    return df.select(*[F.col(f"`{f.name}`").cast("long").alias(f.name)
                       if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def to_csv_columns(df: DataFrame) -> DataFrame:
    """Encode array columns as array literals; other columns pass unchanged."""
    return df.select(*[encode_text_array(f.name).alias(f.name)
                       if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
                       for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", line_sep: str = "\n") -> None:
    """Write ``df`` as CSV files with a header in the load dialect.

    Line breaks inside values are kept as they are; use ``line_sep="\\r\\n"``
    only for data without embedded line breaks (the writer rewrites them to
    the separator).
    """
    (to_csv_columns(df).write.mode(mode).options(**_COMMON)
     .option("lineSep", line_sep).option("emptyValue", '""').option("nullValue", "")
     .csv(path))


def write_csv_export(history: DataFrame, path: str) -> DataFrame:
    """Write the status history as CSV in the load dialect and return the files read back."""
    write_csv(history, path)
    return read_csv_typed(history.sparkSession, path, history.schema)
