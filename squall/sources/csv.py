"""CSV in and out, in the dialect of the raw feed.

The feed is a header line plus double-quoted fields in which a quote is
written twice.  Fields may hold commas, newlines, a final backslash, leading
or trailing spaces and non-ASCII text, so:

* records are told from line breaks in fields by counting quotes, see
  :mod:`squall.sources.records`, so that many tasks share a large file;
* the escape character is the quote itself, so a trailing backslash is text;
* the writer must not trim spaces, or labels that differ by a space merge;
* a blank field cannot be told apart from a missing one, so text columns come
  back as ``''`` where the source held null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.sources.records import csv_records

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv_table(df: DataFrame, path: str, compression: str = "bzip2", header: bool = True) -> None:
    """Write ``df`` as quoted CSV, by default with a header (one file per partition)."""
    (
        df.write.mode("errorifexists")
        .options(**_DIALECT)
        .option("header", header)
        .option("quoteAll", "true")
        .option("compression", compression)
        .csv(path)
    )


def csv_record(df: DataFrame) -> Column:
    """Each row of ``df`` as the text that :func:`write_csv_table` writes for it, without the line break at its end."""
    return F.to_csv(F.struct(*df.columns), _DIALECT | {"quoteAll": "true"})


def _read(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool) -> DataFrame:
    reader = spark.read.schema(schema).options(**_DIALECT).option("mode", "FAILFAST")
    if not multi_line:
        return reader.csv(path)
    # The records come without a header; line breaks in them are text.
    return reader.option("header", "false").option("multiLine", "true").option("lineSep", "\n").csv(csv_records(spark, path))


def _text_blank_for_null(df: DataFrame, text_columns: list[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in text_columns})


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True
) -> DataFrame:
    """Read the raw CSV under a declared schema; text comes back intact.

    ``multi_line=False`` saves counting the quotes first but breaks on quoted
    newlines; keep the default unless the feed is known to have none.
    """
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return _text_blank_for_null(_read(spark, path, schema, multi_line), text)


def read_by_position(
    spark: SparkSession,
    path: str,
    n_columns: int,
    keep: Mapping[int, tuple[str, T.DataType]],
    multi_line: bool = True,
) -> DataFrame:
    """Read chosen columns of a CSV by 1-based position, whatever the header says.

    Every column is declared (as text unless kept with another type), so a
    quoted comma or newline in a skipped column cannot shift the kept ones.
    """
    fields = []
    for i in range(1, n_columns + 1):
        name, dtype = keep.get(i, (f"_c{i}", T.StringType()))
        fields.append(T.StructField(name, dtype, True))
    df = _read(spark, path, T.StructType(fields), multi_line)
    kept = [keep[i][0] for i in sorted(keep)]
    text = [keep[i][0] for i in sorted(keep) if isinstance(keep[i][1], T.StringType)]
    return _text_blank_for_null(df.select(*kept), text)
