"""Uploaded CSV files, stored one line per row (file_name, line_no, line).

Lines are split JVM-side with a regular expression that only cuts at commas
outside double quotes, then quoted fields are unwrapped.  Empty fields stay
empty strings and fields missing from a short row come back NULL, which is
what the import rules need to tell ``''`` from "not there".  Fields are bound by header
name: each file's header (line 1, byte-order mark removed) is parsed once and
joined to its data lines; header tables have one row per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"
# A comma followed by an even number of double quotes up to the end of the
# line lies outside any quoted field, so it separates two fields.
# The quantifiers never give back what they took, so the match needs no stack
# however many quoted fields a line has.
_FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def split_csv_line(line: str | Column) -> Column:
    """The fields of one CSV line as array<string>.

    Empty fields are '' and a short row simply has fewer elements.  A field
    wrapped in double quotes loses them, and doubled quotes inside become one.
    """
    c = F.col(line) if isinstance(line, str) else line
    parts = F.split(c, _FIELD_SEPARATOR, -1)
    return F.transform(parts, lambda x: F.when(
        x.rlike(r'(?s)^".*"$'),
        F.regexp_replace(F.regexp_extract(x, r'(?s)^"(.*)"$', 1), '""', '"')).otherwise(x))


def upload_files(uploads: DataFrame, prefix: str) -> DataFrame:
    """Distinct uploaded files under ``prefix`` with whether they are CSV by name."""
    return (uploads.where(F.col("file_name").startswith(prefix))
            .select("file_name").distinct()
            .withColumn("is_csv", F.col("file_name").endswith(".csv")))


def bound_lines(uploads: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    """Data lines of the CSV files under ``prefix`` with ``columns`` bound by header.

    Returns file_name, line_no, line, and for each column ``c``: ``c`` (the
    value, '' if empty, NULL if the row is too short) and ``has_c`` (whether
    the header names it).  Blank lines and the header are left out; a line
    repeated under the same (file_name, line_no) is read once.
    """
    files = uploads.where(F.col("file_name").startswith(prefix) & F.col("file_name").endswith(".csv"))
    files = files.dropDuplicates(["file_name", "line_no"])
    header = (files.where(F.col("line_no") == 1)
              .select("file_name",
                      split_csv_line(F.regexp_replace(F.col("line"), "^" + BOM, "")).alias("header")))
    data = files.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
    data = data.select("file_name", "line_no", "line", split_csv_line("line").alias("fields"))
    joined = data.join(header, "file_name", "left")
    cols = []
    for c in columns:
        pos = F.array_position(F.coalesce("header", F.array().cast("array<string>")), F.lit(c))
        cols.append((pos > 0).alias(f"has_{c}"))
        cols.append(F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int"))).alias(c))
    return joined.select("file_name", "line_no", "line", *cols)
