"""Shared parsing and writing of delimited text lines.

Raw files arrive as tables of lines ``(file_name, line_no, line)``. Parsing is done with
column expressions (split, trim, regular expressions, safe casts) so it stays inside generated
code; rejected lines are kept with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import with_positions
from quarry.session import cut_lineage

# Unsigned ASCII decimal integer.
INTEGER_PATTERN = r"^[0-9]+$"
# Decimal number with optional sign and fraction, no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Decimal number that may carry an exponent (scientific notation).
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(c: Column) -> Column:
    """Remove white space of every kind at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def strip_blanks(c: Column) -> Column:
    """Remove spaces and tabs at both ends (other characters are kept)."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def parse_long(token: Column) -> Column:
    """A digits-only token as bigint; null when not digits or too large for bigint."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


def parse_finite(token: Column, pattern: str = DECIMAL_PATTERN) -> Column:
    """A number token as a finite double; null when malformed, infinite or NaN."""
    value = F.when(token.rlike(pattern), token.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def write_lines(lines: DataFrame, order_by: list[Column], path: str) -> None:
    """Write the ``line`` column as text, files and rows following ``order_by``."""
    lines.orderBy(*order_by).select("line").write.text(path)


def read_text_lines(spark: SparkSession, path: str | list[str], header: bool = False) -> DataFrame:
    """Lines of the text files at ``path`` (files, folders or patterns), with file and position.

    Returns ``(line_id, file_name, line_no, line)`` as the file readers expect, and any partition
    columns of the folder. ``file_name`` is the file's full path and ``line_no`` counts from 1, or
    with ``header`` from 0, so that the first line of every file is line 0. A line ends at a line feed, with one carriage return before it. Large files are split: a
    split's lines are numbered where they are read, after those of the file's earlier splits.
    """
    raw = spark.read.option("lineSep", "\n").text(path).withColumns(
        {
            "file_name": F.col("_metadata.file_path"),
            "_start": F.col("_metadata.file_block_start"),
            "line_id": F.monotonically_increasing_id(),
        }
    )
    raw = cut_lineage(raw)  # the ids depend on how this read was split
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        raw.groupBy("file_name", "_start")
        .agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select("file_name", "_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + int(not header)).alias("_shift"))
    )
    return (
        raw.join(splits, ["file_name", "_start"])
        .withColumns({"line_no": F.col("line_id") + F.col("_shift"), "line": F.regexp_replace("value", r"\r\z", "")})
        .drop("_start", "_shift", "value")
    )


def read_delivered_files(spark: SparkSession, paths: list[str], header: bool = False) -> DataFrame:
    """:func:`read_text_lines` of single files given in the order of their delivery, oldest first.

    ``file_name`` begins with the file's number in ``paths``, so later files sort after earlier ones.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    whole = [jvm.org.apache.hadoop.fs.Path(path) for path in paths]
    names = [path.getFileSystem(conf).makeQualified(path).toUri().getRawPath() for path in whole]
    # One row per given path.
    order = spark.createDataFrame(list(zip(names, range(len(names)))), "_path string, _number long")
    lines = read_text_lines(spark, paths, header).withColumn("_path", F.regexp_replace("file_name", "^[A-Za-z0-9+.-]+:(//[^/]*)?", ""))
    numbered = F.concat(F.lpad(F.col("_number").cast("string"), 12, "0"), F.lit(" "), "file_name")
    return lines.join(F.broadcast(order), "_path").withColumn("file_name", numbered).drop("_path", "_number")


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back as ``(line_no, line)`` with line_no following file order.

    Part files are named in partition order; within a file, rows keep their order because a
    split is read sequentially and splits of one file are ordered by their start offset.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = with_positions(raw, [F.col("_file"), F.col("_start"), F.col("_seq")], "line_no")
    return numbered.select("line_no", "line")
