"""Parsing and loading of delivered CSV files that arrive as raw lines.

Each delivered file is a set of ``(batch, file_name, line_no, line)`` rows.
Line 1 is a header and is skipped unread; the other lines are split on
commas outside double quotes and their fields bind by position to the
columns of the matching raw table. All of it runs as column expressions.

Field rules:
- a trailing carriage return is dropped;
- a quoted field loses its enclosing quotes and each doubled quote inside
  becomes one; every field is then trimmed of spaces;
- an empty field, or an unquoted ``NULL`` or ``\\N``, is NULL;
- integers: numeric text rounded half away from zero (``162.5`` -> 163),
  anything else NULL; decimals: rounded half away from zero to the column's
  scale; dates: year-month-day with one- or two-digit month and day,
  impossible dates NULL; text is kept whole.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .schemas import LANDING_FILES, raw_schema

# One field after its comma: optionally padded double-quoted text (with "" escapes), or anything up to the next comma.
# The possessive parts keep long quoted text from nesting.
FIELD_PATTERN = r',( *"[^"]*+(?:""[^"]*+)*+" *|[^,]*)'
# Wide enough for 19 whole digits, and for fractions that a shorter type would round up to a half.
NUMBER_TYPE = "decimal(38,19)"
NULL_TOKENS = ("NULL", "\\N")
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
log = logging.getLogger(__name__)


def split_fields(line: Column) -> Column:
    """Raw field texts of one CSV line, in order."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.regexp_extract_all(F.concat(F.lit(","), no_cr), F.lit(FIELD_PATTERN), 1)


def field_text(raw: Column) -> Column:
    """The cleaned text of one raw field, or NULL."""
    padded = F.trim(raw)
    is_quoted = padded.startswith('"') & padded.endswith('"') & (F.length(padded) >= 2)
    unquoted = F.replace(F.substr(padded, F.lit(2), F.length(padded) - 2), F.lit('""'), F.lit('"'))
    text = F.trim(F.when(is_quoted, unquoted).otherwise(padded))
    is_token = ~is_quoted & text.isin(*NULL_TOKENS)
    return F.when((text == "") | is_token, F.lit(None).cast("string")).otherwise(text)


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """Convert cleaned field text to ``dtype`` by the landing rules (NULL when it does not parse)."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.round(text.try_cast(NUMBER_TYPE), 0).try_cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.round(text.try_cast(NUMBER_TYPE), dtype.scale).try_cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))
    raise TypeError(f"unsupported landing column type {dtype}")


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of ``table`` from raw data lines: ``batch``, ``line_no`` and the table's columns."""
    schema = raw_schema(table)
    fields = lines.select("batch", "line_no", split_fields(F.col("line")).alias("_f"))
    cols = []
    for i, field in enumerate(schema.fields, start=1):
        text = field_text(F.try_element_at(F.col("_f"), F.lit(i)))
        cols.append(typed_value(text, field.dataType).alias(field.name))
    return fields.select("batch", "line_no", *cols)


def target_name(file_name: str) -> str:
    """A delivered file loads into the table named after it without '.csv'."""
    return file_name.removesuffix(".csv")


def data_lines(landing: DataFrame, file_name: str, repeated: bool = False) -> DataFrame:
    """Data lines (after the header) of one delivered file.

    Where the same line may have landed several times, ``repeated`` keeps one copy of each, for which all lines are moved.
    """
    lines = landing.filter((F.col("file_name") == file_name) & (F.col("line_no") > 1))
    return lines.dropDuplicates(["batch", "file_name", "line_no"]) if repeated else lines


def parse_file(landing: DataFrame, file_name: str, repeated: bool = False) -> DataFrame:
    return parse_lines(data_lines(landing, file_name, repeated), LANDING_FILES[file_name])


def target_schema(file_name: str) -> T.StructType:
    """Schema of a loaded target: ``line_no``, the raw table's columns, and the ``batch`` partition."""
    fields = [T.StructField("line_no", T.LongType(), True), *raw_schema(LANDING_FILES[file_name]).fields,
              T.StructField("batch", T.StringType(), True)]
    return T.StructType(fields)


def read_landed(spark, target_dir: str, file_name: str) -> DataFrame:
    """Read a loaded target table with its typed schema (empty when no batch loaded rows)."""
    return spark.read.schema(target_schema(file_name)).parquet(f"{target_dir.rstrip('/')}/{target_name(file_name)}")


def create_target(spark, target_dir: str, file_name: str) -> None:
    """Give a target table that doesn't exist yet a typed file without rows, so that anyone can read it."""
    path = f"{target_dir.rstrip('/')}/{target_name(file_name)}"
    try:
        spark.read.parquet(path)
    except AnalysisException:
        spark.createDataFrame([], target_schema(file_name)).write.mode("append").parquet(path)


def load_file(landing: DataFrame, target_dir: str, file_name: str, repeated: bool = False) -> DataFrame:
    """Load one delivered file of every batch; the rows that its table then holds by ``batch``, as ``rows_loaded``."""
    spark = landing.sparkSession
    create_target(spark, target_dir, file_name)
    (parse_file(landing, file_name, repeated).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(f"{target_dir.rstrip('/')}/{target_name(file_name)}"))
    return (read_landed(spark, target_dir, file_name).groupBy("batch").agg(F.count(F.lit(1)).alias("rows_loaded"))
            .withColumn("file_name", F.lit(file_name)))


def load_landing(landing: DataFrame, target_dir: str, repeated: bool = False) -> DataFrame:
    """Load every batch's configured files into typed tables and report each load.

    Each target table (one folder per file, named after it, typed like the matching raw table) is created if absent. It
    is partitioned by ``batch`` and written with dynamic partition overwrite: a batch's partition is replaced, never
    appended to, so reloading a batch (also after an interrupted run) leaves the same rows. A missing or header-only file
    is reported as failed with 0 rows, and so is one whose load ends in an error, which is logged; neither stops the other
    files. Returns one row per batch and configured file; ``rows_loaded`` is counted in the table after the load.
    ``repeated`` loads lines once that may have landed several times.
    """
    files = F.array(*[F.struct(F.lit(f).alias("file_name"), F.lit(target_name(f)).alias("table_name"))
                      for f in LANDING_FILES])
    report = landing.select("batch").distinct().select("batch", F.inline(files))
    counts = landing.sparkSession.createDataFrame([], "batch string, rows_loaded long, file_name string")
    for file_name in LANDING_FILES:
        try:
            counts = counts.unionByName(load_file(landing, target_dir, file_name, repeated))
        except (PySparkException, Py4JJavaError):
            log.exception("%s was not loaded", file_name)
    # A partition from an earlier delivery doesn't count for a batch that now comes without data.
    delivered = landing.filter(F.col("line_no") > 1).select("batch", "file_name").distinct()
    loaded = counts.join(delivered, ["batch", "file_name"], "left_semi")
    rows = F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint")
    return (report.join(loaded, ["batch", "file_name"], "left")
            .select("batch", "table_name", rows.alias("rows_loaded"),
                    F.when(rows > 0, F.lit("loaded")).otherwise(F.lit("failed")).alias("status")))


def field_faults(landing: DataFrame) -> DataFrame:
    """Every delivered field that loads with loss, with its whole line.

    Returns ``batch``, ``file_name``, ``line_no``, ``line``, ``Position`` (from 1), ``ColumnName``, ``Reason`` and
    ``RawValue``. Reasons: 'missing' (the line ends before the column), 'unreadable' (text that gives no value of the
    column's type), 'rounded' (a number loses a fraction) and 'surplus' (a field after the last column).
    """
    columns = F.create_map(*[part for file_name, table in LANDING_FILES.items() for part in (
        F.lit(file_name), F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type"))
                                    for f in raw_schema(table).fields]))])
    lines = landing.filter(F.col("file_name").isin(*LANDING_FILES) & (F.col("line_no") > 1))
    # Fields are cleaned before they become rows: the filter below would otherwise clean each one again wherever it reads it.
    # The shorter of the two lists is filled up with NULLs: without a column, a field is surplus.
    pairs = F.arrays_zip(F.transform("_raw", field_text).alias("text"), F.try_element_at(columns, F.col("file_name")).alias("column"))
    fields = (lines.withColumn("_raw", split_fields(F.col("line")))
              .select("batch", "file_name", "line_no", "line", F.size("_raw").alias("_fields"), F.posexplode(pairs).alias("_at", "_field"))
              .select("batch", "file_name", "line_no", "line", (F.col("_at") + 1).alias("Position"),
                      F.col("_field.column.name").alias("ColumnName"), F.col("_field.column.type").alias("_type"),
                      (F.col("_at") >= F.col("_fields")).alias("_missing"), F.col("_field.text").alias("RawValue")))
    text, kind = F.col("RawValue"), F.col("_type")
    unreadable, rounded = F.lit(False), F.lit(False)
    for dtype in {f.dataType for table in LANDING_FILES.values() for f in raw_schema(table).fields} - {T.StringType()}:
        value = typed_value(text, dtype)
        unreadable = F.when(kind == dtype.simpleString(), value.isNull()).otherwise(unreadable)
        if not isinstance(dtype, T.DateType):
            places = dtype.scale if isinstance(dtype, T.DecimalType) else 0
            # Digits are looked up in the text, as it may have more of them than any number type.
            lost = F.when(text.rlike("[eE]"), text.try_cast(NUMBER_TYPE) != value).otherwise(
                text.rlike(rf"\.[0-9]{{{places}}}[0-9]*[1-9]"))
            rounded = F.when(kind == dtype.simpleString(), lost).otherwise(rounded)
    reason = (F.when(kind.isNull(), "surplus").when(F.col("_missing"), "missing")
              .when(text.isNotNull() & unreadable, "unreadable").when(text.isNotNull() & rounded, "rounded"))
    return (fields.withColumn("Reason", reason).filter("Reason is not null")
            .select("batch", "file_name", "line_no", "line", "Position", "ColumnName", "Reason", "RawValue"))


def quarantine_lines(landing: DataFrame, path: str) -> DataFrame:
    """Write each line with a faulty field once and unchanged to the table at ``path``, and return the faulty fields.

    The table is replaced, also when no line is faulty. Only faulty lines are shuffled.
    """
    key = ["batch", "file_name", "line_no"]
    faults = materialize(field_faults(landing).dropDuplicates([*key, "Position"]))
    faults.select(*key, "line").dropDuplicates(key).write.mode("overwrite").parquet(path)
    return faults.drop("line")
