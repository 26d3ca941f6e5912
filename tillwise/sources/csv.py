"""CSV exports: reading files, and parsing export lines held as text rows.

Export files carry a header line (whose spelling varies and is ignored),
then eight fields bound by position: invoice number, stock code,
description, quantity, invoice date, unit price, customer id, country.
Fields with commas, quotes or edge spaces are double-quoted with ``""``
escapes.  Parsing is permissive: an empty, missing or unparseable field is
NULL and the row is kept; extra fields are ignored.

``parse_export_lines`` works on rows of ``(file_key, line_no, landed_at,
line)``: it tokenises each line with Spark's own CSV parser (``from_csv``)
and converts fields with strict, explicit rules, so the typed value of a
field and the verdict "this field is malformed" come from one definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.schemas import EXPORT, EXPORT_FIELDS

# Accepted spellings: whole numbers, decimal numbers, and invoice dates in the
# ISO forms yyyy-MM-dd, yyyy-MM-dd HH:mm, yyyy-MM-dd HH:mm:ss (space or T).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(?i)[+-]?(nan|inf|infinity)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_MINUTES_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}$"
DATETIME_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"

# A character the exports never contain, so that Spark's CSV tokenizer leaves
# empty strings alone and only missing trailing fields come back NULL.
_NO_NULL_TOKEN = "\u0001"
_RAW_SCHEMA = ", ".join(f"{f} string" for f in EXPORT_FIELDS)
_CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE", "nullValue": _NO_NULL_TOKEN}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType = EXPORT, ts_format: str | None = None,
             corrupt_column: str | None = None, time_zone: str = "UTC") -> DataFrame:
    """Read every CSV file under ``path`` with a header row and a fixed schema.

    Columns bind by position; header names are ignored.  Unparseable fields
    become NULL.  ``ts_format`` parses other invoice-date spellings (for
    example ``M/d/yyyy H:mm``); ``corrupt_column`` keeps the raw text of rows
    that did not parse cleanly.  Works on any Hadoop URI.
    """
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE").option("escape", '"')
    reader = reader.option("timeZone", time_zone)
    if ts_format:
        reader = reader.option("timestampFormat", ts_format)
    if corrupt_column:
        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)


def read_export_files(spark: SparkSession, folder: str, stream: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Typed rows of all CSV export files below ``folder``, with the file each came from.

    ``file_key`` is the file's path below the folder and ``landed_at`` the time it
    was last changed.  Fields follow the same rules as in :func:`parse_export_lines`.
    With ``stream``, files are read as they arrive, oldest first, at most
    ``files_per_batch`` at a time, however old they are.
    """
    reader = (spark.readStream if stream else spark.read).schema(_RAW_SCHEMA).options(header=True, recursiveFileLookup=True, **_CSV_OPTIONS)
    if stream:
        reader = reader.option("maxFileAge", "36500d")
        reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
    root = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substr(F.regexp_replace(path, "^[^:/]+:(//[^/]*)?", ""), F.lit(len(root) + 2))
    rows = reader.csv(folder).select(below.alias("file_key"), F.col("_metadata.file_modification_time").alias("landed_at"), F.struct(*EXPORT_FIELDS).alias("_raw"))
    typed = _typed_fields(F.col("_raw"))
    return rows.select("file_key", "landed_at", *(typed[n].alias(n) for n in EXPORT_FIELDS))


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _typed_fields(raw: Column) -> dict[str, Column]:
    """Typed export fields from the tokenised struct ``raw`` (all strings)."""
    f = {name: _blank_to_null(raw.getField(name)) for name in EXPORT_FIELDS}
    q, p, c, d = f["quantity"], f["unitprice"], f["customerid"], f["invoicedate"]
    iso = (
        F.when(d.rlike(DATE_PATTERN), F.concat(d, F.lit("T00:00:00Z")))
        .when(d.rlike(DATETIME_MINUTES_PATTERN), F.concat(F.translate(d, " ", "T"), F.lit(":00Z")))
        .when(d.rlike(DATETIME_SECONDS_PATTERN), F.concat(F.translate(d, " ", "T"), F.lit("Z")))
    )
    return {
        "invoiceno": f["invoiceno"],
        "stockcode": f["stockcode"],
        "description": f["description"],
        "quantity": F.when(q.rlike(INTEGER_PATTERN), q.try_cast("int")),
        "invoicedate": iso.try_cast("timestamp"),
        "unitprice": F.when(p.rlike(DECIMAL_PATTERN), p.try_cast("double")),
        "customerid": F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint")),
        "country": f["country"],
    }


def _data_lines(lines: DataFrame, header_line: int = 1) -> DataFrame:
    return lines.where(is_data_line(header_line))


def is_data_line(header_line: int = 1) -> Column:
    return (F.col("line_no") != header_line) & (F.col("line") != "")


def parse_export_lines(lines: DataFrame, header_line: int = 1, keep_all: bool = False) -> DataFrame:
    """Typed export rows from text lines ``(file_key, line_no, landed_at, line)``.

    The header line of each file and empty lines give no row.  Every other
    line gives one row, keyless ones included, with its ``file_key``,
    ``line_no`` and ``landed_at``.  Each line parses on its own, so the work
    is a narrow map over the input partitions.  With ``keep_all`` every input
    row is returned and ``is_data`` tells data lines apart (for per-file
    reports that must list header-only files).
    """
    typed = _typed_fields(F.col("_raw"))
    src = lines if keep_all else _data_lines(lines, header_line)
    extra = ["is_data"] if keep_all else []
    if keep_all:
        src = src.withColumn("is_data", is_data_line(header_line))
    return (
        _tokenise(src, ["file_key", "line_no", "landed_at", *extra])
        .select("file_key", "line_no", "landed_at", *[typed[n].alias(n) for n in EXPORT_FIELDS], *extra)
    )


def _tokenise(lines: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``_raw``, the line split into eight string fields.

    The tokenised struct comes out of a one-element ``inline``, so later
    filters on parsed fields (such as dropping keyless lines) stay above it
    instead of being pushed down with a second copy of the parser.
    """
    raw = F.from_csv(F.col("line"), _RAW_SCHEMA, _CSV_OPTIONS)
    return lines.select(F.inline(F.array(F.struct(*[F.col(c) for c in keep], raw.alias("_raw")))))


def field_count(line: Column) -> Column:
    """Number of comma-separated fields of a CSV line, quoted commas excluded."""
    return F.size(F.split(F.regexp_replace(line, '"[^"]*"', ""), ",", -1))


def malformed_export_lines(lines: DataFrame, header_line: int = 1, expected_fields: int = 8) -> DataFrame:
    """Data lines that do not parse cleanly: wrong field count or bad typed fields.

    ``bad_fields`` names, in schema order, the fields that are present and
    non-empty but do not parse as their type.
    """
    counted = _data_lines(lines, header_line).withColumn("field_count", field_count(F.col("line")))
    parsed = _tokenise(counted, ["file_key", "line_no", "field_count"])
    typed = _typed_fields(F.col("_raw"))
    checks = []
    for name in ("quantity", "invoicedate", "unitprice", "customerid"):
        present = _blank_to_null(F.col("_raw").getField(name)).isNotNull()
        checks.append(F.when(present & typed[name].isNull(), F.lit(name)))
    bad = F.array_compact(F.array(*checks))
    return (
        parsed.select("file_key", "line_no", "field_count", bad.alias("bad_fields"))
        .where((F.col("field_count") != expected_fields) | (F.size("bad_fields") > 0))
    )
