"""The comma-separated fare export: writer, inferred-schema reader and declared-schema loader.

Options are chosen for an exact round trip of the itinerary table: RFC 4180
quoting (a quote inside a value is doubled), no trimming of leading or trailing
white space, and capture times with microseconds and offset. Null and the empty
text are both written as empty fields and both load as null.

The declared-schema loader reads lines as text and parses each with ``from_csv``
into text fields, then converts every field with the same rules the model
preparation uses (lenient dates among them). A field that does not fit its type
becomes null, and its line goes to a bad-records output with the raw text and
the names of the offending columns; so does a line with too few or too many fields. Everything stays in JVM expressions, so the
loader runs unchanged on a batch or a streaming DataFrame of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aerofare.columns import ITINERARY_COLUMNS
from aerofare.functions.dates import lenient_date

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

EXPORT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

# Declared types of the itinerary export, in file order.
DECLARED_TYPES = {
    "legID": "string",
    "searchDate": "date",
    "flightDate": "date",
    "startingAirport": "string",
    "destinationAirport": "string",
    "travelDuration": "string",
    "elapsedDays": "int",
    "isBasicEconomy": "boolean",
    "isRefundable": "boolean",
    "isNonStop": "boolean",
    "baseFare": "double",
    "totalFare": "double",
    "seatsRemaining": "int",
    "totalTravelDistance": "int",
    "segmentsDepartureTimeEpochSeconds": "string",
    "segmentsDepartureTimeRaw": "string",
    "segmentsArrivalTimeEpochSeconds": "string",
    "segmentsArrivalTimeRaw": "string",
    "segmentsArrivalAirportCode": "string",
    "segmentsDepartureAirportCode": "string",
    "segmentsAirlineName": "string",
    "segmentsAirlineCode": "string",
    "segmentsEquipmentDescription": "string",
    "segmentsDurationInSeconds": "string",
    "segmentsDistance": "string",
    "segmentsCabinCode": "string",
    "capturedAt": "timestamp",
}


#: Rows of one exported file, about 70 MB of itineraries.
FILE_ROWS = 100_000


def write_export(df: DataFrame, path: str, mode: str = "errorifexists", file_rows: int = FILE_ROWS) -> None:
    """Write headed comma-separated part files; each task writes its own parts.

    No file gets more than ``file_rows`` rows, since a file whose values may hold line
    breaks is read by one task.
    """
    df.write.mode(mode).options(**EXPORT_OPTIONS).option("maxRecordsPerFile", file_rows).csv(path)


def read_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read an export with types inferred from every line.

    Date texts stay text (``prefersDate`` off): they are judged later by the lenient
    date rule, which a plain date cast does not implement. Inference costs one
    extra pass over the files; production loads use ``parse_lines`` with the
    declared types instead. With ``multiline`` values may hold line breaks; each file is
    then read by one task, so exports should come in many files.
    """
    return (
        spark.read.options(**EXPORT_OPTIONS)
        .option("inferSchema", "true")
        .option("prefersDate", "false")
        .option("multiLine", multiline)
        .csv(path)
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with the types of the itinerary table, where dates are still text.

    Values may hold line breaks, so each file is read by one task.
    """
    types = {c: "string" if t == "date" else t for c, t in DECLARED_TYPES.items()}
    schema = ", ".join(f"{c} {t}" for c, t in types.items())
    return spark.read.options(**EXPORT_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Each column's 1-based position, header name and lower-case type name."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, name string, type string")


def _text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


#: Holds the line where its number of fields is not that of the columns.
_BROKEN = "_broken"
#: Stands among the offending columns for a wrong number of fields.
FIELD_COUNT = "field count"


def header_line(columns: Sequence[str] = ITINERARY_COLUMNS) -> str:
    return ",".join(columns)


def _convert(raw: Column, kind: str) -> Column:
    if kind == "string":
        return raw
    if kind == "date":
        return lenient_date(raw)
    if kind == "boolean":
        low = F.lower(raw)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if kind == "timestamp":
        return F.try_to_timestamp(raw, F.lit(TIMESTAMP_FORMAT))
    return raw.try_cast(kind)


def parse_lines(lines: DataFrame, types: dict[str, str] = DECLARED_TYPES, text: str = "value") -> DataFrame:
    """Typed columns plus ``_line`` (the raw text) and ``_misfits`` (offending column names).

    ``lines`` holds one export line per row in ``text``; header lines are dropped.
    """
    columns = list(types)
    body = lines.filter(F.col(text) != F.lit(header_line(columns)))
    parsed = body.select(
        F.col(text).alias("_line"),
        F.from_csv(F.col(text), _text_schema([*columns, _BROKEN]).simpleString(), EXPORT_OPTIONS | {"columnNameOfCorruptRecord": _BROKEN}).alias("_f"),
    )
    typed, misfit_flags = [], [F.when(F.col("_f")[_BROKEN].isNotNull(), F.lit(FIELD_COUNT))]
    for c in columns:
        raw = F.col("_f")[c]
        value = _convert(raw, types[c])
        typed.append(value.alias(c))
        if types[c] != "string":
            misfit_flags.append(F.when(raw.isNotNull() & value.isNull(), F.lit(c)))
    misfits = F.filter(F.array(*misfit_flags), lambda m: m.isNotNull())
    return parsed.select(*typed, "_line", misfits.alias("_misfits"))


def typed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.drop("_line", "_misfits")


def bad_records(parsed: DataFrame) -> DataFrame:
    """Lines with at least one field that does not fit its type, with those columns."""
    return parsed.filter(F.size("_misfits") > 0).select(F.col("_line").alias("line"), F.col("_misfits").alias("columns"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def load_typed(spark: SparkSession, path: str, bad_records_path: str) -> DataFrame:
    """Load an export with the declared types; write its misfit lines to ``bad_records_path``.

    The lines are parsed once into a written table, and both outputs read it.
    """
    parsed = parse_lines(read_lines(spark, path))
    staged = f"{bad_records_path.rstrip('/')}-parsed"
    parsed.write.parquet(staged)
    parsed = spark.read.parquet(staged)
    bad_records(parsed).write.parquet(bad_records_path)
    return typed_rows(parsed)
