"""Comma-separated exports: read rows as delivered, and write tables without loss.

Texts may hold commas, quotes, backslashes, line breaks and outer white
space.  A field with any of the first four is quoted, and a quote inside it
is doubled.  Since a quoted line break can look like the end of a row, each
file is read by one task; deliver a large export as many files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redeemkit.sources.schemas import RAW_SCHEMAS

#: The exact text that stands for a missing value in delivered exports.
NULL_TOKEN = "null"
#: Column with the rule that a delivered row breaks; NULL for a well-formed one.
MALFORMED = "malformed"
#: Column with the text of a row whose number of fields is wrong.
RECORD = "malformed_record"

_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_WHOLE_NUMBER = r"^-?[0-9]+\z"


def delivered_schema(table: str) -> T.StructType:
    """Columns of an export of ``table``, in order; exports hold no arrival time."""
    return T.StructType([f for f in RAW_SCHEMAS[table].fields if f.name != "ingested_at"])


def _line_end(spark: SparkSession, path: str) -> str:
    """How lines end in the files of ``path``, seen from one header; named, it keeps line breaks inside texts as they are."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header[0].endswith("\r") else "\n"


def _read(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    return spark.read.schema(schema).csv(path, multiLine=True, lineSep=_line_end(spark, path), **_FORMAT, **options)


def delivered_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Every row of an export of ``table`` as text, with ``malformed`` and ``malformed_record``.

    Columns go by position, whatever the header calls them.  Every missing
    value is the text ``null``, so an empty field is an empty text.  A row with
    too few or too many fields, or with a number column that holds no whole
    number of its type, is malformed.
    """
    fields = delivered_schema(table).fields
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields]).add(RECORD, T.StringType())
    raw = _read(spark, path, as_text, columnNameOfCorruptRecord=RECORD)
    reason = F.when(F.col(RECORD).isNotNull(), F.lit("wrong_number_of_fields"))
    for f in fields:
        if not isinstance(f.dataType, T.StringType):
            text = F.coalesce(F.col(f.name), F.lit(""))
            reason = reason.when((text != NULL_TOKEN) & _number(text, f.dataType).isNull(), F.lit(f"bad_{f.name}"))
    return raw.select(*(F.coalesce(F.col(f.name), F.lit("")).alias(f.name) for f in fields), RECORD, reason.alias(MALFORMED))


def _number(text: Column, kind: T.DataType) -> Column:
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast(kind))


def well_formed(rows: DataFrame, table: str) -> DataFrame:
    """The rows of :func:`delivered_rows` that are not malformed, in the form of the raw table."""
    have = {f.name for f in delivered_schema(table).fields}
    return rows.where(F.col(MALFORMED).isNull()).select(*[
        F.lit(None).cast(f.dataType).alias(f.name) if f.name not in have
        else F.col(f.name) if isinstance(f.dataType, T.StringType)
        else _number(F.col(f.name), f.dataType).alias(f.name)
        for f in RAW_SCHEMAS[table].fields])


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as gzipped CSV with a header in every file, to a path that must not exist yet.

    A missing value is an empty field and an empty text is ``""``, so the two
    stay apart.  Numbers are written in full.
    """
    df.write.mode("errorifexists").csv(path, compression="gzip", **_FORMAT)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What :func:`write_csv` wrote, with its types; every value equals the one written."""
    # Spark's reader takes an empty text for a missing one unless it has a name; this one occurs in no file.
    empty = uuid.uuid4().hex
    rows = _read(spark, path, schema, emptyValue=empty, mode="FAILFAST")
    return rows.select(*[F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])
