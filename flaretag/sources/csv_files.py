"""Read and write CSV exports with a header, doubled quotes, multiline quoted fields and mixed line endings.

Spark's built-in reader processes such a file in a single task and supports only one line ending per file, so
``csv_records`` splits the records instead. Fields are mapped by position and preserve every character.
Only empty fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from flaretag.functions.arrays import to_struct_type
from flaretag.functions.columns import null_if_empty
from flaretag.sources.csv_records import read_records

# RFC 4180 reader and writer options that preserve every character of a field.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Candidate types for schema inference, in order of preference.
INFERRED_TYPES = ("int", "bigint", "double", "boolean", "timestamp", "string")

# A field is an optional leading quoted part, followed by any text up to the next comma.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)")?+([^,]*+),'
_MAX_PREVIEW_CHARS = 200


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    """Read a CSV export with the given schema, or infer one in an extra pass if ``schema`` is None.

    A record that does not match the schema fails the job.
    """
    return read_numbered_csv(spark, path, schema).select("row.*")


def read_numbered_csv(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    """Like ``read_csv``, but return ``(file, record_no, row)``, numbered consecutively from 1 after the header."""
    records = read_records(spark, path)
    error_message = F.format_string(
        "record %d of %s does not fit the schema: %s",
        "record_no",
        "file",
        F.left("record", F.lit(_MAX_PREVIEW_CHARS)),
    )
    valid_row = F.when(F.col("fits"), F.col("row")).otherwise(
        F.raise_error(error_message)
    )
    return _apply_schema(records, schema or _infer_schema(records)).select(
        "file", "record_no", valid_row.alias("row")
    )


def read_csv_leniently(
    spark: SparkSession, path: str, schema: StructType | str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that match the schema, and the malformed records as ``(file, record_no, record)``."""
    records = _apply_schema(read_records(spark, path), schema)
    return records.where("fits").select("row.*"), records.where("NOT fits").select(
        "file", "record_no", "record"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV export to a new directory. All fields are quoted so that an all-null row is not a blank line."""
    df.write.options(**CSV_OPTIONS, quoteAll="true", lineSep="\n").csv(path)


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that Spark does not re-evaluate them in each downstream filter."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _split_fields(records: DataFrame) -> DataFrame:
    """Add arrays of each field's quoted and unquoted parts, which ``_field_value`` concatenates."""
    terminated_record = F.concat("record", F.lit(","))
    pattern = F.lit(_FIELD_PATTERN)
    quoted, unquoted = (
        F.regexp_extract_all(terminated_record, pattern, group) for group in (1, 2)
    )
    return _with_columns_evaluated_once(records, quoted=quoted, plain=unquoted)


def _field_value(index: Column | int) -> Column:
    return null_if_empty(
        F.concat(
            F.replace(F.get("quoted", index), F.lit('""'), F.lit('"')),
            F.get("plain", index),
        )
    )


def _apply_schema(records: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse each non-header record into a ``row`` struct, with a ``fits`` flag for whether it matches the schema."""
    struct_type = to_struct_type(schema)
    values = [
        _field_value(index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(struct_type)
    ]
    is_valid = F.col("is_complete") & (F.size("plain") == len(struct_type))
    for index, field in enumerate(struct_type):
        if field.dataType.simpleString() != "string":
            is_valid &= values[index].isNull() == _field_value(index).isNull()
    return _with_columns_evaluated_once(
        _split_fields(records.where(F.col("record_no") > 0)),
        row=F.struct(*values),
        fits=is_valid,
    )


def _infer_schema(records: DataFrame) -> StructType:
    """Infer a schema, taking column names from the first file's header.

    Each column gets the first type in ``INFERRED_TYPES`` that all of its values can be cast to.
    """
    fields = _split_fields(records).select(
        "*", F.posexplode("plain").alias("place", "part")
    )
    is_header = F.col("record_no") == 0
    value = _field_value(F.col("place"))

    def can_cast_all(data_type: str) -> Column:
        return F.every(
            is_header | value.isNull() | value.try_cast(data_type).isNotNull()
        )

    columns = fields.groupBy("place").agg(
        F.min_by(
            F.coalesce(value, F.concat(F.lit("_c"), "place")),
            F.when(is_header, F.col("file")),
        ).alias("name"),
        F.coalesce(
            *(
                F.when(can_cast_all(data_type), data_type)
                for data_type in INFERRED_TYPES
            )
        ),
    )
    named_columns = sorted(columns.where(F.col("name").isNotNull()).collect())
    return StructType(
        [
            StructField(name, DataType.fromDDL(data_type))
            for _, name, data_type in named_columns
        ]
    )
