"""Serialization of typed values to raw-layer strings, and strict parsing of those strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Expected string format of each type in the raw layer. A plain cast would also accept "2024" as a
# date, or a timestamp without a UTC offset, and infer the missing parts.
RAW_FORMAT_PATTERNS = {
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?[+-]\d\d:\d\d",
    "boolean": "(?i:true|false)",
}

UTC_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str | None) -> str:
    """Return `text` as an escaped Spark SQL string literal, or a string-typed NULL for None."""
    if text is None:
        return "string(NULL)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_raw_string(name: str, data_type: DataType) -> Column:
    """Serialize a column to its raw-layer string format, preserving nulls and treating TIMESTAMP_NTZ as UTC."""
    column = F.col(quoted(name))
    match data_type:
        case TimestampType():
            epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
            utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(column), epoch)
            return _format_timestamp_ntz(utc_timestamp)
        case TimestampNTZType():
            return _format_timestamp_ntz(column)
        case BooleanType():
            return F.when(column, "True").when(~column, "False")
        case BinaryType():
            return F.hex(column)
        case StructType() | ArrayType() | MapType():
            return F.to_json(
                column, {"timeZone": "UTC", "timestampFormat": UTC_INSTANT_FORMAT}
            )
        case _:
            return column.cast("string")


def _format_timestamp_ntz(column: Column) -> Column:
    # Avoid date_format: it converts via the session time zone and shifts times that fall in a DST gap.
    timestamp_str = column.cast("string")
    whole_seconds = F.translate(F.substring_index(timestamp_str, ".", 1), " ", "T")
    fraction = F.rpad(F.split_part(timestamp_str, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(whole_seconds, F.lit("."), fraction, F.lit("+00:00"))


def parse_or_null(name: str, kind: str) -> str:
    """Return SQL that parses a raw column as a date, timestamp or boolean, yielding null for malformed values."""
    quoted_name = quoted(name)
    return rf"if({quoted_name} RLIKE r'\A{RAW_FORMAT_PATTERNS[kind]}\z', try_cast({quoted_name} AS {kind}), NULL)"


def parse_or_fail(name: str, kind: str) -> str:
    """Return SQL that parses a raw column as a date, timestamp or boolean, failing the query on malformed values."""
    quoted_name = quoted(name)
    raise_error_sql = f"raise_error(concat({sql_text(f'{name} holds an unreadable {kind}: ')}, {quoted_name}))"
    # The fallback is unreachable. It makes the coalesce non-nullable, so Spark can push null
    # checks down to the scan instead of parsing every value a second time.
    fallback_sql = "false" if kind == "boolean" else f"{kind} '1970-01-01'"
    return f"if({quoted_name} IS NULL, NULL, coalesce({parse_or_null(name, kind)}, {raise_error_sql}, {fallback_sql}))"


def is_malformed(name: str, kind: str) -> str:
    """Return a SQL predicate matching raw values that `parse_or_fail` would reject. Nulls are not malformed."""
    return f"({quoted(name)} IS NOT NULL AND {parse_or_null(name, kind)} IS NULL)"
