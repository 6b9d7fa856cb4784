"""Parse raw JSON values into the typed values stored in silver."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from pestlake.functions.json_values import json_string
from pestlake.functions.times import EPOCH, instant

# The source uses zero as the sentinel for an unknown ZIP code or coordinate.
UNKNOWN_ZIP = "0"
ZERO_COORDINATE_TOLERANCE = 1e-10

# Numeric timestamps are epoch seconds, or epoch milliseconds above this magnitude.
EPOCH_MILLIS_THRESHOLD = 20_000_000_000

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts also accept other formats ('2024-3-1', '1d', '0x1p3'), so validate the format first.
# Fast path: the common formats can be cast directly, so nearly every value skips full parsing.
_COMMON_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d+Z?\z"
_COMMON_FLOAT_PATTERN = r"\A-?\d+\.\d+\z"
_HOUR, _MINUTE = r"(?:[01]\d|2[0-3])", r"[0-5]\d"
_TIME_PATTERN = rf"[Tt_ ]{_HOUR}:{_MINUTE}(?::{_MINUTE}(?:[.,]\d++)?)?"
_TIMEZONE_PATTERN = rf"[Zz]|([+-]{_HOUR}):?({_MINUTE})"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A(?!0000)(\d{{4}}-\d\d-\d\d)(?:({_TIME_PATTERN})(?:{_TIMEZONE_PATTERN})?)?\z"
)
_EPOCH_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"
_DIGITS_PATTERN = r"\d++(?:_\d++)*+"
_FLOAT_PATTERN = (
    rf"(?i)\A[+-]?(?:(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"
    r"|inf|infinity)\z"
)
_NAN_PATTERN = r"(?i)\A[+-]?nan\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. A blank string becomes '', not null."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def sentinel_to_null(text: Column, sentinel: str = UNKNOWN_ZIP) -> Column:
    """Replace the sentinel for an unknown value with null."""
    return F.nullif(text, F.lit(sentinel))


def is_valid_zip(zip_code: Column) -> Column:
    """Return whether the ZIP code is five ASCII digits and not all zeros."""
    return zip_code.rlike(r"\A\d{5}\z") & (zip_code != "00000")


def clean_coordinate(value: Column) -> Column:
    """Parse a JSON value as a double, returning null if it is non-numeric or the zero sentinel.

    There is no range check: NaN and infinities pass and are left to the plausibility report.
    """
    text = json_string(value)
    trimmed = strip(text)
    number = (
        F.when(text.rlike(_COMMON_FLOAT_PATTERN), text.try_cast("double"))
        .when(text.isNull(), value.try_cast("double"))
        .when(
            trimmed.rlike(_FLOAT_PATTERN),
            F.replace(trimmed, F.lit("_")).try_cast("double"),
        )
        .when(trimmed.rlike(_NAN_PATTERN), float("nan"))
    )
    is_nonzero = (number >= ZERO_COORDINATE_TOLERANCE) | (
        number <= -ZERO_COORDINATE_TOLERANCE
    )
    return F.when(is_nonzero, number)


def parse_timestamp(value: Column) -> Column:
    """Parse a JSON value as a UTC `timestamp_ntz`; null if invalid or outside years 1 to 9999.

    Accepts ISO 8601 dates with an optional time and zone, and epoch seconds or milliseconds.
    The result is independent of the session time zone.
    """
    text = json_string(value)
    epoch_value = value.try_cast("string").try_cast("decimal(27,12)")
    timestamp = (
        F.when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), _parse_iso_timestamp(text))
        .when(
            text.isNull() | text.rlike(_EPOCH_PATTERN),
            _parse_epoch_timestamp(epoch_value),
        )
    )
    return F.when(
        timestamp.between(instant(datetime.min), instant(datetime.max)), timestamp
    )


def _parse_iso_timestamp(text: Column) -> Column:
    local_time = F.translate(
        F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1$2"), "t_ ,", "TTT."
    )
    offset = F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$3$4")
    hhmm = F.when(offset != "", offset.try_cast("int")).otherwise(0)
    offset_minutes = F.call_function("div", hhmm, F.lit(100)) * 60 + hhmm % 100
    return F.timestamp_add(
        "MINUTE", -offset_minutes, local_time.try_cast("timestamp_ntz")
    )


def _parse_epoch_timestamp(epoch_value: Column) -> Column:
    micros_per_unit = F.when(
        F.abs(epoch_value) > EPOCH_MILLIS_THRESHOLD, 1_000
    ).otherwise(1_000_000)
    micros = F.round(epoch_value * micros_per_unit).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, instant(EPOCH))
