"""The text of a sync marker: `{"last_sync": "2024-01-16T00:30:00.123"}`, in business time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossdock.functions.dates import BUSINESS_TIMEZONE, format_local_timestamp

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def format_marker_timestamp(
    timestamp: Column | str, zone: str = BUSINESS_TIMEZONE
) -> Column:
    """Format `timestamp` for a marker: local time, truncated to milliseconds, without an offset."""
    iso_seconds = F.translate(format_local_timestamp(timestamp, zone), " ", "T")
    millis = F.lpad(
        F.pmod(F.unix_millis(timestamp), F.lit(1000)).cast("string"), 3, "0"
    )
    return F.concat(iso_seconds, F.lit("."), millis)


def encode_marker(last_sync: Column | str) -> Column:
    """Build the marker JSON for `last_sync`, a string produced by `format_marker_timestamp`."""
    return F.concat(F.lit('{"last_sync": "'), last_sync, F.lit('"}'))


def decode_marker(body: Column | str) -> Column:
    """Parse marker JSON for `extract_last_sync`. This is expensive, so store the result in a column to run it once.

    A single leading byte-order mark is allowed, since some editors add one.
    """
    json_text = F.regexp_replace(body, "\\A\ufeff", "")
    # Spark's JSON parser ignores everything after the first value. Wrap the input in an array and append a
    # sentinel it cannot contain, so trailing content either causes a syntax error or displaces the sentinel.
    sentinel = F.md5(json_text)
    wrapped_json = F.concat(
        F.lit("["), json_text, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )

    def parse_as(data_type: str) -> Column:
        return F.from_json(
            wrapped_json,
            f"array<struct<last_sync: {data_type}, seal: string>>",
            _STRICT_JSON_OPTIONS,
        )

    return F.struct(
        sentinel.alias("seal"),
        parse_as("string").alias("as_text"),
        parse_as("variant").alias("as_typed"),
    )


def extract_last_sync(decoded: Column) -> Column:
    """Return the `last_sync` string, or null unless the marker is exactly one strict JSON object containing one."""
    is_single_value = F.get(decoded["as_text"], 1)["seal"] == decoded["seal"]
    string_value, variant_value = (
        F.get(decoded[field], 0)["last_sync"] for field in ("as_text", "as_typed")
    )
    # Check the JSON type: parsed as a string, the number 20240116 would be accepted as a date.
    is_string = (F.schema_of_variant(variant_value) == "STRING") & (
        variant_value.cast("string") == string_value
    )
    return F.when(is_single_value & is_string, string_value)
