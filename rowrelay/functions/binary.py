"""Encode and decode binary numbers. Input that cannot be decoded gives null instead of an error."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SQL_KEY_DECODER = "decode_key"

_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
_HEX_DIGITS = "0123456789ABCDEF"

# conv() raises beyond 64 bits. These capture the significant hex digits, and don't match on overflow.
_HEX_64_BIT_PATTERN = "^0*(.{1,16})$"
_HEX_128_BIT_PATTERN = "^0*(.{1,32})$"

# Beyond this scale, any 38-digit number rounds to zero or overflows in every decimal type, so an
# extreme scale can be clamped instead of being expanded into billions of digits.
_MAX_SCALE = 80


def from_base64(text: Column) -> Column:
    """Decode padded standard base64 to bytes. Any other text gives null."""
    return F.unbase64(F.get(F.regexp_extract_all(text, F.lit(_BASE64), 0), 0))


def unsigned_long(raw: Column) -> Column:
    """Decode unsigned big-endian bytes to a bigint; null if empty or at least 2^63."""
    return F.conv(
        F.regexp_extract(F.hex(raw), _HEX_64_BIT_PATTERN, 1), 16, 10
    ).try_cast("bigint")


def register_key_decoder(spark: SparkSession, name: str = SQL_KEY_DECODER) -> None:
    """Register `unsigned_long` as a SQL function. Spark inlines the body, so it runs in the JVM."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(raw BINARY) RETURNS BIGINT RETURN "
        f"try_cast(conv(regexp_extract(hex(raw), '{_HEX_64_BIT_PATTERN}', 1), 16, 10) AS BIGINT)"
    )


def key_decode_status(raw: Column, key: Column) -> Column:
    """Return the status of decoding `raw` to `key`: ok, missing, empty or overflow."""
    return (
        F.when(key.isNotNull(), "ok")
        .when(raw.isNull(), "missing")
        .when(F.length(raw) == 0, "empty")
        .otherwise("overflow")
    )


def decode_signed_integer(raw: Column) -> Column:
    """Decode big-endian two's-complement bytes to decimal(38,0); null if empty or over 38 digits."""
    hex_digits = F.hex(raw)
    is_negative = hex_digits >= "8"
    # For negative n, use n = -1 - ~n so that only non-negative values need converting.
    unsigned_hex = F.when(
        is_negative, F.translate(hex_digits, _HEX_DIGITS, _HEX_DIGITS[::-1])
    ).otherwise(hex_digits)
    padded = F.lpad(
        F.nullif(F.regexp_extract(unsigned_hex, _HEX_128_BIT_PATTERN, 1), F.lit("")),
        32,
        "0",
    )
    high, low = (
        F.conv(padded.substr(start, 16), 16, 10).cast("decimal(20,0)")
        for start in (1, 17)
    )
    magnitude = F.try_add(
        F.try_multiply(high, F.lit(str(2**64)).cast("decimal(20,0)")), low
    )
    return F.when(is_negative, F.try_subtract(F.lit(-1), magnitude)).otherwise(
        magnitude
    )


def apply_decimal_scale(
    unscaled: Column, scale: Column, target_type: DecimalType
) -> Column:
    """Return `unscaled` * 10^-`scale`, rounded once (half away from zero); null on overflow."""
    exponent = (
        F.when(scale.isNotNull() & (unscaled == 0), 0)
        .when(scale > _MAX_SCALE, -_MAX_SCALE)
        .when(scale < -_MAX_SCALE, _MAX_SCALE)
        .otherwise(-scale.cast("bigint"))
    )
    return F.concat(
        unscaled.cast("string"), F.lit("E"), exponent.cast("string")
    ).try_cast(target_type)


def decode_variable_decimal(encoded: Column, target_type: DecimalType) -> Column:
    """Decode a (scale, value) struct to a decimal, applying its sign and scale."""
    return apply_decimal_scale(
        decode_signed_integer(encoded["value"]), encoded["scale"], target_type
    )


def twos_complement(number: Column) -> Column:
    """Encode a bigint as minimal-length big-endian two's-complement bytes (at least one byte)."""
    value_bits = F.length(
        F.bin(F.when(number < 0, F.bitwise_not(number)).otherwise(number))
    )
    num_hex_digits = (F.shiftright(value_bits, 3) + 1) * 2
    return F.unhex(F.right(F.lpad(F.hex(number), 16, "0"), num_hex_digits))
