"""Decoding of well-known binary (WKB) points, using built-in expressions so that all rows stay in the JVM."""

import struct

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    greatest,
    length,
    shiftright,
    substring,
    when,
)

# Geometry type code -> total size in bytes, for Point and Point Z.
_POINT_SIZES = {1: 21, 1001: 29}
_BYTE_ORDERS = {0: ">", 1: "<"}
_X_OFFSET, _Y_OFFSET = 5, 13


def is_point(wkb: Column) -> Column:
    """Check whether the bytes encode a complete Point or Point Z, in either byte order."""
    header = substring(wkb, 1, _X_OFFSET)
    conditions = [
        (length(wkb) == size)
        & (header == struct.pack(f"{byte_order}BI", order_flag, type_code))
        for type_code, size in _POINT_SIZES.items()
        for order_flag, byte_order in _BYTE_ORDERS.items()
    ]
    return greatest(*conditions)


def coordinate_bits(wkb: Column) -> tuple[Column, Column]:
    """Extract the raw 64-bit values of a point's x and y coordinates, handling either byte order."""
    is_little_endian = substring(wkb, 1, 1) == b"\x01"

    def read_int64(offset: int) -> Column:
        reversed_bytes = concat(
            *[substring(wkb, offset + position, 1) for position in range(8, 0, -1)]
        )
        big_endian_bytes = when(is_little_endian, reversed_bytes).otherwise(
            substring(wkb, offset + 1, 8)
        )
        return conv(F.hex(big_endian_bytes), 16, -10).cast("bigint")

    return read_int64(_X_OFFSET), read_int64(_Y_OFFSET)


def bits_to_double(bits: Column) -> Column:
    """Reinterpret a 64-bit integer as an IEEE 754 double, without loss of precision."""
    exponent = shiftright(bits, 52).bitwiseAND(0x7FF)
    fraction = bits.bitwiseAND((1 << 52) - 1)
    magnitude = (
        when(
            exponent == 0x7FF, when(fraction == 0, float("inf")).otherwise(float("nan"))
        )
        .when(exponent == 0, fraction * 2.0**-1074)
        .otherwise((fraction + (1 << 52)) * F.pow(2.0, exponent - 1075))
    )
    return when(bits < 0, -1.0).otherwise(1.0) * magnitude
