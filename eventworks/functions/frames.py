"""Record frames and key hashing for message logs, as column expressions.

A profile frame is 4 bytes of a big-endian two's-complement 32-bit user id,
4 bytes of the big-endian UTF-8 byte length of the name, then the name's
UTF-8 bytes. Keys are routed by the first 4 bytes of their MD5 digest read
as a big-endian signed 32-bit integer, modulo the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _be32(x: Column) -> Column:
    """4 big-endian bytes of ``x`` taken modulo 2^32 (two's complement)."""
    return F.unhex(F.lpad(F.hex(F.pmod(x.cast("bigint"), F.lit(_TWO_32))), 8, "0"))


def _u32(b: Column) -> Column:
    """Unsigned value of a 4-byte big-endian binary."""
    return F.conv(F.hex(b), 16, 10).cast("bigint")


def _signed(u: Column) -> Column:
    return F.when(u >= _TWO_31, u - F.lit(_TWO_32)).otherwise(u)


def utf8(s: Column) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(s, "UTF-8")


def text_of(b: Column) -> Column:
    """A binary read as UTF-8; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def encode_frame(user_id: Column, name: Column) -> Column:
    """Frame of (user_id, name); null when name is null or id is outside int32."""
    fits = user_id.between(-_TWO_31, _TWO_31 - 1)
    return F.when(name.isNotNull() & fits,
                  F.concat(_be32(user_id), _be32(F.octet_length(name)), utf8(name)))


def frame_is_valid(value: Column) -> Column:
    """Non-null, at least 8 bytes, and exactly 8 + declared name length."""
    n = F.octet_length(value)
    return value.isNotNull() & (n >= 8) & (n == F.lit(8) + _u32(F.substring(value, 5, 4)))


def frame_user_id(value: Column) -> Column:
    """User id of a valid frame (INT), else null."""
    return F.when(frame_is_valid(value), _signed(_u32(F.substring(value, 1, 4))).cast("int"))


def frame_name(value: Column) -> Column:
    """Name of a valid frame, else null."""
    return F.when(frame_is_valid(value), text_of(F.substring(value, 9, _TWO_31 - 1)))


def key_hash(key: Column) -> Column:
    """First 4 bytes of MD5(key) as a big-endian signed 32-bit integer."""
    return _signed(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint"))


def hash_partition(key: Column, n: int) -> Column:
    """Non-negative ``key_hash(key) mod n`` as INT; null for a null key."""
    return F.pmod(key_hash(key), F.lit(n)).cast("int")
