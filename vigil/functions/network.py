"""IPv4 address expressions: extraction from text, validation and numbering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.binding import let
from vigil.signatures import IPV4_PATTERN

# Exactly four dot-separated groups of 1 to 3 ASCII digits, nothing around them.
_DOTTED_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"

# Private and loopback blocks as (first address, prefix length).
PRIVATE_BLOCKS = (
    ("10.0.0.0", 8),
    ("172.16.0.0", 12),
    ("192.168.0.0", 16),
    ("127.0.0.0", 8),
)


def extract_ipv4(text: Column) -> Column:
    """Leftmost dotted quad in the text, unvalidated; '' when none, null for null text."""
    return F.regexp_extract(text, IPV4_PATTERN, 1)


def has_address(ip: Column) -> Column:
    """True when an address column carries text (neither null nor '')."""
    return ip.isNotNull() & (ip != F.lit(""))


def ipv4_to_long(ip: Column) -> Column:
    """Number of a usable IPv4 address (a*2^24 + b*2^16 + c*2^8 + d), else null.

    Usable means exactly four groups of 1 to 3 ASCII digits, each at most 255.
    The text is matched once; the four octets are bound once per row.
    """
    octets = F.when(ip.rlike(_DOTTED_QUAD), F.split(ip, r"\.").try_cast("array<bigint>"))

    def number(o: Column) -> Column:
        in_range = (o[0] <= 255) & (o[1] <= 255) & (o[2] <= 255) & (o[3] <= 255)
        return F.when(in_range, o[0] * F.lit(16777216) + o[1] * F.lit(65536) + o[2] * F.lit(256) + o[3])

    return let(octets, number)


def _address_number(text: str) -> int:
    a, b, c, d = (int(x) for x in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def is_private(ip_number: Column) -> Column:
    """True when an address number lies in a private or loopback block."""
    cond = F.lit(False)
    for first, bits in PRIVATE_BLOCKS:
        start = _address_number(first)
        end = start + (1 << (32 - bits)) - 1
        cond = cond | ip_number.between(start, end)
    return cond
