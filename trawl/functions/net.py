"""IPv4 address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One octet: one to three ASCII digits with a value of at most 255 (leading zeros allowed).
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Exactly four octets separated by dots, nothing before or after.
DOTTED_QUAD = f"^{_OCTET}\\.{_OCTET}\\.{_OCTET}\\.{_OCTET}\\z"


def ipv4_number(ip: Column | str) -> Column:
    """The 32-bit number of a dotted-quad IPv4 address, or null when the text is not one.

    Validity is one anchored regex and the number one fold over the octets.
    The expression stays small on purpose: the optimizer copies it into
    inferred join filters, and a large generated method would not be
    JIT-compiled.
    """
    c = F.col(ip) if isinstance(ip, str) else ip
    number = F.aggregate(F.split(c, "\\.", 4), F.lit(0).cast("long"),
                         lambda acc, octet: acc * F.lit(256) + octet.cast("long"))
    return F.when(c.rlike(DOTTED_QUAD), number)


def ipv4_block(number: Column) -> Column:
    """The /16 block of an address number, used as the equi-join key of range lookups."""
    return F.shiftright(number, 16)
