"""The one-hash visitor bitmap: user id to bit offset.

A user id's offset is a polynomial hash of its decimal text: starting from
0, each character (left to right, ``-`` included for negative ids) updates
``h = (h * 61 + code point) mod 2^29``.  Reducing at every step equals the
32-bit wrap-around-then-mask form because 2^29 divides 2^32, and it never
overflows a ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bits in the visitor bitmap (2^29, i.e. 64 MiB) and the hash multiplier.
BITMAP_BITS = 1 << 29
HASH_MULTIPLIER = 61


def bloom_offset(user_id: Column | str, bits: int = BITMAP_BITS, multiplier: int = HASH_MULTIPLIER) -> Column:
    """Bit offset of ``user_id`` in a ``bits``-bit bitmap (``bits`` a power of two)."""
    col = F.col(user_id) if isinstance(user_id, str) else user_id
    chars = F.split(col.cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("bigint"),
        lambda h, c: F.pmod(h * F.lit(multiplier) + F.ascii(c).cast("bigint"), F.lit(bits).cast("bigint")),
    )
