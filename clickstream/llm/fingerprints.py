"""Bottom-k fingerprints: the k smallest hashes of a document's word shingles.

Fingerprints of parts merge into the fingerprint of the whole.  Two of them
estimate how much two documents resemble each other and how much of one the
other contains; one alone estimates how many distinct shingles there are.
Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstream.llm.expressions import given, words

SHINGLE_WORDS = 5
# The estimate of a resemblance has a standard error of at most 1 / (2 * sqrt(SIZE)), 0.031.
SIZE = 256
_HASH_BITS = 48


def fingerprint(text: Column, size: int = SIZE, width: int = SHINGLE_WORDS) -> Column:
    """Ascending array of the ``size`` smallest distinct shingle hashes of ``text``.

    Words are compared in lower case.  A text with fewer than ``width`` words
    has one shingle, the whole sequence.  Null, empty and blank texts have
    none: their fingerprint is an empty array.
    """

    def hashes(w: Column) -> Column:
        def one(i: Column) -> Column:
            return F.shiftrightunsigned(F.xxhash64(*[F.get(w, i + k) for k in range(width)]), 64 - _HASH_BITS)

        shingles = F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))), one)
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(shingles)

    return F.slice(F.sort_array(F.array_distinct(given(words(F.lower(text)), hashes))), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two documents or parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated common share of all shingles: 1 for two empty fingerprints, 0 if one is empty."""
    both = F.array_intersect(merged(a, b, size), F.array_intersect(a, b))
    union = F.least(F.size(F.array_union(a, b)), F.lit(size))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(both) / F.greatest(union, F.lit(1)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    full = F.lit(float((size - 1) << _HASH_BITS)) / F.element_at(a, -1)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(full)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` is empty."""
    alike = resemblance(a, b, size)
    common = alike / (alike + 1) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """The fingerprint as text: 12 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), _HASH_BITS // 4, "0"))), "")


def merge_by(rows: DataFrame, keys: Sequence[str], column: str, size: int = SIZE) -> DataFrame:
    """One fingerprint per key, of all its documents together.

    The hashes are reduced to distinct ones and to the smallest before and
    after they are shuffled, so a key with very many documents costs little.
    """
    hashes = rows.select(*keys, F.explode(column).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))
    smallest = hashes.withColumn("_rank", rank).where(F.col("_rank") <= size)
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))
