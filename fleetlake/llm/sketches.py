"""Bottom-k sketches: small fingerprints of texts that tell how much they have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes kept; the likeness of two texts is then off by 0.04 or so.
K = 128
WORDS = 5
#: Hashes lie between 0 and this.
SPAN = float(1 << 63)


def sketch(text: Column, k: int = K, shingle: int = WORDS) -> Column:
    """The ``k`` smallest different hashes of the text's shingles, in order.

    Words are what white space separates. A text of fewer words than a shingle has is one shingle;
    null, empty and blank texts have none. Equal texts have equal sketches.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")

    def hashes(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0)))
        return F.transform(places, lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(words, i + j) for j in range(shingle))), 1))

    # The word list is bound to a variable, so it is made once a text.
    all_hashes = F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, hashes(w)).otherwise(F.array().cast("array<long>"))))
    return F.slice(F.sort_array(F.array_distinct(all_hashes)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """The estimated share of their shingles that two texts have in common; 1 if neither has any."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, 1.0).otherwise(both / F.size(union))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """The estimated number of different shingles; exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * SPAN / F.element_at(a, -1))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """The estimated share of the first text's shingles that the second has; null if the first has none."""
    likeness, n = resemblance(a, b, k), distinct_shingles(a, k)
    common = likeness * (n + distinct_shingles(b, k)) / (likeness + 1)
    return F.when(F.size(a) > 0, F.least(common / n, F.lit(1.0)))


def merged(sketches: DataFrame, group: str, column: str = "sketch", k: int = K) -> DataFrame:
    """One sketch for each value of ``group``: that of all its texts together.

    Every task keeps only the ``k`` smallest hashes of a group before they are shuffled to their
    group, so a group of any size comes together from small parts. Groups without hashes get no row.
    """
    hashes = sketches.select(group, F.explode(column).alias("hash")).distinct()
    least = hashes.withColumn("at", F.expr(f"row_number() over (partition by `{group}` order by hash)")).where(F.col("at") <= k)
    return least.groupBy(group).agg(F.sort_array(F.collect_list("hash")).alias(column))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal numbers with commas between them."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.hex(h))), ",")
