"""64-bit set signatures that prune most low-overlap pairs of sets with no false negatives."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, least


def bitmap_agg(column: str) -> Column:
    """Aggregate a column into a 64-bit bitmap by hashing each value to one bit."""
    return expr(f"bit_or(shiftleft(1L, int(pmod(xxhash64({column}), 64))))")


def intersection_upper_bound(
    size: str, bitmap: str, other_size: str, other_bitmap: str
) -> Column:
    """Return an upper bound on intersection size. A bit set in only one bitmap implies a member unique to that set."""
    return least(
        expr(f"{size} - bit_count({bitmap} & ~{other_bitmap})"),
        expr(f"{other_size} - bit_count({other_bitmap} & ~{bitmap})"),
    )
