"""Array expressions that scale to very long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.functions.binding import bind


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. `combine` must be associative and preserve the type.

    Appending to an array inside `aggregate` copies it every time, which is quadratic. Instead,
    each pass doubles the range that an element covers (a Hillis-Steele scan).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(
                combine(F.get(acc, i - offset), x)
            ),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, array, scan_step)

    return bind(values, scan)
