"""Equal-width binning with labels such as `61 - 80`, for chart axes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Equal-width bins: a value floored to a multiple `r` of `width` is labelled `r+1 - r+width`.

    This applies when `r < limit`. Bands with `r > limit` share the `overflow` label, and the band
    with `r == limit` has a null label. If `zero` is set, it labels values of exactly zero.
    """

    width: int
    limit: int
    overflow: str | None = None
    zero: str | None = None

    def label(self, value: Column) -> Column:
        band_idx = F.floor(value / self.width)
        limit_idx = self.limit // self.width
        start = F.try_multiply(band_idx, F.lit(self.width))
        span = F.concat(
            (start + 1).cast("string"),
            F.lit(" - "),
            (start + self.width).cast("string"),
        )
        label = F.when(band_idx < limit_idx, span).when(
            band_idx > limit_idx, F.lit(self.overflow)
        )
        if self.zero is None:
            return label
        return F.when(value == 0, self.zero).otherwise(label)
