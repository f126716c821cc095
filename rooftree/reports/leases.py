"""Annual leasehold costs and short-lease price discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import LONG_LEASE_YEARS, is_leasehold, price_per_sqm
from rooftree.operators.joins import broadcast_if_small
from rooftree.operators.ordered import compute_exact_quantiles
from rooftree.plans.features import LEASE_BANDS
from rooftree.plans.staging import get_latest_matched
from rooftree.workspace import materialize


def compute_yearly_costs(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per borough: leaseholders' mean ground rent and service charge, and their share of price.

    A cost that is not stated is unknown, not zero.
    """
    columns = ("price", "ground_rent", "service_charge", "tenure_type", "borough")
    leaseholds = get_latest_matched(listings, lookup, *columns).where(is_leasehold())
    rent = F.col("ground_rent")
    charge = F.col("service_charge")
    price = F.col("price")
    mean_cols = {"avg_ground_rent": rent, "avg_service_charge": charge}
    cost_share = F.when(price > 0, (rent + charge) / price)
    return compute_exact_quantiles(
        leaseholds, ["borough"], cost_share, {"median": 0.5}, mean_cols
    ).select(
        "borough",
        F.col("n_rows").alias("n_properties"),
        *mean_cols,
        F.col("n_values").alias("n_costed"),
        F.col("median").alias("median_cost_share"),
    )


def compute_short_lease_ratios(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the median ratio of short-lease to long-lease price per square metre by lease band.

    Each property is compared with its own borough's long-lease median, so expensive boroughs do
    not bias a band.
    """
    lease_years = F.col("lease_length_years")
    per_sqm = F.col("per_sqm")
    properties = materialize(
        get_latest_matched(
            listings, lookup, "price", "size_sqm", "lease_length_years", "borough"
        )
        .select("borough", lease_years, price_per_sqm().alias("per_sqm"))
        .where(F.col("borough").isNotNull() & (lease_years > 0) & (per_sqm > 0))
    )
    long_leases = properties.where(lease_years >= LONG_LEASE_YEARS)
    benchmarks = compute_exact_quantiles(
        long_leases, ["borough"], per_sqm, {"benchmark": 0.5}
    )
    band_start = F.floor(lease_years / LEASE_BANDS.width) * LEASE_BANDS.width
    short_leases = (
        properties.where(lease_years < LONG_LEASE_YEARS)
        .join(broadcast_if_small(benchmarks), "borough")
        .withColumn("lease_from", band_start.cast("int"))
    )
    ratio = per_sqm / F.col("benchmark")
    return compute_exact_quantiles(
        short_leases, ["lease_from"], ratio, {"median_ratio": 0.5}
    ).select("lease_from", F.col("n_rows").alias("n_properties"), "median_ratio")
