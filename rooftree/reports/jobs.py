"""Report jobs over an input data directory. Most compute mart rows without persisting them."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rooftree.ingest.archive import load_history
from rooftree.plans.build import build_lake
from rooftree.plans.features import build_feature_rows
from rooftree.plans.staging import build_staged_listings
from rooftree.plans.stations import build_station_rows
from rooftree.reports import (
    agents,
    changes,
    dashboard,
    leases,
    prices,
    sketches,
    stations,
    trends,
    valuation,
)
from rooftree.reports.dashboard import NO_FILTER, DashboardFilter
from rooftree.sources.inputs import read_listings_and_lookup, read_input, read_listings
from rooftree.sources.lake import Lake

# Default filters applied when the dashboard opens.
DEFAULT_FILTER = DashboardFilter(
    date_from=date(2024, 2, 1),
    date_to=date(2024, 4, 30),
    boroughs=("Avermoor", "Corvenham", "Orlwick, Old Town", "Wyndréy"),
)
OVERVIEW_FILTER = replace(DEFAULT_FILTER, boroughs=("Avermoor", "Corvenham", "Wyndréy"))


def dashboard_summary_page(
    spark: SparkSession, data_dir: str, selection: DashboardFilter = NO_FILTER
) -> DataFrame:
    """Compute summary page metrics: counts and prices by borough and type, with subtotals.

    Distinct property counts are not additive, so subtotals are computed here, not in the chart.
    """
    return dashboard.summary_page(
        _build_filtered_features(selection, spark, data_dir), selection
    )


def dashboard_stations_page(
    spark: SparkSession, data_dir: str, selection: DashboardFilter = NO_FILTER
) -> DataFrame:
    """Compute stations page metrics: prices and walking distances by nearest station.

    Buyers search by station. The five-property minimum is applied before the page's filters.
    """
    return dashboard.stations_page(
        build_station_rows(*read_listings_and_lookup(spark, data_dir)), selection
    )


def dashboard_leasehold_page(
    spark: SparkSession, data_dir: str, selection: DashboardFilter = NO_FILTER
) -> DataFrame:
    """Feed the leasehold page: prices by band of lease length and of service charge.

    Both weigh on what a leasehold fetches, and bands make them fit a bar chart.
    """
    return dashboard.leasehold_page(
        _build_filtered_features(selection, spark, data_dir), selection
    )


def dashboard_filtered_prices(
    spark: SparkSession, data_dir: str, selection: DashboardFilter = DEFAULT_FILTER
) -> DataFrame:
    """Compute daily counts and prices for the selected listing date range and boroughs.

    Both dashboard filters are pushed down to the scans.
    """
    return dashboard.daily_prices(
        _build_filtered_features(selection, spark, data_dir), selection
    )


def dashboard_from_stored_marts(
    spark: SparkSession, data_dir: str, selection: DashboardFilter = OVERVIEW_FILTER
) -> DataFrame:
    """Build and register both marts, then query them for the main chart of all three pages.

    This mirrors how a BI tool reads the lake: by table name, with partition pruning on date.
    """
    lake = Lake.scratch(spark)
    listings, lookup = read_listings_and_lookup(spark, data_dir)
    load_history(lake, listings, lookup)
    build_lake(lake, lookup)
    return dashboard.build_overview(lake, selection)


def price_by_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by borough and floor area band.

    The ratio to the borough mean makes boroughs with different price levels comparable.
    """
    return prices.aggregate_by_size_band(
        build_feature_rows(*read_listings_and_lookup(spark, data_dir))
    )


def price_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by tenure and number of bedrooms and bathrooms.

    The median is included because a few mistyped prices can heavily skew the mean.
    """
    return prices.aggregate_by_rooms(
        build_feature_rows(*read_listings_and_lookup(spark, data_dir))
    )


def price_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median prices across travel zones.

    Properties are larger further from the centre, so price per square metre is also reported.
    """
    return prices.aggregate_by_zone(*read_listings_and_lookup(spark, data_dir))


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate property counts and prices by borough, tenure and month, with all subtotals.

    A pivot table can then drill down on any dimension without rescanning the listings.
    """
    return prices.cube(*read_listings_and_lookup(spark, data_dir))


def price_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between each numeric feature and log price.

    Rank correlation is robust to data entry errors, so a gap between the two suggests dirty data.
    """
    return prices.compute_feature_correlations(read_listings(spark, data_dir))


def keyword_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices of properties with and without each search keyword in their description.

    Shows which of the features that buyers search for are associated with higher asking prices.
    """
    search_requests = read_input(spark, data_dir, "search_requests")
    return prices.compute_keyword_premium(
        search_requests, read_listings(spark, data_dir)
    )


def price_per_sqm_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag properties whose price per square metre is an outlier for their borough.

    Most are mistyped digits or areas in square feet, and should be reviewed before averaging.
    """
    return valuation.find_sqm_price_outliers(*read_listings_and_lookup(spark, data_dir))


def trimmed_price_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's typical price per square metre, excluding outliers.

    Extreme outliers mask smaller ones, so trimming is repeated until none remain.
    """
    return valuation.compute_trimmed_sqm_price(
        *read_listings_and_lookup(spark, data_dir)
    )


def comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asking price with similar properties listed nearby in the previous 90 days.

    This mirrors a valuer's check, using only data available as of the listing date.
    """
    return valuation.compute_comparables(read_listings(spark, data_dir))


def leasehold_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise annual leasehold costs by borough.

    Annual charges add to the cost of a flat but are not included in its asking price.
    """
    return leases.compute_yearly_costs(*read_listings_and_lookup(spark, data_dir))


def short_lease_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the discount in price per square metre for properties with short leases.

    Indicates what a lease extension may be worth to an owner.
    """
    return leases.compute_short_lease_ratios(*read_listings_and_lookup(spark, data_dir))


def agent_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten largest estate agents in each borough.

    Market shares show where a few agents dominate, and in which price segment.
    """
    return agents.rank_agents(*read_listings_and_lookup(spark, data_dir))


def price_by_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by station distance band.

    Total distance to three stations separates well-connected properties from those near just one.
    """
    return stations.aggregate_by_distance(
        build_station_rows(*read_listings_and_lookup(spark, data_dir))
    )


def dearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each borough's top five stations by median price.

    Using the median prevents a single expensive property from skewing the ranking.
    """
    return stations.rank_by_median_price(
        build_station_rows(*read_listings_and_lookup(spark, data_dir))
    )


def station_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the properties within half a mile of each station.

    A property can count towards several stations here, whereas the mart assigns it to only one.
    """
    return stations.compute_catchments(read_listings(spark, data_dir))


def station_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station graph and compute each station's hop distance from the busiest one.

    The feed has no coordinates, so adjacency is inferred from co-occurrence in listings.
    """
    return stations.summarise_network(read_listings(spark, data_dir))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's monthly median price.

    This is a market report's headline metric. For a mix-adjusted measure, see the repeat index.
    """
    return trends.compute_monthly_medians(
        build_staged_listings(*read_listings_and_lookup(spark, data_dir))
    )


def rolling_borough_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each borough's daily prices over a trailing 28-day window.

    Four full weeks smooth out both low-volume days and weekly seasonality.
    """
    return trends.compute_rolling_prices(
        build_staged_listings(*read_listings_and_lookup(spark, data_dir))
    )


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time snapshots of each borough's stock and prices at every month end.

    Late-arriving rows are excluded from earlier months, so reported figures are never restated.
    """
    return trends.compute_month_end_stock(*read_listings_and_lookup(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each property's price history, with one validity interval per price.

    A property's price on any date is then a simple range lookup.
    """
    return changes.store_price_history(
        Lake.scratch(spark), read_listings(spark, data_dir)
    ).read()


def price_cuts_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number and size of price cuts by borough and month.

    Cuts respond before median prices do, making them a leading indicator of a slowing market.
    """
    return changes.cuts_by_borough(*read_listings_and_lookup(spark, data_dir))


def time_to_first_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time until a property's first price cut.

    A simple average would be biased low, since recent listings have not had time to be cut.
    """
    return changes.estimate_first_price_survival(read_listings(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per borough and overall.

    Charts do not need exact values, and sketches avoid a full sort of the prices.
    """
    return sketches.estimate_price_percentiles(
        build_feature_rows(*read_listings_and_lookup(spark, data_dir))
    )


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct properties per borough for every range of months, from stored sketches.

    Any range can then be queried without rescanning the listings.
    """
    staged_listings = build_staged_listings(*read_listings_and_lookup(spark, data_dir))
    sketch_table = sketches.store_property_sketches(
        Lake.scratch(spark), staged_listings
    )
    return sketches.estimate_properties_by_month_range(sketch_table.read())


def _build_filtered_features(
    selection: DashboardFilter, spark: SparkSession, data_dir: str
) -> DataFrame:
    listings, lookup = read_listings_and_lookup(spark, data_dir)
    return build_feature_rows(selection.narrow(listings), lookup)
