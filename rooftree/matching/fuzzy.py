"""Fuzzy matching of homes relisted by another agent with a respelt address and a new description.

A home is identified by postcode, street, door numbers and floor area, falling back to the exact
service charge when the last two are both missing. Its other attributes validate the match. Listings
that are identical in all these fields are first deduplicated into one profile. Blocking then limits
comparisons to profiles with the same door numbers, a similar size or the same charge. Descriptions
are ignored, as a rewritten one is no evidence for or against a match.

Large developments do not cause quadratic work. A door number shared by many ids is treated as a
building number unless the address names a unit, and oversized groups of near-identical flats are
detected by counting, before any pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions import addresses
from rooftree.functions.binding import pinned
from rooftree.functions.listings import (
    date_listed,
    property_category,
    normalize_label,
    postcode,
)
from rooftree.operators.graph import connected_components
from rooftree.operators.joins import broadcast_if_small, clear_partitioning
from rooftree.plans.staging import RECENCY_COLUMNS, get_latest_landed
from rooftree.workspace import materialize

# Two agents' prices and floor areas for the same home may differ by these ratios, and they may
# count its lease from different years.
PRICE_TOLERANCE_RATIO = 1.6
SIZE_TOLERANCE_RATIO = 1.04
LEASE_TOLERANCE_YEARS = 1

# Similar ids without door numbers are treated as separate, near-identical flats if their count plus
# the number of compatible homes with door numbers exceeds this limit.
MAX_SIMILAR_WITHOUT_DOOR_NUMBERS = 5
# A door number shared by more ids than this is a building number and does not identify a home.
# Ids whose address names a unit are not counted, and keep their door numbers.
MAX_IDS_PER_DOOR_NUMBER = 20
# Unless both sides have door numbers, at least this many of the six attributes must agree and none
# may differ.
MIN_ATTRIBUTES_WITHOUT_DOOR_NUMBERS = 4

_PRICE_STEPS = 8
_LEASE_BLOCK_YEARS = 4
# Prevents rounding errors from excluding a size exactly on the tolerance boundary.
_SIZE_EPSILON = 0.01
_INPUT_COLUMNS = [
    "price",
    "property_type",
    "bedrooms",
    "bathrooms",
    "tenure_type",
    "lease_length_years",
]
_DETAIL_COLUMNS = ["doors", "size", "charge"]
_EXACT_MATCH_ATTRIBUTES = ["kind", "tenure", "bedrooms", "bathrooms"]
_MATCH_ATTRIBUTES = ["price_step", "lease", *_EXACT_MATCH_ATTRIBUTES]
_PROFILE_COLUMNS = ["postcode", "street", *_DETAIL_COLUMNS, *_MATCH_ATTRIBUTES]
_DISPLAY_COLUMNS = ["address", "estate_agent"]


def find_duplicate_homes(listings: DataFrame) -> DataFrame:
    """Return one row per property that duplicates a property with a lower id.

    All observations at the property's latest postcode are used: any of its address spellings can
    produce a match, and a detail missing from the latest observation takes its last non-null value.

    `home_id` is the home's lowest id. `matched_on` names the details present in both listings:
    `doors and size`, `doors`, `size`, `service charge`, or `third listing` if they share none and
    are linked transitively. `n_agreeing` and `n_differing` count the other attributes present in
    both: price, property category, bedrooms, bathrooms, tenure and lease. A listing compatible with
    several homes is left unmatched. The addresses and their similarity are included for manual
    review.
    """
    features = _extract_match_features(listings)
    profiles = materialize(_build_profiles(features))
    homes = materialize(
        _cluster_profiles(profiles, materialize(_find_compatible_pairs(profiles)))
    )
    details = features.select(
        "id", F.struct("id", "profile.*", *_DISPLAY_COLUMNS).alias("own")
    )
    return _with_match_details(
        materialize(_map_duplicates_to_homes(features, profiles, homes))
        .join(details, "id")
        .join(details.toDF("home_id", "other"), "home_id")
    )


def postcode_join_key() -> Column:
    """Return the normalised postcode used as the join key between listings."""
    return addresses.normalize_postcode(postcode())


def _extract_match_features(listings: DataFrame) -> DataFrame:
    """Extract each property's match features, dropping properties with no identifying details."""
    attributes = {
        "price_step": F.floor(_PRICE_STEPS * F.log(PRICE_TOLERANCE_RATIO, "price")),
        "lease": F.round("lease_length_years"),
        "kind": property_category(F.col("property_type")),
        "tenure": normalize_label(F.col("tenure_type")),
        # The site reports zero bedrooms both for studios and when the agent omitted the count.
        "bedrooms": F.nullifzero("bedrooms"),
    }
    # A range predicate keeps the postcode out of the join key, so both sides stay partitioned by id.
    is_same_postcode = F.col("seen_at").between(F.col("postcode"), F.col("postcode"))
    features = materialize(
        get_latest_landed(
            listings, "outcode", "incode", *_INPUT_COLUMNS, *_DISPLAY_COLUMNS
        )
        .withColumns({"postcode": postcode_join_key(), **attributes})
        .join(
            _aggregate_details(listings).withColumnRenamed("postcode", "seen_at"), "id"
        )
        .where(is_same_postcode)
        .select("id", "units", *_PROFILE_COLUMNS, *_DISPLAY_COLUMNS)
    )
    return (
        _move_building_numbers_to_street(features)
        .dropna(how="all", subset=_DETAIL_COLUMNS)
        .select("id", F.struct(*_PROFILE_COLUMNS).alias("profile"), *_DISPLAY_COLUMNS)
    )


def _move_building_numbers_to_street(features: DataFrame) -> DataFrame:
    """Move building numbers into `street` and set `doors` to null for the affected homes.

    An address that names a unit identifies a single home, however many ids share it.
    """
    address_key = ["postcode", "street", "doors"]
    is_unit = F.array_contains("units", F.col("doors"))
    id_counts = (
        features.dropna(subset="doors").where(~is_unit).groupBy(address_key).count()
    )
    buildings = broadcast_if_small(
        id_counts.where(F.col("count") > MAX_IDS_PER_DOOR_NUMBER)
    )
    building_number = F.when(F.isnotnull("count") & ~is_unit, F.col("doors"))
    return features.join(buildings, address_key, "left").withColumns(
        {
            "street": F.concat_ws(" ", building_number, "street"),
            "doors": F.nullif("doors", building_number),
        }
    )


def _aggregate_details(listings: DataFrame) -> DataFrame:
    """Return the most common street spelling and latest non-null details per `id` and `postcode`.

    `units` holds the door numbers that any observation identifies as belonging to a unit.
    """

    def latest_non_null(name: str) -> Column:
        return F.max(F.when(F.isnotnull(name), F.struct("last_seen", name)))[
            name
        ].alias(name)

    # Most observations are repeats, so deduplicate first to avoid parsing their addresses again.
    deduplicated = (
        listings.withColumns(
            {"postcode": postcode_join_key(), "date_listed": date_listed()}
        )
        .where("postcode != ''")
        .groupBy("id", "postcode", "address", "size_sqm", "service_charge")
        .agg(F.max(F.struct(*RECENCY_COLUMNS)).alias("last_seen"))
        .withColumn("plain", pinned(addresses.normalize_address(F.col("address"))))
    )
    observations = materialize(
        deduplicated.select(
            "id",
            "postcode",
            "last_seen",
            addresses.extract_street_name(F.col("plain")).alias("street"),
            addresses.extract_door_numbers(F.col("plain")).alias("doors"),
            addresses.has_unit_number(F.col("address")).alias("is_unit"),
            F.when(F.col("size_sqm") >= 1, F.round("size_sqm")).alias("size"),
            F.when(F.col("service_charge") >= 1, F.round("service_charge")).alias(
                "charge"
            ),
        )
    )
    units = F.collect_set(F.when(F.col("is_unit"), F.col("doors"))).alias("units")
    return (
        observations.join(
            clear_partitioning(_canonical_street_spellings(observations)),
            ["postcode", "street"],
            "left",
        )
        .repartition("id")
        .groupBy("id", "postcode")
        .agg(
            F.min("usual")["street"].alias("street"),
            units,
            *map(latest_non_null, _DETAIL_COLUMNS),
        )
        .dropna(subset="street")
    )


def _canonical_street_spellings(observations: DataFrame) -> DataFrame:
    """Map each `street` to the most common spelling within one typo in the same `postcode`."""
    spellings = (
        observations.where("street != ''")
        .groupBy("postcode", "street")
        .agg(
            F.struct((-F.count_distinct("id")).alias("rarity"), "street").alias(
                "spelling"
            )
        )
        .withColumn(
            "variant", F.explode(addresses.deletion_variant_hashes(F.col("street")))
        )
    )
    most_common = spellings.groupBy("postcode", "variant").agg(
        F.min("spelling").alias("best")
    )
    return (
        spellings.join(clear_partitioning(most_common), ["postcode", "variant"])
        .groupBy("postcode", "street")
        .agg(F.min("best").alias("usual"))
    )


def _build_profiles(features: DataFrame) -> DataFrame:
    """Return each distinct `profile` with its lowest id as `node`, `n_ids` and a `crowded` flag.

    Profiles without door numbers are bucketed into cells narrow enough that any two in a cell are
    compatible. A cell with too many ids is therefore an oversized group, flagged as `crowded`.
    """
    profile = F.col("profile")
    n_attributes = sum(
        profile[name].isNotNull().cast("int") for name in _MATCH_ATTRIBUTES
    )
    cell = F.struct(
        *(
            profile[name].alias(name)
            for name in ("postcode", "street", *_EXACT_MATCH_ATTRIBUTES)
        ),
        F.floor(profile["price_step"] / (_PRICE_STEPS + 1)).alias("price"),
        F.floor(profile["lease"] / (LEASE_TOLERANCE_YEARS + 1)).alias("lease"),
        F.floor(F.log(SIZE_TOLERANCE_RATIO, profile["size"])).alias("size"),
        F.when(profile["size"].isNull(), profile["charge"]).alias("charge"),
    )
    has_cell = profile["doors"].isNull() & (
        n_attributes >= MIN_ATTRIBUTES_WITHOUT_DOOR_NUMBERS
    )
    features = features.withColumn("cell", F.when(has_cell, cell))
    cell_counts = features.where(has_cell).groupBy("cell").count()
    cell_counts = broadcast_if_small(
        cell_counts.where(F.col("count") > MAX_SIMILAR_WITHOUT_DOOR_NUMBERS)
    )
    return (
        features.join(cell_counts, "cell", "left")
        .groupBy("profile", F.isnotnull("count").alias("crowded"))
        .agg(F.min("id").alias("node"), F.count("*").alias("n_ids"))
    )


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate candidate pairs of `own` and `other` profiles by blocking.

    Each profile is indexed under the blocking keys of its populated fields, and probes every block
    that could contain a match. A `crowded` profile probes only for profiles without door numbers
    that would join its oversized group, so two `crowded` profiles are never paired. Every other
    cell holds only a few profiles.

    A profile is shuffled once per block, so it carries only the columns still to be compared, and
    each block is identified within its postcode by a hash.
    """

    def block_key(**parts: Column | None) -> Column:
        values = [
            F.lit(parts.get(name)) for name in (*_DETAIL_COLUMNS, "rooms", "lease")
        ]
        return F.xxhash64(
            "street", *(part for value in values for part in (value.isNull(), value))
        )

    def explode_keys(keys: Column) -> Column:
        return F.explode(F.array_distinct(F.array_compact(keys))).alias("block")

    def size_block(offset: Column | int) -> Column:
        return F.floor(F.log(SIZE_TOLERANCE_RATIO**2, F.col("size") + offset))

    def lease_block(offset: int) -> Column:
        return F.floor((F.col("lease") + offset) / _LEASE_BLOCK_YEARS).cast("string")

    doors, charge, bedrooms, lease_years = map(
        F.col, ("doors", "charge", "bedrooms", "lease")
    )
    size = size_block(0)
    missing_lease = F.lit("unstated")
    margin = (
        F.greatest(F.col("size") * (SIZE_TOLERANCE_RATIO - 1), F.lit(1)) + _SIZE_EPSILON
    )
    sizes = [
        F.greatest(size - 1, size_block(-margin)),
        size,
        F.least(size + 1, size_block(margin)),
    ]
    leases = [
        lease_block(offset)
        for offset in range(-LEASE_TOLERANCE_YEARS, LEASE_TOLERANCE_YEARS + 1)
    ]
    leases.append(F.when(lease_years.isNotNull(), missing_lease))
    size_keys = (
        block_key(size=size_bin, rooms=bedrooms, lease=lease)
        for size_bin in sizes
        for lease in leases
    )
    probe_keys = (
        F.when(
            doors.isNotNull(),
            F.array(*(block_key(doors=doors, size=size_bin) for size_bin in sizes)),
        )
        .when(size.isNotNull(), F.array(*size_keys))
        .otherwise(
            F.array(*(block_key(charge=charge, lease=lease) for lease in leases))
        )
    )
    index_keys = [
        F.when(doors.isNotNull(), block_key(doors=doors, size=size_bin))
        for size_bin in (size, None)
    ]
    for lease in (F.coalesce(lease_block(0), missing_lease), None):
        index_keys += [
            F.when(size.isNotNull(), block_key(size=size, rooms=bedrooms, lease=lease)),
            F.when(size.isNotNull(), block_key(size=size, lease=lease)),
            F.when(charge.isNotNull(), block_key(charge=charge, lease=lease)),
        ]

    flattened = profiles.select("node", "crowded", "profile.*")
    join_keys = ["postcode", "crowded"]
    payload = F.struct(
        "node", "size", *_MATCH_ATTRIBUTES, doors.isNull().alias("lacks_doors")
    )
    probes = flattened.select(
        *join_keys, payload.alias("own"), explode_keys(probe_keys)
    )
    can_join_oversized = doors.isNull() & ~F.col("crowded")
    probe_flags = F.explode(F.array_distinct(F.array(F.lit(False), can_join_oversized)))
    index = flattened.withColumn("crowded", probe_flags).select(
        *join_keys, payload.alias("other"), explode_keys(F.array(*index_keys))
    )
    return probes.join(index, [*join_keys, "block"]).where("own.node != other.node")


def _find_compatible_pairs(profiles: DataFrame) -> DataFrame:
    """Find profile pairs that may be one home, where `target` has every detail that `source` has.

    `peers` is true if both profiles have the same null pattern in `doors` and `size`.
    """
    n_agreeing, n_differing = _compare_attributes()
    min_size = F.least(*_pair_columns("size"))
    max_size = F.greatest(*_pair_columns("size"))
    is_size_mismatch = max_size > F.greatest(
        min_size * SIZE_TOLERANCE_RATIO, min_size + 1
    )
    # When size is missing, a different bedroom count means another flat with the same door number.
    is_other_flat = F.isnull("own.size") & (
        F.col("own.bedrooms") != F.col("other.bedrooms")
    )
    is_door_match = (n_differing <= 1) & ~is_other_flat.eqNullSafe(True)
    is_match = F.when(~F.col("own.lacks_doors"), is_door_match).otherwise(
        (n_differing == 0) & (n_agreeing >= MIN_ATTRIBUTES_WITHOUT_DOOR_NUMBERS)
    )
    own_null_flags, other_null_flags = (
        F.array(f"{side}.lacks_doors", F.isnull(f"{side}.size"))
        for side in ("own", "other")
    )
    return (
        _generate_candidate_pairs(profiles)
        .where(~is_size_mismatch.eqNullSafe(True) & is_match)
        .select(
            F.col("own.node").alias("source"),
            F.col("other.node").alias("target"),
            (own_null_flags == other_null_flags).alias("peers"),
        )
    )


def _cluster_profiles(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` to a `home`, excluding oversized groups and unmatched single ids.

    Peers are grouped into connected components first. Groups missing either door numbers or size
    are then attached to a group that has both. Finally, groups missing both are attached to any
    other group.
    """
    components = connected_components(edges.where("peers"))
    group = F.coalesce("component", "node").alias("group")
    null_flags = (
        F.isnull(f"profile.{name}").alias(f"lacks_{name}") for name in ("doors", "size")
    )
    nodes = profiles.select("node", "n_ids", "crowded", *null_flags)
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("end")
    ).distinct()
    grouped = materialize(
        nodes.join(endpoints, F.col("node") == F.col("end"), "left")
        .where(F.isnotnull("end") | (F.col("n_ids") > 1))
        .join(components, "node", "left")
        .select(*nodes.columns, group)
    )
    non_peer_edges = edges.where("NOT peers")
    lacks_both = F.col("lacks_doors") & F.col("lacks_size")
    initial_homes = grouped.withColumnRenamed("group", "home")
    assigned = materialize(
        _attach_groups_to_homes(
            grouped.where(~lacks_both), non_peer_edges, initial_homes
        )
    )
    homes = assigned.union(
        _attach_groups_to_homes(grouped.where(lacks_both), non_peer_edges, assigned)
    )
    return homes.dropna(subset="home")


def _attach_groups_to_homes(
    grouped: DataFrame, edges: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return each `node` of `grouped` with its `home`, which is null for oversized groups.

    A group is attached to a home in `targets` only if `edges` link it to no other home, so it can
    never merge two homes.
    """
    group_matches = (
        edges.join(grouped.select(F.col("node").alias("source"), "group"), "source")
        .join(targets.select(F.col("node").alias("target"), "home"), "target")
        .groupBy("group")
        .agg(
            F.min("home").alias("fit"),
            F.count_distinct("home").alias("n_fits"),
            F.bool_or(F.isnull("home")).alias("fits_a_crowd"),
        )
    )
    n_without_doors = F.sum(F.when(F.col("lacks_doors"), F.col("n_ids")))
    is_oversized = (
        F.col("n_doorless") + F.zeroifnull("n_fits") > MAX_SIMILAR_WITHOUT_DOOR_NUMBERS
    )
    home = (
        F.when(is_oversized | F.col("crowded") | F.col("fits_a_crowd"), None)
        .when(F.col("n_fits") == 1, F.col("fit"))
        .otherwise(F.col("group"))
    )
    homes = (
        grouped.groupBy("group")
        .agg(n_without_doors.alias("n_doorless"), F.bool_or("crowded").alias("crowded"))
        .join(group_matches, "group", "left")
        .select("group", home.alias("home"))
    )
    return grouped.join(clear_partitioning(homes), "group").select("node", "home")


def _map_duplicates_to_homes(
    features: DataFrame, profiles: DataFrame, homes: DataFrame
) -> DataFrame:
    """Map each duplicate `id` to `home_id`, its home's lowest id, which gets no row of its own."""
    shared_profiles = profiles.where(F.col("n_ids") > 1).select("profile", "node")
    duplicates = (
        features.join(clear_partitioning(shared_profiles), "profile")
        .where("id != node")
        .join(homes, "node")
    )
    members = duplicates.select("id", "home").union(homes.select("node", "home"))
    home_ids = homes.groupBy("home").agg(F.min("node").alias("home_id"))
    return (
        members.join(clear_partitioning(home_ids), "home")
        .where("id != home_id")
        .drop("home")
    )


def _pair_columns(name: str) -> tuple[Column, Column]:
    return F.col(f"own.{name}"), F.col(f"other.{name}")


def _compare_attributes() -> tuple[Column, Column]:
    """Count agreeing and differing attributes of the `own` and `other` structs, ignoring nulls."""
    comparisons = [
        F.abs(F.try_subtract(*_pair_columns("price_step"))) <= _PRICE_STEPS,
        F.abs(F.try_subtract(*_pair_columns("lease"))) <= LEASE_TOLERANCE_YEARS,
        *(own == other for own, other in map(_pair_columns, _EXACT_MATCH_ATTRIBUTES)),
    ]

    def count_outcome(outcome: bool) -> Column:
        return sum(
            comparison.eqNullSafe(outcome).cast("int") for comparison in comparisons
        )

    return count_outcome(True), count_outcome(False)


def _with_match_details(pairs: DataFrame) -> DataFrame:
    def name_if_both_present(name: str) -> Column:
        own, other = _pair_columns(name)
        return F.when(own.isNotNull() & other.isNotNull(), name)

    shared_details = F.concat_ws(
        " and ", name_if_both_present("doors"), name_if_both_present("size")
    )
    matched_on = (
        F.when(shared_details != "", shared_details)
        .when(F.col("own.charge") == F.col("other.charge"), "service charge")
        .otherwise("third listing")
    )
    spellings = [F.lower(address) for address in _pair_columns("address")]
    similarity = 1 - F.levenshtein(*spellings) / F.greatest(*map(F.length, spellings))
    own_agent, other_agent = (
        F.lower(F.trim(agent)) for agent in _pair_columns("estate_agent")
    )
    n_agreeing, n_differing = _compare_attributes()
    return pairs.select(
        "id",
        "home_id",
        matched_on.alias("matched_on"),
        n_agreeing.alias("n_agreeing"),
        n_differing.alias("n_differing"),
        "own.address",
        F.col("other.address").alias("home_address"),
        similarity.alias("address_similarity"),
        (own_agent != other_agent).alias("is_other_agent"),
    )
