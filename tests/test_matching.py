"""Tests for matching duplicate listings to the same home. All addresses are fictional."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest

from rooftree.matching import fuzzy
from rooftree.matching.arrivals import _get_candidate_listings, match_new_listings
from rooftree.matching.fuzzy import find_duplicate_homes
from rooftree.matching.relistings import group_relistings
from rooftree.operators import joins
from tests.support.builders import listing, listings
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")

ADDRESS = "Flat 2, 14 Kingfisher Road, E1"
LATER_DATE_FIELDS = {"listing_date": "2024-07-10", "ingest_date": date(2024, 7, 10)}


def test_groups_relistings_transitively_by_address_and_long_description():
    description = "x" * 100
    listings_df = listings(
        listing(1, address="A"),
        listing(2, address="A", description=description),
        listing(3, description=description),
        listing(4, "N1 9GU", address="A", description=description),
        listing(5, description=description[1:], address="B", size_sqm=None),
        listing(6, description=description[1:], address="B", size_sqm=None),
    )
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    assert_same_rows(group_relistings(listings_df), expected)


def test_matches_address_variants_but_not_neighbours():
    listings_df = listings(
        listing(1, address=ADDRESS),
        listing(
            2, "e1 6an", address="APT 2 14 KINGFISHER RD", description="Rewritten."
        ),
        listing(3, address="2, 14 Kingfsiher Road", size_sqm=65.3, bathrooms=2.0),
        listing(
            4, address="2 14 Kingfisher Rd.", size_sqm=None, property_type="Apartment"
        ),
        listing(5, address="Flat 3, 14 Kingfisher Road", size_sqm=80.0),
        listing(6, address="Kingfisher Road", size_sqm=80.0),
        listing(7, address=ADDRESS, bedrooms=12.0),
        listing(10, address=ADDRESS, bedrooms=4.0, property_type="Terraced"),
        listing(11, "N1 9GU", address=ADDRESS),
        listing(12, address="Flat 2, 14 Heron Road"),
        listing(13, address="Kingfisher Road", size_sqm=80.0, property_type="Detached"),
        listing(14, address="Kingfisher Road", size_sqm=None),
        listing(15, address=None),
    )
    expected = [
        (2, 1, "doors and size"),
        (3, 1, "doors and size"),
        (4, 1, "doors"),
        (6, 5, "size"),
    ]
    expected += [(7, 1, "doors and size")]
    assert_same_rows(
        find_duplicate_homes(listings_df).select("id", "home_id", "matched_on"),
        expected,
    )


def test_ambiguous_listing_is_left_unmatched():
    flats = [
        listing(flat_number, address=f"Flat {flat_number}, Heron Tower")
        for flat_number in range(1, 300)
    ]
    assert find_duplicate_homes(
        listings(*flats, listing(999, address="Heron Tower"))
    ).isEmpty()


def test_matches_remeasured_homes_but_not_identical_flats_or_dissimilar_neighbour():
    listings_df = listings(
        listing(
            1, address="14 Kingfisher Road", bedrooms=5.0, property_type="Detached"
        ),
        listing(2, address="14 Kingfisher Road", size_sqm=65.4),
        listing(3, address="14 Kingfisher Rd", size_sqm=65.6),
        listing(4, address="Otter Lane", size_sqm=90.0),
        listing(5, address="Otter Ln", size_sqm=92.0),
        *(
            listing(id, address="Heron Tower", price=400_000 + 999 * id)
            for id in range(100, 400)
        ),
    )
    assert_same_rows(
        find_duplicate_homes(listings_df).select("id", "home_id"), [(3, 2), (5, 4)]
    )


def test_flats_sharing_building_number_are_not_merged():
    listings_df = listings(
        listing(1, address="1 Heron Way", size_sqm=140.0),
        listing(2, address="1, HERON WAY", size_sqm=142.0),
        listing(3, address="2 Heron Way", size_sqm=140.0),
        *(
            listing(id, address="1 Heron Way", price=400_000 + 999 * id)
            for id in range(100, 200)
        ),
    )
    assert_same_rows(
        find_duplicate_homes(listings_df).select("id", "home_id", "matched_on"),
        [(2, 1, "size")],
    )


def test_large_groups_match_on_flat_number_but_not_building_number():
    address_variants = [
        ADDRESS,
        "APT. 2 14 KINGFISHER RD",
        "Unit no. 2, 14 Kingfisher Road",
    ]
    listings_df = listings(
        *(listing(id, address=address_variants[id % 3]) for id in range(1, 60)),
        listing(60, address="2, 14 Kingfisher Road"),
        listing(99, address="Flat 1, Heron Way"),
        *(listing(id, address="1 Heron Way") for id in range(100, 130)),
        *(listing(id, address="Studio flat, 5 Otter Lane") for id in range(200, 230)),
    )
    assert_same_rows(
        find_duplicate_homes(listings_df).select("id", "home_id"),
        [(id, 1) for id in range(2, 61)],
    )


def test_oversized_group_skips_pairwise_comparison_and_suppresses_similar_matches():
    def studio_listing(id, size):
        fields = {"size_sqm": size, "bedrooms": 0.0, "service_charge": float(id)}
        return listing(id, address="Heron Tower", **fields)

    oversized_group = [studio_listing(id, 65.0) for id in range(1000, 2000)]
    similar_listings = [
        listing(id, address="Heron Tower", size_sqm=67.0) for id in (1, 2)
    ]
    listings_df = listings(
        *oversized_group,
        *similar_listings,
        studio_listing(3, 90.0),
        studio_listing(4, 91.0),
    )
    assert_same_rows(
        find_duplicate_homes(listings_df).select("id", "home_id"), [(4, 3)]
    )
    assert fuzzy._generate_candidate_pairs(
        fuzzy._build_profiles(fuzzy._extract_match_features(listings_df))
    ).count() < 2 * len(oversized_group)


def test_matching_uses_addresses_and_attributes_from_earlier_records():
    listings_df = listings(
        listing(1, address="14 Kingfisher Road"),
        listing(2, address="14 Kingfisher Rd"),
        listing(
            2,
            address="Kngfshr Rd",
            size_sqm=None,
            service_charge=None,
            **LATER_DATE_FIELDS,
        ),
        listing(3, address="14 Kingfisher Road"),
        listing(3, "N1 9GU", address="14 Kingfisher Road", **LATER_DATE_FIELDS),
        listing(4, address="14 Kingfisher Road", size_sqm=None, bedrooms=3.0),
    )
    assert_same_rows(
        find_duplicate_homes(listings_df).select("id", "home_id"), [(2, 1)]
    )


def test_matches_on_service_charge_when_door_number_and_size_are_missing():
    def listing_without_size(id, street, service_charge, **overrides):
        return listing(
            id,
            address=street,
            size_sqm=None,
            service_charge=service_charge,
            **overrides,
        )

    listings_df = listings(
        listing(1, address="7 Otter Lane", service_charge=1720.0),
        listing(2, address="7 Otter Ln", size_sqm=None, service_charge=1720.0),
        listing_without_size(3, "Ottre Lane", 1720.0),
        listing_without_size(4, "Otter Lane", 1730.0),
        listing_without_size(5, "Otter Lane", 1720.0, bathrooms=2.0),
        *(listing_without_size(id, "Otter Lane", 0.0) for id in (6, 7)),
        *(listing_without_size(id, "Otter Lane", 990.5) for id in (8, 9)),
        listing(10, address="Flat 1, Heron Tower", size_sqm=120.0),
        listing_without_size(11, "Heron Tower", 1500.0),
        *(listing(id, address="Heron Tower") for id in range(100, 120)),
    )
    expected = [(2, 1, "doors"), (3, 1, "service charge"), (9, 8, "service charge")]
    assert_same_rows(
        find_duplicate_homes(listings_df).select("id", "home_id", "matched_on"),
        expected,
    )


def test_new_listings_link_to_latest_known_listing_of_same_home():
    known_df = listings(
        listing(10, address="14 Kingfisher Road"),
        listing(
            11, address="14 Kingfisher Rd", price=490_000, listing_date="2024-04-01"
        ),
        listing(12, "N1 9GU", address="3 Otter Lane"),
    )
    new_df = listings(
        *[listing(5, address="14 Kingfsiher Road", price=450_000, **LATER_DATE_FIELDS)]
        * 2,
        listing(20, address="16 Kingfisher Road", **LATER_DATE_FIELDS),
        listing(21, address="3 Otter Lane", **LATER_DATE_FIELDS),
        listing(22, address="3, OTTER LN", **LATER_DATE_FIELDS),
        listing(23, address=None, incode=None, **LATER_DATE_FIELDS),
    )
    expected_unmatched = [
        (id, home_id, 500_000, None, None)
        for id, home_id in {20: 20, 21: 21, 22: 21, 23: 23}.items()
    ]
    assert_same_rows(
        match_new_listings(known_df, new_df),
        [(5, 5, 450_000, 11, 490_000), *expected_unmatched],
    )


def test_candidate_selection_does_not_shuffle_history(as_if_large):
    known_df = listings(*(listing(id, f"E{id % 10} 1AA") for id in range(100)))
    candidates_df = _get_candidate_listings(
        known_df, listings(listing(3, "E4 1AA", **LATER_DATE_FIELDS))
    )
    assert_same_rows(
        candidates_df.select("id"), [(id,) for id in range(100) if id % 10 in (3, 4)]
    )
    plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_saturated_filter_does_not_change_matches(monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    known_df = listings(
        *(listing(id, f"E{id % 2} 1AA", address=f"{id} Elm Rd") for id in range(400))
    )
    new_df = listings(
        *(listing(500 + n, "E1 1AA", address=f"{n} Elm Road") for n in (7, 8))
    )
    result_df = match_new_listings(known_df, new_df).select("id", "home_id", "known_id")
    assert_same_rows(result_df, [(507, 7, 7), (508, 508, None)])


def test_clustering_keeps_only_matched_homes_and_includes_tolerance_boundaries():
    rows = []
    for size in range(13, 160):
        max_size = max(size + 1, size * 104 // 100)
        for offset, (area, lease_years) in enumerate(
            [(size, size), (max_size, size + 1), (size, size - 2)]
        ):
            fields = {"size_sqm": float(area), "lease_length_years": float(lease_years)}
            rows.append(
                listing(
                    10 * size + offset, f"E{size} 1AA", address="Otter Lane", **fields
                )
            )
    profiles_df = fuzzy._build_profiles(fuzzy._extract_match_features(listings(*rows)))
    homes_df = fuzzy._cluster_profiles(
        profiles_df, fuzzy._find_compatible_pairs(profiles_df)
    )
    assert_same_rows(
        homes_df.groupBy("home").count(), [(10 * size, 2) for size in range(13, 160)]
    )
    assert (
        "street"
        not in fuzzy._generate_candidate_pairs(profiles_df).schema.simpleString()
    )


def random_spelling_variant(rng: Random, street: str) -> str:
    index = rng.randrange(1, street.index(" ") - 1)
    prefix = street[:index]
    char = street[index]
    next_char = street[index + 1]
    suffix = street[index + 2 :]
    replacements = [next_char, char * 2 + next_char, next_char + char, "x" + next_char]
    replacements += [f"-{char}{next_char}", char + next_char]
    mistyped = prefix + rng.choice(replacements) + suffix
    abbreviated = (
        mistyped.replace("Road", "Rd")
        .replace("Street", "St.")
        .replace("Gardens", "Gdns")
    )
    return rng.choice([mistyped, abbreviated, f" {abbreviated.upper()} "])


def test_matching_meets_precision_and_recall_thresholds_on_synthetic_relistings():
    rng, rows, expected_pairs = Random(0), [], set()
    streets = ["Kingfisher Road", "Waterloo Street", "Hollybush Gardens"]
    for id in range(600):
        street = rng.choice(streets)
        postcode = f"E{id % 40} 1AA"
        door_number = "" if rng.random() < 0.3 else f"{id // 40 + 1} "
        size = rng.uniform(35, 160)
        fields = {"bedrooms": float(rng.randint(1, 5))}
        rows.append(
            listing(id, postcode, address=door_number + street, size_sqm=size, **fields)
        )
        if id % 3:
            size *= rng.uniform(0.975, 1.025)
            size = None if door_number and rng.random() < 0.2 else size
            fields |= {
                "address": door_number + random_spelling_variant(rng, street),
                "size_sqm": size,
            }
            rows.append(
                listing(
                    1000 + id, postcode, price=rng.randint(45, 55) * 10**4, **fields
                )
            )
            expected_pairs.add((1000 + id, id))
    rows += [listing(2000 + n, address=f"Flat {n}, Heron Tower") for n in range(100)]
    rows += [
        listing(3000 + n, address=random_spelling_variant(rng, "Curlew Tower"))
        for n in range(100)
    ]

    actual_pairs = set(
        map(
            tuple,
            find_duplicate_homes(listings(*rows)).select("id", "home_id").collect(),
        )
    )
    assert len(actual_pairs & expected_pairs) >= 0.95 * len(actual_pairs)
    assert len(actual_pairs & expected_pairs) >= 0.9 * len(expected_pairs)
