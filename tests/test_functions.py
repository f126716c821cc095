"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import date
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from rooftree.functions import addresses, casts, stations
from rooftree.functions.listings import price_per_bedroom
from rooftree.functions.urls import form_encode
from rooftree.plans.features import LEASE_BANDS, SERVICE_CHARGE_BANDS, SIZE_BANDS
from tests.support.builders import evaluate, listing, listings
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_parse_integer_requires_ascii_digits_within_int64_range():
    cases = {"7": 7, " +007 ": 7, "-0": 0, str(-(2**63)): -(2**63)}
    cases |= dict.fromkeys(
        [str(2**63), "7.0", "7e0", "1,204", "7\n", "\t7", "٧", "7L", "", None]
    )
    assert evaluate(casts.parse_integer, cases) == cases


def test_parse_decimal_rejects_type_suffixes_nan_and_infinity():
    cases = {"2": 2.0, " 20e-1 ": 2.0, "+.5": 0.5, "2.": 2.0, "-1E+2": -100.0}
    cases |= dict.fromkeys(
        ["2d", "2f", "nan", "Infinity", "0x1p3", ".", "1e", "1,2", "", None]
    )
    assert evaluate(casts.parse_decimal, cases) == cases


def test_iso_date_sql_rejects_invalid_and_partial_dates():
    cases = {"2024-02-29": date(2024, 2, 29), "1970-01-01": date(1970, 1, 1)}
    cases |= dict.fromkeys(
        ["2023-02-29", "2024-3-1", "2024", " 2024-03-01", "2024-03-01T", None]
    )
    assert evaluate(lambda _: F.expr(casts.iso_date_sql("value")), cases) == cases


def test_parse_day_first_date_requires_four_digit_year():
    cases = dict.fromkeys(["1/2/2024", "01/02/2024"], date(2024, 2, 1))
    cases |= dict.fromkeys(
        ["31/02/2024", "1/2/24", "001/2/2024", "1/13/2024", "1/2/0000", ""]
    )
    assert evaluate(casts.parse_day_first_date, cases) == cases


def test_round_half_even_matches_python_float_rounding():
    numbers = [step / 1000 for step in range(-500, 3000, 5)] + [12345.675, 1e15]
    actual = evaluate(
        lambda number: casts.round_half_even(number, 2), numbers, "double"
    )
    assert actual == {number: round(number, 2) for number in numbers}


def test_form_encode_matches_quote_plus():
    texts = ["".join(map(chr, range(1, 128))), "café 😀", "%7E", "~*", ""]
    assert evaluate(form_encode, texts) == {text: quote_plus(text) for text in texts}


@pytest.mark.parametrize(
    ("bands", "cases"),
    [
        (LEASE_BANDS, {0: "1 - 20", 20: "21 - 40", 239.9: "221 - 240", -1: "-19 - 0"}),
        (LEASE_BANDS, {240: None, 259.9: None, 260: "240+", 1e300: "240+", None: None}),
        (
            SIZE_BANDS,
            {
                19.99: "1 - 20",
                300: "301 - 320",
                319.9: "301 - 320",
                320: None,
                900: None,
            },
        ),
        (
            SERVICE_CHARGE_BANDS,
            {0: "0", 0.5: "1 - 1000", 12_999: None, 13_000: "12000+"},
        ),
    ],
)
def test_band_labels(bands, cases):
    assert evaluate(bands.label, cases, "double") == cases


def test_price_per_bedroom_rounds_half_away_from_zero_and_uses_full_price_for_studios():
    cases = [
        (5, 2.0, 3),
        (-5, 2.0, -3),
        (100, 2.5, 40),
        (2**40, 0.0, 2**40),
        (7, None, 7),
    ]
    df = listings(
        *(listing(1, price=price, bedrooms=bedrooms) for price, bedrooms, _ in cases)
    )
    assert_same_rows(df.select("price", "bedrooms", price_per_bedroom()), cases)


def test_nearest_station_defaults_to_third_when_it_ties_or_any_distance_is_null():
    cases = {
        (0.1, 0.2, 0.3): (1, 1),
        (0.2, 0.1, 0.3): (2, 2),
        (0.2, 0.2, 0.3): (1, 1),
        (0.1, 0.2, 0.1): (3, 1),
        (0.3, 0.1, 0.1): (3, 2),
        (0.2, 0.2, 0.2): (3, 1),
        (0.1, 0.2, None): (3, 1),
        (None, 0.2, 0.3): (3, 2),
        (None, None, None): (3, None),
    }
    df = listings(*(listing(1, stations=zip("ABC", distances)) for distances in cases))
    actual = df.select(
        stations.nearest_station_number(), stations.min_distance_station_number()
    ).collect()
    assert actual == list(cases.values())


def test_address_variants_normalize_to_same_door_numbers_and_street():
    variants = [
        "Flat 2b, 14 King's Road, SW3",
        "APT 2B 14 KINGS RD SW3 4XY",
        "2b, No. 14, Kings  Rd.",
    ]
    door_numbers = evaluate(
        lambda text: addresses.extract_door_numbers(addresses.normalize_address(text)),
        variants,
    )
    streets = evaluate(
        lambda text: addresses.extract_street_name(addresses.normalize_address(text)),
        variants,
    )
    assert (set(door_numbers.values()), set(streets.values())) == (
        {"2b 14"},
        {"kingsroad"},
    )
