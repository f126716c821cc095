"""Row-by-row reference implementations of the page jobs, using Python's HTML and JSON parsers.

Each public function is named after a job and returns that job's expected rows.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import cached_property
from html.parser import HTMLParser

from rooftree.schemas import LISTING, STATION_DISTANCES, STATION_NAMES
from tests.support.builders import CARD_CLASS, DESCRIPTION_CLASS, LINK_CLASS

MISSING = object()
STATION_COLUMNS = [
    name for pair in zip(STATION_NAMES, STATION_DISTANCES) for name in pair
]
JSON_TYPES = {
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
    type(None): "null",
}


@dataclass
class Element:
    tag: str
    attributes: dict
    text: str = ""
    inside: list[Element] = field(default_factory=list)

    def find(self, tag: str, css_class: str | None = None) -> list[Element]:
        return [
            element
            for element in self.inside
            if element.tag == tag
            and css_class in (None, element.attributes.get("class"))
        ]


class ElementParser(HTMLParser):
    """Collect each element's text and descendants. An end tag closes only its matching element."""

    def __init__(self, html: str | None) -> None:
        super().__init__()
        self.root = Element("", {})
        self._open = [self.root]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(reversed(attrs)))
        for ancestor in self._open:
            ancestor.inside.append(element)
        self._open.append(element)

    def handle_endtag(self, tag):
        indices = [
            index for index, element in enumerate(self._open) if element.tag == tag
        ]
        if indices:
            del self._open[indices[-1]]

    def handle_data(self, data):
        for element in self._open:
            element.text += data


class ListingPage:
    """Reference parser for a single fetched listing page."""

    def __init__(self, row: dict) -> None:
        self.page_id = row["page_id"]
        self.url = row["url"]
        self.html = row["html"]
        self.link = (row["request_id"], row["url"])
        self.fetched_at = row["fetched_at"]
        self.root = ElementParser(self.html).root
        self.is_live = self.html is not None and '"status":404' not in self.html
        self.scripts = [
            s.text for s in self.root.find("script") if "PAGE_MODEL =" in s.text
        ]
        id_match = re.search("[0-9]{7,}", self.url)
        self.id = int(id_match[0][:15]) if id_match else None

    @cached_property
    def model(self) -> dict | None:
        try:
            model = json.loads(self.scripts[0].partition("PAGE_MODEL = ")[2])[
                "propertyData"
            ]
        except (LookupError, TypeError, ValueError):
            return None
        return model if isinstance(model, dict) else None

    def at(self, *path, default=None):
        value = self.model
        for key in path:
            try:
                value = value[key]
            except (LookupError, TypeError):
                return default
        return value

    @property
    def price(self) -> int | None:
        digits = (
            str(self.at("prices", "primaryPrice")).replace("£", "").replace(",", "")
        )
        return int(digits) if re.fullmatch("[0-9]{1,18}", digits) else None

    @property
    def status(self) -> str:
        error_checks = {
            "not_fetched": self.html is None,
            "not_found": not self.is_live,
            "no_id": self.id is None,
            "no_model": not self.scripts,
            "bad_model": self.model is None,
            "bad_price": self.price is None,
        }
        return next((name for name, failed in error_checks.items() if failed), "ok")

    @property
    def amounts(self) -> dict:
        """Return the page's raw sizes, counts and costs, which may be non-numeric."""
        sizes = [size for size in self.at("sizings") or [] if size.get("unit") == "sqm"]
        bedrooms = self.at("bedrooms", default=MISSING)
        return {
            "size_sqm": sizes[-1].get("minimumSize") if sizes else None,
            "bedrooms": {MISSING: None, None: 0}.get(bedrooms, bedrooms),
            "bathrooms": self.at("bathrooms"),
            "lease_length_years": self.at("tenure", "yearsRemainingOnLease"),
            "ground_rent": self.at("livingCosts", "annualGroundRent"),
            "service_charge": self.at("livingCosts", "annualServiceCharge"),
        }

    @property
    def lands(self) -> bool:
        non_null_amounts = [
            amount for amount in self.amounts.values() if amount is not None
        ]
        return self.status == "ok" and None not in map(_parse_number, non_null_amounts)

    @cached_property
    def values(self) -> dict:
        update_reason = self.at("listingHistory", "listingUpdateReason")
        tokens = [None] if update_reason is None else update_reason.split(" ")
        date_listed = _parse_date(tokens[-1] or "", self.fetched_at.date())
        property_types = [
            item.get("primaryText")
            for item in self.at("infoReelItems") or []
            if str(item.get("type")).lower() == "property_type"
        ]
        descriptions = [
            element.text for element in self.root.find("div", DESCRIPTION_CLASS)
        ]
        numeric_fields = {
            name: _parse_number(amount) for name, amount in self.amounts.items()
        }
        return {
            "id": self.id,
            "property_link": self.url,
            "address": self.at("address", "displayAddress"),
            "outcode": self.at("address", "outcode"),
            "incode": self.at("address", "incode"),
            "price": self.price,
            "listing_type": tokens[0],
            "date_listed": date_listed,
            "listing_date": date_listed and date_listed.isoformat(),
            "property_type": [*property_types, "N/A"][0],
            **numeric_fields,
            "lease_length_years": numeric_fields["lease_length_years"] or None,
            "tenure_type": self.at("tenure", "tenureType"),
            "estate_agent": self.at("customer", "companyName"),
            **dict(
                zip(
                    STATION_COLUMNS,
                    [*self._station(0), *self._station(1), *self._station(2)],
                )
            ),
            "description": [*descriptions, None][0],
            "ingest_date": self.fetched_at.date(),
        }

    def row(self, *columns: str) -> tuple:
        return (self.page_id, *(self.values[name] for name in columns))

    def _station(self, index: int) -> tuple:
        name = self.at("nearestStations", index, "name")
        miles = self.at("nearestStations", index, "distance", default=MISSING)
        if miles is MISSING:
            return name, None
        return (
            (name, round(float(miles), 2))
            if type(miles) in (int, float)
            else (None, None)
        )


def _parse_number(amount: object) -> float | None:
    is_numeric = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", str(amount), re.A | re.I
    )
    return float(amount) if is_numeric else None


def _parse_date(token: str, today: date) -> date | None:
    if date_match := re.fullmatch("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", token):
        try:
            return date(*map(int, reversed(date_match.groups())))
        except ValueError:
            return None
    return {"today": today, "yesterday": today - timedelta(days=1)}.get(token)
