"""Scraping constants for the listing site. Update this module when the site is redesigned."""

SITE_URL = "https://homes.example"
SEARCH_PATH = "/property-for-sale/find.html"
RESULTS_PER_PAGE = 48

# Supported listing age limits for a search, in days. An empty string means no limit.
AGE_LIMITS = ("", "1", "3", "7", "14")

# Defaults for parameters that a search request omits.
SEARCH_DEFAULTS = {
    "property_types": "bungalow,detached,flat,park-home,semi-detached,terraced",
    "max_days_since_added": "1",
    "keywords": "",
}

# (tag, class) selectors for the HTML elements to extract.
RESULT_COUNT = ("span", "searchHeader-resultCount")
RESULT_CARD = ("div", "l-searchResult is-list")
PRICE_LINK = ("a", "propertyCard-priceLink propertyCard-salePrice")
DESCRIPTION = ("div", "STw8udCxUaBUMfOOZu0iL _3nPVwR0HZYQah5tkVJHFh5")

# The marker for the script containing the listing's JSON, the prefix that precedes that JSON, and
# the marker for a removed listing.
MODEL_MARKER = "PAGE_MODEL ="
MODEL_ASSIGNMENT = "PAGE_MODEL = "
GONE_MARKER = '"status":404'

# Regex for the listing id in a URL.
LISTING_ID = "[0-9]{7,15}"

# The listing's key in the embedded JSON, and the schema of the parsed fields. Numbers are read as
# strings, or as VARIANT where JSON null, a missing key and a numeric string must be distinguished.
MODEL_KEY = "propertyData"
MODEL_COLUMNS = """
    address struct<displayAddress string, outcode string, incode string>,
    bathrooms string,
    bedrooms variant,
    customer struct<companyName string>,
    infoReelItems array<struct<type string, primaryText string>>,
    listingHistory struct<listingUpdateReason string>,
    livingCosts struct<annualGroundRent string, annualServiceCharge string>,
    nearestStations array<struct<name string, distance variant>>,
    prices struct<primaryPrice string>,
    sizings array<struct<unit string, minimumSize string>>,
    tenure struct<tenureType string, yearsRemainingOnLease string>
"""
