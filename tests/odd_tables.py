"""Small input tables covering data quality edge cases. All data, including malformed text, is synthetic."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta

from rooftop.functions.dashboard import DISPLAY_NUMERIC_COLUMNS, DISPLAY_TEXT_COLUMNS
from rooftop.schema import EXTERNAL_NAMES
from tests.support import make_raw_listing

START = datetime(2024, 12, 1, tzinfo=UTC)

CITIES = [
    "Rabat",
    " rabat ",
    "RABAT",
    "Rabat Vallon",
    "Fès",
    "Fès",
    "FÈS",
    "",
    "تلة",
    "😀",
    "ｚ",
]
REQUESTED_CITIES = [*CITIES, "casa", "a", "Ra%", "Tanger.*", "Nowhere", None]
TYPES = [
    "maisons",
    "villa & riad",
    "villa&riad",
    "Appartements",
    "studios",
    "duplex",
    "fermes",
    "",
]
TITLES = [
    "Vue MER, piscine",
    'Dit "le palais"',
    "100% équipée\n(urgent)",
    "a\\b\t",
    "",
    " ",
    "شقة 🏠",
]
OVERFLOWING_NUMBER = "9" * 400
PRICES = [
    "0 DH",
    "1.200 DH",
    "-5",
    "1,5",
    "1.200.000",
    "Prix",
    "",
    ".",
    "5.",
    ".5",
    OVERFLOWING_NUMBER,
    None,
]
ROOMS = [
    "2.5",
    " 3 ",
    "3.0",
    "0",
    "-1",
    "+2",
    "-0",
    "7+",
    "nan",
    "1e1",
    "3f",
    "٣",
    "2\n",
    "",
    None,
]
AREAS = [
    "85.5 m²",
    "120m²",
    "1 200 m²",
    "0 m²",
    "-30 m²",
    " 90 ",
    -(2**31),
    2**31 - 1,
    2**31,
    None,
]
NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 1e300]
WORDS = [
    "mer VUE",
    "100%",
    "ÉQUIPÉE",
    "2.5",
    "000 rabat",
    "(urgent)",
    "v.e",
    '"le',
    "🏠",
]
SEARCHES = ["", "  ", *WORDS]
SORTS = [None, "url", *DISPLAY_TEXT_COLUMNS, *DISPLAY_NUMERIC_COLUMNS]


def generate_edge_case_tables(seed=7):
    """Generate random input rows with edge cases, keyed by table name."""
    rng = random.Random(seed)

    def choose_value(default, alternatives, default_probability=0.85):
        return (
            default if rng.random() < default_probability else rng.choice(alternatives)
        )

    def make_segment(cities):
        return choose_value("Casablanca", cities, 0.5), choose_value(
            "appartements", [*TYPES, None], 0.5
        )

    def make_listing():
        city, ptype = make_segment([*CITIES, None])
        area = rng.randrange(40, 141, 5)
        deal = choose_value("vendre", ["louer", "louer", "Louer"], 0.5)
        price = area * rng.randint(4, 6) * (2000 if deal == "vendre" else 10)
        return make_raw_listing(
            choose_value(2**40 + rng.randrange(300), [2**40]),
            title=choose_value(rng.choice(TITLES), [None], 0.97),
            price=choose_value(f"{price:,} DH", PRICES),
            city=city,
            district=choose_value(rng.choice(["Centre", "Port", ""]), [None], 0.97),
            bedrooms=choose_value(1 + area // 40, ROOMS),
            bathrooms=choose_value(rng.randint(1, 3), ROOMS, 0.95),
            area=choose_value(f"{area} m²", AREAS, 0.92),
            deal=deal,
            ptype=ptype,
        )

    def make_valuation_request():
        features = (
            rng.randrange(80, 280) / 2,
            float(rng.randint(1, 5)),
            rng.randint(2, 6) / 2,
        )
        return *make_segment(REQUESTED_CITIES), *(
            choose_value(value, NUMBERS, 0.9) for value in features
        )

    def make_price_limit():
        return choose_value(
            float(rng.choice([4000, 5000, 400_000, 800_000, 1_200_000])), NUMBERS, 0.6
        )

    def make_buyer_brief():
        bedrooms = choose_value(rng.randint(0, 5), [None, -1, 2**31 - 1, -(2**31)])
        return make_segment(REQUESTED_CITIES)[0], make_price_limit(), bedrooms

    def make_filters():
        city, ptype = (
            choose_value(label, [None, ""], 0.6)
            for label in make_segment(REQUESTED_CITIES)
        )
        return (
            city,
            ptype,
            choose_value(None, [make_price_limit()], 0.4),
            make_price_limit(),
        )

    def make_page_number():
        return choose_value(rng.randint(0, 2), [None, -1, 9, 2**31 - 1], 0.7)

    def make_dashboard_view():
        search = choose_value(None, SEARCHES, 0.4)
        return (
            *make_filters(),
            search,
            rng.choice(SORTS),
            rng.choice([None, True, False]),
            make_page_number(),
        )

    def make_timestamp():
        return START + timedelta(
            hours=12 * rng.randrange(8), microseconds=rng.choice([0, -1])
        )

    def shuffle_with_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), len(rows) + len(rows) // 5
        )

    def make_request_log(make_request):
        return shuffle_with_duplicates(
            [(i, make_timestamp(), *make_request()) for i in range(120)]
        )

    def make_csv_content():
        columns = rng.sample(list(EXTERNAL_NAMES), len(EXTERNAL_NAMES))
        rows = [EXTERNAL_NAMES, *(make_listing() for _ in range(10))]
        buffer = io.StringIO()
        csv.writer(buffer).writerows(
            [row[column] for column in columns] for row in rows
        )
        return buffer.getvalue()

    feed = [
        {"feed_id": i, "scraped_at": make_timestamp(), **make_listing()}
        for i in range(200)
    ]
    return {
        "listings_raw": shuffle_with_duplicates([make_listing() for _ in range(600)]),
        "listing_feed": shuffle_with_duplicates(feed),
        "listing_files": [(i, f"{i}.csv", make_csv_content()) for i in range(3)],
        "valuation_requests": make_request_log(make_valuation_request),
        "recommendation_requests": make_request_log(make_buyer_brief),
        "filter_requests": make_request_log(
            lambda: (*make_filters(), make_page_number())
        ),
        "query_points": [(i, *make_valuation_request()) for i in range(40)],
        "buyer_briefs": [(i, *make_buyer_brief()) for i in range(30)],
        "dashboard_views": [(i, *make_dashboard_view()) for i in range(120)],
    }
