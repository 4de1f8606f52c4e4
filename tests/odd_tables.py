"""Edge-case tables for the business directory. All data is synthetic, including the deliberately malformed text."""

import math

from ardoise.schemas import FLAGS
from tests.brute_force.terms import review_key
from tests.made_up import (
    make_api_call,
    day,
    make_place_details,
    make_place_json,
    make_erase_call,
    hours,
    item,
    listing,
    page,
    period,
    make_raw_file,
    results,
    review,
    search,
    make_snapshot,
)

_STREET = "1 rue Haute 37000 Tours"
_PONT = "Cafe_du_Pont_-_1_rue_Haute_37000_Tours-_-bar"
_REVIEW_TEXT = "Très bon café, terrasse calme et service attentif du matin au soir !"
_TIME = "2024-05-01T10:00:00Z"
_MALFORMED_BODIES = [
    None,
    "",
    "  \n",
    "null",
    "12",
    "<html>Service unavailable</html>",
    '{"name": "places/cut", "nom": "a", "adresse": "b", "rating": 4.',
    '{"name": "places/two", "nom": "a", "adresse": "b"}{}',
    '{"name": "places/two", "nom": "a", "adresse": "b"}, {}',
    '{"name": "places/tail", "nom": "a", "adresse": "b"} and more',
    '[{"name": "places/array", "nom": "a", "adresse": "b"}]',
    "{'name': 'places/quotes', 'nom': 'a', 'adresse': 'b'}",
    '{"name": null, "nom": "a"}',
    '{"error": {"code": 429}}',
    "{}",
]


def _make_malformed_files(source: str) -> list[dict]:
    body = '{"name": "places/stray", "nom": "a", "adresse": "b"}'
    suffixes = [
        "2025-02-30/a.json",
        "2025-1-1/a.json",
        "tmp3/a.json",
        "2025-01-01/.json",
        "2025-01-01/a/b.json",
    ]
    paths = [
        f"raw/{source}/{suffix}"
        for suffix in [*suffixes, "2025-01-01/a.json.tmp", "2025-01-01/a.json\n"]
    ]
    return [
        *(
            make_raw_file(source, f"broken{i}", 2, body)
            for i, body in enumerate(_MALFORMED_BODIES)
        ),
        *(
            {"file_path": path, "landed_at": day(3), "body": body}
            for path in [*paths, f"old/{paths[0]}"]
        ),
    ]


def _make_result_pages() -> list[dict]:
    pont = item(
        " Café du Pont ",
        _STREET,
        "02 00 00 00 01",
        " ",
        "+33 2 00 00 00 01",
        description="Vins &amp; plus",
    )
    nested = item("Hall").replace(
        "</li>", f"<ul>{item('Stand', 'Allée 2', '09')}</ul></li>"
    )
    hidden = (
        f"<!-- {item('Comment')} --><script>document.write('{item('Script')}')</script>"
    )
    uppercase_tags = (
        "<LI CLASS=bi><H3>A<br>B&nbsp;</H3><P class='x bi-address'>a &lt; b</P></LI>"
    )
    invalid_items = '<li class="bi-ad"><h3>Ad</h3><p class="bi-address">x</p></li><li class="bi"><h3>No address</h3></li>'
    return [
        page(
            results(
                pont,
                item("#Bar", _STREET, "n/a"),
                item("Bœuf ﬁn", ""),
                counter="12 results\nPage 1 / 3",
            )
        ),
        page(
            results(
                item("Cafe du Pont", description=""), nested, hidden, invalid_items
            ),
            page_no=2,
        ),
        page(
            results(
                uppercase_tags,
                item("", ""),
                item("Second choice"),
                counter="Page 0 / 0",
            ),
            area="75001",
        ),
        page(
            results(
                pont,
                item("#Bar", _STREET, "02"),
                item("Nouveau"),
                counter="2\nno digits",
            )
            + results(pont),
            8,
        ),
        page(
            results(
                item("Nouveau"), item("Cut off", description="Half a te")
            ).partition("a te")[0],
            15,
        ),
        page(
            results(item("Cut in a tag")).partition("number-contact")[0],
            15,
            activity="crêperie & thé",
        ),
        page(None, 12),
        page(f"<html>{results()}</HTML>", 12.5),
        page("<p>Please wait</p>", 22.5, page_no=7),
        page("", 22, page_no=7),
        page("<p>Please wait</p><!-- never closed", area="01000"),
    ]


def _make_place_searches() -> list[dict]:
    quota_period_boundary = day(31)
    return [
        search(f"Café du Pont {_STREET}", ["wrong"]),
        search(f"Café du Pont {_STREET}", ["pont", "bar", "pont", None, "unknown"]),
        search(f"Café du Pont {_STREET}", None, day(2), status=500),
        search(f"Cafe du Pont {_STREET}", ["pont"], quota_period_boundary),
        search(f"#Bar {_STREET}", ["bar"], day(31, microseconds=1)),
        search(f"#Bar {_STREET}", ["bar"], day(61, microseconds=1), account=None),
        search(f"#Bar {_STREET}", ["bar"], day(91, microseconds=2), account="no row"),
        search(f"Second choice {_STREET}", ["bar", "second"], account="full"),
        search(f"Hall {_STREET}", [None, "pont"], day(-40), account="full"),
        search(f"Nouveau {_STREET}", ["broken"], day(45), account="full"),
        search("Stand Allée 2", [], account="over"),
        search(" ", ["nameless"], account="no start"),
        *(
            search("again", None, day(17 * attempt), status=None, account="for years")
            for attempt in range(30)
        ),
    ]


def _make_place_details_rows() -> list[dict]:
    updated_fields = {
        "internationalPhoneNumber": "+33 200000001",
        "reviews": [review("Noé", "Frais")],
        "types": ["cafe"],
    }
    return [
        make_place_details("pont", make_place_json("pont", "Old name")),
        make_place_details(
            "pont",
            make_place_json("pont", "Le Café du Pont !", **updated_fields),
            day(31),
        ),
        make_place_details("pont", '{"name": "places/po', day(32)),
        make_place_details(
            "pont", make_place_json("pont", "Failed"), day(33), status=None
        ),
        make_place_details(
            "bar",
            make_place_json("barbecue", "Barbecue", internationalPhoneNumber="-"),
            account="full",
        ),
        make_place_details("broken", "null", account=None),
        make_place_details("nameless", make_place_json("nameless"), account="no count"),
        make_place_details(
            "second", make_place_json("second", "Second choice"), account="no start"
        ),
    ]


def _make_snapshots() -> list[dict]:
    reviews = [
        review("Élodie  MARTIN", _REVIEW_TEXT, stars=5),
        review("elodie martin", _REVIEW_TEXT.upper(), stars=1),
        review("Zoé", None, time=None, stars=None),
        review("Un visiteur", "Bien"),
        review("Blocked", "Gone"),
        None,
        {},
    ]
    edited_reviews = [
        review("Élodie Martin", _REVIEW_TEXT, stars=3),
        review("Élodie Martin", "Finalement non", stars=9),
    ]
    prices = {"startPrice": {"units": "12.5"}, "endPrice": {"units": "12,50"}}
    opening_hours = hours(
        (5, 22, 0, 6, 2, 0), (5, 22, 0, 6, 2, 0), (0, 0, 0), (1, 25, 0, 1, 26, 0)
    )
    unicode_reviews = [
        review("山田", "とてもおいしいです。ありがとう"),
        review("ΟΔΥΣΣΕΥΣ", "Straße ﬁn m² 😀\x1c"),
    ]
    return [
        make_snapshot(
            _PONT,
            1,
            "pont",
            "Café du Pont",
            reviews=reviews,
            rating=4.3,
            regularOpeningHours=opening_hours,
        ),
        make_snapshot(
            _PONT,
            2,
            "pont",
            "Pont",
            24,
            reviews=edited_reviews,
            delivery=False,
            regularOpeningHours=hours((1, 9, 0)),
        ),
        make_snapshot(
            _PONT,
            3,
            "pont",
            "Café du Pont",
            25,
            rating=4.3,
            reviews=[],
            regularOpeningHours=hours(),
        ),
        make_snapshot(
            "_Bar",
            1,
            "new",
            "First",
            allowsDogs=True,
            reviews=reviews[2:],
            priceRange=prices,
            Name="Other",
        ),
        make_snapshot(
            "_Bar",
            2,
            "other",
            "😀" * 255,
            500,
            location={"latitude": 91.5},
            big=12345678901234567890.5,
        ),
        make_snapshot(
            "Le_json_bar.json",
            2,
            "new",
            "Second",
            priceRange=prices,
            regularOpeningHours={"periods": [None]},
        ),
        make_snapshot(
            "a b%20=é",
            2,
            "new",
            "Third",
            reviews=unicode_reviews,
            regularOpeningHours=opening_hours,
            websiteUri=None,
        ),
        make_snapshot("long", 1, "long", "x" * 256, restroom=True),
        make_snapshot(
            "long review",
            1,
            "twice",
            "Twice",
            reviews=[review("Léa", "Long", time="9" * 51)],
            delivery=True,
        ),
        make_snapshot("closed", 1, "closed", "Open", businessStatus="OPERATIONAL"),
        make_snapshot(
            "closed", 2, "closed", "Closed", businessStatus="CLOSED_PERMANENTLY"
        ),
        make_snapshot("reopened", 1, "reopened", businessStatus="CLOSED_PERMANENTLY"),
        make_snapshot("reopened", 9, "reopened", reviews=[review("Blocked", "Gone")]),
        make_raw_file(
            "API_google",
            "empty name",
            4,
            '{"name": "", "reviews": null, "location": null}',
        ),
    ]


def _make_listings() -> list[dict]:
    return [
        listing(
            _PONT,
            1,
            "Café du Pont",
            _STREET,
            description="Old",
            tel=["02 00 00 00 01", "02 00 00 00 01"],
        ),
        listing(
            _PONT,
            2,
            "Café du Pont",
            _STREET,
            description='Said "new"\n',
            tel=["+33 2 00 00 00 01", None],
        ),
        listing(
            _PONT,
            3,
            "Café du Pont",
            _STREET,
            tel=["+33 2 00 00 00 01", "1"],
            extra={"a": None},
        ),
        listing("_Bar", 9, "#Bar", description="From later", tel=[]),
        listing(
            "Le_json_bar.json",
            1,
            "CAFE DU PONT",
            "1, rue Haute 37000 Tours",
            description="Kept",
            tel=["n/a"],
        ),
        listing(
            "chain",
            1,
            "Le grand barbecue du port",
            "137000 then 37000",
            tel=["02-00-00-00-01"],
        ),
        listing("blank", 1, "", ""),
        listing("no address", 1, "Bar", None),
        *(listing(f"switchboard{i}", 1, "?", tel=["08 00"]) for i in range(11)),
        *(listing(f"owner{i}", 1, "b", "75001", tel=["07 00"]) for i in range(10)),
    ]


def _make_establishments() -> list[dict]:
    def make_location(
        metres_north: float, latitude: float = 47.0, longitude: float = 0.7
    ) -> dict:
        return {
            "latitude": latitude + math.degrees(metres_north / 6_371_000),
            "longitude": longitude,
        }

    pont = {
        "nom": "Café du Pont",
        "adresse": _STREET,
        "international_phone_number": "+33 2 00 00 00 01",
    }
    descriptions = {
        "description": "Vins, fromages et crêpes",
        "editorial_summary_text": "Crêpes ﬁnes delivery",
    }
    rows = [
        {
            **pont,
            **descriptions,
            **make_location(0),
            "google_place_id": "places/pont",
            "rating": 4.0,
            "price_level": "LOW",
        },
        {
            "google_place_id": "places/twice",
            "nom": "Barbecue",
            "adresse": "37000",
            "rating": math.nan,
            **make_location(0),
        },
        {
            "google_place_id": "places/twice",
            "website_uri": "a.example",
            "description": "  ",
            **make_location(150),
        },
        {
            "website_uri": "a.example",
            "international_phone_number": "(1) 2",
            "rating": 2.0,
            **descriptions,
            **make_location(190),
        },
        {
            "google_place_id": "places/closed",
            "international_phone_number": "12",
            "nom": "😀" * 255,
            **make_location(380),
        },
        {
            "google_place_id": "places/reopened",
            "description": "Stays",
            "start_price": math.inf,
            **make_location(700),
        },
        {
            "google_place_id": "places/bar",
            "nom": "x" * 256,
            "adresse": "37000",
            "rating": 4.0,
            "description": "Vins",
        },
        {},
        {
            "google_place_id": "",
            "website_uri": "",
            "international_phone_number": "-",
            "latitude": math.nan,
        },
        {
            "google_place_id": "",
            "website_uri": "",
            "international_phone_number": "?",
            "rating": 7.0,
            **make_location(0, 95),
        },
        *(
            {
                "international_phone_number": "08 00",
                "price_level": "HIGH",
                **make_location(0, 10),
            }
            for _ in range(8)
        ),
        *(
            {"adresse": "75001", "nom": "ab", **make_location(0, 0, longitude)}
            for longitude in (179.9995, 180, -180, -179.9993)
        ),
        *(
            {"adresse": "750012", "end_price": 9.0, **make_location(-60, 90, longitude)}
            for longitude in (0, 80, 170, -95)
        ),
    ]
    return [
        {"id_etab": row_number * 10 - 20, **row}
        for row_number, row in enumerate(rows, 1)
    ]


def _make_reviews() -> list[dict]:
    def make_review_row(
        id_etab, author, text, time=_TIME, rating=4.0, language="fr"
    ) -> dict:
        content_fields = {
            "original_text": text,
            "original_language_code": language,
            "author": review_key(author, text),
        }
        return {
            "id_etab": id_etab,
            "publish_time": time,
            "rating": rating,
            **content_fields,
        }

    return [
        *(
            make_review_row(id_etab, "Élodie Martin", _REVIEW_TEXT)
            for id_etab in (-10, -10, 0, 10, None, 9000)
        ),
        make_review_row(-10, "Zoé", None, None, None, None),
        make_review_row(-10, "Zoé", None, None, 2.0, None),
        make_review_row(-10, "Blocked", "Gone"),
        make_review_row(
            -10, "Max", "Café calme", "2023-05-31T23:59:59.123456789Z", 1.0, "de"
        ),
        make_review_row(-10, "Max", "Café calme", "2023-06-01", 2.0, "de"),
        make_review_row(
            -10,
            "Ana",
            "とても",
            "2024-02-30T00:00:00Z",
            math.nan,
            "a-much-too-long-code",
        ),
        make_review_row(30, "Max", "Café calme", "yesterday", 5.0),
        make_review_row(50, "Sam", "", rating=0.0),
        {
            "id_etab": 50,
            "author": "A clear name",
            "original_text": "Bon",
            "rating": 3.0,
        },
        *({"id_etab": id_etab} for id_etab in (50, 50, None, 20)),
    ]


def _make_opening_periods() -> list[dict]:
    return [
        *(
            period(-10, *times)
            for times in [(1, 9, 0, 1, 12, 0)] * 2
            + [(1, 12, 0, 1, 14, 0), (1, 10, 0, 1, 11, 0)]
        ),
        *(
            period(-10, *times)
            for times in [
                (6, 22, 0, 0, 2, 0),
                (3, 18, 0, 5, 0, 0),
                (1, 9, 0),
                (1, 9, 0),
            ]
        ),
        *(period(id_etab, 0, 0, 0) for id_etab in (0, 10, None, 9000)),
        *(period(30, *times) for times in [(0, 0, 0, 3, 0, 0), (3, 0, 0, 0, 0, 0)]),
        *(
            period(40, *times)
            for times in [
                (2, 8, 0, 2, 8, 0),
                (2, 8, 0, 2, 25, 0),
                (0, 0, 0, None, 1),
                (),
            ]
        ),
        period(50, 6, 20, 0, 0, 0, 0),
        period(50, 2**31 - 1, 0, 0, -1, 0, 0),
    ]


def _make_api_calls() -> list[dict]:
    pagination_cases = [
        (None, None),
        (0, 2),
        (2, 2),
        (2, 2),
        (25, 5),
        (99, 1),
        (1, 0),
        (-1, 5),
        (0, -1),
        (2**31 - 1,) * 2,
    ]
    saturday_night = 4.99
    sunday_morning = 5.05
    monday_noon = 6.5
    request_days = (saturday_night, sunday_morning, monday_noon, 7.3)
    rows = [
        *(
            make_api_call("list", page_skip=skip, page_limit=limit)
            for skip, limit in [*pagination_cases, (20, 2**31 - 1)]
        ),
        *(
            make_api_call(route, id_etab=requested_id)
            for route in ("detail", "reviews")
            for requested_id in (-10, -10, 0, 60, None, 9000)
        ),
        *(
            make_api_call("hours", day_number, id_etab=requested_id)
            for day_number in request_days
            for requested_id in (-10, 0, 30, 40, 50, None, 9000)
        ),
        make_api_call(None, id_etab=77),
        make_api_call("Erase", author="Max", review_text="Café calme"),
        make_erase_call("ÉLODIE MARTIN ", _REVIEW_TEXT, 9),
        make_erase_call("Elodie Martin", _REVIEW_TEXT, 8),
        make_erase_call(
            "Elodie Martin", _REVIEW_TEXT.replace("calme", "clame").rstrip("!")
        ),
        make_erase_call("Elodie Martin", "Something else entirely"),
        make_erase_call("Blocked", "Gone"),
        make_erase_call("Un visiteur", "Bien"),
        make_erase_call("Zoé", ""),
        make_erase_call("", ""),
        make_erase_call("Max", None),
        make_erase_call(None, "Café calme"),
    ]
    rows_with_ids = [{"call_id": call_id, **row} for call_id, row in enumerate(rows, 1)]
    return rows_with_ids + rows_with_ids[::3]


def _make_search_calls() -> list[dict]:
    texts = [
        None,
        "",
        "42 ?",
        "zzz",
        "gone",
        "CRÊPES  vins",
        "crepes vins",
        "café calme zzz",
        "とても",
        "bon " * 3000,
    ]
    rows = [
        {"call_id": call_id, "received_at": day(1), "query_text": text}
        for call_id, text in enumerate(texts)
    ]
    return rows + rows[::2]


EDGE_CASE_TABLES = {
    "result_pages": _make_result_pages(),
    "place_searches": _make_place_searches(),
    "place_details": _make_place_details_rows(),
    "quota_counters": [
        {"account": "full", "requests_sent": 3998, "last_reset": day(-5)},
        {"account": "over", "requests_sent": 4100, "last_reset": day(1)},
        {"account": "no start", "requests_sent": 4000},
        {"account": "no count", "last_reset": day(0)},
        {"account": "a", "requests_sent": 4000, "last_reset": day(-100)},
        {"account": "idle", "requests_sent": 5, "last_reset": day(0)},
    ],
    "listing_files": _make_listings() + _make_malformed_files("page_jaune"),
    "place_files": _make_snapshots() + _make_malformed_files("API_google"),
    "etab": _make_establishments(),
    "etab_options": [
        {"id_etab": -10, "delivery": True, "restroom": True, "reservable": False},
        {"id_etab": 10, "delivery": False},
        {"id_etab": 20, "delivery": True, "restroom": True},
        {"id_etab": 50, "delivery": True},
        {"id_etab": 60},
        {"id_etab": 9000, **dict.fromkeys(FLAGS, False)},
    ],
    "reviews": _make_reviews(),
    "opening_period": _make_opening_periods(),
    "tombstone": [
        {"review_key": review_key("Blocked", "Gone")},
        {"review_key": review_key("Sam", ""), "created_at": day(-3)},
        {"review_key": "matches nothing", "created_at": day(-2)},
    ],
    "service_calls": _make_api_calls(),
    "search_calls": _make_search_calls(),
}
