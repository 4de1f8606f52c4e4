"""Plain-Python reference implementations of the directory's definitions, and an in-memory view of its tables."""

import hashlib
import hmac
import json
import re
import unicodedata
from collections import defaultdict
from datetime import date
from functools import cached_property
from html.parser import HTMLParser
from itertools import groupby
from xml.etree.ElementTree import Element, SubElement

import pyarrow.parquet as pq

FLAGS = (
    "allows_dogs delivery good_for_children good_for_groups good_for_watching_sports outdoor_seating reservable"
    " restroom serves_vegetarian_food serves_brunch serves_breakfast serves_dinner serves_lunch"
).split()
TIME_FIELDS = [
    f"{end}_{unit}" for end in ("open", "close") for unit in ("day", "hour", "minute")
]
# Python treats four separator characters as whitespace that Unicode does not.
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


class Row(dict):
    """A dict that also supports attribute access."""

    __getattr__ = dict.__getitem__

    def only(self, columns, **extra):
        return Row(
            {
                name: self[name]
                for name in (columns.split() if isinstance(columns, str) else columns)
            },
            **extra,
        )

    def key(self, columns):
        return tuple(self.only(columns).values())


def group_by(rows, columns):
    """Group rows by `columns`, preserving order. Keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for row in rows:
        key = row.key(columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def first_by(rows, columns):
    return {key: group[0] for key, group in group_by(rows, columns).items()}


def canonical(text):
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFKD", text or "")
        if not unicodedata.combining(c)
    )
    return re.sub(f"[{WHITESPACE}]+", " ", unaccented.lower()).strip(" ")


def review_key(author, text, secret="fixture-salt"):
    return hmac.new(
        secret.encode(),
        f"{canonical(author)}|{canonical(text)}".encode(),
        hashlib.sha256,
    ).hexdigest()


def words(*texts):
    return [
        "".join(run)
        for text in texts
        for is_word, run in groupby(canonical(text), str.isalpha)
        if is_word
    ]


def slug(text):
    return "".join(
        c if c.isalnum() or c in "_-" else "_"
        for c in unicodedata.normalize("NFD", text)
        if c.isascii()
    )


def plain(name):
    chars = (
        c
        for c in (name or "").lower()
        if unicodedata.category(c)[0] in "LN" or c in f"_{WHITESPACE}"
    )
    return "".join(chars).strip(WHITESPACE)


def digits(phone):
    return "".join(c for c in phone or "" if c in "0123456789")


def jaccard(left, right):
    return len(left & right) / len(left | right) if left and right else 0


def edit_distance(left, right):
    prev_row = range(len(right) + 1)
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
        prev_row = row
    return prev_row[-1]


def parse_json_object(body):
    try:
        value = json.loads(body or "", parse_int=float)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def field(value, path):
    for name in path.split("."):
        value = (value or {}).get(name)
    return value


class HtmlTree(HTMLParser):
    """Parses HTML into an element tree in which each text node is a separate element."""

    def __init__(self, html):
        super().__init__()
        self.root = Element("page")
        self.path = [self.root]
        # Match browser behavior: drop an unterminated comment or tag, but keep a lone "<" as text.
        self.feed(
            re.sub(r"<!--(?!.*-->).*|<[/!a-zA-Z][^>]*\Z", "", html or "", flags=re.S)
        )
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        while (
            any(element.tag == tag for element in self.path)
            and self.path.pop().tag != tag
        ):
            pass

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "text").text = data


def text_of(element):
    return "".join(element.itertext()).strip(WHITESPACE)


def parse_page_items(html):
    def find_by_class(parent, name):
        return [
            element
            for element in parent.iterfind(".//*")
            if name in element.get("class", "").split()
        ]

    for section in HtmlTree(html).root.findall(".//section[@id='listResults']")[:1]:
        for item in (
            element for element in find_by_class(section, "bi") if element.tag == "li"
        ):
            names = item.findall(".//h3")
            addresses = find_by_class(item, "bi-address")
            spans = {
                span
                for contact in find_by_class(item, "number-contact")
                for span in contact.iterfind(".//span")
            }
            if names and addresses:
                yield Row(
                    nom=text_of(names[0]),
                    adresse=text_of(addresses[0])
                    .split("Voir le plan")[0]
                    .strip(WHITESPACE),
                    tel=[
                        text_of(span)
                        for span in item.iter()
                        if span in spans and text_of(span)
                    ]
                    or None,
                    description=next(
                        map(text_of, find_by_class(item, "bi-description")), None
                    ),
                )


def parse_page_counter(html):
    return next(
        map(text_of, HtmlTree(html).root.findall(".//span[@id='SEL-compteur']")), None
    )


def filter_valid_paths(files, source):
    """Return the files with a valid raw path for `source`, latest ingest date first."""
    valid = []
    for file in files:
        if match := re.fullmatch(
            rf"raw/{source}/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/([^/]+)\.json",
            file.file_path,
        ):
            try:
                day = date.fromisoformat(match[1])
            except ValueError:
                continue
            valid.append(
                Row(
                    file,
                    source=source,
                    ingest_date=day,
                    file_key=match[2],
                    doc=parse_json_object(file.body),
                )
            )
    return sorted(
        valid, key=lambda file: (-file.ingest_date.toordinal(), file.file_key)
    )


def parse_snapshot(file):
    def parse_price(bound):
        units = field(file.doc, f"priceRange.{bound}Price.units")
        return (
            float(units) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", units or "") else None
        )

    def parse_time_field(period, name):
        number = field(period, name.replace("_", "."))
        return None if number is None else int(number)

    def parse_review(element):
        author = field(element, "authorAttribution.displayName")
        text = field(element, "originalText.text")
        return Row(
            original_language_code=field(element, "originalText.languageCode"),
            original_text=text,
            publish_time=field(element, "publishTime"),
            rating=field(element, "rating"),
            relative_publish_time_description=field(
                element, "relativePublishTimeDescription"
            ),
            author=review_key(author, text),
        ), (author, text)

    json_paths = {
        "nom": "displayName.text",
        "international_phone_number": "internationalPhoneNumber",
        "adresse": "formattedAddress",
        "website_uri": "websiteUri",
        "latitude": "location.latitude",
        "longitude": "location.longitude",
        "rating": "rating",
        "price_level": "priceLevel",
        "editorial_summary_text": "editorialSummary.text",
        "google_place_id": "name",
    }
    columns = Row({name: field(file.doc, path) for name, path in json_paths.items()})
    reviews = [parse_review(element) for element in file.doc.get("reviews") or []]
    periods = field(file.doc, "regularOpeningHours.periods") or []
    return Row(
        file,
        google_place_id=columns.google_place_id,
        columns=Row(
            columns, start_price=parse_price("start"), end_price=parse_price("end")
        ),
        flags={
            flag: file.doc.get(re.sub("_(.)", lambda match: match[1].upper(), flag))
            for flag in FLAGS
        },
        reviews=[stored for stored, _ in reviews],
        clear_reviews=[plaintext for _, plaintext in reviews],
        periods=[
            Row({name: parse_time_field(period, name) for name in TIME_FIELDS})
            for period in periods
        ],
    )


class Directory:
    """Exposes a folder's Parquet tables as lazily loaded lists of rows, along with views derived from them."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, table):
        rows = [
            Row(row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]
        setattr(self, table, sorted(rows, key=lambda row: next(iter(row.values()))))
        return getattr(self, table)

    @cached_property
    def shown(self):
        """Items parsed from all result pages, ordered by page and position."""
        return [
            Row(
                item,
                **page.only("page_id activity area"),
                pos=pos,
                ingest_date=page.fetched_at.date(),
                file_key=f"{slug(item.nom)}_-_{slug(item.adresse)}-_-{page.activity}",
                search_text=f"{item.nom} {item.adresse}",
            )
            for page in self.result_pages
            for pos, item in enumerate(parse_page_items(page.html), 1)
        ]

    @cached_property
    def listings(self):
        fields = ("nom", "adresse", "tel", "description")
        files = filter_valid_paths(self.listing_files, "page_jaune")
        parsed = [
            Row(file, **{name: file.doc.get(name) for name in fields}) for file in files
        ]
        return [
            listing for listing in parsed if None not in (listing.nom, listing.adresse)
        ]

    @cached_property
    def snapshots(self):
        files = filter_valid_paths(self.place_files, "API_google")
        return [
            parse_snapshot(file) for file in files if file.doc.get("name") is not None
        ]

    @cached_property
    def sightings(self):
        """Reviews from all snapshots, latest snapshot first."""
        return [
            Row(
                review,
                **snapshot.only("file_path ingest_date google_place_id"),
                pos=pos,
            )
            for snapshot in self.snapshots
            for pos, review in enumerate(snapshot.reviews, 1)
        ]

    @cached_property
    def answers(self):
        searches = sorted(self.place_searches, key=lambda call: call.requested_at)
        return {
            call.search_text: call.candidates or []
            for call in searches
            if call.http_status == 200
        }

    @cached_property
    def documents(self):
        details = sorted(self.place_details, key=lambda call: call.requested_at)
        parsed = [
            (call.place_id, parse_json_object(call.body))
            for call in details
            if call.http_status == 200
        ]
        return {
            place_id: document
            for place_id, document in parsed
            if document.get("name") is not None
        }

    @cached_property
    def erase_requests(self):
        calls = first_by(self.service_calls, "call_id").values()
        valid_calls = [
            call
            for call in calls
            if call.route == "erase" and None not in (call.author, call.review_text)
        ]
        return [
            Row(call, review_key=review_key(call.author, call.review_text))
            for call in valid_calls
        ]

    def requested(self):
        return group_by(self.erase_requests, "review_key")

    def blocked(self):
        return {row.review_key: row.created_at for row in self.tombstone}

    def first_candidate(self, item):
        return next(iter(self.answers.get(item.search_text, [])), None)

    def remaining_reviews(self):
        tombstones = self.blocked()
        deduplicated = first_by(self.reviews, "id_etab author publish_time").values()
        return [review for review in deduplicated if review.author not in tombstones]
