"""Reference implementations of the acquisition queries, from result page parsing to raw zone ingestion."""

import json
import math
import re
from itertools import pairwise

from tests.brute_force.terms import (
    WHITESPACE,
    Row,
    canonical,
    digits,
    field,
    first_by,
    group_by,
    parse_page_counter,
    plain,
    filter_valid_paths,
)


def extract_listings(data):
    return [item.only("page_id pos nom adresse tel description") for item in data.shown]


def extract_page_counts(data):
    for page in data.result_pages:
        counter = parse_page_counter(page.html)
        numbers = re.findall("[0-9]+", (counter or "").split("\n")[-1])
        yield Row(
            page_id=page.page_id,
            has_counter=counter is not None,
            n_pages=int(numbers[-1]) if numbers else 1,
        )


def expand_page_urls(data):
    page_counts = {row.page_id: row.n_pages for row in extract_page_counts(data)}
    fetched = group_by(
        sorted(data.result_pages, key=lambda page: page.fetched_at),
        "activity area page_no",
    )
    for activity in {page.activity for page in data.result_pages}:
        for area in {page.area for page in data.result_pages}:
            first_pages = fetched[activity, area, 1]
            for page_no in range(
                1, 1 + (page_counts[first_pages[-1].page_id] if first_pages else 1)
            ):
                url = f"https://annuaire.example/recherche?quoiqui={activity}&ou={area}"
                yield Row(
                    activity=activity,
                    area=area,
                    page_no=page_no,
                    url=url if page_no == 1 else f"{url}&page={page_no}",
                    fetched=bool(fetched[activity, area, page_no]),
                )


def pages_to_refetch(data):
    page_ids_with_items = {item.page_id for item in data.shown}

    def detect_fault(page):
        if not (page.html or "").strip(WHITESPACE):
            return "empty"
        if (
            page.page_id not in page_ids_with_items
            and parse_page_counter(page.html) is None
        ):
            return "no_result_page"
        return None if "</html" in page.html.lower() else "cut_off"

    sorted_pages = sorted(data.result_pages, key=lambda page: page.fetched_at)
    pages = [Row(page, crawl_date=page.fetched_at.date()) for page in sorted_pages]
    key = "crawl_date activity area page_no"
    for fetches in group_by(pages, key).values():
        if all(map(detect_fault, fetches)):
            yield fetches[-1].only(
                key, n_fetches=len(fetches), fault=detect_fault(fetches[-1])
            )


def listing_churn(data):
    for (activity, area), items in group_by(data.shown, "activity area").items():
        crawls = {
            day: {item.file_key: (item.tel, item.description) for item in crawl}
            for day, crawl in group_by(items, "ingest_date").items()
        }
        for previous_date, crawl_date in pairwise(sorted(crawls)):
            before = crawls[previous_date]
            after = crawls[crawl_date]
            for key in before | after:
                if key in before and key in after:
                    change = "same" if before[key] == after[key] else "changed"
                else:
                    change = "appeared" if key in after else "vanished"
                dates = {"crawl_date": crawl_date, "previous_date": previous_date}
                yield Row(
                    dates, activity=activity, area=area, file_key=key, change=change
                )


def validate_matches(data):
    for item in data.shown:
        rule = _match_rule(data, item)
        match_result = {"match_rule": rule, "matched": rule in ("phone", "name")}
        yield item.only(
            "page_id pos", place_id=data.first_candidate(item), **match_result
        )


def recoverable_matches(data):
    def find_recovery_rule(item, document):
        phone_suffix = digits(document.get("internationalPhoneNumber"))[-8:]
        if _agreement(item, document):
            return "later_candidate"
        if len(phone_suffix) == 8 and any(
            digits(phone).endswith(phone_suffix) for phone in item.tel or []
        ):
            return "phone_ending"
        return (
            _names_agree(
                canonical(item.nom), canonical(field(document, "displayName.text"))
            )
            and "accents"
        )

    for item in (
        item for item in data.shown if _match_rule(data, item) not in ("phone", "name")
    ):
        for rank, place_id in enumerate(data.answers.get(item.search_text, []), 1):
            if rule := find_recovery_rule(item, data.documents.get(place_id, {})):
                yield item.only(
                    "page_id pos", place_id=place_id, candidate_rank=rank, remedy=rule
                )
                break


def link_and_land(data):
    existing_paths = {file.file_path for file in data.listing_files + data.place_files}
    for item in first_by(reversed(data.shown), "ingest_date file_key").values():
        payloads = [
            ("page_jaune", data.listing_files, item.only("nom adresse tel description"))
        ]
        if _match_rule(data, item) in ("phone", "name"):
            payloads.append(
                (
                    "API_google",
                    data.place_files,
                    data.documents[data.first_candidate(item)],
                )
            )
        for source, files, body in payloads:
            path = _path(source, item)
            if path not in existing_paths:
                files.append(Row(file_path=path, body=json.dumps(body)))
                output_columns = "ingest_date file_key nom adresse description"
                yield item.only(
                    output_columns, source=source, google_place_id=body.get("name")
                )


def stream_land_listings(data):
    for items in group_by(data.shown, "ingest_date file_key").values():
        yield items[-1].only(
            "ingest_date file_key nom adresse tel description page_id",
            n_seen=len(items),
        )


def pending_landings(data):
    for source, files in (
        ("page_jaune", data.listing_files),
        ("API_google", data.place_files),
    ):
        files_by_key = group_by(filter_valid_paths(files, source), "file_key")
        for item in first_by(data.shown, "ingest_date file_key").values():
            dates = [file.ingest_date for file in files_by_key[item.file_key]]
            if item.ingest_date not in dates:
                last_date = max(
                    (day for day in dates if day < item.ingest_date), default=None
                )
                yield item.only(
                    "ingest_date file_key",
                    source=source,
                    file_path=_path(source, item),
                    last_landed=last_date,
                )


def acquisition_funnel(data):
    pages = [
        Row(page, ingest_date=page.fetched_at.date()) for page in data.result_pages
    ]
    items_by_crawl = group_by(data.shown, "ingest_date activity area")
    listings, snapshots = (
        first_by(records, "ingest_date file_key")
        for records in (data.listings, data.snapshots)
    )
    stored_place_ids = {row.google_place_id for row in data.etab}
    for (day, activity, area), crawl_pages in group_by(
        pages, "ingest_date activity area"
    ).items():
        items = items_by_crawl[day, activity, area]
        keys = {(day, item.file_key) for item in items}
        yield Row(
            crawl_date=day,
            activity=activity,
            area=area,
            n_pages=len(crawl_pages),
            n_items=len(items),
            n_keys=len(keys),
            n_with_candidate=len(
                {
                    item.file_key
                    for item in items
                    if data.first_candidate(item) is not None
                }
            ),
            n_listed=len(keys & listings.keys()),
            n_placed=len(keys & snapshots.keys()),
            n_stored=sum(
                snapshots[key].google_place_id in stored_place_ids
                for key in keys & snapshots.keys()
            ),
        )


def budget_pending_lookups(data):
    existing_paths = {file.file_path for file in data.place_files}
    total = 0
    for item in first_by(data.shown, "ingest_date file_key").values():
        if _path("API_google", item) not in existing_paths:
            cost = (
                1
                if item.search_text in data.answers
                and data.first_candidate(item) is None
                else 2
            )
            total += cost
            window = math.ceil(total / 4000)
            yield item.only(
                "ingest_date file_key",
                cost=cost,
                requests_so_far=total,
                quota_window=window,
            )


def _path(source, item):
    return f"raw/{source}/{item.ingest_date}/{item.file_key}.json"


def _match_rule(data, item):
    place_id = data.first_candidate(item)
    if place_id is None:
        return "no_candidate"
    if place_id not in data.documents:
        return "no_document"
    return _agreement(item, data.documents[place_id]) or "none"


def _agreement(item, document):
    phone = digits(document.get("internationalPhoneNumber"))
    if phone and phone in map(digits, item.tel or []):
        return "phone"
    return _names_agree(item.nom, field(document, "displayName.text")) and "name"


def _names_agree(*names):
    shorter, longer = sorted(map(plain, names), key=len)
    return shorter != "" and shorter in longer
