"""Reference implementations of the load and the jobs built on it. They mutate the input directory tables."""

import math
from collections import Counter
from statistics import fmean

from tests.brute_force.acquisition import link_and_land
from tests.brute_force.terms import FLAGS, TIME_FIELDS, Row, first_by, group_by

_MAX_LENGTHS = {
    "nom": 255,
    "international_phone_number": 30,
    "price_level": 30,
    "google_place_id": 255,
}
_REVIEW_MAX_LENGTHS = {
    "original_language_code": 10,
    "publish_time": 50,
    "relative_publish_time_description": 100,
}
_REVIEW_KEY = "id_etab author publish_time"
_PERIOD_KEY = ["id_etab", *TIME_FIELDS]


def load_establishments(data):
    return _insert_places(data, data.snapshots, data.listings)


def load_reviews(data):
    return _insert_reviews(data, data.snapshots)


def load_opening_periods(data):
    return _insert_periods(data, data.snapshots)


def incremental_load(data):
    insert_counts = [
        Counter(row.id_etab for row in rows)
        for rows in _load(data, data.snapshots, data.listings)
    ]
    places = first_by(data.etab, "google_place_id")
    for place in (
        places[place_id] for place_id in group_by(data.snapshots, "google_place_id")
    ):
        is_new, *child_counts = (counts[place.id_etab] for counts in insert_counts)
        metrics = dict(zip(("new_options", "new_reviews", "new_periods"), child_counts))
        yield place.only(
            "google_place_id id_etab nom description", is_new=bool(is_new), **metrics
        )


def stream_incremental_load(data):
    return [row.only(row.keys() - {"description"}) for row in incremental_load(data)]


def resume_interrupted_load(data):
    row_counts = {
        table: len(getattr(data, table))
        for table in ("etab", "etab_options", "reviews", "opening_period")
    }
    for (table, rows_before), new_rows in zip(
        row_counts.items(), _load(data, data.snapshots, data.listings)
    ):
        n_first_run = len(new_rows) if table in ("etab", "etab_options") else 0
        insert_counts = {
            "inserted_first": n_first_run,
            "inserted_second": len(new_rows) - n_first_run,
        }
        yield Row(
            insert_counts,
            table_name=table,
            rows_before=rows_before,
            rows_after=len(getattr(data, table)),
        )


def load_counts(data):
    inserted = zip(
        ("etab", "etab_options", "reviews", "opening_period"),
        _load(data, data.snapshots, data.listings),
    )
    counts = {
        "snapshots": len(data.snapshots),
        "listings": len(data.listings),
        "set_aside": len(data.place_files + data.listing_files)
        - len(data.snapshots + data.listings),
        **{f"inserted_{table}": len(rows) for table, rows in inserted},
        "tombstones": len(data.tombstone),
        "establishments": len(data.etab),
    }
    return [Row(metric=metric, n=n) for metric, n in counts.items()]


def first_load(data):
    data.etab, data.etab_options, data.reviews, data.opening_period, data.tombstone = (
        [],
        [],
        [],
        [],
        [],
    )
    _load(data, data.snapshots, data.listings)
    return _summarize_places(data, "id_etab nom adresse rating description has_options")


def backfill_by_date(data):
    data.etab, data.etab_options, data.reviews, data.opening_period = [], [], [], []
    for day, snapshots in sorted(group_by(data.snapshots, "ingest_date").items()):
        listings_to_date = [
            listing for listing in data.listings if listing.ingest_date <= day
        ]
        for place in _load(data, snapshots, listings_to_date)[0]:
            place["first_date"] = day
    return _summarize_places(data, "id_etab first_date nom rating description")


def load_to_database(data):
    def has_valid_lengths(row, max_lengths):
        return all(
            len(row[column] or "") <= max_length
            for column, max_length in max_lengths.items()
        )

    data.etab, data.etab_options, data.reviews, data.opening_period = [], [], [], []
    valid_snapshots = [
        snapshot
        for snapshot in data.snapshots
        if has_valid_lengths(snapshot.columns, _MAX_LENGTHS)
        and all(
            has_valid_lengths(review, _REVIEW_MAX_LENGTHS)
            for review in snapshot.reviews
        )
    ]
    _load(data, valid_snapshots, data.listings)
    return _summarize_places(data, "id_etab nom rating description has_options")


def upsert_establishments(data):
    latest_snapshots = first_by(data.snapshots, "google_place_id")
    listings = first_by(data.listings, "file_key")
    for existing in data.etab:
        merged = Row(existing)
        if snapshot := latest_snapshots.get(existing.google_place_id):
            merged.update(
                snapshot.columns,
                description=listings.get(snapshot.file_key, existing).description,
            )
        yield Row(
            merged,
            stored_id=existing.id_etab,
            action="unchanged" if merged == existing else "updated",
        )
    for inserted in load_establishments(data):
        yield Row(inserted, stored_id=None, action="inserted")


def erase_then_reload(data):
    _erase(data)
    inserted = group_by(load_reviews(data), _REVIEW_KEY)
    stored = group_by(data.reviews, _REVIEW_KEY)
    return [
        rows[0].only(_REVIEW_KEY, n_rows=len(rows), is_new=key in inserted)
        for key, rows in stored.items()
    ]


def refresh_directory(data):
    existing_ids = {place.id_etab for place in data.etab}
    list(link_and_land(data))
    _load(data, data.snapshots, data.listings)
    _erase(data)
    ratings = {
        place.id_etab: place.rating
        for place in data.etab
        if not math.isnan(_none_to_nan(place.rating))
    }
    mean_rating = fmean(ratings.values()) if ratings else None
    for place in data.etab:
        place.update(
            is_new=place.id_etab not in existing_ids,
            rating=ratings.get(place.id_etab, mean_rating),
        )
    return _summarize_places(data, "is_new nom adresse description rating n_true_flags")


def _none_to_nan(value):
    return math.nan if value is None else value


def _erase(data):
    requests = data.requested()
    data.tombstone += [
        Row(review_key=key, created_at=None)
        for key in requests.keys() - data.blocked().keys()
    ]
    data.reviews = [review for review in data.reviews if review.author not in requests]


def _load(data, snapshots, listings):
    places = _insert_places(data, snapshots, listings)
    with_options = [
        Row(snap, options=[snap.flags])
        for snap in snapshots
        if set(snap.flags.values()) != {None}
    ]
    options = _insert(
        data.etab_options, _get_child_rows(data, with_options, "options"), "id_etab"
    )
    return (
        places,
        options,
        _insert_reviews(data, snapshots),
        _insert_periods(data, snapshots),
    )


def _insert_places(data, snapshots, listings):
    descriptions = {
        key: listing.description
        for key, listing in first_by(listings, "file_key").items()
    }
    places = [
        Row(snapshot.columns, description=descriptions.get(snapshot.file_key))
        for snapshot in snapshots
    ]
    existing_rows = data.etab + data.etab_options + data.reviews + data.opening_period
    return _assign_ids(
        _insert(data.etab, places, "google_place_id"), "id_etab", existing_rows
    )


def _insert_reviews(data, snapshots):
    tombstones = data.blocked()
    existing_rows = list(data.reviews)
    reviews = [
        review
        for review in _get_child_rows(data, snapshots, "reviews")
        if review.author not in tombstones
    ]
    return _assign_ids(
        _insert(data.reviews, reviews, _REVIEW_KEY), "id_review", existing_rows
    )


def _insert_periods(data, snapshots):
    existing_rows = list(data.opening_period)
    return _assign_ids(
        _insert(
            data.opening_period,
            _get_child_rows(data, snapshots, "periods"),
            _PERIOD_KEY,
        ),
        "id_period",
        existing_rows,
    )


def _get_child_rows(data, snapshots, field):
    places = first_by(data.etab, "google_place_id")
    matched = [snapshot for snapshot in snapshots if snapshot.google_place_id in places]
    return [
        Row(child, id_etab=places[snap.google_place_id].id_etab)
        for snap in matched
        for child in snap[field]
    ]


def _insert(table, rows, key):
    existing_by_key = group_by(table, key)
    new_rows = [
        row
        for key_value, row in first_by(rows, key).items()
        if key_value not in existing_by_key
    ]
    table.extend(new_rows)
    return new_rows


def _assign_ids(rows, id_column, existing_rows):
    max_id = max([0, *(existing[id_column] or 0 for existing in existing_rows)])
    for new_id, row in enumerate(rows, max_id + 1):
        row[id_column] = new_id
    return rows


def _summarize_places(data, columns):
    options = first_by(data.etab_options, "id_etab")
    reviews = group_by(data.reviews, "id_etab")
    periods = group_by(data.opening_period, "id_etab")
    for place_id, place in first_by(data.etab, "google_place_id").items():
        flags = options.get(place.id_etab)
        place.update(
            has_options=bool(flags),
            n_true_flags=flags and sum(flags[flag] is True for flag in FLAGS),
        )
        counts = {
            "n_reviews": len(reviews[place.id_etab]),
            "n_periods": len(periods[place.id_etab]),
        }
        if place_id is not None:
            yield place.only(f"google_place_id {columns}", **counts)
