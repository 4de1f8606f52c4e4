"""Reference implementations of review pseudonymization and erasure."""

from collections import Counter, defaultdict
from statistics import fmean

from tests.brute_force.terms import (
    Row,
    canonical,
    edit_distance,
    first_by,
    group_by,
    review_key,
    words,
)


def pseudonymize_reviews(data):
    return [review.only(review.keys() - {"ingest_date"}) for review in data.sightings]


def erase_reviews(data):
    stored = group_by(data.reviews, "author")
    tombstones = _expected_tombstones(data)
    for key in data.requested():
        for id_etab, rows in (group_by(stored[key], "id_etab") or {None: []}).items():
            status = "done" if rows else "queued"
            yield Row(
                review_key=key,
                id_etab=id_etab,
                status=status,
                n_deleted=len(rows),
                created_at=tombstones[key],
            )


def stream_erasures(data):
    stored = group_by(data.reviews, "author")
    requests = data.requested()
    for key, created_at in _expected_tombstones(data).items():
        n_deleted = len(stored[key]) if requests[key] else 0
        counts = {
            "n_requests": len(requests[key]),
            "n_deleted": n_deleted,
            "n_left": len(stored[key]) - n_deleted,
        }
        yield Row(counts, review_key=key, created_at=created_at)


def audit_erasures(data):
    tombstones = data.blocked()
    requests = data.requested()
    stored = group_by(data.reviews, "author")
    raw = group_by(data.sightings, "author")
    for key in tombstones.keys() | requests.keys():
        yield Row(
            review_key=key,
            blocked=key in tombstones,
            n_requests=len(requests[key]),
            n_stored=len(stored[key]),
            n_raw_files=len({review.file_path for review in raw[key]}),
            last_raw_date=max(
                (review.ingest_date for review in raw[key]), default=None
            ),
            state="stored" if stored[key] else "raw_only" if raw[key] else "absent",
        )


def scrub_raw_zone(data):
    tombstones = _expected_tombstones(data)
    for snapshot in data.snapshots:
        keys = [review.author for review in snapshot.reviews]
        retained = [
            review
            for review, key in zip(snapshot.doc.get("reviews") or [], keys)
            if key not in tombstones
        ]
        yield snapshot.only(
            "file_path google_place_id",
            n_removed=len(keys) - len(retained),
            kept_keys=[key for key in keys if key not in tombstones],
            body={**snapshot.doc, "reviews": retained} if keys else snapshot.doc,
        )


def rotate_review_keys(data):
    pairs = [pair for snapshot in data.snapshots for pair in snapshot.clear_reviews]
    pairs += [(request.author, request.review_text) for request in data.erase_requests]
    key_mapping = {
        review_key(*pair): review_key(*pair, "fixture-salt-2") for pair in set(pairs)
    }
    review_counts = Counter(review.author for review in data.reviews)
    tombstones = data.blocked()
    return [
        Row(
            old_key=key,
            new_key=key_mapping.get(key),
            n_reviews=review_counts[key],
            blocked=key in tombstones,
        )
        for key in (review_counts.keys() | tombstones.keys()) - {None}
    ]


def near_miss_erasures(data):
    reviews_by_author = defaultdict(set)
    for author, text in (
        pair for snapshot in data.snapshots for pair in snapshot.clear_reviews
    ):
        if canonical(author) not in ("", "un visiteur"):
            reviews_by_author[canonical(author)].add(
                (canonical(text), review_key(author, text))
            )
    for request in data.erase_requests:
        request_text = canonical(request.review_text)
        matches = []
        for text, key in reviews_by_author[canonical(request.author)]:
            max_distance = max(len(text), len(request_text)) // 10
            if abs(len(text) - len(request_text)) <= max_distance:
                distance = (
                    0 if text == request_text else edit_distance(text, request_text)
                )
                matches += [(distance, key)] * (distance <= max_distance)
        distance, key = min(matches, default=(None, None))
        yield Row(call_id=request.call_id, review_key=key, distance=distance)


def refresh_profiles_after_erasure(data):
    requests = data.requested()
    reviews = group_by(data.reviews, "id_etab")
    for place in data.etab:
        retained_texts = [
            review.original_text
            for review in reviews[place.id_etab]
            if review.author not in requests
        ]
        if len(retained_texts) < len(reviews[place.id_etab]):
            counts = Counter(
                words(place.description, place.editorial_summary_text, *retained_texts)
            )
            yield from (
                Row(id_etab=place.id_etab, word=word, n=n) for word, n in counts.items()
            )


def stream_live_ratings(data):
    tombstones = _expected_tombstones(data)
    reviews = group_by(
        first_by(data.sightings, "google_place_id author publish_time").values(),
        "google_place_id",
    )
    for place_id in group_by(data.snapshots, "google_place_id"):
        live_ratings = [
            review.rating
            for review in reviews[place_id]
            if review.author not in tombstones
        ]
        valid_ratings = [rating for rating in live_ratings if 1 <= (rating or 0) <= 5]
        counts = {
            "n_live": len(live_ratings),
            "n_erased": len(reviews[place_id]) - len(live_ratings),
        }
        yield Row(
            counts,
            google_place_id=place_id,
            mean_rating=fmean(valid_ratings) if valid_ratings else None,
        )


def _expected_tombstones(data):
    first_requested_at = {
        key: min(request.received_at for request in requests)
        for key, requests in data.requested().items()
    }
    return first_requested_at | data.blocked()
