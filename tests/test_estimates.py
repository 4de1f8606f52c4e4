"""Validate approximate and ML queries against exact results or held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from tests.brute_force.terms import (
    FLAGS,
    Directory,
    Row,
    canonical,
    digits,
    first_by,
    group_by,
    jaccard,
    words,
)
from tests.compare import assert_same_rows

BOUNDS = {}


def bound(check):
    BOUNDS[check.__name__] = check
    return check


@bound
def approx_listing_links(data, rows):
    def get_trigrams(record):
        text = canonical(f"{record.nom} {record.adresse}")
        return {text[start : start + 3] for start in range(len(text) - 2)}

    listing_trigrams = {
        key: get_trigrams(listing)
        for key, listing in first_by(data.listings, "file_key").items()
    }
    place_trigrams = {
        place.id_etab: get_trigrams(place)
        for place in data.etab
        if None not in (place.nom, place.adresse)
    }
    exact = _pairwise_jaccard(listing_trigrams.values(), place_trigrams.values())
    keys = list(listing_trigrams)
    ids = list(place_trigrams)
    expected = {
        (keys[row], ids[column]): exact[row, column]
        for row, column in np.argwhere(exact >= 0.7)
    }
    actual = {row.key("file_key id_etab"): row.similarity for row in rows}

    assert len(actual) == len(rows) >= len(expected) - math.ceil(0.05 * len(expected))
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


@bound
def similar_establishments(data, rows):
    options = first_by(data.etab_options, "id_etab")
    features = {
        place.id_etab: _get_description_words(place)
        | {("flag", flag) for flag in FLAGS if options.get(place.id_etab, {}).get(flag)}
        for place in data.etab
    }
    optimal_total = np.sort(
        _pairwise_jaccard(features.values(), features.values())
        * (1 - np.eye(len(features)))
    )[:, -5:].sum()

    for row in rows:
        assert (
            0
            < row.similarity
            == pytest.approx(jaccard(features[row.id_etab], features[row.similar_id]))
        )
    for id_etab, neighbours in group_by(rows, "id_etab").items():
        assert (
            len({row.similar_id for row in neighbours} - {id_etab})
            == len(neighbours)
            <= 5
        )
    assert sum(row.similarity for row in rows) >= 0.9 * optimal_total


@bound
def approx_raw_coverage(data, rows):
    snapshots = group_by(data.snapshots, "ingest_date")
    assert sorted(row.key("ingest_date n_snapshots") for row in rows) == sorted(
        (day, len(daily_snapshots)) for day, daily_snapshots in snapshots.items()
    )
    for row in rows:
        cumulative = [
            snapshot
            for snapshot in data.snapshots
            if snapshot.ingest_date <= row.ingest_date
        ]
        for suffix, subset in (
            ("", snapshots[row.ingest_date]),
            ("_so_far", cumulative),
        ):
            keys = {review.author for snapshot in subset for review in snapshot.reviews}
            assert row[f"places{suffix}"] == pytest.approx(
                len(group_by(subset, "google_place_id")), rel=0.05, abs=2
            )
            assert row[f"review_keys{suffix}"] == (
                pytest.approx(len(keys), rel=0.05, abs=2) if keys else 0
            )


@bound
def approx_rating_price_quantiles(data, rows):
    actual = group_by(rows, "price_level measure")
    for level, places in group_by(data.etab, "price_level").items():
        for measure in ("rating", "start_price", "end_price"):
            values = sorted(
                value
                for place in places
                if (value := place[measure]) is not None and value == value
            )
            estimates = sorted(
                actual.pop((level, measure), []), key=lambda row: row.percent
            )
            assert [row.percent for row in estimates] == (
                [10, 25, 50, 75, 90] if values else []
            )
            assert [row.value for row in estimates] == sorted(
                row.value for row in estimates
            )
            for row in estimates:
                assert row.n == len(values) and row.value in values
                assert 100 * bisect_left(values, row.value) <= (row.percent + 1) * row.n
                assert (
                    100 * bisect_right(values, row.value) >= (row.percent - 1) * row.n
                )
    assert not actual


@bound
def approx_most_requested(data, rows):
    requests = [
        Row(
            call,
            week_start=call.received_at.date() - timedelta(call.received_at.weekday()),
        )
        for call in data.service_calls
        if call.route in ("detail", "hours", "reviews") and call.id_etab is not None
    ]
    actual = group_by(rows, "week_start")
    assert actual.keys() == group_by(requests, "week_start").keys()
    for week, calls in group_by(requests, "week_start").items():
        counts, tolerance = Counter(call.id_etab for call in calls), len(calls) / 1000
        top_ids = {row.id_etab for row in actual[week]}
        assert len(top_ids) == len(actual[week]) == min(20, len(counts))
        assert all(
            abs(row.estimate - counts[row.id_etab]) <= tolerance for row in actual[week]
        )
        assert {row.week_total for row in actual[week]} == {len(calls)}
        assert all(
            counts[other_id] <= min(map(counts.get, top_ids)) + 2 * tolerance
            for other_id in counts.keys() - top_ids
        )


@bound
def cuisine_segments(data, rows):
    tokens_by_id = {place.id_etab: _get_description_words(place) for place in data.etab}
    assert sorted(row.key("id_etab n_words") for row in rows) == [
        (key, len(tokens)) for key, tokens in tokens_by_id.items()
    ]
    assert all(row.segment in (range(10) if row.n_words else [None]) for row in rows)
    assert len({(tokens_by_id[row.id_etab], row.segment) for row in rows}) == len(
        set(tokens_by_id.values())
    )

    def compute_inertia(members):
        sums = Counter()
        for row in members:
            sums.update(dict.fromkeys(tokens_by_id[row.id_etab], row.n_words**-0.5))
        return len(members) - sum(value**2 for value in sums.values()) / max(
            len(members), 1
        )

    clustered_rows = [row for row in rows if row.n_words]
    assert sum(
        map(compute_inertia, group_by(clustered_rows, "segment").values())
    ) <= 0.82 * compute_inertia(clustered_rows)


@bound
def learned_rating_fill(data, rows):
    labels = {place.id_etab: _valid_rating_or_none(place.rating) for place in data.etab}
    assert all(
        row.filled_rating == (labels[row.id_etab] or row.predicted) for row in rows
    )
    _assert_beats_mean_baseline(rows, "id_etab", labels, enough=50, share=0.9)


@bound
def learned_review_stars(data, rows):
    blocked = data.blocked()
    eligible_reviews = {
        r.id_review: r
        for r in data.reviews
        if r.original_text is not None and r.author not in blocked
    }
    scored_reviews = [
        Row(eligible_reviews[row.id_review], predicted=row.predicted) for row in rows
    ]
    for duplicates in group_by(
        scored_reviews, "original_text original_language_code"
    ).values():
        assert len({row.predicted for row in duplicates}) == 1
    labels = {
        id_review: _valid_rating_or_none(review.rating)
        for id_review, review in eligible_reviews.items()
    }
    _assert_beats_mean_baseline(rows, "id_review", labels, enough=500, share=0.88)


@bound
def learned_amenity_fill(data, rows):
    options = first_by(data.etab_options, "id_etab")
    labels = [
        (place.id_etab, flag, options.get(place.id_etab, {}).get(flag))
        for place in data.etab
        for flag in FLAGS
    ]
    expected = [
        Row(id_etab=key, amenity=flag, known=value, split=_assign_split(key, value))
        for key, flag, value in labels
    ]
    assert_same_rows(
        [row.only("id_etab amenity known split") for row in rows], expected
    )
    assert all(0 <= row.probability <= 1 for row in rows)

    splits = group_by(rows, "split")
    if len(splits["test"]) >= 500:
        base_rates = {
            flag: fmean(row.known for row in group)
            for flag, group in group_by(splits["train"], "amenity").items()
        }
        baseline = fmean(
            (base_rates[row.amenity] - row.known) ** 2 for row in splits["test"]
        )
        brier_score = fmean(
            (row.probability - row.known) ** 2 for row in splits["test"]
        )
        assert brier_score < baseline * (1 if len(splits["test"]) >= 5000 else 1.03)


@bound
def learned_price_level(data, rows):
    expected = [
        row.only(
            "id_etab price_level", split=_assign_split(row.id_etab, row.price_level)
        )
        for row in data.etab
    ]
    assert_same_rows([row.only("id_etab price_level split") for row in rows], expected)

    splits = group_by(rows, "split")
    class_counts = Counter(row.price_level for row in splits["train"])
    assert all(row.predicted_level in (class_counts or [None]) for row in rows)
    if len(splits["test"]) >= 50:
        baseline = fmean(
            row.price_level == class_counts.most_common(1)[0][0]
            for row in splits["test"]
        )
        assert (
            fmean(row.price_level == row.predicted_level for row in splits["test"])
            >= baseline + 0.2
        )


@bound
def learned_match_scores(data, rows):
    def get_phone_suffixes(*phones):
        return {digits(phone)[-8:] for phone in phones if len(digits(phone)) >= 8}

    places = first_by(data.etab, "google_place_id")
    expected = []
    for key, listing in first_by(data.listings, "file_key").items():
        candidates = set(data.answers.get(f"{listing.nom} {listing.adresse}", [])) - {
            None
        }
        for place in filter(
            None, (places.get(f"places/{candidate}") for candidate in candidates)
        ):
            listing_suffixes = get_phone_suffixes(*listing.tel or [])
            place_suffixes = get_phone_suffixes(place.international_phone_number)
            phones_agree = (
                bool(listing_suffixes & place_suffixes)
                if listing_suffixes and place_suffixes
                else None
            )
            expected.append(
                place.only(
                    "id_etab",
                    file_key=key,
                    phones_agree=phones_agree,
                    split=_assign_split(place.id_etab, phones_agree),
                )
            )
    assert_same_rows(
        [row.only("file_key id_etab phones_agree split") for row in rows], expected
    )
    assert all(0 <= row.score <= 1 for row in rows)

    held_out = group_by(group_by(rows, "split")["test"], "phones_agree")
    positives, negatives = (
        np.array([row.score for row in held_out[label]]) for label in (True, False)
    )
    if (minority_count := min(len(positives), len(negatives))) >= 15:
        assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= (
            0.8 if minority_count >= 100 else 0.7
        )


@bound
def embed_establishments(data, rows):
    assert sorted(row.id_etab for row in rows) == [place.id_etab for place in data.etab]
    vectors = {row.id_etab: np.array(row.vector) for row in rows if row.vector}
    assert all(
        np.linalg.norm(vector) == pytest.approx(1, abs=1e-5)
        for vector in vectors.values()
    )

    tokens_by_id = {place.id_etab: _get_description_words(place) for place in data.etab}
    ids = [id_etab for id_etab, tokens in tokens_by_id.items() if tokens]
    assert vectors.keys() >= set(ids)
    if len(ids) >= 100:
        matrix = np.array([vectors[id_etab] for id_etab in ids])
        nearest = (matrix @ matrix.T - 2 * np.eye(len(ids))).argmax(axis=1)
        neighbour_similarity = fmean(
            jaccard(tokens_by_id[id_etab], tokens_by_id[ids[index]])
            for id_etab, index in zip(ids, nearest)
        )
        baseline = fmean(
            jaccard(tokens_by_id[id_etab], tokens_by_id[other_id])
            for id_etab, other_id in zip(ids, reversed(ids))
        )
        assert neighbour_similarity >= 2 * baseline


@bound
def refresh_embeddings_after_erasure(data, rows):
    erasure_keys = data.requested()
    affected_ids = {
        review.id_etab for review in data.reviews if review.author in erasure_keys
    }
    assert sorted(row.id_etab for row in rows) == [
        place.id_etab for place in data.etab if place.id_etab in affected_ids
    ]


@bound
def search_establishments(data, rows):
    blocked = data.blocked()
    reviews_by_etab = group_by(
        (review for review in data.reviews if review.author not in blocked), "id_etab"
    )
    documents = {
        place.id_etab: _get_description_words(place).union(
            words(
                place.nom,
                place.adresse,
                *(review.original_text for review in reviews_by_etab[place.id_etab]),
            )
        )
        for place in data.etab
    }
    documents = {id_etab: tokens for id_etab, tokens in documents.items() if tokens}
    doc_freq = Counter(word for tokens in documents.values() for word in tokens)
    results_by_call = group_by(sorted(rows, key=lambda row: row.rank), "call_id")
    actual_gain = 0
    ideal_gain = 0
    calls = [
        Row(call, text=canonical(call.query_text))
        for call in first_by(data.search_calls, "call_id").values()
    ]
    for text, query_calls in group_by(calls, "text").items():
        (ranking,) = {
            tuple(
                row.key("rank score id_etab") for row in results_by_call[call.call_id]
            )
            for call in query_calls
        }
        query_tokens, ids = doc_freq.keys() & words(text), [
            id_etab for _, _, id_etab in ranking
        ]
        assert [rank for rank, _, _ in ranking] == list(
            range(1, 1 + min(10, len(documents)) * bool(query_tokens))
        )
        assert len(set(ids)) == len(ids) and sorted(
            ranking, key=lambda row: (-row[1], row[2])
        ) == list(ranking)
        gains = {
            id_etab: sum(
                math.log(len(documents) / doc_freq[word])
                for word in query_tokens & tokens
            )
            for id_etab, tokens in documents.items()
        }
        actual_gain = actual_gain + sum(gains[id_etab] for id_etab in ids)
        ideal_gain = ideal_gain + sum(sorted(gains.values())[-10:])
    assert actual_gain >= 0.9 * ideal_gain


@pytest.mark.parametrize("name", BOUNDS)
def test_query_is_within_error_bounds(name, folder, result):
    BOUNDS[name](Directory(folder), [Row(row) for row in result.to_pylist()])


def _pairwise_jaccard(left, right):
    """Return the Jaccard similarity matrix between the sets in `left` and `right`."""
    columns = {
        element: column for column, element in enumerate(set().union(*left, *right))
    }
    a, b = (np.zeros((len(sets), len(columns))) for sets in (left, right))
    for membership, sets in ((a, left), (b, right)):
        for row, elements in enumerate(sets):
            membership[row, [columns[element] for element in elements]] = 1
    intersection = a @ b.T
    return intersection / np.maximum(
        a.sum(axis=1)[:, None] + b.sum(axis=1) - intersection, 1
    )


def _get_description_words(place):
    return frozenset(words(place.description, place.editorial_summary_text))


def _valid_rating_or_none(rating):
    return rating if 1 <= (rating or 0) <= 5 else None


def _assign_split(key, label):
    return "missing" if label is None else "train" if key % 5 else "test"


def _assert_beats_mean_baseline(rows, id_column, labels, enough, share):
    assert sorted(row.key([id_column, "split"]) for row in rows) == [
        (k, _assign_split(k, v)) for k, v in labels.items()
    ]
    assert all(1 <= row.predicted <= 5 for row in rows)
    splits = group_by([Row(row, label=labels[row[id_column]]) for row in rows], "split")
    if len(splits["test"]) >= enough:
        train_mean = fmean(row.label for row in splits["train"])
        baseline_rmse = (
            fmean((train_mean - row.label) ** 2 for row in splits["test"]) ** 0.5
        )
        assert (
            fmean((row.predicted - row.label) ** 2 for row in splits["test"]) ** 0.5
            <= share * baseline_rmse
        )
