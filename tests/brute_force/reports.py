"""Reference implementations of raw zone compaction, review edit history, TF-IDF keywords and nested documents."""

import math
from collections import Counter

from tests.brute_force.terms import FLAGS, Row, first_by, group_by, words


def compact_raw_zone(data):
    records = data.listings + [
        Row(snapshot, nom=snapshot.columns.nom) for snapshot in data.snapshots
    ]
    return [
        record.only("source ingest_date file_key landed_at nom", body=record.doc)
        for record in records
    ]


def review_edit_history(data):
    timestamped_reviews = [
        review for review in data.sightings if review.publish_time is not None
    ]
    for observations in group_by(
        timestamped_reviews, "google_place_id publish_time"
    ).values():
        versions = [
            Row(
                review_key=key,
                rating=rating,
                first_seen=rows[-1].ingest_date,
                last_seen=rows[0].ingest_date,
            )
            for (key, rating), rows in group_by(observations, "author rating").items()
        ]
        versions.sort(
            key=lambda row: (
                row.first_seen,
                row.review_key,
                row.rating is not None,
                row.rating,
            )
        )
        for index, version in enumerate(versions):
            change_type = (
                "text"
                if version.review_key != versions[index - 1].review_key
                else "rating"
            )
            metadata = {
                "version": index + 1,
                "n_versions": len(versions),
                "change": change_type if index else "first",
            }
            yield observations[0].only(
                "google_place_id publish_time", **version, **metadata
            )


def establishment_keywords(data):
    reviews = group_by(data.remaining_reviews(), "id_etab")
    profiles = {}
    for place in data.etab:
        texts = [review.original_text for review in reviews[place.id_etab]]
        if counts := Counter(
            words(place.description, place.editorial_summary_text, *texts)
        ):
            profiles[place.id_etab] = counts
    doc_freq = Counter(word for counts in profiles.values() for word in counts)
    for id_etab, counts in profiles.items():
        scored = [
            Row(word=word, n=n, score=n * math.log(len(profiles) / doc_freq[word]))
            for word, n in counts.items()
        ]
        scored.sort(key=lambda row: (-round(row.score, 9), row.word))
        yield from (
            Row(row, id_etab=id_etab, rank=rank)
            for rank, row in enumerate(scored[:10], 1)
        )


def establishment_documents(data):
    options = first_by(data.etab_options, "id_etab")
    children = {
        "reviews": group_by(data.reviews, "id_etab"),
        "opening_periods": group_by(data.opening_period, "id_etab"),
    }
    for place in data.etab:
        flags = options.get(place.id_etab)
        place_children = {
            name: [row.only(row.keys() - {"id_etab"}) for row in rows[place.id_etab]]
            for name, rows in children.items()
        }
        for part, start in enumerate(
            range(0, max(1, *map(len, place_children.values())), 1000), 1
        ):
            nested = {
                name: rows[start : start + 1000]
                for name, rows in place_children.items()
            }
            yield Row(place, options=flags and flags.only(FLAGS), part=part, **nested)
