"""Reference implementations of database export and in-database erasure."""

import math
from collections import Counter

from ardoise.schemas import DIRECTORY_TABLES
from tests.brute_force.terms import Row, first_by, group_by, review_key


def export_to_database(data):
    for table, row, outcome in _iter_export_outcomes(data):
        cleaned = {
            name: value
            for name, value in row.items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        exported = cleaned if outcome == "exported" else {}
        yield Row(
            table_name=table.name,
            row_key=str(row[table.id]),
            outcome=outcome,
            id_etab=exported.get("id_etab"),
            rating=exported.get("rating"),
            long_text=exported.get("description", exported.get("original_text")),
            n_values=sum(value is not None for value in exported.values()) or None,
        )


def erase_in_database(data):
    reviews = [
        row
        for table, row, outcome in _iter_export_outcomes(data)
        if (table.name, outcome) == ("reviews", "exported")
    ]
    reviews_by_key = group_by(reviews, "author")
    tombstones = dict(data.blocked())
    results = []
    for call in sorted(
        first_by(data.service_calls, "call_id").values(),
        key=lambda c: (c.received_at, c.call_id),
    ):
        if call.route == "erase" and None not in (call.author, call.review_text):
            key = review_key(call.author, call.review_text)
            request = Row(
                call_id=call.call_id,
                review_key=key,
                created_at=tombstones.setdefault(key, call.received_at),
            )
            deleted_counts = Counter(
                review.id_etab for review in reviews_by_key.pop(key, [])
            ) or {None: 0}
            results += [
                Row(request, id_etab=id_etab, n_deleted=count)
                for id_etab, count in deleted_counts.items()
            ]
    remaining_counts = Counter(
        review.id_etab for rows in reviews_by_key.values() for review in rows
    )
    for result in results:
        n_remaining = (
            None if result.id_etab is None else remaining_counts[result.id_etab]
        )
        yield Row(
            result,
            status="done" if result.n_deleted else "queued",
            n_remaining=n_remaining,
        )


def _iter_export_outcomes(data):
    tombstones = data.blocked()
    seen_place_ids = set()
    parent_ids = {None}
    for table in DIRECTORY_TABLES:
        for row in sorted(getattr(data, table.name), key=lambda row: row[table.id]):
            if row.get("author") in tombstones:
                yield table, row, "erased"
            elif any(
                len(row[name] or "") > max_length
                for name, max_length in table.bounds.items()
            ):
                yield table, row, "length"
            elif row.get("google_place_id") in seen_place_ids:
                yield table, row, "unique"
            elif table.name != "etab" and row.get("id_etab") not in parent_ids:
                yield table, row, "foreign_key"
            else:
                seen_place_ids |= {row.get("google_place_id")} - {None}
                parent_ids.add(row.get("id_etab"))
                yield table, row, "exported"
