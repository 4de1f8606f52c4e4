"""Validate quota accounting for high-volume accounts against a sequential reference implementation."""

import random
from datetime import timedelta

from ardoise.plans.quota import (
    REQUEST_LEDGER,
    Quota,
    apply_quota,
    union_provider_requests,
)
from ardoise.schemas import PLACE_DETAILS, PLACE_SEARCHES, QUOTA_COUNTERS
from tests.brute_force.terms import Row
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.made_up import day, make_dataframe, search

QUOTA = Quota(limit=300, days=2)


def apply_quota_sequentially(requests):
    counters = {}
    for request in sorted(
        requests, key=lambda request: request.key("requested_at call_id")
    ):
        window_start, used = counters.get(request.account, (request.requested_at, 0))
        if request.requested_at > window_start + timedelta(QUOTA.days):
            window_start, used = request.requested_at, 0
        admitted = used < QUOTA.limit
        counters[request.account] = window_start, used + admitted
        decision = {
            "window_start": window_start,
            "used": used + admitted,
            "admitted": admitted,
        }
        yield request.only("call_id account", kind="search", **decision)


def test_quota_windows_for_steady_bursty_and_sparse_traffic(spark, store):
    rng = random.Random(8)
    request_days = {
        "steady": [rng.uniform(1, 15) for _ in range(4000)],
        # Each burst fills the lookahead of one pass and occurs just before the next window starts.
        "bursty": [
            1,
            3.5,
            *(
                base_day + 2.5 * cycle
                for cycle in range(3)
                for base_day in [5.25] * 400 + [6]
            ),
        ],
        "quiet": [1, 3, 3.001, 40, 42, 42],
    }
    searches = (
        search("text", None, day(day_number), account=account)
        for account, days in request_days.items()
        for day_number in days
    )
    requests = [
        Row(request, call_id=call_id) for call_id, request in enumerate(searches)
    ]
    expected = list(apply_quota_sequentially(requests))

    # The second run receives the full log and resumes from the counters saved by the first run.
    for batch in (
        [request for request in requests if request.requested_at < day(2)],
        requests,
    ):
        requests_df = union_provider_requests(
            make_dataframe(spark, PLACE_SEARCHES, batch),
            make_dataframe(spark, PLACE_DETAILS, []),
        )
        apply_quota(requests_df, store, QUOTA)

    assert_same_rows(store.read(REQUEST_LEDGER), expected)
    final_counters = {
        row.account: (row.account, row.used, row.window_start) for row in expected
    }
    assert collect_sorted_tuples(store.read(QUOTA_COUNTERS)) == sorted(
        final_counters.values()
    )
