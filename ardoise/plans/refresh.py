"""End-to-end refresh pipeline, from fetched pages to a store that is ready to serve."""

from collections.abc import Collection

from ardoise.functions.canonical import require_secret
from ardoise.plans.acquisition import Landing, link_and_land
from ardoise.plans.erasure import erase_reviews
from ardoise.plans.load import incremental_load
from ardoise.plans.maintenance import clean_store
from ardoise.schemas import PLACE_DETAILS, PLACE_SEARCHES, RESULT_PAGES, SERVICE_CALLS
from ardoise.session import Counts
from ardoise.sources.raw_zone import RawZone
from ardoise.sources.scratch import scratch_scope
from ardoise.sources.store import Store
from ardoise.sources.tables import Tables

STAGES = ("acquire", "load", "erase", "clean")


def acquire(inputs: Tables, zone: RawZone) -> Landing:
    """Link the result pages in `inputs` to the provider responses and land the records in the raw zone."""
    return link_and_land(
        inputs.spread(RESULT_PAGES), inputs[PLACE_SEARCHES], inputs[PLACE_DETAILS], zone
    )


def refresh_directory(
    inputs: Tables,
    zone: RawZone,
    store: Store,
    secret: str,
    stages: Collection[str] = STAGES,
) -> dict[str, Counts]:
    """Run the selected stages in pipeline order and return each stage's metrics.

    Stages are idempotent and share state only through the raw zone and the store. A failure aborts the run;
    rerun it to recover.
    """
    require_secret(secret)
    if unknown := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown)}; choose from {', '.join(STAGES)}"
        )
    stage_runners = {
        "acquire": lambda: acquire(inputs, zone).counts,
        "load": lambda: incremental_load(zone, store, secret).counts,
        "erase": lambda: erase_reviews(inputs[SERVICE_CALLS], store, secret).counts,
        "clean": lambda: clean_store(store),
    }
    metrics = {}
    for stage in (stage for stage in STAGES if stage in stages):
        with scratch_scope():
            metrics[stage] = stage_runners[stage]()
    return metrics
