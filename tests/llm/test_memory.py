"""Tests for the Arrow batch size limit."""

import pyarrow as pa

from ardoise.llm.memory import iter_and_release_memory
from ardoise.session import MAX_ARROW_BATCH_BYTES, limit_arrow_batch_size

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_batch_size_for_long_texts_without_dropping_rows(spark):
    def measure_batches(batches):
        for batch in iter_and_release_memory(batches):
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    row_counts, batch_bytes = zip(
        *texts_df.mapInArrow(measure_batches, "rows bigint, size bigint").collect()
    )
    assert sum(row_counts) == 200 and max(batch_bytes) < 1.1 * MAX_ARROW_BATCH_BYTES


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
