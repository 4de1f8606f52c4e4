"""Test the size of Arrow batches passed to Python UDFs, using synthetic pages."""

import pyarrow as pa

from ardoise.functions.python import make_arrow_udf
from ardoise.schemas import RESULT_PAGES
from ardoise.session import MAX_ARROW_BATCH_BYTES
from ardoise.sources.tables import Tables
from tests.compare import collect_sorted_tuples
from tests.made_up import page


def test_arrow_batch_size_is_bounded_in_new_session(spark, tables):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    folder = tables(result_pages=[page("x" * 100_000) for _ in range(200)]).folder
    pages = Tables(spark.newSession(), folder)[RESULT_PAGES].coalesce(1)
    sizes = [
        size
        for (size,) in collect_sorted_tuples(
            pages.select(
                make_arrow_udf(get_batch_bytes, "bigint")("html").alias("size")
            )
        )
    ]
    assert len(sizes) == 200 and max(sizes) < 1.1 * MAX_ARROW_BATCH_BYTES
