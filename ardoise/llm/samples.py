"""Size-limited samples of labelled documents for models trained in a single process."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from ardoise.llm.texts import text_of


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_rows` labelled ids, sampled by a hash of the id.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. The sampled ids are small enough to
    broadcast, which avoids shuffling the text.
    """
    int_labels = labels.select("doc_id", col(label_col).try_cast("int").alias("label"))
    valid_labels = (
        int_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", text_of().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
