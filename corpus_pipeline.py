"""From raw documents to packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. Its result is
materialized as Parquet under `spark.checkpoint.dir` to avoid recomputation. Both classifiers are trained on the
directory's labelled documents, regardless of which documents they then score.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ardoise.llm.corpus import Corpus, pack_corpus, build_corpus_secret_model
from ardoise.llm.jaccard import drop_near_duplicates
from ardoise.llm.quality import drop_low_quality
from ardoise.llm.secret_scan import redact_secrets
from ardoise.llm.toxicity import drop_toxic
from ardoise.session import build_session
from ardoise.sources.scratch import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more. Null or empty text is scored at the base rate."""
    return drop_toxic(docs, Corpus(spark, sf_dir).toxicity_model())


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the base rules or the boosted trees, including those with null or empty text."""
    return drop_low_quality(docs, Corpus(spark, sf_dir).quality_model())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group. Rows with no ID or no words are kept."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and adjust `n_chars` by the change in length. No rows are dropped."""
    length = coalesce(F.length("text"), lit(0))
    masked = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - length),
        build_corpus_secret_model(docs),
        path="source",
    )
    return masked.withColumn("n_chars", col("n_chars") + length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and sequence position. Null text is treated as empty."""
    return pack_corpus(docs, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("jaccard_join", remove_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks (empty if no documents remain)."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
