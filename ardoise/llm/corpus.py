"""Access to a directory of corpus tables, and the production settings shared by the queries and the pipeline.

documents.parquet    doc_id, text, lang, source, n_chars
labels.parquet       doc_id, quality, toxic: 0 or 1, for a subset of the documents
embeddings.parquet   vec_id, embedding
pages.parquet        page_id, url, html
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from ardoise.llm.bpe import Codec, build_codec, resolve_tokenizer_path
from ardoise.llm.packing import pack_documents
from ardoise.llm.quality import train_quality
from ardoise.llm.secret_examples import generate_findings
from ardoise.llm.secret_scan import (
    SecretModel,
    build_corpus_dictionary,
    train_secret_model,
)
from ardoise.llm.toxicity import ToxicityModel, train_toxicity
from ardoise.llm.trees import TreeEnsemble
from ardoise.session import limit_arrow_batch_size

BPE_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels are reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


@dataclass(frozen=True)
class Corpus:
    """The tables in `folder`. Only those a job reads need to exist. Initialization calls `limit_arrow_batch_size`."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        limit_arrow_batch_size(self.spark)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        return self.table("documents")

    @property
    def training_labels(self) -> DataFrame:
        return self.table("labels").where(~is_held_out())

    def toxicity_model(self) -> ToxicityModel:
        return train_toxicity(self.documents, self.training_labels)

    def quality_model(self) -> TreeEnsemble:
        return train_quality(self.documents, self.training_labels)


def build_corpus_secret_model(docs: DataFrame) -> SecretModel:
    """Train a secret scanner for the languages in `docs`. Uses synthetic findings, as the corpus has no labeled ones."""
    dictionary = build_corpus_dictionary(docs)
    return train_secret_model(
        generate_findings(docs.sparkSession, list(dictionary)), dictionary
    )


def build_corpus_codec(docs: DataFrame) -> Codec:
    """Build the production tokenizer with a lexicon of the words in `docs`."""
    return build_codec(docs, resolve_tokenizer_path(BPE_TOKENIZER))


def pack_corpus(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Split `docs` into pieces and assign each a position in a 2,048-token training sequence.

    The lexicon is skipped: counting words needs a second corpus scan, which is not worth it for one encoding pass.
    """
    merge_only_codec = build_codec(
        docs, resolve_tokenizer_path(BPE_TOKENIZER), lexicon_words=0
    )
    return pack_documents(docs, merge_only_codec, END_OF_DOCUMENT, with_ids=with_ids)
