"""Queries that run each operator with its production settings on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2, size

from ardoise.llm.bpe import round_trip, resolve_tokenizer_path
from ardoise.llm.corpus import (
    Corpus,
    build_corpus_codec,
    is_held_out,
    pack_corpus,
    build_corpus_secret_model,
)
from ardoise.llm.jaccard import find_jaccard_components
from ardoise.llm.quality import score_quality
from ardoise.llm.search import quantize, top_k_join
from ardoise.llm.secret_scan import scan_secrets
from ardoise.llm.token_counts import UnigramModel, count_tokens
from ardoise.llm.toxicity import score_toxicity
from ardoise.llm.url_filter import Rule, classify_urls

UNIGRAM_VOCABULARY = "piece_bpe_32k.model"
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the quality model."""
    corpus = Corpus(spark, folder)
    return score_quality(
        corpus.documents.select("doc_id", "text"), corpus.quality_model()
    ).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's link-based reputation."""
    return classify_urls(Corpus(spark, folder).table("pages"), URL_RULES)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = Corpus(spark, folder).documents
    return round_trip(docs, build_corpus_codec(docs)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each vector whose id is divisible by 20, quantized at scale 64."""
    vectors = quantize(Corpus(spark, folder).table("embeddings"), scale=64)
    return top_k_join(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position and matching rule of each document's secrets, with a digest of the redacted text."""
    docs = Corpus(spark, folder).documents
    return scan_secrets(docs, build_corpus_secret_model(docs), path="source").select(
        "doc_id",
        "n_candidates",
        size("secrets").cast("bigint").alias("n_secrets"),
        "secrets",
        sha2(coalesce("redacted", lit("")), 256).alias("redacted_sha256"),
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token training sequences."""
    return pack_corpus(Corpus(spark, folder).documents, with_ids=False)


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.8."""
    return find_jaccard_components(Corpus(spark, folder).documents)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    docs = Corpus(spark, folder).documents.select("doc_id", "text")
    return count_tokens(
        docs, UnigramModel.load(resolve_tokenizer_path(UNIGRAM_VOCABULARY))
    ).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without labels from the 20% held-out set."""
    corpus = Corpus(spark, folder)
    scored = score_toxicity(corpus.documents, corpus.toxicity_model())
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
