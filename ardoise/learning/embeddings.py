"""Embeddings for establishments, where similar text gives similar vectors.

This is latent semantic analysis (Deerwester et al., 1990) of an establishment's text, amenities and remaining
reviews. It needs no pre-trained model: the components (`axes`) are the leading singular vectors of the directory's
own TF-IDF matrix, found by randomised subspace iteration (Halko et al., 2011). Words are hashed into a fixed number
of buckets (`slot`), which caps the model at 16 MB. After an erasure, buckets that no text uses are removed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    zip_with,
)

from ardoise.functions.python import pickle_by_value
from ardoise.plans.erasure import rebuild_derived, refresh_derived
from ardoise.plans.profiles import amenity_terms, count_words
from ardoise.plans.reviews import remaining_reviews
from ardoise.plans.serving import LISTED_COLUMNS, filter_by_establishment
from ardoise.schemas import (
    ESTABLISHMENT_LAYOUT,
    ETAB,
    OPTIONS,
    REVIEWS,
    TOMBSTONE,
    Table,
)
from ardoise.sources.store import Store

VECTORS = Table(
    "vectors", {"id_etab": "bigint", "vector": "array<float>"}, **ESTABLISHMENT_LAYOUT
)
TERMS = Table(
    "terms",
    {"id_etab": "bigint", "terms": "array<struct<slot: int, n: bigint>>"},
    **ESTABLISHMENT_LAYOUT,
)
SEMANTIC_SPACE = Table(
    "semantic_space", {"slot": "int", "rarity": "double", "axes": "array<double>"}
)

NUM_HASH_BUCKETS = 2**15
DIMENSIONS = 64
POWER_ITERATIONS = 2
SEED = 11


class _SemanticSpace(NamedTuple):
    """The sorted hash buckets in use, each with its inverse document frequency and its weight on every component."""

    slots: np.ndarray
    rarity: np.ndarray
    axes: np.ndarray


def build_vectors(store: Store) -> DataFrame:
    """Fit and save the semantic space, then write each establishment's `vector` (null if it has no terms)."""
    with store.transaction():
        rebuild_derived(store, TERMS, _build_document_terms(store))
        documents = store.read(TERMS)
        space = _fit_semantic_space(documents)
        model = pa.table(
            {
                "slot": space.slots,
                "rarity": space.rarity,
                "axes": _to_list_array(space.axes),
            }
        )
        store.replace(SEMANTIC_SPACE, store.spark.createDataFrame(model))
        rebuild_derived(
            store, VECTORS, _project_documents(store.read(ETAB), documents, space)
        )
    return store.read(VECTORS)


def refresh_vectors(store: Store) -> DataFrame:
    """Recompute and return the vectors of establishments that have had a review erased since the last update.

    The saved components are reused, so the new vectors stay comparable with all the others. Buckets that only erased
    reviews used are dropped, so a search for their words finds nothing.
    """
    space = _load_semantic_space(store)

    def recompute(stale: DataFrame) -> DataFrame:
        return _project_documents(
            filter_by_establishment(store.read(ETAB), stale),
            filter_by_establishment(store.read(TERMS), stale),
            space,
        )

    with store.transaction():
        refresh_derived(store, TERMS, lambda stale: _build_document_terms(store, stale))
        stale = refresh_derived(store, VECTORS, recompute)
        used_buckets = (
            store.read(TERMS).select(explode("terms.slot").alias("slot")).distinct()
        )
        store.delete(
            SEMANTIC_SPACE,
            store.read(SEMANTIC_SPACE)
            .select("slot")
            .join(used_buckets, "slot", "left_anti"),
        )
    return filter_by_establishment(store.read(VECTORS), stale)


def search(store: Store, text: str, limit: int = 10) -> DataFrame:
    """Return the establishments most similar to `text`, ordered by descending `cosine` similarity."""
    query = store.spark.createDataFrame(
        [(0, text, "")], ["id_etab", "description", "editorial_summary_text"]
    )
    terms = _hash_term_counts(count_words(query, REVIEWS.empty(store.spark)))
    query_vector = (
        _project_documents(query, terms, _load_semantic_space(store)).first().vector
        or [0.0] * DIMENSIONS
    )
    cosine = aggregate(
        zip_with("vector", lit(query_vector), lambda a, b: a * b),
        lit(0.0),
        lambda a, b: a + b,
    )
    matches = (
        store.read(VECTORS)
        .select("id_etab", cosine.alias("cosine"))
        .where("cosine > 0")
    )
    top_matches = matches.orderBy(desc("cosine"), "id_etab").limit(limit)
    return (
        store.read(ETAB)
        .select(*LISTED_COLUMNS)
        .join(top_matches, "id_etab")
        .orderBy(desc("cosine"), "id_etab")
    )


def _load_semantic_space(store: Store) -> _SemanticSpace:
    if not store.has(SEMANTIC_SPACE):
        raise LookupError(f"no vectors have been built in {store.root}")
    saved = store.read(SEMANTIC_SPACE).toArrow().sort_by("slot")
    return _SemanticSpace(
        saved["slot"].to_numpy(), saved["rarity"].to_numpy(), _to_matrix(saved["axes"])
    )


def _build_document_terms(store: Store, etab_ids: DataFrame | None = None) -> DataFrame:
    """Build each establishment's hashed `terms` from its text, amenities and remaining reviews."""
    etab, options, reviews = (
        (
            store.read(table)
            if etab_ids is None
            else filter_by_establishment(store.read(table), etab_ids)
        )
        for table in (ETAB, OPTIONS, REVIEWS)
    )
    amenities = options.join(etab, "id_etab", "left_semi").select(
        "id_etab", explode(amenity_terms()), lit(1)
    )
    return _hash_term_counts(
        count_words(etab, remaining_reviews(reviews, store.read(TOMBSTONE))).union(
            amenities
        )
    )


def _hash_term_counts(counts: DataFrame) -> DataFrame:
    """Aggregate word counts by hash bucket into one array per establishment, so the bucket count bounds row size."""
    return (
        counts.groupBy(
            "id_etab", pmod(F.hash("word"), lit(NUM_HASH_BUCKETS)).alias("slot")
        )
        .agg(F.sum("n").alias("n"))
        .groupBy("id_etab")
        .agg(sort_array(collect_list(struct("slot", "n"))).alias("terms"))
    )


def _fit_semantic_space(documents: DataFrame) -> _SemanticSpace:
    """Fit the LSA components. Each pass collects one value per bucket and component, regardless of corpus size."""
    frequencies = (
        documents.select(inline("terms"))
        .groupBy("slot")
        .count()
        .toArrow()
        .sort_by("slot")
    )
    space = _SemanticSpace(
        slots=frequencies["slot"].to_numpy(),
        rarity=np.log1p(documents.count() / frequencies["count"].to_numpy()),
        axes=np.random.default_rng(SEED).standard_normal(
            (len(frequencies), DIMENSIONS)
        ),
    )
    for _ in range(POWER_ITERATIONS):
        u, singular_values, _ = np.linalg.svd(
            _multiply_by_cooccurrence(documents, space), full_matrices=False
        )
        # A small directory can have a rank below DIMENSIONS; the remaining components are zero-padded.
        basis = u[:, singular_values > 1e-9]
        space = space._replace(
            axes=np.pad(basis, [(0, 0), (0, DIMENSIONS - basis.shape[1])])
        )
    return space


def _multiply_by_cooccurrence(
    documents: DataFrame, space: _SemanticSpace
) -> np.ndarray:
    """Run one power iteration step: multiply the components by the bucket co-occurrence matrix."""
    broadcast_space = documents.sparkSession.sparkContext.broadcast(tuple(space))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buckets, idf, components = broadcast_space.value
        sums = np.zeros(components.shape)
        for batch in batches:
            doc_idx, term_idx, weights = _compute_tfidf(batch, buckets, idf)
            sums += _sparse_dense_matmul(
                term_idx,
                doc_idx,
                weights,
                _sparse_dense_matmul(
                    doc_idx, term_idx, weights, components, len(batch)
                ),
                len(components),
            )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, "axes": _to_list_array(sums[nonzero_rows])}
        )

    partials = documents.mapInArrow(
        pickle_by_value(compute_partial_sums), "row bigint, axes array<double>"
    )
    totals = partials.groupBy("row").agg(
        Summarizer.sum(array_to_vector("axes")).alias("total")
    )
    totals = totals.select("row", vector_to_array("total").alias("axes")).toArrow()
    product = np.zeros(space.axes.shape)
    product[totals["row"].to_numpy()] = _to_matrix(totals["axes"])
    return product


def _project_documents(
    etab: DataFrame, documents: DataFrame, space: _SemanticSpace
) -> DataFrame:
    broadcast_space = documents.sparkSession.sparkContext.broadcast(tuple(space))

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, idf, components = broadcast_space.value
        for batch in batches:
            projected = _sparse_dense_matmul(
                *_compute_tfidf(batch, buckets, idf), components, len(batch)
            )
            norms = np.linalg.norm(projected, axis=1, keepdims=True)
            normalized = projected / np.where(norms > 0, norms, 1)
            yield pa.record_batch(
                {"id_etab": batch["id_etab"], "vector": _to_list_array(normalized)}
            )

    embeddings = documents.mapInArrow(
        pickle_by_value(embed_batches), "id_etab bigint, vector array<double>"
    )
    return etab.select("id_etab").join(embeddings, "id_etab", "left")


def _compute_tfidf(
    batch: pa.RecordBatch, buckets: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a batch's L2-normalised TF-IDF matrix in COO form: document indices, indices into `buckets`, weights."""
    bucket_to_idx = np.full(NUM_HASH_BUCKETS, -1)
    bucket_to_idx[buckets] = np.arange(len(buckets))
    terms = batch["terms"].flatten()
    term_idx = bucket_to_idx[terms.field("slot").to_numpy()]
    tf = 1 + np.log(terms.field("n").to_numpy())
    in_vocab = term_idx >= 0
    doc_idx = np.repeat(
        np.arange(len(batch)), batch["terms"].value_lengths().to_numpy()
    )[in_vocab]
    weights = tf[in_vocab] * idf[term_idx[in_vocab]]
    return (
        doc_idx,
        term_idx[in_vocab],
        weights / np.sqrt(np.bincount(doc_idx, weights**2))[doc_idx],
    )


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix with `num_rows` rows by a dense matrix."""
    return np.column_stack(
        [
            np.bincount(rows, values * dense_col[columns], num_rows)
            for dense_col in dense.T.copy()
        ]
    )


def _to_list_array(vectors: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * DIMENSIONS, vectors.astype(np.float64).ravel()
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
