"""Test the pipeline on a synthetic corpus with known cases, and the queries on the sample tables."""

import os
import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ardoise.llm import queries
from ardoise.llm.secret_scan import MASK
from ardoise.llm.sql import get_sql_statement
from tests.brute_force.terms import group_by
from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    inject_insults,
    junk,
    generate_text,
    with_conflicting_columns,
    replace_random_words,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Fake credential for the tests; it grants no access.
CREDENTIAL = "b47e09c2d51f8a36e7c014b9f2d6a583"

OUTPUT_SCHEMAS = {
    "quality_rules": (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, quality_score double"
    ),
    "url_verdicts": (
        "page_id bigint, host string, path string, rule string, verdict string, trust double, distrust double"
    ),
    "bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "top_k_search": "query_id bigint, rank int, vec_id bigint, score bigint",
    "secret_findings": (
        "doc_id bigint, n_candidates bigint, n_secrets bigint, "
        "secrets array<struct<start:bigint,length:bigint,rule:string,score:double>>, redacted_sha256 string"
    ),
    "best_fit_packing": (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    "jaccard_join": "doc_id bigint, n_shingles bigint, component_id bigint, n_links bigint",
    "token_counts": "doc_id bigint, n_pre_tokens bigint, n_tokens bigint, log_probability double",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
}


@pytest.fixture(scope="module")
def planted():
    """Return texts grouped by expected outcome. Document IDs are assigned in this order."""
    rng = random.Random(0)

    def generate_texts(count):
        return [generate_text(rng, rng.randint(80, 300)) for _ in range(count)]

    clean = [*generate_texts(200), generate_text(rng, 3000)]
    return {
        "clean": clean,
        "leaking": [f'{text} token = "{CREDENTIAL}" end' for text in generate_texts(3)],
        "copied": clean[:5] * 4
        + [replace_random_words(text, rng, ["changed"]) for text in clean[5:15]],
        "toxic": [inject_insults(text, rng) for text in generate_texts(50)],
        "junk": [junk(text, rng) for text in generate_texts(90)] + [None, ""],
    }


def write_corpus(folder, planted, flip=lambda doc_id: False):
    categories, texts = zip(
        *((category, text) for category, texts in planted.items() for text in texts)
    )
    ids = range(len(texts))
    lengths = [len(text) if text is not None else None for text in texts]
    metadata = {
        "lang": ["en"] * len(ids),
        "source": ["web"] * len(ids),
        "n_chars": lengths,
    }
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, **metadata}),
        folder / "documents.parquet",
    )
    quality = [int(category != "junk") for category in categories]
    toxic = [int((categories[i] == "toxic") != flip(i)) for i in ids]
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality, "toxic": toxic}),
        folder / "labels.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, planted):
    return write_corpus(tmp_path_factory.mktemp("corpus"), planted)


def test_pipeline_packs_only_clean_documents_and_redacts_secrets(
    spark, corpus, planted, tokenizer
):
    pieces = sorted(
        collect_rows(corpus_pipeline.run(spark, corpus)), key=lambda piece: piece.start
    )
    packed = {
        doc_id: [i for piece in doc_pieces for i in piece.ids]
        for doc_id, doc_pieces in group_by(pieces, "doc_id").items()
    }
    expected_texts = [
        text.replace(CREDENTIAL, MASK) for text in planted["clean"] + planted["leaking"]
    ]
    assert sorted(packed) == list(range(len(expected_texts)))
    assert packed == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for n, text in enumerate(expected_texts)
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, planted, side_by_side, name
):
    clean_text = planted["clean"][0]
    text_with_secret = planted["leaking"][0]
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, clean_text, "en", None, 5),
        *[(100, text_with_secret, None, "web", len(text_with_secret))] * 2,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "score kept component_id secrets row length",
    )

    def run_stage(name):
        stage = dict(corpus_pipeline.STAGES)[name]
        assert stage(spark, docs.limit(0), corpus).isEmpty()
        result = stage(spark, docs, corpus)
        return result.dtypes, collect_rows(result)

    dtypes, output_rows = side_by_side(run_stage)
    assert {None, 100} <= {row.doc_id for row in output_rows}
    assert dtypes == docs.dtypes or name == "best_fit_packing"
    if name == "secret_scans":
        masked = text_with_secret.replace(CREDENTIAL, MASK)
        assert [
            (row.text, row.n_chars) for row in output_rows if row.doc_id == 100
        ] == [(masked, len(masked))] * 2


def test_held_out_labels_do_not_affect_toxicity_scores(
    spark, corpus, planted, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    scores = collect_sorted_tuples(queries.toxicity_scores(spark, corpus))
    assert (
        collect_sorted_tuples(
            queries.toxicity_scores(
                spark, write_corpus(tmp_path, planted, flip=is_held_out)
            )
        )
        == scores
    )
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in scores)


@pytest.mark.parametrize("name", OUTPUT_SCHEMAS)
def test_query_covers_entire_sample_table(spark, folder_of, side_by_side, name):
    def read_table(table_name):
        return pq.read_table(
            os.path.join(folder_of("sf0.01"), f"{table_name}.parquet")
        ).to_pydict()

    def run_query(name):
        result = getattr(queries, name)(spark, folder_of("sf0.01"))
        return ", ".join(map(" ".join, result.dtypes)), collect_rows(result)

    schema, rows = side_by_side(run_query)
    expected_ids = {
        "doc_id": read_table("documents")["doc_id"],
        "page_id": read_table("pages")["page_id"],
        "query_id": [
            vec_id for vec_id in read_table("embeddings")["vec_id"] if vec_id % 20 == 0
        ],
    }
    key = schema.split()[0]
    assert schema == OUTPUT_SCHEMAS[name] and {row[key] for row in rows} == set(
        expected_ids[key]
    )

    if name in ("jaccard_join", "top_k_search"):
        with duckdb.connect() as connection:
            for view_name in ("documents", "embeddings"):
                connection.execute(
                    f"CREATE VIEW {view_name} AS FROM read_parquet('{folder_of('sf0.01')}/{view_name}.parquet')"
                )
            assert_same_rows(
                rows,
                connection.sql(get_sql_statement(name)).to_arrow_table().to_pylist(),
            )
    if name in ("quality_rules", "toxicity_scores"):
        label_col, prediction_col = (
            ("quality", "kept") if name == "quality_rules" else ("toxic", "predicted")
        )
        true_labels = dict(
            zip(read_table("labels")["doc_id"], read_table("labels")[label_col])
        )
        held_out_rows = (
            row
            for row in rows
            if row.doc_id in true_labels
            and zlib.crc32(str(row.doc_id).encode()) % 5 == 0
        )
        is_correct = [
            row[prediction_col] == true_labels[row.doc_id]
            for row in held_out_rows
            if not row.get("base_failed")
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct) > 0
