"""Tests for the queries and the pipeline on realistic, edge-case and empty tables."""

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from dockledger.llm import queries, statements
from dockledger.llm.tables import read_table
from dockledger.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import generate_text, write_tables
from tests.support import assert_same_rows, collect_rows

QUERIES = [
    corpus_pipeline.run,
    queries.quality_scores,
    queries.personal_data_spans,
    queries.source_mix,
    queries.benchmark_contamination,
    queries.later_copies_removed,
    queries.url_verdicts,
    queries.embedding_groups,
    queries.repeated_passages_removed,
    queries.simhash_groups,
    queries.predicted_languages,
]

# Column and variable names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key document text_hash score features span spans value digits start end size slot node "
    "digest doc host path held_out component_id reach n a.b"
).split()


def run_queries(spark, folder, query_fns=QUERIES):
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark, folder).toArrow().to_pandas(), query_fns
        )
        return {
            query.__name__: pdf for query, pdf in zip(query_fns, results, strict=True)
        }


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def results(spark, realistic_folder):
    return run_queries(spark, realistic_folder, QUERIES[1:])


@pytest.fixture(scope="module")
def table(realistic_folder):
    return lambda name: pd.read_parquet(f"{realistic_folder}/{name}.parquet")


@pytest.fixture(scope="module")
def texts(table):
    return table("documents").set_index("doc_id").text.to_dict()


@pytest.mark.parametrize("name", ["url_verdicts", "repeated_passages_removed"])
def test_query_matches_reference_sql(results, realistic_folder, name):
    with duckdb.connect() as conn:
        for view in ("documents", "pages"):
            conn.read_parquet(f"{realistic_folder}/{view}.parquet").create_view(view)
        expected = conn.sql(getattr(statements, name.upper()))
        assert list(results[name].columns) == expected.columns
        assert_same_rows(results[name].itertuples(index=False), expected.fetchall())


def test_quality_and_language_accuracy_on_held_out_documents(results, table):
    quality_pdf = results["quality_scores"].merge(table("labels")).query("held_out")
    assert (quality_pdf.predicted == quality_pdf.quality).groupby(
        quality_pdf.quality
    ).mean().min() > 0.92
    language_pdf = (
        results["predicted_languages"].merge(table("documents")).query("held_out")
    )
    assert (language_pdf.lang_pred == language_pdf.lang).mean() > 0.98


def test_digests_match_brute_force(results, texts):
    expected_dedup = brute_force.remove_duplicate_byte_spans(texts, 100)
    for row in results["later_copies_removed"].itertuples():
        spans, kept = expected_dedup[row.doc_id]
        assert (row.n_spans, row.n_bytes - row.n_removed) == (len(spans), len(kept))
        assert row.kept_sha256 == sha256(kept)
    for row in results["personal_data_spans"].itertuples():
        expected_spans = [
            ":".join(map(str, span))
            for span in brute_force.find_pii_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode())
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
    for row in results["simhash_groups"].itertuples():
        assert row.fingerprint == f"{brute_force.simhash(texts[row.doc_id]):016x}"


def test_secret_classifier_detects_exactly_the_assigned_tokens(results, texts):
    actual, expected = set(), set()
    for row in results["personal_data_spans"].itertuples():
        actual |= {
            (row.doc_id, span)
            for span in row.spans.split(",")
            if span.startswith("secret")
        }
        for token in re.finditer(r'(?i)token\W+"([0-9a-f]{40})"', texts[row.doc_id]):
            expected.add((row.doc_id, f"secret:{token.start(1)}:{token.end(1)}"))
    assert expected and actual == expected


def test_detects_all_verbatim_benchmark_items(results, table, texts):
    items = table("benchmark").set_index("item_id").text.to_dict()
    for row in results["benchmark_contamination"].itertuples():
        assert {
            item_id for item_id in items if items[item_id] in texts[row.doc_id]
        } <= set(row.item_ids)
    assert 0 < results["benchmark_contamination"].contaminated.mean() < 0.05


def test_empty_tables_give_empty_results(spark, tmp_path):
    assert all(pdf.empty for pdf in run_queries(spark, write_tables(tmp_path)).values())


def test_nulls_duplicates_and_conflicting_columns_do_not_drop_rows(spark, tmp_path):
    rows = [{"doc_id": 2, "text": generate_text(2), "lang": "aa", "source": "web"}] * 2
    rows += [{}, {"doc_id": 3, "text": ""}, {"text": generate_text(4)}]
    folder = write_tables(
        tmp_path,
        CONFLICTING_COLUMNS,
        documents=rows,
        labels=[
            {},
            {"doc_id": 3},
            *[{"doc_id": doc_id, "quality": 1} for doc_id in (2, 2, 3)],
        ],
        benchmark=[{}, {"item_id": 1, "text": generate_text("item", 20)}],
        embeddings=[{}, {"vec_id": 3}, *[{"vec_id": 1, "embedding": [1.0]}] * 3],
        pages=[{}, {"page_id": 3}, *[{"page_id": 1, "url": "http://example.com/"}] * 3],
    )
    counts = {name: len(result) for name, result in run_queries(spark, folder).items()}
    assert (
        counts.pop("run") > 0
        and counts.pop("source_mix") >= 5
        and set(counts.values()) == {5}
    )


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    benchmark_text = generate_text("item", 25)
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(90)}
    # Synthetic cases: low-quality text, a duplicate, benchmark contamination and an email address.
    texts |= {
        doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in range(80, 90)
    }
    texts |= {
        90: texts[5],
        91: f"{generate_text(91)} {benchmark_text}",
        92: f"{generate_text(92)} jo@example.com {generate_text(93)}",
    }
    folder = write_tables(
        tmp_path,
        CONFLICTING_COLUMNS,
        documents=[
            {
                "doc_id": n,
                "text": text,
                "source": "web" if n % 9 else "books",
                "n_chars": len(text),
            }
            for n, text in texts.items()
        ],
        labels=[{"doc_id": doc_id, "quality": 1} for doc_id in range(70)],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    input_df = docs_df = read_table(spark, folder, "documents")
    remaining_ids, dropped_by_stage = set(texts), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        dropped_by_stage.append(
            remaining_ids - {doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [set(range(80, 90)), {90}, {91}, set(), set()]
    redacted = texts[92].replace("jo@example.com", "<EMAIL>")
    assert set(collect_rows(docs_df.where("doc_id = 92"), "text", "n_chars")) == {
        (redacted, len(redacted))
    }
    books_df = docs_df.where("source = 'books'")
    assert abs(books_df.count() - books_df.first().target_weight * docs_df.count()) < 1
