import html
import os
import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barloom.llm import queries, sql
from barloom.llm.secrets import find_secrets
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import make_documents_df, with_text_columns

TABLES = ["documents", "labels", "benchmark", "embeddings", "pages"]
QUERIES = [
    queries.quality_grades,
    queries.embedding_duplicates,
    queries.warc_round_trip,
    queries.secret_findings,
    queries.source_mixture,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.page_texts,
    queries.license_findings,
    queries.text_duplicates,
    corpus_pipeline.run,
]


@cache
def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def join_input_table(result_df, folder, name):
    return result_df.toPandas().merge(
        table(folder, name), on=result_df.columns[0], suffixes=("", "_given")
    )


@pytest.fixture(scope="module")
def results_on_empty_tables(spark, small_market, tmp_path_factory):
    """Run the queries on empty tables concurrently, since each uses only one core when there are no rows."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{small_market}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, str(data_dir)).collect(), query
            )
            for query in QUERIES
        }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(results_on_empty_tables, query):
    assert results_on_empty_tables[query].result() == []


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.embedding_duplicates, sql.EMBEDDING_DUPLICATES_SQL),
        (queries.warc_round_trip, sql.WARC_ROUND_TRIP_SQL),
        (queries.text_duplicates, sql.TEXT_DUPLICATES_SQL),
    ],
    ids=["embeddings", "archives", "texts"],
)
def test_query_matches_reference_sql(spark, medium_market, query, statement):
    assert_same_table(
        query(spark, medium_market).toArrow(), run_sql(statement, medium_market, TABLES)
    )


def test_quality_grades_match_labels(spark, medium_market):
    rows = join_input_table(
        queries.quality_grades(spark, medium_market), medium_market, "labels"
    )
    assert (rows.keep == (rows.quality == 1)).mean() > 0.99


def test_toxicity_precision_and_recall_on_held_out_set(spark, large_market):
    rows = join_input_table(
        queries.toxicity_scores(spark, large_market), large_market, "labels"
    ).query("held_out")
    assert rows.toxic[rows.predicted == 1].mean() > 0.95
    # Some low-quality documents inherit the toxic label from their source text but contain no abusive content.
    assert rows.query("toxic == 1 and quality == 1").predicted.mean() > 0.95


def test_quoted_benchmark_items_are_flagged(spark, medium_market):
    rows = join_input_table(
        queries.benchmark_contamination(spark, medium_market),
        medium_market,
        "documents",
    )
    items = [
        re.sub(r"\W+", " ", item.lower()).strip()
        for item in table(medium_market, "benchmark").text
    ]
    normalized_texts = rows.text.str.lower().str.replace(r"\W+", " ", regex=True)
    contains_item = normalized_texts.map(
        lambda text: any(item in text for item in items)
    )
    assert contains_item.any() and rows.contaminated.equals(contains_item)


def test_page_texts_match_article_content(spark, large_market):
    rows = join_input_table(
        queries.page_texts(spark, large_market), large_market, "pages"
    )
    articles = rows.html.str.extract("(?s)<article>(.*)</article>")[0].str.replace(
        "<[^>]*>", " ", regex=True
    )
    assert rows.text.tolist() == [
        " ".join(html.unescape(article).split()) for article in articles
    ]


def test_license_lines_are_detected(spark, medium_market):
    rows = join_input_table(
        queries.license_findings(spark, medium_market), medium_market, "documents"
    )
    assert (rows.n_licenses > 0).equals(
        rows.text.str.contains("License|rights reserved")
    )


def test_secret_findings_report_spans_and_digest(spark, tmp_path):
    # These credentials are fake test data.
    text = f"token={'0a1b' * 6} q8ZxT3vLk9WbN2yRf7HdJ4sP"
    make_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    digests = (
        spark.range(1)
        .select(*(F.sha2(F.lit(spans), 256) for spans in ("assign:0:30,hex:6:30", "")))
        .first()
    )
    assert list(map(tuple, findings)) == [
        (1, 1, 0, 1, digests[0], "assign:0:30,hex:6:30,random:31:55", 1),
        (2, 0, 0, 0, digests[1], "", 0),
    ]


def test_pipeline_stages_process_edge_case_documents(spark, medium_market, tmp_path):
    input_df = queries.read_corpus_table(spark, medium_market, "documents")
    clean_text = (
        join_input_table(input_df, medium_market, "labels")
        .query("quality == 1 and toxic == 0")
        .text.iloc[0]
    )
    edge_cases = [
        (-1, None, None, None, None),
        (-2, "", "en", "src0", 0),
        (None, f"{clean_text} " * 300, None, None, None),
    ]
    docs = input_df.unionByName(input_df.where("doc_id < 50")).unionByName(
        spark.createDataFrame(edge_cases, input_df.schema)
    )
    docs = with_text_columns(docs, "score", "node", "row_key", "doc")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, medium_market).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.toPandas())
    filtered, deduplicated, decontaminated, masked, mixed = results

    assert all(
        list(rows.columns) == [*input_df.columns, "score", "node", "row_key", "doc"]
        for rows in results[:-1]
    )
    labels = table(medium_market, "labels").set_index("doc_id").quality
    assert (
        labels.index.isin(filtered.doc_id) == (labels == 1)
    ).mean() > 0.99 and filtered.text.str.len().min() > 0
    assert (
        deduplicated.text.is_unique
        and 0.8 * filtered.text.nunique() < len(deduplicated) < filtered.text.nunique()
    )
    assert not any(
        item in text
        for item in table(medium_market, "benchmark").text
        for text in decontaminated.text
    )
    assert (
        0.9 * len(deduplicated) < len(decontaminated) == len(masked) < len(deduplicated)
    )
    assert (
        masked.text.str.contains("[SECRET]", regex=False).any()
        and (masked.n_chars == masked.text.str.len()).all()
    )
    assert find_secrets(docs).where("size(spans) > 0").isEmpty()
    assert set(mixed.text) < set(masked.text) and mixed.copies.max() > 1
