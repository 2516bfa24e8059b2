"""Queries that run each corpus operator on a full table in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.decontamination import flag_contamination
from barloom.llm.embedding_dedup import find_near_duplicate_vectors
from barloom.llm.frames import checkpoint_with_cleanup
from barloom.llm.html_extraction import extract_main_text
from barloom.llm.jaccard_join import jaccard_components
from barloom.llm.licenses import scan_licenses
from barloom.llm.mixing import mix_sources, compute_sampling_rates
from barloom.llm.quality import OrdinalModel, fit_quality_model, grade_documents
from barloom.llm.secrets import SECRET_KINDS, find_secrets
from barloom.llm.toxicity import fit_toxicity_model, score_toxicity
from barloom.llm.warc_reader import read_warc, warc_field
from barloom.llm.warc_writer import PAGE_ID_FIELD, write_warc
from barloom.operators.joins import join_lookup
from barloom.sources.dataset import table_path
from barloom.workspace import new_scratch_path

# Grades derived from the quality and toxic labels: junk, well formed but toxic, and clean.
JUNK, WELL_FORMED, CLEAN = range(3)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def train_quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train the three-grade quality model on the labelled documents in ``data_dir``."""
    non_junk_grade = F.when(F.col("toxic") == 1, WELL_FORMED).otherwise(CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, non_junk_grade
    )
    ratings_df = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), ratings_df
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being well formed or better, and keep flag."""
    return grade_documents(
        read_corpus_table(spark, data_dir, "documents"),
        train_quality_model(spark, data_dir),
        WELL_FORMED,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate vectors within each label, at a cosine similarity threshold of 0.93.

    Returns each vector's neighbour count, its connected component, and whether it is kept after deduplication.
    """
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC to a new folder, then read back each page's record with its payload size and digest.

    Revisit records take their size and digest from the response they refer to.
    """
    folder = folder or new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    payload_metadata = F.struct(
        F.octet_length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest"),
    )
    records_df = read_warc(spark, folder).select(
        warc_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        "record_type",
        F.coalesce("refers_to", "record_id").alias("response_id"),
        F.when(F.col("record_type") == "response", payload_metadata).alias("payload"),
    )
    records_df = checkpoint_with_cleanup(records_df)
    responses_df = records_df.filter(F.isnotnull("payload")).select(
        "response_id", F.col("page_id").alias("first"), "payload"
    )
    return join_lookup(
        records_df.drop("payload"), responses_df.distinct(), ["response_id"], "left"
    ).select(
        "page_id",
        F.col("payload.bytes").alias("payload_bytes"),
        F.col("payload.digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("first")).alias("refers_to"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the regex-detected spans, and a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(*kinds: str) -> Column:
        span_strings = F.transform(
            filter_spans(*kinds),
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    *regex_kinds, token_efficiency_kind = SECRET_KINDS
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, regex_kinds),
        F.sha2(format_spans(*regex_kinds), 256).alias("base_sha256"),
        format_spans(*SECRET_KINDS).alias("spans"),
        count_spans(token_efficiency_kind),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same expected size, weighting each source by the square root of its size."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs_df, compute_sampling_rates(docs_df))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contamination(
        *(
            read_corpus_table(spark, data_dir, table_name)
            for table_name in ("documents", "benchmark")
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and flag scores of 0.3 or more. A quarter of the ids are held out for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted_label = (F.col("score") >= 0.3).cast("int")
    scores_df = score_toxicity(docs_df, model)
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
