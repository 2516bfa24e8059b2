"""Five-stage pipeline that turns raw documents into a shuffled training mixture.

Each stage takes a session, the previous stage's output, and the data directory containing the other tables. All but
the last preserve their input columns. Null, empty and very long texts, duplicate rows, empty tables and extra columns
are handled as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.decontamination import drop_contaminated
from barloom.llm.jaccard_join import drop_near_duplicates
from barloom.llm.mixing import mix_sources, compute_sampling_rates
from barloom.llm.quality import select_documents
from barloom.llm.queries import WELL_FORMED, train_quality_model, read_corpus_table
from barloom.llm.secrets import mask_secrets
from barloom.workspace import new_scratch_path


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts, using a model trained on the labelled documents in ``sf_dir``."""
    return select_documents(docs, train_quality_model(spark, sf_dir), WELL_FORMED)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by Jaccard similarity (at least 0.8) over five-word shingles.

    Keep one row per group, the one with the lowest id. Blank texts are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and blank texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each text and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs, compute_sampling_rates(docs))


STAGES = [
    ("quality_classifier", keep_well_formed),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_and_shuffle),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing results between them as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
