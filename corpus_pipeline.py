"""Five-stage pipeline from raw documents to a training mix. Each stage reads the previous output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. The
first four only filter ``docs`` and preserve its schema, so column names cannot collide. Texts that
are null or have no letters are dropped in the first stage, and duplicate rows in the second. Null
ids, languages and sources pass through. Texts are read without truncation, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from linktime.llm import decontamination, exact_dedup, language, near_dedup
from linktime.llm.documents import TEXT_CODEC
from linktime.llm.minhash import MinHashConfig
from linktime.llm.queries import read_table, build_standard_mix
from linktime.sources.scratch import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents matching no language."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return near_dedup.drop_near_duplicates(
        docs, MinHashConfig(shingle_words=5, percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text segments of the mix. Read them ordered by ``slot`` and ``block_offset``."""
    return build_standard_mix(docs).texts(docs)


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on the documents, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, compression=TEXT_CODEC)
    return docs
