"""Queries that run each corpus operator on a full table from a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size

from linktime.llm import (
    chat,
    decontamination,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    style_tree,
    surrogates,
    warc,
)
from linktime.llm.minhash import MinHashConfig
from linktime.sources.scratch import new_folder
from linktime.sources.tables import DataFolder

SURROGATE_SECRET_SETTING = "spark.linktime.surrogateSecret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(DataFolder(spark, data_dir).path(name))


def build_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Mix sources with cyclic weights 5, 2, 1, a budget of 150% of all words and up to two epochs."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(5, 2, 1), share=1.5, max_epochs=2
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations for training, excluding any contained in a longer conversation."""
    return chat.render_conversations(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language and spans, with 25% ``held_out`` from model training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = language.fit_language_model(docs.filter(~held_out))
    return docs.withColumn(
        "verdict", language.detect_language(col("text"), model)
    ).select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.spans",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a new content-addressed archive and read back their WARC record metadata."""
    archive_dir = new_folder(spark, "web-archive")
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)

    def get_header(name: str) -> Column:
        return warc.extract_header_field(col("record"), name)

    return warc.restore_records(spark, archive_dir).select(
        get_header(warc.PAGE_ID_FIELD).cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        warc.payload_digest(col("payload")).alias("payload_digest"),
        get_header("WARC-Type").alias("record_type"),
        get_header(warc.REFERS_TO_PAGE_ID_FIELD).cast("bigint").alias("refers_to"),
        length("record").cast("bigint").alias("record_bytes"),
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values.

    The secret key is read from ``spark.linktime.surrogateSecret``. It defaults to empty, which
    makes test runs reproducible but lets anyone verify a guess at an original value. Set it before
    releasing a corpus.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = surrogates.pseudonymize_pii(
        docs, spark.conf.get(SURROGATE_SECRET_SETTING, "")
    )
    return pseudonymized.withColumn("n_replaced", size("spans").cast("bigint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.summarize_contamination(
        docs, decontamination.find_benchmark_overlaps(docs, benchmark)
    )


EXACT_COPY_GROUPS_SQL = """
    WITH normalised AS (
        SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                 'abcdefghijklmnopqrstuvwxyz') AS content
        FROM documents)
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
    FROM normalised WINDOW equal AS (PARTITION BY content)
"""


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the document to keep in each group."""
    duplicates = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return duplicates.drop("row_key").withColumnRenamed("sha256", "text_sha256")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = style_tree.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component (3-word shingles, 85% similarity)."""
    docs = read_table(spark, data_dir, "documents")
    components = near_dedup.find_near_duplicates(
        docs, MinHashConfig(shingle_words=3, percent=85)
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return components.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``build_standard_mix`` uses from each document."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).usage()
