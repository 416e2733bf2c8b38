"""Pipeline that cleans raw documents and packs their tokens into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the input columns; stages that modify ``text`` also recompute ``n_chars``. All
columns are nullable, duplicate rows are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.language import filter_by_language_score, fit_language_filters
from tallymill.llm.privacy.examples import generate_synthetic_examples
from tallymill.llm.privacy.model import fit_span_model
from tallymill.llm.privacy.redaction import redact_pii
from tallymill.llm.queries import packing_manifest
from tallymill.llm.repeats import remove_repeats
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.workspace import workspace
from tallymill.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Documents with a null ``lang`` are still scored. If every ``lang`` is null, the result is empty.
    """
    return filter_by_language_score(docs, fit_language_filters(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and drop rows left without text."""
    return _recompute_n_chars(remove_repeats(docs, min_bytes=200)).filter(
        F.col("text") != ""
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, IP addresses, card numbers and phone numbers with tags, keeping all rows."""
    return _recompute_n_chars(
        redact_pii(docs, fit_span_model(generate_synthetic_examples(docs)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens, followed by an end token, into 1,024-token sequences.

    Each chunk includes its token ``ids``, so ``packing.assemble_sequences`` needs no other input.
    """
    return packing_manifest(docs, with_ids=True)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on ``<sf_dir>/documents.parquet``, writing each result to Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (final_stage_name, final_stage) = PIPELINE_STAGES
    with workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
