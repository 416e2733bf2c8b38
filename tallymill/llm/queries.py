"""Predefined queries that run each operator on a data directory with standard settings.

The directory contains the ``documents``, ``embeddings`` and ``labels`` Parquet tables. Tokenizer
files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    language,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    token_files,
)
from tallymill.llm.documents import text_bytes
from tallymill.llm.neighbours import NeighbourDescent
from tallymill.llm.piece_model import PieceModel
from tallymill.llm.pieces import encode_pieces
from tallymill.llm.privacy.candidates import KINDS
from tallymill.llm.privacy.examples import generate_synthetic_examples
from tallymill.llm.privacy.model import fit_span_model
from tallymill.llm.privacy.redaction import find_pii
from tallymill.llm.tokenizing import TextTokenizer, tokenizer_path
from tallymill.sources.scratch import materialize, new_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
}

SEQUENCE_LENGTH = 1024
NUM_SHARDS = 8


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the rest."""
    repeats_df = repeats.find_repeats(_read_texts(spark, data_dir), min_bytes=200)
    n_removed = F.aggregate(
        "repeats", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return repeats_df.select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(repeats.remaining_bytes(F.col("repeats")), 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label edges (cosine similarity >= 0.98) and connected component."""
    result = NeighbourDescent(threshold=0.98).near_duplicates(
        _read(spark, data_dir, "embeddings")
    )
    return result.drop("audited_recall")


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``certain`` PII, plus all detected spans."""
    docs = _read_texts(spark, data_dir)
    pii_df = find_pii(docs, fit_span_model(generate_synthetic_examples(docs)))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = _read(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(0)
    )
    filters = language.fit_language_filters(docs.filter(fold != 0))
    predictions = language.identify_language(docs, filters)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel.load(tokenizer_path("piece_bpe_32k.model"))
    encoded = encode_pieces(_read_texts(spark, data_dir), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 1,024-token sequences."""
    return packing_manifest(_read_texts(spark, data_dir))


def packing_manifest(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Build the :func:`packed_sequences` manifest for ``docs``; ``with_ids`` adds token ids."""
    tokenizer = TextTokenizer.load(
        docs.sparkSession, tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    chunks = packing.chunk_documents(docs, tokenizer, SEQUENCE_LENGTH, with_ids)
    return packing.pack_chunks(chunks, SEQUENCE_LENGTH)


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards, balanced by row count and stratified by source."""
    manifest = _read(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    return sharding.assign_shards(materialize(manifest, "manifest"), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files and read back per-document metadata."""
    tokenizer = TextTokenizer.load(spark, tokenizer_path("word_bpe_49k.json"), end_id=1)
    output_dir = new_scratch_folder(spark, "tokens")
    token_files.write_tokens(_read(spark, data_dir, "documents"), output_dir, tokenizer)
    return token_files.read_tokens(spark, output_dir, with_ids=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter result, using good labels as the reference set."""
    docs = _read_texts(spark, data_dir)
    ratios = quality.fit_log_ratios(
        docs, _read(spark, data_dir, "labels").filter("quality = 1")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = quality.score_quality(docs, ratios)
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "score")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (four-word shingles) and component (Hamming distance <= 4)."""
    result = simhash.near_duplicates(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return result.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "documents").select("doc_id", "text")


def _format_spans(spans: Column) -> Column:
    """Format spans (already sorted by start) as comma-separated ``kind:start:end``, by kind."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    by_kind = F.concat(*map(filter_by_kind, KINDS))
    formatted = F.transform(
        by_kind, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
