"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.chat import format_conversations
from stayline.llm.decontamination import build_contamination_report
from stayline.llm.jaccard_join import jaccard_join
from stayline.llm.language_id import fit_language_models, identify_languages
from stayline.llm.lattice import read_vocabulary
from stayline.llm.line_dedup import remove_repeated_lines
from stayline.llm.lm_scoring import fit_language_model, score_documents
from stayline.llm.packing import pack_documents
from stayline.llm.quality import assess_quality
from stayline.llm.token_shards import read_sequences, write_token_shards
from stayline.llm.tokenizer import Tokenizer, vocabulary_path
from stayline.runtime import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
END_ID = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_tokenizer() -> Tokenizer:
    return Tokenizer(vocabulary_path(TOKENIZER_FILE))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's statistics, and whether it passes the base rules and fits its language and source."""
    return assess_quality(read_table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line spans that occur earlier in the corpus, and report the lines removed from each document."""
    removed_count_expr = "aggregate(removed_lines, 0L, (lines, span) -> lines + span.stop - span.start) AS n_removed_lines"
    return remove_repeated_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr("*", removed_count_expr)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece to a position in a 1024-token sequence."""
    return pack_documents(
        read_table(spark, data_dir), load_training_tokenizer(), END_ID
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One in four is excluded from training and flagged ``held_out``."""
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(one_in=4)
    predictions = identify_languages(docs, fit_language_models(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability. One in seven is excluded from training and flagged ``held_out``."""
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(one_in=7)
    model = fit_language_model(
        docs.filter(~held_out), read_vocabulary(vocabulary_path(PIECES_FILE))
    )
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token id shards to the shared scratch directory, and read the sequences back."""
    shards_path = new_scratch_path(spark, "token-shards")
    write_token_shards(
        read_table(spark, data_dir), shards_path, load_training_tokenizer(), END_ID
    )
    return read_sequences(spark, shards_path)


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as training texts with loss mask spans, skipping any that another one continues."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and where."""
    return build_contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join(read_table(spark, data_dir))


def _is_held_out(one_in: int) -> Column:
    """Return a deterministic holdout flag from a hash of ``doc_id``. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % one_in).eqNullSafe(2)
