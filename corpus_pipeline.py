"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.decontamination import drop_contaminated
from stayline.llm.jaccard_join import drop_near_duplicates
from stayline.llm.line_dedup import drop_repeated_lines
from stayline.llm.packing import pack_documents
from stayline.llm.quality import drop_low_quality
from stayline.llm.queries import END_ID, read_table, load_training_tokenizer
from stayline.llm.tables import save


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are too short, too repetitive, or outliers in their language and source.

    Null and empty texts are too short. Repeated rows stay or go together.
    """
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, drop documents left blank, and recompute ``n_chars``.

    Texts that were already null or empty pass through unchanged. Duplicate rows get the same result.
    """
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates.

    Identical rows count as duplicates. Null and empty texts never match and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a 1024-token sequence. Null or empty text yields only the end token."""
    return pack_documents(docs, load_training_tokenizer(), END_ID)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name, bulky=True)
    return docs
