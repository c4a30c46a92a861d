"""Build training batches from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the output of the previous stage, and the data directory, which also
contains the ``labels`` and ``benchmark`` tables. All stages except the last return the retained
documents with their schema unchanged.

Null text is treated as empty, long texts are not truncated, and extra columns may have any name.
From the second stage on, rows are deduplicated by ``doc_id`` and rows with a null ID are dropped.
Among exact or near duplicates, the smallest ID is kept. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from txnlens.llm.corpus import read_corpus_table
from txnlens.llm.decontamination import drop_contaminated
from txnlens.llm.exact_dedup import drop_exact_duplicates
from txnlens.llm.near_dedup import drop_near_duplicates
from txnlens.llm.packing import pack_documents
from txnlens.llm.quality import drop_low_quality
from txnlens.llm.queries import END_OF_TEXT_ID, TOKENIZER_FILE, train_quality_model
from txnlens.llm.tokenizing import Vocabulary
from txnlens.session import new_run_folder
from txnlens.sources.scratch import write_and_read


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with a quality classifier trained on them. Keep all if there are no labels."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_first_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalization."""
    return drop_exact_duplicates(docs)


def keep_first_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share a passage with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each sequence a length bucket, batch and slot."""
    return pack_documents(docs, Vocabulary.load(TOKENIZER_FILE, END_OF_TEXT_ID))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_first_copy),
    ("near_dedup", keep_first_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    run_dir = new_run_folder(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
