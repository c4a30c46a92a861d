"""Predefined corpus queries. Each takes a session and a data directory and returns a DataFrame.

The directory contains the Parquet tables listed in ``corpus.SCHEMAS``. Tokenizer files are read from
the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import DataFrame, SparkSession

from txnlens.llm.chat_format import format_conversations, read_back
from txnlens.llm.chosen_path import SimilarityConfig
from txnlens.llm.corpus import IS_HELD_OUT, read_corpus_table
from txnlens.llm.decontamination import build_contamination_report
from txnlens.llm.exact_dedup import exact_duplicates
from txnlens.llm.language_id import fit_language_filter, identify_languages
from txnlens.llm.line_dedup import drop_repeated_lines
from txnlens.llm.near_dedup import near_duplicates
from txnlens.llm.packing import pack_documents
from txnlens.llm.quality import QualityModel, fit_quality_model, score_quality
from txnlens.llm.substring_dedup import drop_repeated_passages
from txnlens.llm.token_store import TokenStore
from txnlens.llm.tokenizing import Vocabulary
from txnlens.operators.frames import aggregate, project
from txnlens.session import new_run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50256


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return drop_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, and return line counts and a text checksum."""
    cleaned = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), min_docs=10
    )
    return project(
        cleaned, "doc_id", "n_lines", "n_dropped", kept_sha256="sha2(text, 256)"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    groups = exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    columns = ("doc_id", "keep_id", "group_size", "kept")
    return project(groups, *columns, text_sha256="lower(hex(digest))")


def length_bucket_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and assign each sequence a length bucket, batch and slot."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, Vocabulary.load(TOKENIZER_FILE, END_OF_TEXT_ID))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=85))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_filter(docs.filter(f"NOT {IS_HELD_OUT}"))
    )
    return project(
        predictions,
        "doc_id",
        held_out=IS_HELD_OUT,
        lang_pred="lang_pred",
        score="score",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document shares a passage with the benchmark, and with which items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_contamination_report(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return project(
        scored, "doc_id", held_out=IS_HELD_OUT, score="score", predicted="predicted"
    )


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, and read back each one's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = output_dir or new_run_folder(spark, "token-shards")
    stored = TokenStore.write(
        docs, path, Vocabulary.load(TOKENIZER_FILE, end_id=0)
    ).documents()
    return project(stored, "doc_id", "start", "n_tokens", ids_crc32="crc32(token_ids)")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all but the held-out third, using documents labelled ``quality = 1`` as positives."""
    train_docs = docs.filter(f"NOT {IS_HELD_OUT}")
    return fit_quality_model(
        train_docs, labels.filter(f"quality = 1 AND NOT {IS_HELD_OUT}")
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and the loss-mask text parsed back from each.

    A digest covers a whole conversation, so the parts of a very long one are reassembled here.
    """
    parts = project(
        read_back(format_conversations(turns)),
        "conv_id",
        "part",
        n_turns="size(turns)",
        said=r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')",
        masked="array_join(loss_texts, '')",
        n_chars="length(text)",
    )
    sorted_parts = "sort_array(collect_list(struct(part, said, masked)))"
    return aggregate(
        parts,
        ["conv_id"],
        n_turns="sum(n_turns)",
        turns_sha256=f"sha2(array_join({sorted_parts}.said, ''), 256)",
        loss_chars="sum(length(masked))",
        loss_sha256=f"sha2(array_join({sorted_parts}.masked, ''), 256)",
        formatted_chars="sum(n_chars)",
    )
