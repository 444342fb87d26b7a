"""Training corpus pipeline: filter raw documents, remove near duplicates, mix sources and tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All stages but the last preserve the schema of ``docs``. See each operator's docstring for how it
handles nulls, empty texts, ties and duplicate rows. Empty input produces empty output, and extra columns pass through.
"""

from pyspark.sql import DataFrame, SparkSession

from payerlake.llm.byte_pairs import resolve_tokenizer_path
from payerlake.llm.jaccard_join import JaccardSettings, drop_near_duplicates
from payerlake.llm.mixing import assign_cyclic_weights, mix_documents
from payerlake.llm.quality_classifier import filter_by_predicted_quality
from payerlake.llm.quality_rules import filter_by_quality_rules
from payerlake.llm.queries import PIECE_MODEL_FILE
from payerlake.llm.sentence_pieces import encode_pieces
from payerlake.llm.tables import read_table, read_trusted_ids
from payerlake.runtime import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or dissimilar to the trusted documents."""
    return filter_by_quality_rules(docs, read_trusted_ids(spark, sf_dir))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no words and those rejected by a classifier trained on trusted documents vs. all ``docs``."""
    return filter_by_predicted_quality(docs, read_trusted_ids(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on 5-word shingles, keeping one row (the lowest id) per cluster."""
    return drop_near_duplicates(docs, JaccardSettings(shingle_size=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match cyclic source weights of 1, 2 and 3 (null source last)."""
    return mix_documents(docs, assign_cyclic_weights(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with SentencePiece token ids (no tokens for null text) and flag whether they round-trip."""
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL_FILE), verify=True
    ).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
