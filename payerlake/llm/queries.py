"""Named queries: each corpus operator applied, with its production parameters, to a whole table of a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from payerlake.llm.byte_pairs import resolve_tokenizer_path
from payerlake.llm.context_tree import score_with_context_trees
from payerlake.llm.embedding_dedup import cluster_embeddings
from payerlake.llm.frames import empty_if_null
from payerlake.llm.html_extraction import extract_main_text
from payerlake.llm.jaccard_join import JaccardSettings, cluster_by_jaccard
from payerlake.llm.mixing import assign_cyclic_weights, plan_mix
from payerlake.llm.quality_classifier import score_quality
from payerlake.llm.quality_rules import fit_log_ratios, evaluate_quality_rules
from payerlake.llm.sentence_pieces import encode_pieces
from payerlake.llm.tables import held_out, read_table, read_trusted_ids
from payerlake.llm.token_counts import (
    longest_prefix_within_budget,
    count_prefix_tokens,
    with_prefix_counts,
)
from payerlake.llm.unigram_model import score_with_unigrams
from payerlake.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from payerlake.llm.url_labels import build_seed_labels

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed into the corpus, by the longest of `URL_RULES` or else by the model."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, fit_url_model(build_seed_labels(spark)), URL_RULES
    ).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under context trees and under a unigram baseline, with a tenth held out of both."""
    docs = read_table(spark, data_dir, "documents")
    unseen = held_out(10)
    scores = score_with_unigrams(docs, ~unseen).join(
        score_with_context_trees(docs, ~unseen, fold=True), "doc_id"
    )
    return scores.select("doc_id", unseen.alias("held_out"), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be of good quality, learnt from the good labels outside a held-out fifth."""
    unseen = held_out(5)
    scores = score_quality(
        read_table(spark, data_dir, "documents"),
        read_trusted_ids(spark, data_dir).filter(~unseen),
    )
    return scores.select(
        "doc_id", unseen.alias("held_out"), "score", "predicted", "class_prior"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's signs of degenerate text, and whether it is enough like the well-labelled ones to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return evaluate_quality_rules(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    ).drop("text")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each page, as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars", "path")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's class of near duplicates within its label, linked at a cosine of 0.98."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words taken from each document for a mix as large as the corpus, with sources weighing 1, 2, 3 in turn."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens, whether they exceed a context of `CONTEXT_TOKENS`, and how many characters fit in one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_prefix_counts(docs, resolve_tokenizer_path(BYTE_BPE_FILE)).select(
        "doc_id",
        octet_length(empty_if_null("text")).cast("long").alias("n_bytes"),
        count_prefix_tokens().alias("n_tokens"),
        (count_prefix_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within_budget(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates, linked where 4-word shingles have a Jaccard similarity of 0.85."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"),
        JaccardSettings(shingle_size=4, percent=85),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL_FILE), verify=True
    ).drop("text")
