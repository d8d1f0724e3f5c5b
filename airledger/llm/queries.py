"""Queries that run each corpus operator on a full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, octet_length, sha2
from tokenizers import Tokenizer

from airledger.llm.byte_bpe import (
    decode_bytes,
    encode_documents,
    pack_ids,
    tokenizer_from_ranks,
)
from airledger.llm.corpus import read_corpus_table
from airledger.llm.language import UNDETERMINED, fit_dictionaries, identify_languages
from airledger.llm.mixing import plan_mix, cyclic_weights
from airledger.llm.quality import resample_by_importance
from airledger.llm.repeats import strip_duplicate_spans
from airledger.llm.token_shards import read_documents, write_shards
from airledger.llm.top_k import quantize_embeddings, top_k_inner_products
from airledger.llm.words import vocabulary_path
from airledger.workspace import resolve_job_folder

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
SHARD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

NEIGHBOURS = 20
QUERY_STRIDE = 20
LANGUAGE_FOLDS = 5


def read_good_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as good quality."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(col("quality") == 1).select("doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantised inner product."""
    vectors = quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return top_k_inner_products(queries, vectors, NEIGHBOURS)


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled good and flag the ones resampling keeps."""
    docs = read_corpus_table(spark, data_dir, "documents")
    decisions = resample_by_importance(docs, read_good_ids(spark, data_dir))
    return decisions.select("doc_id", "keep", "log_weight", "n_ngrams", "rank")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a fifth of the documents out of training.

    ``score`` is the margin over the second-best language, and ``rejected`` flags predictions
    whose margin is too small to be reliable.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    return identify_languages(docs, fit_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        col("margin").alias("score"),
        (col("lang") == UNDETERMINED).alias("rejected"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate span statistics and a hash of the remaining text for each document."""
    stripped = strip_duplicate_spans(read_corpus_table(spark, data_dir, "documents"))
    return stripped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE and hash its token ids and decoded bytes."""
    tokenizer = tokenizer_from_ranks(vocabulary_path(BYTE_BPE_RANKS, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(docs, tokenizer, offsets=False).select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        sha2(pack_ids("token_ids"), 256).alias("ids_sha256"),
        sha2(decode_bytes("token_ids", tokenizer), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards and return each document's offset, length and checksum."""
    tokenizer = Tokenizer.from_file(vocabulary_path(SHARD_VOCABULARY, tokenizer_dir))
    folder = resolve_job_folder(spark, folder, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_shards(docs, folder, tokenizer, END_OF_DOCUMENT)
    return read_documents(spark, folder).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
