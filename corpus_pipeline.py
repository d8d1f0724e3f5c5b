"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables. All but
the last preserve the ``documents`` schema. Every result is materialized as Parquet in the shared
folder, so losing an executor requires recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length

from airledger.llm.byte_bpe import encode_documents, tokenizer_from_ranks
from airledger.llm.corpus import read_corpus_table
from airledger.llm.mixing import mix_documents, cyclic_weights
from airledger.llm.quality import filter_by_importance
from airledger.llm.queries import (
    BYTE_BPE_RANKS,
    MAX_EPOCHS,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    read_good_ids,
)
from airledger.llm.repeats import deduplicate_substrings
from airledger.llm.simhash import drop_near_duplicates
from airledger.llm.words import vocabulary_path
from airledger.workspace import ScratchSpace, materialize, new_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target."""
    return filter_by_importance(docs, read_good_ids(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of SimHash near duplicates."""
    return drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also appear in an earlier document and recompute ``n_chars``."""
    return deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; repeated documents keep their ID."""
    return mix_documents(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, byte-level BPE ``token_ids`` and token count."""
    tokenizer = tokenizer_from_ranks(vocabulary_path(BYTE_BPE_RANKS))
    encoded = encode_documents(docs, tokenizer, offsets=False)
    return encoded.withColumn("n_tokens", array_size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, retaining only the final stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (name, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(
            final_stage(spark, docs, sf_dir), new_work_folder(spark, name)
        )
