"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory whose `documents` and `labels` tables
are used to train the two filters. All stages except the last return rows of `docs` with their columns unchanged.

Null text is treated as empty, and empty texts are scored and matched like any other. Texts are never truncated.
Duplicate rows get the same filter result and are reduced to one row by deduplication, with ties broken by the
smallest id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from matchlake.llm import recipe
from matchlake.llm.byte_bpe import encode_documents
from matchlake.llm.inputs import read_texts
from matchlake.llm.mixing import apply_mix
from matchlake.llm.near_duplicates import drop_near_duplicates
from matchlake.llm.quality import drop_low_quality
from matchlake.llm.toxicity import drop_toxic
from matchlake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rates as more likely toxic than clean."""
    return drop_toxic(docs, recipe.train_toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, recipe.train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, emitting each document zero, one or two times."""
    return apply_mix(docs, recipe.build_default_mix_plan(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, returning one (doc_id, ids, n_tokens) row per input row."""
    return encode_documents(docs, recipe.load_byte_vocabulary()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
