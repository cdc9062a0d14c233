"""Spark jobs that run on a directory of corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, concat_ws, lit, sha2, size

from matchlake.llm import recipe
from matchlake.llm.byte_bpe import decode_token_ids, encode_documents
from matchlake.llm.chat import render_chats_per_participant
from matchlake.llm.fingerprints import fingerprint_to_hex
from matchlake.llm.inputs import read_table, read_texts, resolve_tokenizer_path
from matchlake.llm.near_duplicates import find_near_duplicate_groups
from matchlake.llm.neighbours import build_index, calibrate_search_params, search
from matchlake.llm.quality import MIN_QUALITY_SCORE, score_quality
from matchlake.llm.token_files import read_token_files, write_token_files
from matchlake.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from matchlake.llm.training import is_held_out
from matchlake.llm.word_encoder import TokenizerFile
from matchlake.sources.filesystem import Location
from matchlake.sources.scratch import new_scratch_path

END_OF_DOCUMENT_ID = 2


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_texts(spark, data_dir), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    plan = recipe.build_default_mix_plan(read_texts(spark, data_dir))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return render_chats_per_participant(read_table(spark, data_dir, "conversations"))


def digest_byte_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests to verify the token ids and the round trip."""
    vocabulary = recipe.load_byte_vocabulary(tokenizer_dir)
    return encode_documents(read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(decode_token_ids("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on 80% of the labels and score every document."""
    return score_quality(
        read_texts(spark, data_dir), recipe.train_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
        array_max("attention").alias("top_attention"),
    )


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity severity model on 80% of the labels and grade every document from 0 (clean) to 3."""
    return score_toxicity(
        read_texts(spark, data_dir), recipe.train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        (col("toxic_probability") >= TOXICITY_THRESHOLD).alias("toxic"),
        "toxic_probability",
        "expected_severity",
        "grade",
        is_held_out(col("doc_id")).alias("held_out"),
    )


def find_nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of every `query_stride`-th embedding, with recall measured on a query sample."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter(col("vec_id") % query_stride == 0)
    search_params, recall = calibrate_search_params(index, queries, k)
    return search(index, queries, k, search_params).withColumn(
        "sample_recall", lit(recall)
    )


def export_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a scratch directory and read back each document's offset, token count and checksum."""
    tokenizer = TokenizerFile.read(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        drops_white_space=True,
    )
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        output_dir,
        END_OF_DOCUMENT_ID,
    )
    Location(spark, output_dir).remove_when_spark_exits()
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(tokens) AS ids_crc32"
    )
