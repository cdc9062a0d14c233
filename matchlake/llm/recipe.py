"""Models and settings for corpus preparation, shared by standalone jobs and pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchlake.llm.byte_bpe import Vocabulary
from matchlake.llm.inputs import read_table, resolve_tokenizer_path
from matchlake.llm.mixing import assign_cyclic_weights, plan_mix
from matchlake.llm.quality import QualityModel, fit_quality_model
from matchlake.llm.toxicity import SeverityModel, fit_severity_from_binary_labels
from matchlake.llm.training import is_held_out, sample_labelled_documents

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model on `labels.toxic` in `data_dir`, excluding held-out documents."""
    return fit_severity_from_binary_labels(
        _load_training_sample(spark, data_dir, "toxic")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on `labels.quality` in `data_dir`, excluding held-out documents."""
    return fit_quality_model(_load_training_sample(spark, data_dir, "quality"))


def build_default_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 5, 2 and 1, a budget of 150% of all words, and at most two epochs."""
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, [5.0, 2.0, 1.0]),
        budget_share=1.5,
        max_epochs=2,
    )


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level BPE vocabulary."""
    return Vocabulary.read(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def _load_training_sample(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))
    return sample_labelled_documents(
        read_table(spark, data_dir, "documents"), labels, label_column
    )
