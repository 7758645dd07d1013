"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize documents."""

from pyspark.sql import DataFrame, SparkSession

from navledger.llm import stages
from navledger.llm.tables import read_documents
from navledger.session import materialize

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("simhash_near_dedup", stages.deduplicate),
    ("benchmark_decontamination", stages.decontaminate),
    ("pii_redaction", stages.redact),
    ("byte_level_bpe", stages.tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return their token ids.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by
    the next stage, so losing an executor recomputes tasks from at most one stage.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
