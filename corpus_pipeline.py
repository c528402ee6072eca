"""From raw documents to packed training sequences, in five stages.

Texts of poor quality go first, then all but one of each group of near copies.
Personal data is masked in what remains, scarce sources are repeated to bring
all towards their target weights, and the result is packed.  Every stage reads
what the one before it wrote, so lost executors cost no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import stages
from tripmart.llm.jobs import table
from tripmart.settings import new_work_dir

STAGES = [
    ("quality", stages.keep_good_texts),
    ("near_copies", stages.keep_one_of_each_group),
    ("personal_data", stages.mask_personal_data),
    ("mix", stages.mix_to_weights),
    ("pack", stages.pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
