"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pseudonymize and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm import stages

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("pii", stages.replace_identifiers),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sequence packing assignments."""
    return stages.run_stages(spark, sf_dir, STAGES)
