"""From raw documents to training tokens, one stored table per stage.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before
it kept, and the table folder for anything else it needs.  All but the last
return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import jobs, mixing, quality, secrets, segment, simhash
from quarry.session import leaves_result_only, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier accepts."""
    model = jobs.quality_model(docs, read_table(spark, folder, "labels"))
    return quality.keep_good(docs, model, jobs.GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return secrets.mask_secrets(docs, length_col="n_chars")


def meet_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose tokens meet the source weights, each at most once."""
    return mixing.keep_mixed(docs, jobs.mix_levels(), jobs.MIX_WEIGHTS, jobs.MIX_SHARE)


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return segment.sample_segmentations(docs, jobs.piece_model(), k=2)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", meet_weights),
    ("segmentation", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = leaves_result_only(stage)(spark, docs, folder)
    return docs
