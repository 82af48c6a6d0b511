"""Pipeline that turns raw documents into packed training windows.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return a subset of the input with the same schema. Filtering is by `doc_id`: if any row is rejected,
all rows with that id are dropped, and rows with a null id are dropped by the first filtering
stage. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galewatch.llm import queries
from galewatch.llm.jaccard_join import find_near_duplicate_groups
from galewatch.llm.toxicity import flag_toxic
from galewatch.operators.joins import anti_join
from galewatch.plans.checkpoints import checkpoint, measure, materialize_to_parquet

# Broadcast up to this many rejected ids (32 MB). This exceeds the session's broadcast threshold
# because the alternative is to shuffle the text of every document.
MAX_BROADCAST_IDS = 4_000_000


def filter_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or hard to tokenise."""
    return _exclude_documents(docs, queries.evaluate_quality(docs).where("NOT kept"))


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold.

    The model is trained on the directory's labelled documents, including any filtered out earlier.
    """
    training_docs = queries.read_table(spark, sf_dir, "documents")
    flags = flag_toxic(docs, queries.read_training_labels(spark, sf_dir), training_docs)
    return _exclude_documents(docs, flags.where("flagged"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest `doc_id`."""
    groups = checkpoint(find_near_duplicate_groups(docs))
    canonical_docs = _exclude_documents(docs, groups.where("doc_id != component_id"))
    if (
        groups.where("doc_id = component_id")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return canonical_docs
    nested_docs = canonical_docs.select(F.struct("*").alias("row"))
    row_num = F.row_number().over(Window.partitionBy("row.doc_id").orderBy("row.text"))
    return nested_docs.withColumn("copy", row_num).where("copy = 1").select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token windows, returning one row per piece with its ids."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_low_quality),
    ("toxicity", filter_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    df = queries.read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        df = materialize_to_parquet(stage_fn(spark, df, sf_dir), stage_name)
    return df


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    # Nest the columns in a struct to avoid name collisions with columns added by the join.
    nested_docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    rejected_ids = measure(rejected.select("doc_id").distinct())
    if rejected_ids.count <= MAX_BROADCAST_IDS:
        return nested_docs.join(
            F.broadcast(rejected_ids.rows), "doc_id", "anti"
        ).select("row.*")
    return anti_join(
        nested_docs, rejected_ids, "doc_id", spread_by=["row.text"]
    ).select("row.*")
