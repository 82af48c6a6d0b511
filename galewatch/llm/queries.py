"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions.times import utc_now
from galewatch.llm.byte_bpe import Vocabulary, encode_documents, read_ranks
from galewatch.llm.cross_entropy import cross_entropy_difference
from galewatch.llm.embedding_dedup import find_vector_duplicate_groups
from galewatch.llm.fertility import apply_quality_rules, compute_text_metrics
from galewatch.llm.jaccard_join import find_near_duplicate_groups
from galewatch.llm.licenses import scan_licenses, train_classifier
from galewatch.llm.packing import pack_sequences, explode_pieces
from galewatch.llm.sharding import assign_shards
from galewatch.llm.texts import encode_utf8, resolve_vocabulary_path
from galewatch.llm.toxicity import DEFAULT_THRESHOLD, flag_toxic
from galewatch.llm.web_archives import read_packages, resolve_revisits, write_packages
from galewatch.plans.checkpoints import new_scratch_path
from galewatch.plans.execution import ensure_parallelism

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
NUM_SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 25% held out for classifier evaluation."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def evaluate_quality(documents: DataFrame) -> DataFrame:
    """Compute text metrics with the default vocabularies and apply the default quality rules."""
    vocabulary_paths = resolve_vocabulary_path(PIECE_MODEL), resolve_vocabulary_path(
        BYTE_RANKS
    )
    return apply_quality_rules(compute_text_metrics(documents, *vocabulary_paths))


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences; return pieces with token ids and their checksum."""
    pieces = explode_pieces(
        pack_sequences(documents, resolve_vocabulary_path(PACKING_TOKENIZER))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 4096-token training sequences."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    keep_columns = ["doc_id", F.crc32(encode_utf8("text")).alias("text_crc32")]
    return assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, keep_columns
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    vocabulary = Vocabulary(read_ranks(resolve_vocabulary_path(BYTE_RANKS)))
    return encode_documents(
        _read_repartitioned_documents(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def target_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the corpus."""
    target_labels = read_table(spark, data_dir, "labels").where("quality = 1")
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), target_labels
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches and group within its label, at cosine similarity >= 0.93."""
    return find_vector_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document declares and the paragraphs that declare them."""
    classifier = train_classifier(read_table(spark, data_dir, "documents"))
    return scan_licenses(_read_repartitioned_documents(spark, data_dir), classifier)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    documents = _read_repartitioned_documents(spark, data_dir)
    return flag_toxic(documents, read_training_labels(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to archive packages and read back each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    write_packages(read_table(spark, data_dir, "pages"), archive_dir, utc_now())
    digests = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = read_packages(spark, archive_dir).withColumns(digests)
    metadata = records.select(
        "page_id", "record_id", "record_type", "refers_to_record", *digests
    )
    resolved = resolve_revisits(metadata, carry=list(digests))
    return resolved.select("page_id", *digests, "record_type", "refers_to")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokeniser metrics and quality filter result."""
    results = evaluate_quality(_read_repartitioned_documents(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return results.select(
        *leading_columns,
        *(name for name in results.columns if name not in leading_columns),
    )
