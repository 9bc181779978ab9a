"""Queries that apply the operators to a directory of tables, as functions of (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from qavault.llm import bpe, chat, quality, toxicity
from qavault.llm.boilerplate import remove_boilerplate
from qavault.llm.exact_search import exact_top_k
from qavault.llm.near_duplicates import jaccard_components
from qavault.llm.neighbours import build_index, nearest_neighbours
from qavault.llm.packing import pack_documents
from qavault.llm.tables import read_table, tokenizer_file
from qavault.llm.token_counts import count_tokens
from qavault.llm.training import held_out, select_training_labels
from qavault.runtime import materialize

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, tokenizer_file(WORD_TOKENIZER)).select(
        "doc_id",
        expr("length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 4,096-token context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file(PIECE_TOKENIZER), limit=4096).drop("text")


def exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours of every 100th embedding by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10, scale=1024)


def approximate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours of every 20th embedding using the HNSW index."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate from each document and count the lines removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, host="source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and cluster at a Jaccard threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, percent=80, width=5).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    labels = select_training_labels(read_table(spark, data_dir, "labels"), "quality")
    texts = docs.select("doc_id", held_out().alias("held_out"), "text")
    return quality.score_quality(texts, quality.fit_quality(docs, labels), 0.3).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag it using its language's threshold."""
    docs = read_table(spark, data_dir, "documents")
    labels = select_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    texts = docs.select("doc_id", held_out().alias("held_out"), "lang", "text")
    scores = toxicity.score_toxicity(texts, toxicity.fit_toxicity(docs, labels))
    scores = materialize(scores.drop("text"))
    thresholds = toxicity.language_thresholds(scores, labels)
    return toxicity.apply_thresholds(scores, thresholds).drop("lang")


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("packed_ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return the pieces with ids and checksums."""
    pieces = pack_documents(docs, tokenizer_file(WORD_TOKENIZER), window=2048, end_id=1)
    checksum = crc32("packed_ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text ``conversations``, parse the output back, and compute its digests.

    Comparing these digests with those of the input verifies that formatting neither dropped nor
    added content. SHA-256 cannot be combined from partial digests, so this check, unlike the
    formatting, must collect each conversation into a single row.
    """
    formatted = chat.format_conversations(chat.to_text_messages(conversations))
    text = col("text")
    segment = struct(
        col("segment").isNull(),
        "segment",
        chat.parse_turns(text).alias("turns"),
        chat.extract_masked_texts(text, col("loss_spans")).alias("learned"),
    )
    aggregated = formatted.groupBy("conv_id").agg(
        sort_array(collect_list(segment)).alias("segments"),
        F.sum(length(text)).alias("formatted_chars"),
    )

    def format_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    turns = flatten("segments.turns")
    loss_text = array_join(flatten("segments.learned"), "")
    return aggregated.select(
        "conv_id",
        size(turns).cast("bigint").alias("n_turns"),
        sha2(array_join(transform(turns, format_turn), ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
