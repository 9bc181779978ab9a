"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the columns of ``docs``. The classifiers are trained on the raw labelled
documents in ``sf_dir``, so their models do not depend on upstream filtering.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from qavault.llm import quality, toxicity
from qavault.llm.boilerplate import remove_boilerplate
from qavault.llm.near_duplicates import drop_near_duplicates
from qavault.llm.queries import packed_pieces
from qavault.llm.tables import read_table
from qavault.llm.training import select_training_labels
from qavault.runtime import materialize, temporary_path, will_be_broadcast


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    corpus = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    with temporary_path(spark, "labels") as temp_dir:
        labels = materialize(
            select_training_labels(read_table(spark, sf_dir, "labels"), "toxic"),
            temp_dir,
        )
        model = toxicity.fit_toxicity(corpus, labels)
        # Only labelled documents are needed, but pre-filtering is not worth shuffling the corpus.
        if will_be_broadcast(labels.select("doc_id")):
            corpus = corpus.join(labels, "doc_id", "left_semi")
        thresholds = toxicity.language_thresholds(
            toxicity.score_toxicity(corpus, model), labels
        )
    scores = toxicity.score_toxicity(
        _select_with_doc_struct(docs, "text", "lang"), model
    )
    return (
        toxicity.apply_thresholds(scores, thresholds)
        .filter("NOT rejected")
        .select("doc.*")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier predicts to be low quality."""
    labels = select_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    model = quality.fit_quality(read_table(spark, sf_dir, "documents"), labels)
    scores = quality.score_quality(_select_with_doc_struct(docs, "text"), model)
    return scores.filter("predicted = 1").select("doc.*")


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and update ``n_chars``. No documents are dropped."""
    cleaned = remove_boilerplate(
        _select_with_doc_struct(docs, "text", "source"), host="source"
    )
    n_chars = when(col("lines_removed") > 0, length("text")).otherwise(
        col("doc.n_chars")
    )
    doc = col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    return cleaned.select(doc.alias("doc")).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, percent=80, width=5)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents, pack related ones into sequences and return the sequence pieces."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_path(spark, "corpus") as temp_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(final_stage(spark, docs, sf_dir))


def _select_with_doc_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``doc`` struct, so operators cannot overwrite it."""
    return docs.select(*columns, struct("*").alias("doc"))
