"""Encode a text column to token ids and decode it back, without a shuffle."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from qavault.llm.batches import (
    as_blobs,
    as_lists,
    lengths_to_offsets,
    sliced_udf,
    sanitize_text,
)
from qavault.llm.bpe_model import load_model


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_path: str | Path
) -> Broadcast[bytes]:
    """Validate a ``tokenizer.json`` file and broadcast its contents to the executors."""
    definition = Path(tokenizer_path).read_bytes()
    load_model(definition)
    return spark.sparkContext.broadcast(definition)


def encode(
    docs: DataFrame,
    tokenizer_path: str | Path,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add a column with the token ids of each full text, keeping one row per input row.

    Null or empty text yields no ids. See :class:`BytePairModel` for special token handling.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return as_lists(*load_model(definition.value).encode(texts))

    encode_udf = sliced_udf(docs.sparkSession, encode_batch, "array<int>")
    return docs.withColumn(output_col, encode_udf(sanitize_text(text_col)))


def decode(
    df: DataFrame,
    tokenizer_path: str | Path,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each token id array, including special tokens.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        return load_model(definition.value).decode(flat_ids, offsets)

    return df.withColumn(
        output_col, sliced_udf(df.sparkSession, decode_batch, "string")(ids_col)
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass, using one Python worker per task.

    Adds ``packed_ids`` (the ids as little-endian unsigned 32-bit integers) and ``decoded``.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        model = load_model(definition.value)
        ids, offsets = model.encode(texts)
        fields = [as_blobs(ids.astype("<u4"), offsets), model.decode(ids, offsets)]
        return pa.StructArray.from_arrays(fields, ["ids", "text"])

    udf = sliced_udf(
        docs.sparkSession, round_trip_batch, "struct<ids: binary, text: string>"
    )
    output_cols = {"packed_ids": col("decoded.ids"), "decoded": col("decoded.text")}
    return docs.withColumn("decoded", udf(sanitize_text(text_col))).withColumns(
        output_cols
    )
