"""Pre-load validation that identifies input files that would fail to load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    lit,
    split,
    when,
)

from qavault.model.exports import EXPORTS, TIMESTAMP
from qavault.operators.cleaning import is_malformed
from qavault.plans.intake.records import extract_fields


def check_headers(records: DataFrame) -> DataFrame:
    """Report the required columns missing from each file. Unrecognized files require only Id."""
    required_columns = coalesce(
        *(
            when(col("file_name") == export.file_name, lit(export.required_headers))
            for export in EXPORTS
        ),
        lit(["Id"]),
    )
    missing_columns = array_except(required_columns, split("header_line", ","))
    return (
        records.groupBy("file_id", "file_name", "header_line")
        .agg(count("*").alias("record_count"))
        .withColumn("missing_columns", array_join(missing_columns, ","))
        .withColumn("loadable", col("missing_columns") == "")
    )


def check_strict_dates(records: DataFrame) -> DataFrame:
    """Count the records with malformed dates in each file that requires strict date parsing.

    Date fields that are not stored in the vault are also validated, matching the load.
    """
    file_names_by_field = {}
    for export in EXPORTS:
        for field in export.fields:
            if export.strict_dates and field.type == TIMESTAMP:
                file_names_by_field.setdefault(field, []).append(export.file_name)

    file_name = col("file_name")
    has_malformed_date = lit(False)
    for field, file_names in file_names_by_field.items():
        has_malformed_date |= file_name.isin(file_names) & is_malformed(
            col(field.name), field
        )
    strict_records = records.filter(
        file_name.isin(sorted(set().union(*file_names_by_field.values())))
    )
    return (
        extract_fields(strict_records, list(file_names_by_field))
        .select(
            "file_id",
            "file_name",
            when(has_malformed_date, col("record_id")).alias("bad_record"),
        )
        .groupBy("file_id", "file_name")
        .agg(
            count("*").alias("record_count"),
            count("bad_record").alias("bad_records"),
            F.min("bad_record").alias("first_bad_record"),
        )
        .withColumn("accepted", col("bad_records") == 0)
    )
