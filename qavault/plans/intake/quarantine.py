"""Load valid records and quarantine the rest with a rejection reason.

The reason is the first match among ``field_count``, ``bad_id``, ``bad_number``, ``bad_date``
and ``repeated_id``. If valid records share an id, the first one delivered is loaded.
"""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, when

from qavault.functions.dates import moment
from qavault.model.exports import NUMBER, TIMESTAMP
from qavault.model.vault import Feed, schema_of
from qavault.operators.cleaning import is_malformed, parse_field
from qavault.operators.relational import (
    earliest_per_key,
    union_by_name,
    filter_new_rows,
)
from qavault.operators.vault import (
    build_hub_rows,
    build_link_rows,
    find_linkable_pairs,
    build_satellite_rows,
)
from qavault.plans.intake.records import extract_fields, filter_records_by_export
from qavault.runtime import materialize, temporary_path
from qavault.sources.warehouse import Snapshot, Warehouse

_QUARANTINE_SCHEMA = (
    "record_id bigint, business_key bigint, reason string, "
    "file_id bigint, header_line string, record_text string"
)
_RAW_COLUMNS = ("file_id", "header_line", "record_text")


def quarantine_table_name(feed: Feed) -> str:
    """Return the name of the table holding rejected records, their raw text and ``reason``."""
    return f"quarantine_{feed.hub.entity}"


def receipts_table_name(feed: Feed) -> str:
    """Return the name of the lineage table that maps each hub row to its source record."""
    return f"receipts_{feed.hub.entity}"


def load_with_quarantine(
    warehouse: Warehouse, feed: Feed, records: DataFrame, load_date: datetime
) -> None:
    """Load the feed's valid records into the vault and quarantine the rest in one transaction.

    An id already in the hub is treated as a duplicate. Records processed by an earlier run are
    skipped, unless the hub or satellite has since been truncated or replaced, in which case all
    valid records are reprocessed. Rows are also appended to the feed's link tables if they exist.
    """
    quarantine_table = quarantine_table_name(feed)
    receipts_table = receipts_table_name(feed)
    loaded_at = moment(load_date)
    source = lit(feed.source)
    business_key = col(feed.key).alias("business_key")
    with temporary_path(
        warehouse.spark, "intake"
    ) as temp_dir, warehouse.transaction() as txn:
        for table in (feed.hub, feed.satellite):
            txn.create(table.name, schema_of(table))
        txn.create(quarantine_table, _QUARANTINE_SCHEMA)
        txn.create(receipts_table, "record_id bigint, business_key bigint")
        records = filter_records_by_export(records, feed.export)
        if txn.claim(receipts_table, [feed.hub.name, feed.satellite.name]):
            txn.truncate(receipts_table)
            # Record-level errors still apply, but duplicate ids must be rechecked against the hub.
            txn.replace(
                quarantine_table,
                txn.read(quarantine_table).filter("reason != 'repeated_id'"),
            )

        new_records = filter_new_rows(
            records, get_record_outcomes(txn, feed), ["record_id"]
        )
        validated = materialize(_validate_records(new_records, feed), temp_dir)
        valid_records = validated.filter("defect IS NULL").drop("defect", *_RAW_COLUMNS)
        existing = txn.read(feed.hub.name).withColumnRenamed(
            feed.hub.business_key, feed.key
        )
        accepted = filter_new_rows(
            earliest_per_key(valid_records, [feed.key], ["record_id"]),
            existing,
            [feed.key],
        )
        rejected = validated.join(
            accepted.select("record_id"), "record_id", "left_anti"
        )
        reason = coalesce("defect", lit("repeated_id")).alias("reason")

        rows_by_table = {
            feed.hub.name: build_hub_rows(
                feed.hub, accepted, feed.key, loaded_at, source
            ),
            feed.satellite.name: build_satellite_rows(feed, accepted, loaded_at),
            receipts_table: accepted.select("record_id", business_key),
            quarantine_table: rejected.select(
                "record_id", *_RAW_COLUMNS, business_key, reason
            ),
        }
        for link in feed.links:
            if link.name in txn:
                pairs = find_linkable_pairs(feed, link, accepted, txn.read)
                rows_by_table[link.name] = build_link_rows(
                    link, pairs, loaded_at, source
                )
        txn.append_all(rows_by_table)


def get_record_outcomes(vault: Snapshot, feed: Feed) -> DataFrame:
    """Return each record's business key and ``outcome``: ``loaded`` or the rejection reason."""
    processed = union_by_name(
        vault.read(receipts_table_name(feed)), vault.read(quarantine_table_name(feed))
    )
    return processed.select(
        "record_id",
        col("business_key").alias(feed.hub.business_key),
        coalesce("reason", lit("loaded")).alias("outcome"),
    )


def _validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse records into typed values, setting ``defect`` to the first record-level error."""
    export = feed.export

    def any_malformed(field_type: str) -> Column:
        fields = [field for field in export.fields if field.type == field_type]
        conditions = [is_malformed(col(field.name), field) for field in fields]
        return reduce(or_, conditions, lit(False))

    defect = (
        when(size("fields") != size("header"), "field_count")
        .when(parse_field(col(feed.key), *export.pick(feed.key)).isNull(), "bad_id")
        .when(any_malformed(NUMBER), "bad_number")
        .when(any_malformed(TIMESTAMP) & export.strict_dates, "bad_date")
    )
    typed_cols = [
        parse_field(col(field.name), field).alias(field.name) for field in export.fields
    ]
    extracted = extract_fields(records, export.fields)
    return extracted.select(
        "record_id", *_RAW_COLUMNS, *typed_cols, defect.alias("defect")
    )
