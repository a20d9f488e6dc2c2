"""Reports built directly from a delivery, a set of files that were uploaded together."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    col,
    expr,
    lit,
    max_by,
    transform,
    when,
)

from fundtally.functions.csv_text import quote
from fundtally.operators.challenges import (
    CHALLENGE_LOOKUP_COLUMN,
    find_unmatched_rows,
    place,
    resolved_challenge_title,
    build_challenge_lookup,
)
from fundtally.plans.reports.assignment import CHALLENGE_HEADER
from fundtally.plans.reports.criteria import CRITERIA_LABELS, average_criteria
from fundtally.schemas import TABLES
from fundtally.session import cached
from fundtally.sinks.outputs import (
    EXPORT,
    QUARANTINE,
    RESULT,
    Output,
    OutputFolder,
    Version,
    process_once,
)
from fundtally.sinks.sheets import write_sheets
from fundtally.sinks.text_files import repartition_by_file, write_text_files
from fundtally.sources import uploads
from fundtally.sources.tables import Source, read_table

DELIVERY_KEYS = ("delivery_id",)
LIST_FILE = "list.csv"


def criteria_score_from_files(
    spark: SparkSession, source: Source, output: Output = None, batches: int = 1
) -> DataFrame:
    """Write one criteria report per delivery without loading its spreadsheets into tables first.

    Deliveries already processed in ``output`` are skipped. Returns the reports of all deliveries.
    """
    sheets = uploads.filter_by_kind(
        read_table(spark, source, "upload_files"), "assessments", "withdrawals"
    )
    folder = OutputFolder(spark, output)
    process_once(sheets, "delivery_id", folder, _write_delivery_reports, batches)
    return folder.read_appended(RESULT)


def _write_delivery_reports(version: Version, sheets: DataFrame) -> None:
    def parse_records(kind: str) -> DataFrame:
        return uploads.select_with_validation_columns(
            uploads.parse_typed_records(sheets, kind),
            *DELIVERY_KEYS,
            *TABLES[kind].required,
        )

    with (
        cached(parse_records("assessments")) as assessments,
        cached(parse_records("withdrawals")) as withdrawals,
    ):
        version.write(
            QUARANTINE,
            uploads.rejected(assessments).union(uploads.rejected(withdrawals)),
        )
        report = version.write(
            RESULT,
            average_criteria(
                uploads.accepted(assessments),
                uploads.accepted(withdrawals),
                DELIVERY_KEYS,
            ),
        )
    write_sheets(
        report, version.path(EXPORT), CRITERIA_LABELS, per=sheets.select(*DELIVERY_KEYS)
    )


def assign_challenges_to_files(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Add a ``Challenge`` column to each uploaded list, using the lookup files from the same delivery.

    Each list is exported as a separate CSV file, preserving its columns and record order. Records
    with no match in a lookup are listed in ``misses``.
    """
    upload_files = read_table(spark, source, "upload_files")
    records = uploads.parse_typed_records(upload_files, "entities", check_types=False)
    with (
        cached(uploads.parse_lookup_lists(upload_files)) as lookup_lists,
        cached(
            assign_record_challenges(records, get_delivery_placements(lookup_lists))
        ) as enriched_records,
        OutputFolder(spark, output).new_version() as version,
    ):
        result = version.write(
            RESULT,
            uploads.accepted(enriched_records).drop(
                "proposal_id", CHALLENGE_LOOKUP_COLUMN
            ),
        )
        version.write(
            "misses",
            find_unmatched_rows(
                uploads.accepted(enriched_records),
                ["file_id", "record_no", "proposal_id"],
            ),
        )
        version.write(
            QUARANTINE,
            uploads.rejected(enriched_records).union(
                uploads.find_malformed_lists(lookup_lists)
            ),
        )
        _export_lists(
            enriched_records.filter(col("reason").isNull()), version.path(EXPORT)
        )
    return result


def get_delivery_placements(lookup_lists: DataFrame) -> DataFrame:
    """Build the challenge lookup from each delivery's latest valid proposal catalog and challenge map."""
    valid_file_id = when(col("elements").isNotNull(), col("file_id"))
    latest_lists = lookup_lists.groupBy(*DELIVERY_KEYS, "kind").agg(
        max_by("elements", valid_file_id).alias("elements")
    )
    entries = uploads.explode_lookup_entries(latest_lists)
    return build_challenge_lookup(
        uploads.filter_by_kind(entries, "proposal_catalog"),
        uploads.filter_by_kind(entries, "challenge_map"),
        DELIVERY_KEYS,
    )


def assign_record_challenges(
    records: DataFrame, challenge_lookup: DataFrame
) -> DataFrame:
    """Add ``challenge`` to each list record, along with ``column_names`` and ``field_values`` that include it."""
    header = col("header")
    has_challenge_column = array_contains(header, CHALLENGE_HEADER)
    column_names = when(has_challenge_column, header).otherwise(
        array_append(header, CHALLENGE_HEADER)
    )

    def get_output_value(name: Column, position: Column) -> Column:
        return when(name == CHALLENGE_HEADER, resolved_challenge_title()).otherwise(
            uploads.field_value(position)
        )

    enriched_records = (
        place(records, challenge_lookup, DELIVERY_KEYS)
        .withColumn("column_names", column_names)
        .withColumns(
            {
                "challenge": resolved_challenge_title(),
                "field_values": transform("column_names", get_output_value),
            }
        )
    )
    return uploads.select_with_validation_columns(
        enriched_records,
        "proposal_id",
        CHALLENGE_LOOKUP_COLUMN,
        "challenge",
        "column_names",
        "field_values",
    )


def _export_lists(records: DataFrame, path: str) -> None:
    # Each list was read as a single value, so writing it from one task needs no more memory than reading it did.
    fields = when(uploads.is_header(), col("column_names")).otherwise(
        col("field_values")
    )
    lines = records.select(
        "file_id", "record_no", array_join(transform(fields, quote), ",").alias("line")
    )
    text = expr("listagg(line, '\\n') WITHIN GROUP (ORDER BY record_no)").alias("text")
    file_contents = repartition_by_file(lines, "file_id").groupBy("file_id").agg(text)
    write_text_files(
        file_contents.withColumn("task", lit(0)), path, ["file_id"], LIST_FILE
    )
