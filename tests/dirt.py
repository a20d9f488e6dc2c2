"""Generate a deliberately corrupted copy of the sample tables as synthetic test data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fundtally.schemas import TABLES

# Columns that are never null. For tables with a primary key, the first column listed is that key.
NON_NULL_COLUMNS = {
    "assessments": ["received_at"],
    "entities": ["row_no"],
    "challenge_map": ["pos"],
    "proposal_catalog": ["pos"],
    "campaigns": ["campaign_id", "fetched_at"],
    "ideas": ["campaign_id", "page", "slot"],
    "campaign_groups": ["group_id", "fetched_at"],
    "api_responses": ["response_id", "endpoint", "fetched_at"],
    "crawl_responses": ["response_id", "endpoint", "fetched_at"],
    "upload_files": ["file_id", "delivery_id", "kind", "received_at", "content"],
}
TABLES_WITHOUT_PRIMARY_KEY = (
    "assessments",
    "proposals",
    "withdrawals",
    "voting_results",
    "peer_reviews",
)
CORRUPTION_RATE = 0.04


def write_dirty_tables(source_dir: Path, target_dir: Path) -> Path:
    """Copy the tables, randomly injecting nulls, values from the previous row, and duplicate rows."""
    rng = random.Random(7)
    for table_name in TABLES:
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = source_table.to_pylist()
        nullable_columns = [
            column
            for column in source_table.column_names
            if column not in NON_NULL_COLUMNS.get(table_name, [])
        ]
        for previous_row, row in zip(rows, rows[1:]):
            for column in nullable_columns:
                row[column] = (
                    previous_row[column]
                    if rng.random() < CORRUPTION_RATE
                    else _inject_nulls(row[column], rng)
                )
        if table_name in TABLES_WITHOUT_PRIMARY_KEY:
            rows += rng.choices(rows, k=int(len(rows) * CORRUPTION_RATE))
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table_name}.parquet",
        )
    return target_dir


def _inject_nulls(value, rng: random.Random):
    if rng.random() < CORRUPTION_RATE:
        return None
    if isinstance(value, list):
        return [_inject_nulls(element, rng) for element in value]
    if isinstance(value, dict):
        return {key: _inject_nulls(field, rng) for key, field in value.items()}
    return value
