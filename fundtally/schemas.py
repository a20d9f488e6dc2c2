"""Input table schemas: column names, data types and spreadsheet headers."""

from dataclasses import dataclass, field

STAGE_STATISTICS_TYPE = "array<struct<label:string,idea_count:bigint>>"


@dataclass(frozen=True)
class TableSpec:
    """A table schema. ``required`` columns must always be present; ``optional`` ones only for jobs that use them."""

    required: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)
    headers: dict[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        """The data type of every declared column."""
        return self.required | self.optional

    @property
    def schema(self) -> str:
        """All declared columns, as a DDL schema string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    @property
    def required_headers(self) -> list[str]:
        """The spreadsheet headers of the required columns."""
        return [self.header(column) for column in self.required]

    def header(self, column: str) -> str:
        """Return the spreadsheet header for ``column``."""
        return self.headers.get(column, column)


TABLES = {
    "assessments": TableSpec(
        required={
            "proposal_id": "bigint",
            "idea_title": "string",
            "challenge": "string",
            "impact": "double",
            "feasibility": "double",
            "auditability": "double",
        },
        optional={
            "assessor_id": "bigint",
            "note": "string",
            "submitted_at": "timestamp",
            "received_at": "timestamp",
        },
        headers={
            "idea_title": "Idea Title",
            "challenge": "Challenge",
            "impact": "Impact / Alignment Rating",
            "feasibility": "Feasibility Rating",
            "auditability": "Auditability Rating",
        },
    ),
    "proposals": TableSpec(
        required={"proposal_id": "bigint", "challenge": "string", "rating": "double"},
        headers={"challenge": "Challenge", "rating": "Rating Given"},
    ),
    "withdrawals": TableSpec(
        required={"proposal_id": "bigint"}, optional={"withdrawn_at": "timestamp"}
    ),
    "voting_results": TableSpec(
        required={
            "internal_id": "bigint",
            "status": "string",
            "meets_approval_threshold": "string",
        },
        optional={"proposal_id": "string", "challenge": "string"},
        headers={"challenge": "Challenge"},
    ),
    "entities": TableSpec(
        required={"proposal_id": "bigint"},
        optional={"row_no": "bigint", "kind": "string"},
    ),
    "challenge_map": TableSpec(
        required={"pos": "bigint", "id": "bigint", "title": "string"},
        optional={"group_id": "bigint"},
    ),
    "proposal_catalog": TableSpec(
        required={"pos": "bigint", "id": "bigint", "category": "bigint"}
    ),
    "campaigns": TableSpec(
        required={
            "campaign_id": "bigint",
            "comment_count": "bigint",
            "stage_statistics": STAGE_STATISTICS_TYPE,
        },
        optional={"group_id": "bigint", "fetched_at": "timestamp"},
    ),
    "ideas": TableSpec(
        required={
            "campaign_id": "bigint",
            "page": "int",
            "slot": "int",
            "idea_id": "bigint",
            "stage_label": "string",
            "author_id": "bigint",
            "contributors": "array<struct<id:bigint>>",
            "custom_fields": "string",
        },
        optional={"created_at": "timestamp"},
    ),
    "campaign_groups": TableSpec(
        required={
            "group_id": "bigint",
            "response": f"array<struct<campaigns:array<struct<id:bigint,stage_statistics:{STAGE_STATISTICS_TYPE}>>>>",
        },
        optional={"fetched_at": "timestamp"},
    ),
    "api_responses": TableSpec(
        required={
            "response_id": "bigint",
            "endpoint": "string",
            "campaign_id": "bigint",
            "group_id": "bigint",
            "page": "int",
            "fetched_at": "timestamp",
            "status": "int",
            "body": "string",
        },
    ),
    "peer_reviews": TableSpec(
        required={
            "proposal_id": "bigint",
            "assessor_id": "bigint",
            "impact": "double",
            "feasibility": "double",
            "auditability": "double",
        },
        optional={"submitted_at": "timestamp"},
    ),
    "upload_files": TableSpec(
        required={
            "file_id": "bigint",
            "delivery_id": "bigint",
            "kind": "string",
            "received_at": "timestamp",
            "content": "string",
        },
    ),
}
# The request log of one full crawl of the service.
TABLES["crawl_responses"] = TABLES["api_responses"]

REQUEST_LOGS = ("api_responses", "crawl_responses")
SHEET_TABLES = ("assessments", "proposals", "withdrawals", "voting_results", "entities")
LOOKUP_TABLES = ("challenge_map", "proposal_catalog")
