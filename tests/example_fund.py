"""Raw input files for a synthetic fund that is small enough to verify results by hand."""

import json
from pathlib import Path

CSV_FILES = {
    "withdrawals.csv": "proposal_id\n7\n7\n99\n",
    "proposals.csv": """\
proposal_id,Challenge,Rating Given
1,Alpha,4.50
2,Alpha,4.00
3,Alpha,3.75
4,Alpha,3.00
5,Alpha,2.50
6,Alpha,
7,Alpha,5.00
8,Alpha,2.00
9,Alpha,1.25
10,Beta,4.25
11,Beta,2.00
12,Beta,3.00
13,,3.50
""",
    "assessments.csv": '''\
proposal_id,Idea Title,Challenge,Impact / Alignment Rating,Feasibility Rating,Auditability Rating
1,One,Alpha,5,5,5
1,One,Alpha,4,4,5
1,One,Alpha,4,,3
2,"Two, ""quoted""",Alpha,2,2,2
3,,Alpha,1,1,1
7,Seven,Alpha,5,5,5
10,Ten,Beta,,4,5
11,Eleven,Beta,,,
14,Fourteen,Gamma,3,3,4
''',
    "voting_results.csv": """\
internal_id,proposal_id,status,meets_approval_threshold
1,c1,FUNDED,YES
2,c2,NOT_FUNDED,YES
6,c6,FUNDED,YES
7,c7,FUNDED,YES
10,c10,FUNDED,YES
11,c11,FUNDED,YES
12,c12,funded,NO
13,c13,FUNDED,YES
98,c98,FUNDED,YES
""",
    "entities.csv": "proposal_id,note\n1,a\n10,b\n14,c\n50,d\n",
}


def make_stage_statistics(*stage_counts: tuple[str, int]) -> dict:
    return {
        "stageStatistics": [
            {"label": label, "ideaCount": count} for label, count in stage_counts
        ]
    }


def make_idea(
    stage: str, author_id: int, contributor_ids: list[int], requested_funds
) -> dict:
    return {
        "stageLabel": stage,
        "authorId": author_id,
        "contributors": [{"id": contributor_id} for contributor_id in contributor_ids],
        "customFieldsByKey": {"requested_funds": requested_funds},
    }


INSIGHT = "Insight sharing reserve"
ARCHIVE = "Archive"
GOVERNANCE = "Governance phase"
ACTIVE = "Assess QA"

JSON_FILES = {
    "challenge_map.json": [{"id": 20, "title": "Beta"}, {"id": 10, "title": "Alpha"}],
    "proposal_catalog.json": [
        {"id": 1, "category": 10},
        {"id": 1, "category": 20},
        {"id": 10, "category": 20},
        {"id": 14, "category": 30},
    ],
    "campaigns/campaign_id=10/body.json": {
        "commentCount": 40,
        **make_stage_statistics(
            (INSIGHT, 3), (ARCHIVE, 5), (ARCHIVE, 2), (GOVERNANCE, 8), (ACTIVE, 4)
        ),
    },
    "campaigns/campaign_id=20/body.json": {
        "commentCount": 7,
        **make_stage_statistics(
            (INSIGHT, 1), (ARCHIVE, 1), (GOVERNANCE, 3), (ACTIVE, 1)
        ),
    },
    "ideas/campaign_id=10/page=0/body.json": [
        make_idea(ACTIVE, 100, [101, 100], "1000"),
        make_idea(ACTIVE, 101, [100, 102], "2500"),
        make_idea(ARCHIVE, 103, [104], "n/a"),
        make_idea(ACTIVE, 100, [], " 500 "),
    ],
    "ideas/campaign_id=20/page=0/body.json": [make_idea(ACTIVE, 100, [], "300")],
    "ideas/campaign_id=20/page=1/body.json": [make_idea(ACTIVE, 999, [], "999")],
    "campaign_groups/group_id=1/body.json": [
        {
            "campaigns": [
                make_stage_statistics(
                    (INSIGHT, 3), (ARCHIVE, 5), (ARCHIVE, 2), (ACTIVE, 4)
                ),
                make_stage_statistics((ARCHIVE, 1), (ACTIVE, 1)),
            ]
        },
        {"campaigns": [make_stage_statistics((ARCHIVE, 1000))]},
    ],
}


def write_files(output_dir: Path, files: dict) -> Path:
    """Write ``files`` under ``output_dir``, keeping strings verbatim and serializing other values as JSON."""
    for relative_path, content in files.items():
        path = output_dir / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            (
                content if isinstance(content, str) else json.dumps(content, indent=1)
            ).encode()
        )
    return output_dir
