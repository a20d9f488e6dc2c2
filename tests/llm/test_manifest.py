import hashlib
import itertools

import pytest
from pyspark.sql.functions import col, isnull, lit

from fundtally.llm.manifest import LEAF_FIELDS, Manifest, compute_root_from_proof
from tests.event_log import logged_work
from tests.llm.support import (
    LONG_TEXT,
    create_jvm_df,
    generate_text,
    uses_python_worker,
)
from tests.support import LARGE_TABLE_CONF, assert_rows, get_physical_plan, settings

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root of ``nodes`` and an inclusion proof for each node."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, fan_out) for position in positions)
        ):
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [sha256("".join(siblings)) for siblings in sibling_groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple], fan_out: int = 16) -> list[tuple]:
    """Return the expected source, ID, leaf hash, subroot, root and proof for each row."""
    rows = sorted(
        rows,
        key=lambda r: (
            r[1] is not None,
            (r[1] or "").encode(),
            r[0] is not None,
            r[0],
            leaf_of(r),
        ),
    )
    source_groups = [
        list(source_rows)
        for _, source_rows in itertools.groupby(rows, lambda row: row[1])
    ]
    subtrees = [
        build_reference_merkle_tree(list(map(leaf_of, source_rows)), fan_out)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row[1], row[0], leaf_of(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def generate_source_rows(row_counts: dict) -> list[tuple]:
    sources = [source for source, count in row_counts.items() for _ in range(count)]
    return [
        (n * 7919 % 10_007 - 50, source, "en", n, generate_text(n, 3))
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("sizes", "fan_out"),
    [
        ({None: 2, "": 1, "B": 16, "a": 17, "￿": 256, "😀": 257}, 16),
        ({f"s{n}": n for n in range(1, 11)}, 3),
        ({"alone": 1}, 16),
    ],
)
def test_proofs_match_reference_merkle_tree(spark, written_plans, sizes, fan_out):
    rows = generate_source_rows(sizes)
    with settings(spark, LARGE_TABLE_CONF):
        manifest = Manifest.build(create_jvm_df(spark, rows, COLUMNS), fan_out=fan_out)
        assert_rows(manifest.proofs(), build_reference_manifest(rows, fan_out))
    assert_rows(
        manifest.proofs()
        .select(compute_root_from_proof(col("leaf"), col("proof")))
        .distinct(),
        [(manifest.root(),)],
    )
    assert not uses_python_worker(*written_plans, get_physical_plan(manifest.proofs()))


def test_edge_case_rows_are_all_included_as_leaves(spark):
    rows = [
        (None,) * 5,
        (None, "a", "", 0, ""),
        (1, "a", None, None, None),
        (1, "a", "en", 1, "é"),
    ]
    rows += [(2, "a", "-", 1, "-"), *[(3, "a", "en", -1, LONG_TEXT)] * 3]
    docs_df = create_jvm_df(spark, rows, COLUMNS).withColumns(
        {c: lit("own") for c in ("node", "position", "size", "proof")}
    )
    verification_df = Manifest.build(docs_df).verify(docs_df)
    assert_rows(
        verification_df,
        [(*entry, entry[4], True) for entry in build_reference_manifest(rows)],
    )


def test_empty_input_has_no_root(spark):
    docs_df = create_jvm_df(spark, [], COLUMNS)
    manifest = Manifest.build(docs_df)
    assert manifest.root() is None and manifest.verify(docs_df).collect() == []


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(doc_id, "ab"[doc_id % 2], "en", 4, "Text") for doc_id in range(40)]
    Manifest.build(create_jvm_df(spark, rows, COLUMNS), fan_out=4).save(str(tmp_path))
    manifest = Manifest.open(spark, str(tmp_path))
    assert (list(manifest.fields), manifest.fan_out) == (list(LEAF_FIELDS), 4)
    # Deliberately corrupt the data: delete doc 0, change the text of doc 1 and the source of doc 2, and insert doc 99.
    changed_rows = [
        (1, "b", "en", 4, "text"),
        (2, "b", "en", 4, "Text"),
        (99, "a", "en", 4, "Text"),
    ]
    modified_df = create_jvm_df(spark, changed_rows + rows[3:], COLUMNS)
    failed_df = (
        manifest.verify(modified_df)
        .filter("NOT verified")
        .select("doc_id", isnull("folded_root"))
    )
    assert_rows(failed_df, [(0, True), (1, False), (2, False)])
    assert_rows(manifest.unlisted(modified_df), [(1,), (2,), (99,)])


def test_single_large_source_avoids_task_skew(spark, tmp_path):
    docs_df = spark.range(0, 40_000, numPartitions=8).select(
        col("id").alias("doc_id"), lit("hot").alias("source")
    )
    with settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "8"}
    ), logged_work(spark, tmp_path) as metrics:
        assert (
            Manifest.build(docs_df, ["doc_id", "source"])
            .verify(docs_df)
            .filter("verified")
            .count()
            == 40_000
        )
    assert metrics.largest_share(20_000) < 0.3
