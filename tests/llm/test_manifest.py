import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadtoll.llm import jobs
from roadtoll.llm.manifest import (
    MerkleTreeConfig,
    build_manifest,
    leaf_digest,
    verify_rows,
)
from roadtoll.operators.small_tables import create_literal_df
from tests.llm.corpus import in_fold, lower_ascii, read_rows, with_conflicting_columns
from tests.support import assert_same_rows

FIELDS = ["doc_id", "lang", "text"]


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(values) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(digests: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's proof path (left and right siblings per level)."""
    paths, indices = [[] for _ in digests], range(len(digests))
    while len(digests) > 1:
        for path, index in zip(paths, indices, strict=True):
            start = index - index % fan_out
            path.append((digests[start:index], digests[index + 1 : start + fan_out]))
        digests = [
            sha256_hex(*digests[i : i + fan_out])
            for i in range(0, len(digests), fan_out)
        ]
        indices = [index // fan_out for index in indices]
    return digests[0], paths


def reference_manifest(entries: list[tuple], fan_out: int) -> list[tuple]:
    """Build the expected job output from (group, doc ID, leaf hash, hash to verify) entries."""
    groups = defaultdict(list)
    for group, *member in sorted(
        entries, key=lambda e: (e[1] is not None, e[1] or 0, *e[2:])
    ):
        groups[group is not None, (group or "").encode()].append(member)
    groups = [groups[key] for key in sorted(groups)]
    subtrees = [
        reference_merkle_tree([leaf for _, leaf, _ in members], fan_out)
        for members in groups
    ]
    root, subroot_paths = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    rows = []
    for members, (subroot, paths), subroot_path in zip(
        groups, subtrees, subroot_paths, strict=True
    ):
        for (doc_id, leaf, node_hash), path in zip(members, paths, strict=True):
            for left, right in path + subroot_path:
                node_hash = sha256_hex(*left, node_hash, *right)
            proof_hash = sha256_hex(
                *(
                    sibling
                    for left, right in path + subroot_path
                    for sibling in left + right
                )
            )
            rows.append(
                (doc_id, leaf, subroot, root, proof_hash, node_hash, node_hash == root)
            )
    return rows


def make_documents_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, lang string, text string")


def assert_matches_reference_manifest(
    spark, rows: list[tuple], config: MerkleTreeConfig
) -> None:
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "leaf", "tree", "group", "position"
    )
    actual = build_manifest(docs_df.repartition(3), FIELDS, shape=config).collect()
    entries = [
        (row[1], row[0], reference_leaf_hash(row), reference_leaf_hash(row))
        for row in rows
    ]
    assert_same_rows(
        [
            (*row[:4], sha256_hex(*row.proof), row.folded_root, row.verified)
            for row in actual
        ],
        reference_manifest(entries, config.fan_out),
    )


@pytest.mark.parametrize("data", ["corpus_dir", "small_dir"])
def test_job_matches_reference_and_flags_only_modified_texts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    entries = []
    for *metadata, text in read_rows(data_dir, "documents", *jobs.MANIFEST_FIELDS):
        audited_text = (
            lower_ascii(text) if text and in_fold(metadata[0], 3, 0) else text
        )
        leaves = (
            reference_leaf_hash([*metadata, value]) for value in (text, audited_text)
        )
        entries.append((metadata[2], metadata[0], *leaves))
    actual = jobs.audit_manifest(spark, data_dir).collect()
    assert_same_rows(actual, reference_manifest(entries, 8))
    assert (
        sum(not row.verified for row in actual)
        == sum(e[2] != e[3] for e in entries)
        > 0
    )


@pytest.mark.parametrize(
    "shape",
    [MerkleTreeConfig(2, 2), MerkleTreeConfig(3, 1), MerkleTreeConfig(8, 1)],
    ids=str,
)
def test_multi_tier_trees_match_reference_for_varied_group_sizes(
    spark, as_if_large, shape
):
    # The last two names would sort in reverse order if compared by UTF-16 code units.
    names = [None, "", "Z", "a", "b", "c", "d", "é", "\uffff", "😀"]
    sizes = [2, 1, 8, 9, 65, 16, 17, 3, 4, 5]
    langs = [name for name, size in zip(names, sizes, strict=True) for _ in range(size)]
    rows = [(n * 37 % 101 - 50, lang, f"text {n % 7}") for n, lang in enumerate(langs)]
    assert_matches_reference_manifest(spark, rows, shape)


def test_duplicate_rows_spanning_superblocks_match_reference(spark):
    assert_matches_reference_manifest(
        spark, [(None, None, None)] * 70, MerkleTreeConfig(4, 2)
    )


def test_single_leaf_equals_subroot_and_root(spark):
    (row,) = build_manifest(
        make_documents_df(spark, [(7, "en", "é")]), FIELDS
    ).collect()
    assert row == (
        7,
        *[sha256_hex("1:72:en2:é")] * 3,
        [],
        [],
        sha256_hex("1:72:en2:é"),
        True,
    )


def test_leaf_digest_distinguishes_nulls_dashes_and_field_boundaries(spark):
    rows = [(1, None, ""), (1, "", None), (1, "-", ""), (1, "a", "b"), (1, "ab", "")]
    assert make_documents_df(spark, rows).select(
        leaf_digest(FIELDS)
    ).distinct().count() == len(rows)


def test_verifies_row_subset_against_root_hash(spark):
    docs_df = make_documents_df(
        spark, [(n, "ab"[n % 2], f"text {n}") for n in range(40)]
    )
    manifest_df = build_manifest(docs_df, FIELDS)
    root = manifest_df.first().root
    doc_id = F.col("doc_id")
    # Corrupt three rows: modified text, a reversed proof and a null proof.
    subset_df = (
        docs_df.join(manifest_df, "doc_id")
        .filter(doc_id % 5 == 0)
        .withColumns(
            {
                "text": F.when(doc_id == 5, "forged").otherwise(F.col("text")),
                "proof": F.when(doc_id == 10, F.reverse("proof")).when(
                    doc_id != 15, F.col("proof")
                ),
            }
        )
    )
    verified_by_id = dict(
        verify_rows(subset_df, FIELDS, root).select("doc_id", "verified").collect()
    )
    assert verified_by_id == {n: n not in (5, 10, 15) for n in range(0, 40, 5)}


def test_large_ids_keep_precision_when_column_has_nulls(spark):
    ids = [None, -(2**63), 2**53 + 1, 2**60 + 3, 2**63 - 1]
    rows = [(doc_id, "en", "text") for doc_id in ids]
    actual = build_manifest(make_documents_df(spark, rows), FIELDS).collect()
    assert {row.doc_id: row.leaf for row in actual} == {
        row[0]: reference_leaf_hash(row) for row in rows
    }
