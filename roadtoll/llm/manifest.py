"""Build a Merkle manifest of a table: one root digest, plus an inclusion proof for each row.

Each group of rows has its own tree, and a top-level tree combines their roots. A tree is
partitioned into *superblocks* of a few levels each, whose roots are the nodes of the next *tier*.
The bottom-up pass reduces every superblock to its root. The top-down pass cogroups each superblock
with its root's proof, which holds the siblings of that root and of all its ancestors. A single
task can then rebuild the superblock, complete each leaf's proof, and verify the proofs.

A task never holds more than one superblock, regardless of the size or number of groups. Only
digests are shuffled, and only the tree sizes are collected to the driver.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.numeric import integer_divide
from roadtoll.llm.batches import temp_column_name
from roadtoll.operators.joins import join_lookup
from roadtoll.operators.ordering import with_row_number
from roadtoll.workspace import checkpoint, stage

DIGEST_CHARS = 64

SUPERBLOCK_KEYS = ("tree", "superblock")
NODE_SCHEMA = "tree long, position long, width long, digest string"
PROOF_SCHEMA = (
    "subroot string, root string, proof array<string>, proof_places array<int>"
)


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Nodes have up to ``fan_out`` children. ``superblock_levels`` does not affect the results."""

    fan_out: int = 8
    superblock_levels: int = 3

    def __post_init__(self):
        if self.fan_out < 2 or self.superblock_levels < 1:
            raise ValueError(
                "A node needs room for two children, and a superblock a level."
            )

    @property
    def superblock_size(self) -> int:
        return self.fan_out**self.superblock_levels


def leaf_digest(values: Sequence[Column | str]) -> Column:
    """Return the SHA-256 of the values, each encoded as ``<bytes>:<text>``, or ``-`` if null."""
    texts = (
        (F.col(value) if isinstance(value, str) else value).cast("string")
        for value in values
    )
    framed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in framed)), 256)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    group_col: str = "lang",
    id_col: str = "doc_id",
    presented: Mapping[str, Column] | None = None,
    shape: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Return each row's id, ``leaf``, group ``subroot``, overall ``root`` and inclusion proof.

    The leaf is the ``leaf_digest`` of ``fields``. A group's leaves are sorted by id. Until one node
    remains, each chunk of ``fan_out`` nodes is replaced by the SHA-256 of their concatenated hex
    digests, even if the last chunk has a single node. The subroots, sorted by their groups' UTF-8
    bytes, are combined into the root in the same way. For each level from the leaf up, ``proof``
    holds the concatenated sibling digests and ``proof_places`` the number of left siblings.

    ``presented`` overrides the values to verify for some fields, for example to audit a copy. It
    does not affect the outputs above. ``folded_root`` is the root recomputed from the presented
    leaf and the proof, and the row is ``verified`` if that equals ``root``.

    Null groups and ids sort first, and rows with the same id are ordered by leaf. Null and empty
    strings hash differently. Every row, including duplicates, becomes a leaf. Other columns are
    ignored, and an empty table produces an empty manifest.
    """
    leaf = leaf_digest(fields)
    presented_leaf = leaf_digest([(presented or {}).get(name, name) for name in fields])
    # Use a non-null join key, so that the null group sorts first and joins like any other.
    group_key = F.coalesce(
        F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")
    )
    digests = df.select(group_key, id_col, leaf, presented_leaf)
    leaves = stage(digests.toDF("group", "id", "digest", "claimed"))

    widths = leaves.groupBy("group").agg(F.count("*").alias("width"))
    trees = checkpoint(with_row_number(widths, ["group"], "tree"))
    tree_count, max_width = trees.agg(F.count("*"), F.max("width")).first()
    tree_leaves = join_lookup(leaves, trees, ["group"], "inner").drop("group")
    numbered = with_row_number(
        tree_leaves, ["id", "digest", "claimed"], "position", by=["tree"]
    )

    leaf_tier, *middle_tiers, subroots = _build_tiers(numbered, max_width or 0, shape)
    top_cols = {"position": F.col("tree"), "tree": F.lit(0), "width": F.lit(tree_count)}
    top_nodes = subroots.withColumns(
        {name: value.cast("long") for name, value in top_cols.items()}
    )
    *upper_tiers, root = _build_tiers(top_nodes, tree_count, shape)

    empty_proof = {
        "proof": F.array().cast("array<string>"),
        "proof_places": F.array().cast("array<int>"),
    }
    proofs_df = root.withColumns(
        {"subroot": F.col("digest"), "root": F.col("digest"), **empty_proof}
    )
    proofs_df = _propagate_proofs(proofs_df, upper_tiers, shape).withColumns(
        {
            "tree": F.col("position"),
            "position": F.lit(0).cast("long"),
            "subroot": F.col("digest"),
        }
    )

    def verify_leaves(nodes: pd.DataFrame, root_proof: pd.DataFrame) -> pd.DataFrame:
        proofs = _with_proofs(nodes, root_proof, shape).rename(
            columns={"digest": "leaf"}
        )
        computed_roots = list(
            map(fold, proofs["claimed"], proofs["proof"], proofs["proof_places"])
        )
        return proofs.assign(
            folded_root=computed_roots, verified=proofs["root"] == computed_roots
        )

    id_type = leaves.schema["id"].dataType.simpleString()
    # pandas converts integer columns with nulls to floats, which lose precision for 64-bit ids.
    udf_id_type = "string" if id_type == "bigint" else id_type
    leaf_tier = leaf_tier.withColumn("id", F.col("id").cast(udf_id_type))
    schema = f"id {udf_id_type}, leaf string, {PROOF_SCHEMA}, folded_root string, verified boolean"
    manifest = _cogroup_superblocks(
        leaf_tier,
        _propagate_proofs(proofs_df, middle_tiers, shape),
        verify_leaves,
        schema,
    )
    return manifest.withColumn("id", F.col("id").cast(id_type)).withColumnRenamed(
        "id", id_col
    )


def verify_rows(df: DataFrame, fields: Sequence[str], root: str) -> DataFrame:
    """Verify rows against a published root, using their ``proof`` and ``proof_places`` columns.

    This needs neither the other rows nor a shuffle, so it works on any subset of a dataset. Adds
    ``folded_root`` and ``verified``. A row without a proof fails verification.
    """

    def hash_parent(digest: Column, level: Column) -> Column:
        siblings = level["proof"]
        left = level["proof_places"] * DIGEST_CHARS
        return F.sha2(
            F.concat(F.left(siblings, left), digest, F.substr(siblings, left + 1)), 256
        )

    root_col = temp_column_name("folded")
    levels = F.arrays_zip("proof", "proof_places")
    return (
        df.withColumn(root_col, F.aggregate(levels, leaf_digest(fields), hash_parent))
        .withColumns(
            {
                "folded_root": F.col(root_col),
                "verified": F.col(root_col).eqNullSafe(root),
            }
        )
        .drop(root_col)
    )


def fold(digest: str, proof: Sequence[str], places: Sequence[int]) -> str:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    for siblings, position in zip(proof, places, strict=True):
        left = position * DIGEST_CHARS
        digest = _sha256_hex(siblings[:left] + digest + siblings[left:])
    return digest


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _iter_tree_levels(
    nodes: pd.DataFrame, shape: MerkleTreeConfig
) -> Iterator[list[str]]:
    """Yield the digests at each level of a superblock, from its sorted nodes up to its root.

    Whether a single node gets a parent depends on the ``width`` of the whole tree at that level.
    """
    digests, width = nodes["digest"].tolist(), nodes["width"].iat[0]
    yield digests
    for _ in range(shape.superblock_levels):
        if width > 1:
            chunk_starts = range(0, len(digests), shape.fan_out)
            digests = [
                _sha256_hex("".join(digests[i : i + shape.fan_out]))
                for i in chunk_starts
            ]
            width = -(-width // shape.fan_out)
            yield digests


def _build_tiers(
    nodes: DataFrame, max_width: int, shape: MerkleTreeConfig
) -> list[DataFrame]:
    """Return the tiers bottom-up, with superblock ids, followed by the root node of each tree."""
    size = shape.superblock_size

    def reduce_to_root(key: tuple, block_nodes: pd.DataFrame) -> pd.DataFrame:
        *_, (digest,) = _iter_tree_levels(block_nodes.sort_values("position"), shape)
        return pd.DataFrame([(*key, -(-block_nodes["width"].iat[0] // size), digest)])

    tier = nodes.withColumn("superblock", integer_divide(F.col("position"), size))
    projected = tier.select(*SUPERBLOCK_KEYS, "position", "width", "digest")
    roots = stage(
        projected.groupBy(*SUPERBLOCK_KEYS).applyInPandas(reduce_to_root, NODE_SCHEMA)
    )
    return (
        [tier, roots]
        if max_width <= size
        else [tier, *_build_tiers(roots, -(-max_width // size), shape)]
    )


def _propagate_proofs(
    proofs_df: DataFrame, tiers: Sequence[DataFrame], shape: MerkleTreeConfig
) -> DataFrame:
    """Propagate proofs down through ``tiers``, listed bottom-up, and return the lowest tier's."""
    for tier in reversed(tiers):
        proofs_df = _cogroup_superblocks(
            tier,
            proofs_df,
            lambda nodes, root_proof: _with_proofs(nodes, root_proof, shape),
            f"tree long, position long, digest string, {PROOF_SCHEMA}",
        )
    return proofs_df


def _cogroup_superblocks(
    tier: DataFrame, proofs_df: DataFrame, func, schema: str
) -> DataFrame:
    """Apply ``func`` to each superblock of a tier, cogrouped with the proof of its root."""
    columns = [field.split()[0] for field in schema.split(", ")]
    root_proofs = proofs_df.withColumnRenamed("position", "superblock").drop("digest")
    cogrouped = tier.groupBy(*SUPERBLOCK_KEYS).cogroup(
        root_proofs.groupBy(*SUPERBLOCK_KEYS)
    )
    return cogrouped.applyInPandas(
        lambda nodes, root_proof: func(nodes, root_proof)[columns], schema
    )


def _with_proofs(
    nodes: pd.DataFrame, root_proof: pd.DataFrame, shape: MerkleTreeConfig
) -> pd.DataFrame:
    """Add each node's proof: its siblings within the superblock, then the superblock root's proof."""
    nodes, (root_row,) = nodes.sort_values("position"), root_proof.itertuples()
    *levels, _ = _iter_tree_levels(nodes, shape)
    proofs, places = [list(root_row.proof)], [root_row.proof_places.tolist()]
    for digests in reversed(levels):
        parent_positions = [
            divmod(index, shape.fan_out) for index in range(len(digests))
        ]
        children = [
            digests[i : i + shape.fan_out]
            for i in range(0, len(digests), shape.fan_out)
        ]
        proofs = [
            [
                "".join(children[parent][:pos] + children[parent][pos + 1 :]),
                *proofs[parent],
            ]
            for parent, pos in parent_positions
        ]
        places = [[pos, *places[parent]] for parent, pos in parent_positions]
    return nodes.assign(
        subroot=root_row.subroot, root=root_row.root, proof=proofs, proof_places=places
    )
