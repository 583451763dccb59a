"""Merkle manifest: one root digest for a corpus, and a proof for each document.

Every document is a leaf. The leaves of a language, in order of ``doc_id``, are
hashed together eight at a time until one digest, the language's subroot, is
left; the subroots are hashed together likewise into the root. A document's
proof lists the digests that stood beside it on the way up, so anyone who holds
the root can check that document without the rest of the corpus.

Leaves are cut into aligned blocks, and each block hashes its own subtree. The
blocks then work like a butterfly network: in every round, the blocks that hold
the same place in eight neighbouring subtrees swap their roots, and each of
them hashes the common parent for itself. After the last round every block
knows the digests above it, so nothing has to be sent down the tree again.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import broadcast_if_small
from marquee.llm.places import numbered
from marquee.session import ensure_checkpoint_dir

FANOUT = 8
#: Levels of the tree below the root of a block: blocks have up to 8 ** 4 leaves.
BLOCK_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before:string,after:string>>"


@dataclass
class Manifest:
    """``leaves``: ``tree, at, of, doc_id, leaf``, each leaf's place in its language's tree of ``of`` leaves.

    ``blocks``: ``tree, block, path, subroot, root``; ``path`` lists what stands before and after a block's digest
    on each level from the block's root up to the root of all.
    """

    leaves: DataFrame
    blocks: DataFrame
    levels: int = BLOCK_LEVELS


def leaf_digest() -> Column:
    """SHA-256 of a document's fields, each ``-`` if null, else its length in bytes, a colon and its value."""
    values = [F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _tree() -> Column:
    """A key for each language that is never null and sorts null first, then by bytes."""
    return F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))


def _height(leaves: int) -> int:
    height = 0
    while FANOUT**height < leaves:
        height += 1
    return height


def _levels(digests: list[str], height: int) -> list[list[str]]:
    """The digests, then their parents, and so on for ``height`` levels."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def _exchanged(nodes: DataFrame) -> DataFrame:
    """Swap digests (``tree, at, of, digest``) round by round; adds ``path`` and leaves the tree's root in ``digest``.

    Where the last subtree has fewer nodes than its neighbours, its nodes
    answer for the places that it lacks.
    """
    nodes = nodes.withColumn("path", F.array().cast(_PATH))
    most, size = nodes.agg(F.max("of")).first()[0] or 0, 1
    while size < most:
        grows = F.col("of") > size
        subtree, place = F.floor(F.col("at") / size), F.col("at") % size
        present = F.least(F.lit(size), F.col("of") - subtree * size)
        places = F.when(grows & (subtree % FANOUT > 0), F.sequence(place, F.lit(size - 1).cast("long"), present)).otherwise(F.array(place))
        sent = nodes.select("*", subtree.alias("subtree"), F.explode(places).alias("place"))
        group = Window.partitionBy("tree", F.floor(F.col("subtree") / FANOUT), "place")
        sent = sent.withColumn("run", F.array_sort(F.collect_list(F.struct("subtree", "digest")).over(group))).where(F.col("place") == place)

        def joined(run: Column) -> Column:
            return F.array_join(run["digest"], "")

        step = F.struct(
            joined(F.filter("run", lambda n: n["subtree"] < F.col("subtree"))).alias("before"),
            joined(F.filter("run", lambda n: n["subtree"] > F.col("subtree"))).alias("after"),
        )
        nodes = sent.select(
            *(c for c in nodes.columns if c not in ("digest", "path")),
            F.when(grows, F.sha2(joined(F.col("run")), 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(grows, F.array_append("path", step)).otherwise(F.col("path")).alias("path"),
        ).checkpoint()
        size *= FANOUT
    return nodes


def build_manifest(docs: DataFrame, *, levels: int = BLOCK_LEVELS) -> Manifest:
    """The manifest of the documents. Rows that share an id are ordered by their digests."""
    ensure_checkpoint_dir(docs.sparkSession)
    size = FANOUT**levels
    leaves = numbered(docs.select(_tree().alias("tree"), "doc_id", leaf_digest().alias("leaf")), "tree", ["doc_id", "leaf"])
    leaves = leaves.withColumn("block", F.floor(F.col("at") / size)).checkpoint()

    def block_root(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        top = _levels(rows["leaf"].to_pylist(), min(levels, _height(rows["of"][0].as_py())))[-1]
        return pa.table({"tree": rows["tree"][:1], "at": rows["block"][:1], "of": pa.array([-(-rows["of"][0].as_py() // size)]), "digest": top})

    roots = leaves.select("tree", "block", "at", "of", "leaf").groupBy("tree", "block").applyInArrow(block_root, "tree string, at long, of long, digest string")
    blocks = _exchanged(roots.checkpoint())
    subroots = blocks.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("under"), "digest", F.col("digest").alias("subroot"))
    above = _exchanged(numbered(subroots, "tree", ["under"]).checkpoint())
    above = above.select(F.col("under").alias("tree"), "subroot", F.col("digest").alias("root"), F.col("path").alias("upper")).checkpoint()
    blocks = blocks.join(broadcast_if_small(above), "tree").select("tree", F.col("at").alias("block"), F.concat("path", "upper").alias("path"), "subroot", "root")
    return Manifest(leaves, blocks.checkpoint(), levels)


def _in_block(manifest: Manifest, leaves: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work(rows, steps, block)`` to each block; ``steps[i]`` are the siblings of row i, level by level.

    ``leaves`` are those of the manifest, with or without more columns.
    """
    levels = manifest.levels

    def run(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows, block = rows.sort_by("at"), block.to_pylist()[0]
        below = _levels(rows["leaf"].to_pylist(), min(levels, _height(rows["of"][0].as_py())))
        steps = [[(s["before"], s["after"]) for s in block["path"]]]
        for digests in reversed(below[:-1]):
            runs = [digests[i : i + FANOUT] for i in range(0, len(digests), FANOUT)]
            steps = [[("".join(run[:i]), "".join(run[i + 1 :])), *steps[k]] for k, run in enumerate(runs) for i in range(len(run))]
        return work(rows, steps, block)

    key = ("tree", "block")
    return leaves.groupBy(*key).cogroup(manifest.blocks.groupBy(*key)).applyInArrow(run, schema)


def proofs(manifest: Manifest) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof``: the digests before and after each document's own, from the leaves to the root."""

    def listed(rows: pa.Table, steps: list, block: dict) -> pa.Table:
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        proof = pa.array([[{"before": a, "after": b} for a, b in way] for way in steps], kind)
        return _same(rows, block).append_column("proof", proof)

    id_type = manifest.leaves.schema["doc_id"].dataType.simpleString()
    return _in_block(manifest, manifest.leaves, listed, f"doc_id {id_type}, leaf string, subroot string, root string, proof {_PATH}")


def _same(rows: pa.Table, block: dict) -> pa.Table:
    tops = [pa.array([block[name]] * len(rows), pa.string()) for name in ("subroot", "root")]
    return pa.table([rows["doc_id"], rows["leaf"], *tops], ["doc_id", "leaf", "subroot", "root"])


def fold(leaf: str, proof: list[tuple[str, str]]) -> str:
    """The root that a leaf leads to by its proof."""
    for before, after in proof:
        leaf = _digest(before + leaf + after)
    return leaf


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check documents as they are now against the manifest, with one row for each of its leaves.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``. ``folded_root`` is what the
    document's present digest and its proof lead to; it is null, and ``verified`` false, where ``docs`` lacks the
    document. Rows that share an id are matched in order of their digests.
    """
    again = Window.partitionBy("doc_id").orderBy("leaf")
    now = docs.select("doc_id", leaf_digest().alias("leaf")).select(F.col("doc_id").alias("now_id"), F.col("leaf").alias("now"), F.row_number().over(again).alias("now_turn"))
    leaves = manifest.leaves.withColumn("turn", F.row_number().over(again))
    leaves = leaves.join(now, F.col("doc_id").eqNullSafe(F.col("now_id")) & (F.col("turn") == F.col("now_turn")), "left")

    def checked(rows: pa.Table, steps: list, block: dict) -> pa.Table:
        told = [_digest("".join(before + after for before, after in way)) for way in steps]
        folded = [leaf and fold(leaf, way) for leaf, way in zip(rows["now"].to_pylist(), steps)]
        out = _same(rows, block).append_column("proof_sha256", pa.array(told, pa.string()))
        out = out.append_column("folded_root", pa.array(folded, pa.string()))
        return out.append_column("verified", pa.array([root == block["root"] for root in folded]))

    id_type = manifest.leaves.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _in_block(manifest, leaves.select("tree", "block", "at", "of", "doc_id", "leaf", "now"), checked, schema)
