"""A Merkle manifest of a dataset: one root for all rows, and a proof for each of them.

Rows are leaves, in one tree for each group of rows; the trees' roots are the leaves of
the top tree.  The leaves of a tree are dealt into partitions of ``fanout ** height``
neighbours, which hash the lowest levels on their own.  Above, partitions exchange roots
in a butterfly: in every round those partitions meet that hold neighbouring subtrees and
have the same place in them.  Each then hashes the common ancestor itself and keeps what
it was sent as the next step of its proof, so that after the last round every partition
knows its whole way to the root and nothing is passed down again.
"""

from __future__ import annotations

from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators.ordering import in_order

#: A step of a proof: the digests beside the own one in its run, joined, before and after it.
STEP = "struct<before:string,after:string>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values of a row: ``-`` for null, else byte count, colon and text."""
    texts = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def lowest_levels(digests: list[str], leaves: int, fanout: int, height: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of neighbouring leaves after up to ``height`` levels, and each leaf's steps to it.

    The tree has ``leaves`` leaves in all; it ends where a single node is left.
    """
    steps: list[list[tuple[str, str]]] = [[] for _ in digests]
    width = 1
    for _ in range(height):
        if leaves <= width:
            break
        above = []
        for start in range(0, len(digests), fanout):
            run = digests[start : start + fanout]
            above.append(sha256("".join(run).encode()).hexdigest())
            for k in range(len(run)):
                step = "".join(run[:k]), "".join(run[k + 1 :])
                for leaf in range((start + k) * width, min((start + k + 1) * width, len(steps))):
                    steps[leaf].append(step)
        digests, width = above, width * fanout
    return digests[0], steps


def _swap(
    parts: DataFrame,
    tree: str,
    node: Column,
    rank: Column,
    holders: Column,
    lanes: Column,
    going: Column,
    fanout: int,
) -> DataFrame:
    """One round: partitions below a run of nodes meet, hash their parent and note their siblings.

    ``node`` is the number of the node whose digest a partition holds, and ``rank`` its place
    among the ``holders`` of that digest.  Partitions of equal place meet, in ``lanes`` groups.
    Where the last node has fewer holders than lanes, these stand in for the missing ones.
    """
    own = rank % lanes
    served = F.when(going & (holders < lanes), F.sequence(rank, lanes - 1, holders)).otherwise(F.array(own))
    met = Window.partitionBy(tree, "parent", "lane")
    sides = {
        "before": F.filter("met", lambda x: x["node"] < F.col("node")),
        "after": F.filter("met", lambda x: x["node"] > F.col("node")),
    }
    step = F.struct(*[F.array_join(F.transform(s, lambda x: x["digest"]), "").alias(n) for n, s in sides.items()])
    parent = F.sha2(F.concat("step.before", "digest", "step.after"), 256)
    return (
        parts.withColumns({"node": node, "own": own, "going": going, "lane": F.explode(served)})
        .withColumn("parent", F.floor(F.col("node") / fanout))
        .withColumn("met", F.array_sort(F.collect_set(F.struct("node", "digest")).over(met)))
        .where("lane = own")
        .withColumn("step", step)
        .withColumn("proof", F.when(F.col("going"), F.concat("proof", F.array("step"))).otherwise(F.col("proof")))
        .withColumn("digest", F.when(F.col("going"), parent).otherwise(F.col("digest")))
        .select(*parts.columns)
    )


def merkle_manifest(
    docs: DataFrame,
    leaf: str,
    id_column: str = "doc_id",
    group_column: str = "lang",
    fanout: int = 2,
    height: int = 12,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Each row's id, ``leaf`` digest, ``subroot`` of its group, ``root`` and ``proof``.

    ``leaf`` names the column with the digest of the row, such as ``row_digest`` makes.  A group's
    leaves stand in the order of their ids, rows without an id first and rows that share one
    by digest; the groups stand in bytewise order, rows without a group first.  Every
    ``fanout`` neighbours become one node, the last ones also when they are fewer, until a
    single node is left.  ``proof`` lists the siblings from the leaf to the root.  Columns named in
    ``keep`` are passed on.  Repeated rows are leaves of their own; an empty table has no rows.
    """
    rows = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group_column}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{leaf}`").alias("leaf"),
        *[F.col(f"`{c}`").alias(f"kept_{k}") for k, c in enumerate(keep)],
    )
    placed = in_order(rows.checkpoint(), "tree", "id", "leaf")
    trees = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("leaves"))
    span = fanout**height
    blocks = F.ceil(F.col("leaves") / span)
    trees = in_order(trees.withColumn("blocks", blocks), "tree", place="number")
    most, total, count = trees.agg(F.max("blocks"), F.sum("blocks"), F.count("*")).first()
    # The place in the own tree goes back to the rows by stretches of the order, so that a large group is no hot key.
    stretch = F.floor(F.col("place") / span)
    firsts = placed.select("tree", stretch.alias("stretch")).distinct().join(trees, "tree")
    leaves = placed.withColumn("stretch", stretch).join(firsts, ["tree", "stretch"])
    leaves = leaves.withColumn("at", F.col("place") - F.col("first")).withColumn("block", F.floor(F.col("at") / span))

    def digests(table):
        table = table.sort_by("at")
        return table, *lowest_levels(table["leaf"].to_pylist(), table["leaves"][0].as_py(), fanout, height)

    def top(table):
        first, root, _ = digests(table)
        return first.slice(0, 1).select(["tree", "number", "block", "blocks"]).append_column("digest", pa.array([root]))

    schema = "tree string, number long, block long, blocks long, digest string"
    parts = leaves.groupBy("tree", "block").applyInArrow(top, schema)
    parts = parts.withColumn("proof", F.expr(f"cast(array() as array<{STEP}>)"))
    number, block, blocks = F.col("number"), F.col("block"), F.col("blocks")
    width = F.lit(1).cast("long")
    reach = 1
    while reach < (most or 0):
        node = F.floor(block / width)
        below = F.least(width, blocks - node * width)
        parts = _swap(parts, "tree", node, block % width, below, width, blocks > width, fanout)
        reach *= fanout
        width = F.lit(reach).cast("long")
    parts = parts.withColumns({"subroot": F.col("digest"), "all": F.lit(0)})
    lanes = F.lit(isqrt((total or 0) // max(count, 1)) + 1).cast("long")
    reach = 1
    while reach < count:
        node = F.floor(number / reach)
        parts = _swap(parts, "all", node, block, blocks, lanes, F.lit(True), fanout)
        reach *= fanout

    def prove(table, upper):
        if not table.num_rows:
            return shape.empty_table()
        table, _, steps = digests(table)
        rest = [(s["before"], s["after"]) for s in upper["proof"][0].as_py()]
        proofs = [[{"before": b, "after": a} for b, a in [*own, *rest]] for own in steps]
        made = {n: table[n] for n in ["id", *[f"kept_{k}" for k in range(len(keep))], "leaf"]}
        for name, column in (("subroot", "subroot"), ("root", "digest")):
            made[name] = pa.array([upper[column][0].as_py()] * table.num_rows, pa.string())
        return pa.table(made | {"proof": pa.array(proofs, shape.field("proof").type)})

    fields = StructType([f for f in leaves.schema if f.name == "id" or f.name.startswith("kept_")])
    fields = fields.add("leaf", "string").add("subroot", "string").add("root", "string")
    fields = StructType([*fields, *StructType.fromDDL(f"proof array<{STEP}>")])
    shape = to_arrow_schema(fields)
    found = leaves.groupBy("tree", "block").cogroup(parts.groupBy("tree", "block")).applyInArrow(prove, fields)
    kept = [F.col(f"kept_{k}").alias(c) for k, c in enumerate(keep)]
    return found.select(F.col("id").alias(id_column), *kept, "leaf", "subroot", "root", "proof")


def verify_rows(docs: DataFrame, leaf: str, claimed: str, **manifest) -> DataFrame:
    """Hold the digests in ``claimed`` against the manifest made from those in ``leaf``.

    ``folded_root`` is what the claimed digest leads to by the row's proof; the row is
    ``verified`` if that is the root.  ``proof_sha256`` is the digest of all siblings in order.
    """
    found = merkle_manifest(docs, leaf, keep=(claimed,), **manifest)
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    folded = fold(F.col(f"`{claimed}`"), F.col("proof"))
    return (
        found.withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": folded})
        .withColumn("verified", F.col("folded_root") == F.col("root"))
        .drop(claimed, "proof")
    )
