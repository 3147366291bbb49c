"""A Merkle manifest of a dataset: one digest for all rows and a proof for each.

The rows of each group are the leaves of a tree, and the trees' roots the
leaves of one more.  Nodes are numbered, and a slot pivot builds the levels:
conditional aggregates spread the children of a node over columns, one for each
slot, whose concatenation is hashed.  Leaving out a child's own slot gives its
siblings.  One shuffle builds several levels, so that even a table of 10^12
rows takes few of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanmove.workspace import materialize

# Children gathered by one aggregate; several levels are built from them.
MOST_COLUMNS = 32


def digest(*parts: Column) -> Column:
    """SHA-256 in lower-case hex of the concatenated parts."""
    return F.sha2(F.concat(*(p.cast("binary") for p in parts)), 256)


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, ``:`` and text, or ``-`` if NULL."""
    def written(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*(written((F.col(c) if isinstance(c, str) else c).cast("string")) for c in columns))


def number_in_order(rows: DataFrame, order: list[str], label: str) -> DataFrame:
    """``rows`` written in ``order`` with ``at``: 0, 1, 2, ... over the whole table.

    Rows are sorted range by range; only the number of rows in each range is
    added up in one place.
    """
    columns = [F.col(c).asc_nulls_first() for c in order]
    placed = materialize(rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
                         .withColumn("place", F.monotonically_increasing_id()), label)
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
              .select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier")))
    inside = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("at", F.col("earlier") + inside).drop("place", "part", "earlier"))


def climb(nodes: DataFrame, fanout: int) -> DataFrame:
    """The root of each node's tree and the siblings on the way to it.

    ``nodes`` has ``tree``, its number of nodes ``size``, the node's number
    ``at``, its ``digest`` and possibly ``row``.  Adds ``top``, the root, and
    ``proof``: for each level the siblings' digests ``before`` and ``after``
    the node's own.
    """
    levels = 1
    while fanout ** (levels + 1) <= MOST_COLUMNS:
        levels += 1
    width = fanout ** levels
    above = F.expr(f"at div {width}").alias("above")
    slots = [F.expr(f"max(CASE WHEN at % {width} = {s} THEN digest END) AS slot{s}") for s in range(width)]
    built = nodes.groupBy("tree", "size", above).agg(*slots).selectExpr(
        "tree", "size", "above", f"array_compact(array({', '.join(f'slot{s}' for s in range(width))})) AS level0")
    for n in range(levels):
        # A tree that has come down to one node is finished.
        built = built.selectExpr("*", f"""
            CASE WHEN size <= {fanout ** n} THEN level{n}
            ELSE transform(sequence(1, size(level{n}), {fanout}),
                           first -> sha2(array_join(slice(level{n}, first, {fanout}), ''), 256)) END AS level{n + 1}""")
    built = materialize(built.withColumnRenamed(f"level{levels}", "last"), "manifest-levels")
    if built.where(F.col("size") > width).isEmpty():
        built = built.selectExpr("*", "last[0] AS top", f"CAST(array() AS {PROOF}) AS upper")
    else:
        higher = climb(built.selectExpr("tree", f"(size + {width - 1}) div {width} AS size", "above AS at",
                                        "last[0] AS digest"), fanout)
        built = built.join(higher.selectExpr("tree", "at AS above", "top", "proof AS upper"), ["tree", "above"])

    def siblings(n: int) -> str:
        own = f"int(at % {width} div {fanout ** n})"
        return f"""CASE WHEN size > {fanout ** n} THEN struct(
            array_join(slice(level{n}, {own} - {own} % {fanout} + 1, {own} % {fanout}), '') AS before,
            array_join(slice(level{n}, {own} + 2, {fanout - 1} - {own} % {fanout}), '') AS after) END"""

    kept = [c for c in nodes.columns if c not in ("size", "digest")]
    return (nodes.select(*kept, above).join(built, ["tree", "above"]).selectExpr(
        *kept, "top", f"concat(array_compact(array({', '.join(map(siblings, range(levels)))})), upper) AS proof"))


PROOF = "array<struct<before string, after string>>"


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to, if its siblings are those of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level from left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def build_manifest(rows: DataFrame, group: str, order: str, fanout: int = 2) -> DataFrame:
    """Add each row's tree root ``subroot``, the common ``root`` and its ``proof``.

    ``rows`` has the digest of each row as ``leaf``.  The rows of each value of
    ``group`` form a tree, by ``order`` and then ``leaf``; the trees are ordered
    by ``group``.  NULLs come first and form a tree of their own.  Nodes are
    hashed ``fanout`` at a time until one is left.  Repeated rows are leaves of
    their own, and an empty table has no root and stays empty.  Other columns
    pass through, those with the new names are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    row = F.struct(*(F.col(f"`{c}`") for c in kept))
    packed = materialize(rows.select(row.alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), "leaf"),
                         "leaves")
    leaves = number_in_order(packed, ["group", "order", "leaf"], "ordered-leaves")
    trees = leaves.groupBy("group").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("size"))
    trees = materialize(trees, "trees")
    placed = (leaves.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
              .select("row", "tree", "size", (F.col("at") - F.col("tree")).alias("at"), F.col("leaf").alias("digest")))
    proofs = climb(placed, fanout)
    subroots = materialize(proofs.where("at = 0").select("tree", F.col("top").alias("digest")), "subroots")
    ordered = (number_in_order(subroots, ["tree"], "ordered-trees").withColumnRenamed("tree", "of")
               .withColumns({"tree": F.lit(0).cast("long"), "size": F.lit(subroots.count())}))
    roots = (climb(ordered.drop("of"), fanout).join(ordered.select("of", "at"), "at")
             .select(F.col("of").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("upper")))
    return proofs.join(roots, "tree").select(
        *(F.col("row")[c].alias(c) for c in kept), F.col("top").alias("subroot"), "root",
        F.concat("proof", "upper").alias("proof"))
