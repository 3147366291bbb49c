"""Placement of rows on shards by a hierarchical weighted hash tree.

A tree has regions, regions have racks, racks have shards, and every shard has
a weight.  A row descends from the top: at each level every child draws
``-ln(u) / weight`` with ``u`` hashed from the row's key and the child's path,
and the smallest draw wins.  A child's draw depends only on itself, so a change
of weights moves rows only into or out of the subtrees whose weight changed.
In particular a shard that opens a region of its own takes rows only into
itself.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanmove.llm.columns import unused


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def balanced_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards, numbered from 0, filling racks and regions in order."""
    return [Shard(s // (per_rack * racks), s // per_rack, s) for s in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree and one more shard, which stands alone in a region of its own."""
    return [*tree, Shard(max(s.region for s in tree) + 1, max(s.rack for s in tree) + 1,
                         max(s.shard for s in tree) + 1, weight)]


def _children(tree: list[Shard]) -> list[dict[int, dict[int, float]]]:
    """For each level, the weights of the children of each node above it."""
    levels = [defaultdict(lambda: defaultdict(float)) for _ in range(3)]
    for s in tree:
        if s.weight <= 0:
            raise ValueError(f"shard {s.shard} needs a weight above 0")
        for level, (above, child) in enumerate(((0, s.region), (s.region, s.rack), (s.rack, s.shard))):
            levels[level][above][child] += s.weight
    return levels


def _descend(key: Column, level: int, above: Column, weights: dict[int, dict[int, float]]) -> Column:
    nodes = F.create_map(*(x for node, kids in weights.items() for x in (
        F.lit(node), F.array(*(F.struct(F.lit(k).alias("id"), F.lit(float(w)).alias("weight"))
                               for k, w in kids.items())))))

    def draw(child: Column) -> Column:
        bits = F.xxhash64(key, F.lit(level), child["id"]).bitwiseAND(F.lit((1 << 53) - 1))
        return F.struct((-F.log((bits + 1) / F.lit(float(1 << 53))) / child["weight"]).alias("draw"),
                        child["id"].alias("id"))

    return F.array_min(F.transform(F.element_at(nodes, above), draw))["id"]


def assign_shards(rows: DataFrame, key: str, tree: list[Shard], name: str = "shard") -> DataFrame:
    """Add the shard of each row as int column ``name``.

    Only the key and the tree decide.  Rows with equal keys, NULL included,
    share a shard; an empty table stays empty; other columns pass through, and
    one called ``name`` is replaced.
    """
    regions, racks, shards = _children(tree)
    region, rack = unused(rows, "region"), unused(rows, "rack")
    return (rows.withColumn(region, _descend(F.col(key), 0, F.lit(0), regions))
            .withColumn(rack, _descend(F.col(key), 1, F.col(region), racks))
            .withColumn(name, _descend(F.col(key), 2, F.col(rack), shards).cast("int"))
            .drop(*{region, rack} - {name}))
