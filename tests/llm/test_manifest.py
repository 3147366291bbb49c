"""Manifests against trees built node by node in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from urbanmove.llm.manifest import build_manifest, fold_proof, leaf_digest, proof_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """The root, and for each leaf the siblings before and after it on each level."""
    proofs = [[] for _ in leaves]
    nodes = [(d, [n]) for n, d in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at:at + fanout]
            for k, (_, under) in enumerate(run):
                for n in under:
                    proofs[n].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            above.append((digest(*(d for d, _ in run)), [n for _, under in run for n in under]))
        nodes = above
    return nodes[0][0], proofs


@pytest.mark.parametrize("fanout", [2, 3, 40])
def test_roots_and_proofs(spark, fanout):
    """Groups of 0 to 150 rows, NULLs in every column, repeated rows and clashing names."""
    rows = [(n % 97 or None, g, None if n % 5 else "é", n)
            for g, size in ((None, 3), ("a", 1), ("b", 150), ("é", 33), ("", 64), ("Z", 2)) for n in range(size)]
    rows += [rows[5]] * 3
    docs = spark.createDataFrame(rows, "id long, lang string, root string, at long").repartition(4)
    built = build_manifest(docs.withColumn("leaf", leaf_digest("id", "lang", "root")), "lang", "id", fanout)
    assert built.columns == ["id", "lang", "at", "leaf", "subroot", "root", "proof"]
    found = built.select("id", "lang", "leaf", "subroot", "root", proof_digest(F.col("proof")),
                         fold_proof(F.col("leaf"), F.col("proof"))).collect()
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0,
                                           leaf(*r[:3]))):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([leaf(*r[:3]) for r in own], fanout) for own in groups.values()]
    root, upper = tree([t[0] for t in trees], fanout)
    expected = [(r[0], r[1], leaf(*r[:3]), t[0], root, digest(*(b + a for b, a in (*proof, *above))), root)
                for own, t, above in zip(groups.values(), trees, upper) for r, proof in zip(own, t[1])]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_altered_rows_lead_elsewhere(spark):
    docs = spark.range(50).withColumn("leaf", leaf_digest("id")).withColumn("lang", F.lit("a"))
    built = build_manifest(docs, "lang", "id")
    folded = fold_proof(F.when(F.col("id") == 7, leaf_digest(F.lit(8))).otherwise(F.col("leaf")), F.col("proof"))
    assert [r["id"] for r in built.where(folded != F.col("root")).collect()] == [7]


def test_an_empty_table_stays_empty(spark):
    docs = spark.range(0).withColumn("leaf", leaf_digest("id")).withColumn("lang", F.lit("a"))
    assert build_manifest(docs, "lang", "id").collect() == []
