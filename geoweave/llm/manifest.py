"""A Merkle manifest of a table: one root digest, and for each row a proof that it belongs to it.

Rows are the leaves of a tree for each source, in order of their id. Runs of 16 nodes are hashed into
one until a single node is left, the subroot; the subroots form a tree of the same kind under the root.

A tree is built in aligned blocks of 4096 leaves. The task of a block appends each node to the block's
log as soon as it is complete, so the log is in postorder and holds no pointers: where a node lies
follows from the sizes of the subtrees before it. The tops of blocks are the leaves of the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.ordered import in_order, with_sums_before
from geoweave.session import save

WIDTH = 16
LEVELS = 3  # of nodes above the leaves of a block
BLOCK = WIDTH**LEVELS
LOG = "tree long, block long, size long, log binary"
STEPS = "array<struct<before: string, after: string>>"
ARROW_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row in lower-case hexadecimal: each value's UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def block_height(size: int) -> int:
    """Levels above the leaves of a block in a tree of ``size`` leaves; a lone leaf is its own top."""
    return next((h for h in range(LEVELS) if size <= WIDTH**h), LEVELS)


def completed(leaves: list[str], height: int) -> Iterator[str]:
    """The nodes of a block in the order in which they are complete."""
    runs: list[list[str]] = [[] for _ in range(height + 1)]
    for i, node in enumerate(leaves, 1):
        for run in runs[:-1]:
            yield node
            run.append(node)
            if len(run) < WIDTH and i < len(leaves):
                break
            node = _digest("".join(run))
            run.clear()
        else:
            yield node


def log_place(level: int, i: int, leaves: int) -> int:
    """Where the log of a block of ``leaves`` leaves holds node ``i`` of a level: after all that its last leaf completes below
    it, and after the whole subtrees of the leaves before that one."""
    last = min((i + 1) * WIDTH**level, leaves) - 1
    return sum(last // WIDTH**k for k in range(LEVELS + 1)) + level


def block_levels(log: bytes, leaves: int, height: int) -> list[list[str]]:
    """The nodes of each level below the top of a block, read from its log."""
    hexed = log.hex()
    places = ([log_place(level, i, leaves) * 64 for i in range(-(-leaves // WIDTH**level))] for level in range(height))
    return [[hexed[p : p + 64] for p in own] for own in places]


def steps(levels: list[list[str]], leaf: int) -> Iterator[tuple[str, str]]:
    """For each level, the digests that stand before and after the node above ``leaf`` in its run."""
    for level, nodes in enumerate(levels):
        at = leaf // WIDTH**level
        start = at - at % WIDTH
        yield "".join(nodes[start:at]), "".join(nodes[at + 1 : start + WIDTH])


@dataclass
class Manifest:
    """The written manifest. ``leaves`` has (tree, place, size, digest, row), where row holds the columns given and size counts
    the tree's leaves; ``sources`` has (name, tree, subroot); ``logs`` and ``top_logs`` hold a table of block logs for each round of the sources' trees and of the tree over them."""

    root: str
    leaves: DataFrame
    sources: DataFrame
    logs: list[DataFrame]
    top_logs: list[DataFrame]


def _build(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """(logs of each round, (tree, digest) of the tops) from (tree, place, size, digest)."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows, size = rows.sort_by("place"), rows["size"][0].as_py()
        log = bytes.fromhex("".join(completed(rows["digest"].to_pylist(), block_height(size))))
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "size": [size], "log": pa.array([log], pa.binary())})

    logs = []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        log, _ = save(nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block").applyInArrow(build, LOG), "manifest-log")
        logs.append(log)
        nodes = log.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.lower(F.hex(F.expr("substring(log, -32)"))).alias("digest"))
        if most <= BLOCK:
            return logs, nodes.select("tree", "digest")
        most = -(-most // BLOCK)


def build_manifest(rows: DataFrame, source: str, order: str, digest: str) -> Manifest:
    """Build and write the manifest of ``rows``, whose column ``digest`` comes from ``row_digest``.

    Sources follow each other by their UTF-8 bytes, null first; leaves by ``order``, null first, equal
    ones by their digest. An empty table has the digest of the empty text as its root.
    """
    parts = {"source": F.col(source).cast("string"), "order": F.col(order), "digest": F.col(digest), "row": F.struct(*rows.columns)}
    placed = in_order(rows.select(*[c.alias(n) for n, c in parts.items()]), "source", ["order", "digest"], "manifest-leaves")
    sizes = placed.groupBy("source").agg(F.count("*").alias("size")).withColumn("all", F.lit(0))
    place = F.col("at") - F.col("first") + F.col("before")
    trees = with_sums_before(in_order(sizes, "all", ["source"], "manifest-sources"), "all", F.lit(1)).select(F.col("source").alias("name"), place.alias("tree"), "size")
    numbered = with_sums_before(placed, "source", F.lit(1)).join(trees, F.col("source").eqNullSafe(F.col("name")))
    leaves, _ = save(numbered.select("tree", place.alias("place"), "size", "digest", "row"), "manifest-places")
    logs, subroots = _build(leaves.drop("row"))
    sources, _ = save(trees.join(subroots, "tree").select("name", "tree", F.col("digest").alias("subroot")), "manifest-subroots")
    top = sources.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(sources.count()).cast("long").alias("size"), F.col("subroot").alias("digest"))
    top_logs, root = _build(top)
    found = root.first()
    return Manifest(found.digest if found else _digest(""), leaves, sources, logs, top_logs)


def _above(logs: list[DataFrame], known: DataFrame) -> DataFrame:
    """(tree, block, above): the steps from each leaf of the first of ``logs`` to the root, given those from each tree's top."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block, size, log, above in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                leaves = min(BLOCK, size - block * BLOCK)
                levels = block_levels(log, leaves, block_height(size))
                own = [[{"before": b, "after": a} for b, a in steps(levels, i)] + above for i in range(leaves)]
                yield pa.RecordBatch.from_arrays([pa.array([tree] * leaves), pa.array(range(block * BLOCK, block * BLOCK + leaves)), pa.array(own, ARROW_STEPS)], names=["tree", "block", "above"])

    above = known.withColumn("block", F.lit(0).cast("long"))
    for log in reversed(logs):
        above = log.join(above, ["tree", "block"]).select("tree", "block", "size", "log", "above").mapInArrow(descend, f"tree long, block long, above {STEPS}")
    return above


def prove(manifest: Manifest, digest: str, proof: str = "proof", folded: str = "folded_root", subroot: str = "subroot") -> DataFrame:
    """The rows of a manifest with their proofs, and the root that follows from the digests in column ``digest``.

    ``proof`` lists for each level, from the leaf to the root, the digests that stand before and after
    the row's node in its run. ``folded`` equals the manifest's root exactly if the row has the digest it had.
    Existing columns of these names are replaced.
    """
    start = manifest.leaves.sparkSession.range(1).select(F.col("id").alias("tree"), F.array().cast(STEPS).alias("above"))
    tops = _above(manifest.top_logs, start).select(F.col("block").alias("tree"), "above")
    blocks = manifest.logs[0].join(_above(manifest.logs[1:], tops), ["tree", "block"])
    rows = manifest.leaves.select(F.expr(f"place div {BLOCK}").alias("block"), "tree", "place", F.col("row")[digest].alias("digest"), "row")
    schema = T.StructType([rows.schema["tree"], rows.schema["row"]]).add("proof", T.DataType.fromDDL(STEPS)).add("folded", "string")

    def fold(leaves: pa.Table, block: pa.Table) -> pa.Table:
        size, log, above = (block[c][0].as_py() for c in ("size", "log", "above"))
        levels = block_levels(log, len(leaves), block_height(size))
        proofs, roots = [], []
        for place, node in zip(leaves["place"].to_pylist(), leaves["digest"].to_pylist(), strict=True):
            own = [{"before": b, "after": a} for b, a in steps(levels, place % BLOCK)] + above
            for step in own:
                node = _digest(step["before"] + node + step["after"])
            proofs.append(own)
            roots.append(node)
        return pa.table({"tree": leaves["tree"], "row": leaves["row"], "proof": pa.array(proofs, ARROW_STEPS), "folded": pa.array(roots, pa.string())})

    keys = ["tree", "block"]
    proven = rows.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(fold, schema)
    named = proven.join(manifest.sources.select("tree", F.col("subroot").alias("top")), "tree")
    own = {subroot: "top", proof: "proof", folded: "folded"}
    kept = [F.col("row")[c].alias(c) for c in rows.schema["row"].dataType.names if c not in own]
    return named.select(*kept, *[F.col(c).alias(n) for n, c in own.items()])
