"""Merkle manifest of a document table: one root, and a proof for every row.

Every document is a leaf; the leaves of a source form a tree in order of
``doc_id``, and the roots of all sources form the tree above them.  A parent is
the digest of up to three consecutive nodes.  Only every fourth level is stored,
in blocks of 81 consecutive nodes below one stored parent.  A proof needs the
levels between: each block computes its own from the stored digests, hands out
the siblings and forgets the levels again.  So the manifest takes little more
room than the leaves, no step holds more than a block, and a source with most
of the documents is spread like any other.

Defined results: documents without a source come first; equal ids go by digest,
and every row keeps a proof of its own; an empty table gives no rows.  Only the
named columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.corpus import broadcast_if_small
from roadcast.session import work_dir

ARITY = 3
LEVELS = 4                              # levels from one stored level to the next
BLOCK = ARITY ** LEVELS
ALL_SOURCES = ""
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes; null differs from empty."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's ``position`` in its ``tree`` by ``order``, and the tree's ``total``.

    Rows are numbered within sorted ranges; only the number of rows that each
    range holds of each tree is added up.
    """
    placed = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("row", F.monotonically_increasing_id())
              .withColumn("part", F.shiftright("row", 33)).checkpoint())
    tree = Window.partitionBy("tree")
    runs = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    runs = runs.select("tree", "part", F.sum("rows").over(tree).alias("total"),
                       (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"))
    return (placed.join(broadcast_if_small(runs.checkpoint()), ["tree", "part"])
            .withColumn("position", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Store nodes in blocks below one stored parent, whose position is ``block``."""
    rest = [c for c in nodes.columns if c not in ("tree", "total", "position", "digest")]
    member = F.struct("position", "digest", *rest)
    return nodes.groupBy("tree", "total", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(member)).alias("members")).checkpoint()


def _parents(level: str) -> Column:
    """Digests of every three consecutive digests in the array ``level``."""
    last = ((F.size(level) - 1) / ARITY).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(
        F.array_join(F.slice(level, i * ARITY + 1, ARITY), ""), 256))


def _with_levels(blocks: DataFrame) -> DataFrame:
    """Compute the levels between a block's members and its stored parent."""
    blocks = blocks.withColumn("level_0", F.transform("members", lambda m: m["digest"]))
    for k in range(LEVELS):             # a tree ends with its first level of one node
        blocks = blocks.withColumn(f"level_{k + 1}", F.when(F.col("total") > ARITY ** k, _parents(f"level_{k}"))
                                   .otherwise(F.col(f"level_{k}")))
    return blocks


def _build(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Stored levels of numbered trees, lowest first, and ``tree``, ``digest`` of each root."""
    stored, most = [], nodes.agg(F.max("total")).first()[0] or 0
    while True:
        stored.append(_blocks(nodes))
        nodes = _with_levels(stored[-1]).select(
            "tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("position"),
            F.get(f"level_{LEVELS}", 0).alias("digest"))
        most = -(-most // BLOCK)
        if most <= 1:
            return stored, nodes.select("tree", "digest")


def _siblings(position: Column) -> Column:
    """Digests before and after a member's ancestors in their runs, lowest first."""
    steps = []
    for k in range(LEVELS):
        at = (F.pmod(position, F.lit(BLOCK)) / ARITY ** k).cast("int")
        first = (at / ARITY).cast("int") * ARITY
        steps.append(F.when(F.col("total") > ARITY ** k, F.struct(
            F.array_join(F.slice(f"level_{k}", first + 1, at - first), "").alias("before"),
            F.array_join(F.slice(f"level_{k}", at + 2, first + ARITY - 1 - at), "").alias("after"))))
    return F.filter(F.array(*steps), lambda step: step.isNotNull())


def _proofs(stored: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """Members of the lowest level with their ``path`` of siblings.

    ``roots`` has each tree's ``path`` above its root; its other columns are
    passed on to the members.
    """
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(stored):
        joined = _with_levels(blocks).join(above, ["tree", "block"])
        given = [c for c in above.columns if c not in ("tree", "block", "path")]
        above = (joined.select("tree", "total", "path", *given, *(f"level_{k}" for k in range(LEVELS)),
                               F.explode("members").alias("member"))
                 .select("tree", F.col("member.position").alias("block"), *given, "member",
                         F.concat(_siblings(F.col("member.position")), "path").alias("path")))
        if blocks is not stored[0]:
            above = above.drop("member")
    return above


def fold(leaf: Column, path: Column) -> Column:
    """Root that a leaf's digest leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verify_copies(docs: DataFrame, copied_text: str) -> DataFrame:
    """Build the manifest of ``docs`` and check a copy of every text against it.

    ``copied_text`` names the column with the text as some copy of the table has
    it.  Per document: its ``leaf``, the ``subroot`` of its source, the ``root``,
    the digest of its proof (``proof_sha256``), the root that the copy leads to
    (``folded_root``) and whether that is the manifest's (``verified``).
    """
    work_dir(docs.sparkSession)
    columns = {name: F.col(name) for name in LEAF_COLUMNS}
    copy = leaf_digest(*(columns | {"text": F.col(f"`{copied_text}`")}).values())
    # '-' sorts before '=': documents without a source come first
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("tree"), "doc_id",
                         leaf_digest(*columns.values()).alias("digest"), copy.alias("copy")).checkpoint()
    levels, subroots = _build(_numbered(leaves, ["doc_id", "digest", "copy"]))
    sources = subroots.select(F.lit(ALL_SOURCES).alias("tree"), F.col("tree").alias("name"), "digest")
    top, root = _build(_numbered(sources, ["name"]))
    source_paths = _proofs(top, root.select("tree", F.col("digest").alias("root"), F.array().cast(
        "array<struct<before:string,after:string>>").alias("path")))
    proofs = _proofs(levels, source_paths.select(
        F.col("member.name").alias("tree"), F.col("member.digest").alias("subroot"), "root", "path"))
    siblings = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    return proofs.select(
        F.col("member.doc_id").alias("doc_id"), F.col("member.digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        fold(F.col("member.copy"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
