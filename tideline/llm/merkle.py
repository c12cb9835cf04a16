"""A Merkle manifest of a table: one root digest for all rows, and for each row the proof that leads to it.

Rows of a group (a language, say) are ordered and numbered. A number's digits tell the way from the
top of the group's tree down to its row, so the tree is built by grouping the digits away, last one
first: each grouping nests the nodes below it in one struct. Trees are cut into blocks of at most
`BLOCK_ROWS` leaves; the roots of blocks are the leaves of the next tier, however many tiers that
takes. On the way back each block unfolds into its leaves and their proofs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Leaves that one nested row holds at most.
BLOCK_ROWS = 1024
#: Tables up to this number of rows are broadcast when rows are numbered; beyond it they are joined by key.
BROADCAST_ROWS = 100_000
STEP = "struct<before:string,after:string>"


def digest(*texts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the texts put together."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value is its length in UTF-8 bytes, a colon and its text, or `-` if it is null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a row digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all sibling digests of a proof, from the leaf to the root, left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `place` (from 0 within `grp`, in `order`) and `size` (rows of the group), for groups of any size.

    Rows are sorted over all tasks. Each task's share of each group is then counted, and those few
    counts tell where a share begins.
    """
    spread = leaves.withColumn("spread", F.monotonically_increasing_id())
    by = ["grp", *order, "spread"]
    rows = spread.repartitionByRange(*by).sortWithinPartitions(*by).drop("spread").checkpoint()
    rows = rows.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    shares = rows.groupBy("grp", "part").agg(F.min("at").alias("from"), F.count("*").alias("n"))
    shares = shares.groupBy("grp").agg(F.sum("n").alias("size"), F.array_sort(F.collect_list(F.struct("part", "from", "n"))).alias("parts"))
    before = F.aggregate(F.slice("parts", F.lit(1), F.col("i")), F.lit(0).cast("long"), lambda s, p: s + p["n"])
    starts = shares.select("grp", "size", "parts", F.posexplode("parts").alias("i", "share"))
    starts = starts.select(F.col("grp").alias("g"), F.col("share.part").alias("p"), "size", (before - F.col("share.from")).alias("shift")).checkpoint()
    if starts.count() <= BROADCAST_ROWS:
        starts = F.broadcast(starts)
    both = rows.join(starts, F.col("grp").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
    return both.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "g", "p", "shift")


def _blocks(nodes: DataFrame, fanout: int, digits: int, tier: int) -> DataFrame:
    """Nest `nodes` (`grp`, `size`, `place`, `node`) into one tree per `block`, level by level.

    Rows are shuffled once, by block; the groupings that follow need no further shuffle.
    """
    names = [f"digit{i}" for i in range(digits)]
    digit = {n: F.expr(f"cast(place div {fanout**i} % {fanout} as int)") for i, n in enumerate(names)}
    tree = nodes.withColumns(digit).withColumn("block", F.expr(f"place div {fanout**digits}")).repartition("grp", "block")
    for level, name in enumerate(names):
        tree = tree.groupBy("grp", "size", "block", *names[level + 1 :]).agg(F.array_sort(F.collect_list(F.struct(name, "node"))).alias("kids"))
        tree = tree.withColumn("kids", F.transform("kids", lambda k: k["node"]))
        grows = F.col("size") > fanout ** (tier * digits + level)
        top = F.when(grows, digest(F.array_join("kids.digest", ""))).otherwise(F.col("kids")[0]["digest"])
        tree = tree.withColumn("node", F.struct(top.alias("digest"), "kids")).drop("kids")
    return tree.select("grp", "size", "block", "node").checkpoint()


def _with_proofs(grows: Column, fanout: int) -> Callable[[Column], Column]:
    """From a node and its proof to its children and theirs; without `grows` the level adds no step."""

    def children(above: Column) -> Column:
        kids, proof = above["node"]["kids"], above["proof"]

        def child(kid: Column, i: Column) -> Column:
            before = F.array_join(F.slice(kids["digest"], F.lit(1), i), "")
            after = F.array_join(F.slice(kids["digest"], i + 2, F.lit(fanout)), "")
            step = F.array(F.struct(before.alias("before"), after.alias("after")))
            return F.struct(kid.alias("node"), F.when(grows, F.concat(step, proof)).otherwise(proof).alias("proof"))

        return F.transform(kids, child)

    return children


def _unfold(blocks: DataFrame, above: DataFrame, fanout: int, digits: int, tier: int) -> DataFrame:
    """The nodes at the foot of each block with their proofs.

    `above` holds `grp`, `block`, the `proof` of the block's own root and `tops` (what all nodes of
    the group share). It meets the blocks by grouping.
    """
    both = blocks.unionByName(above, allowMissingColumns=True).groupBy("grp", "block")
    both = both.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "node", "proof", "tops")])
    found = F.array(F.struct("node", "proof"))
    for level in reversed(range(digits)):
        found = F.flatten(F.transform(found, _with_proofs(F.col("size") > fanout ** (tier * digits + level), fanout)))
    return both.select("grp", "tops", F.explode(found).alias("found")).select("grp", "tops", "found.node", "found.proof")


def _proofs(leaves: DataFrame, order: Sequence[str], fanout: int, top: DataFrame | None) -> DataFrame:
    """`grp`, `tops`, `node` and `proof` of each leaf (`grp`, `node`, columns of `order`).

    With `top` None, the groups' roots are hashed into one root first, in the order of `grp`.
    """
    digits = 1
    while fanout ** (digits + 1) <= BLOCK_ROWS:
        digits += 1
    nodes = _numbered(leaves, order).select("grp", "size", "place", "node")
    tiers = [_blocks(nodes, fanout, digits, 0)]
    most = tiers[0].agg(F.max("size")).first()[0] or 0
    while most > fanout ** (digits * len(tiers)):
        roots = tiers[-1].select("grp", "size", F.col("block").alias("place"), F.struct(F.col("node.digest").alias("digest"), F.col("block").alias("item")).alias("node"))
        tiers.append(_blocks(roots, fanout, digits, len(tiers)))
    roots = tiers[-1].select("grp", F.col("node.digest").alias("subroot"))
    no_steps = F.array().cast(f"array<{STEP}>").alias("proof")
    if top is None:
        one = roots.select(F.lit(0).alias("grp"), F.col("grp").alias("name"), F.struct(F.col("subroot").alias("digest"), F.col("grp").alias("item")).alias("node"))
        groups = _proofs(one, ["name"], fanout, roots)
        tops = F.struct(F.col("node.digest").alias("subroot"), F.col("tops.subroot").alias("root")).alias("tops")
        above = groups.select(F.col("node.item").alias("grp"), F.lit(0).cast("long").alias("block"), "proof", tops)
    else:
        above = roots.select("grp", F.lit(0).cast("long").alias("block"), no_steps, F.struct("subroot").alias("tops"))
    for tier in reversed(range(len(tiers))):
        found = _unfold(tiers[tier], above, fanout, digits, tier)
        above = found.select("grp", F.col("node.item").alias("block"), "proof", "tops") if tier else None
    return found


def manifest(
    table: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_col: str = "doc_id",
    group_col: str = "lang",
    keep: Sequence[str] = (),
    fanout: int = 2,
) -> DataFrame:
    """One row per row of `table`: `id_col`, the columns of `keep`, `leaf`, `subroot`, `root` and `proof`.

    `leaf` is the digest of `columns`. Within each value of `group_col`, leaves in the order of
    `id_col` are hashed `fanout` at a time, level by level, to `subroot`; subroots in the order of
    their groups give `root` alike. `proof` lists for each level the digests before and after, so
    `fold(row_digest(...), proof)` of an unchanged row is `root`. A single node is its own root.

    Null ids come first, and so does the null group. Rows with one id are ordered by their digests;
    equal rows have equal leaves and proofs of their own. An empty table gives no rows.
    """
    leaf = row_digest(*[F.col(c) for c in columns])
    item = F.struct(F.col(id_col).alias("id"), F.struct(F.lit(0), *[F.col(c) for c in keep]).alias("kept"))
    leaves = table.select(F.col(group_col).alias("grp"), F.col(id_col).alias("id"), leaf.alias("leaf"), item.alias("item")).checkpoint()
    leaves = leaves.select("grp", "id", "leaf", F.struct(F.col("leaf").alias("digest"), "item").alias("node"))
    found = _proofs(leaves, ["id", "leaf"], fanout, None)
    kept = [F.col(f"node.item.kept.{c}").alias(c) for c in keep]
    return found.select(F.col("node.item.id").alias(id_col), *kept, F.col("node.digest").alias("leaf"), "tops.subroot", "tops.root", "proof")
