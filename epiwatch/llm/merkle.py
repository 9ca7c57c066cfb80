"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Every row is a leaf. The leaves of a group, in the order of their ids, form a
tree of digests in which every two neighbours give one; the roots of all groups
form a last tree, whose root stands for the dataset. Anyone who holds that one
digest can check a single row by its proof, the digests beside its way up.

The built levels are stored as rows that name their parent, and a recursive
query climbs them from every leaf. A row spans ``DEPTH`` binary levels, so the
climb takes a few steps however many rows there are. A node is stored once for
every ``SHARE`` leaves below it, so that no join key grows hot near the root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiwatch.session import ensure_checkpoint_dir

#: Binary levels between a stored node and its parent; a parent has up to ``RUN`` children.
DEPTH = 12
RUN = 1 << DEPTH
#: Leaves that share one copy of a node above them.
SHARE = 1 << 16

#: The digest of two neighbours ``a`` and ``b``; the last of an odd number stands alone.
_PAIR = "sha2(concat({a}, coalesce({b}, '')), 256)"

# Climbs from each leaf. A sibling stands to the left where the node's place has the level's bit set.
_FOLD = """aggregate(
    transform({siblings}, (s, k) -> struct(coalesce(lower(hex(s)), '') AS s, shiftright({pos}, k) & 1 AS odd)), {digest},
    (below, x) -> sha2(if(x.odd = 1, concat(x.s, below), concat(below, x.s)), 256))"""
CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
    SELECT id, digest AS leaf, {_FOLD.format(siblings="siblings", pos="pos", digest="received")} AS folded,
           siblings AS proof, CAST(NULL AS STRING) AS subroot, up, pos div {SHARE} AS share
    FROM {{leaves}}
    UNION ALL
    SELECT c.id, c.leaf, {_FOLD.format(siblings="n.siblings", pos="n.pos", digest="c.folded")},
           concat(c.proof, n.siblings), coalesce(c.subroot, n.subroot), n.up, c.share
    FROM climb c JOIN {{nodes}} n ON n.node = c.up AND n.share = c.share
)
SELECT id, leaf, subroot, proof, folded FROM climb WHERE up IS NULL"""


def row_digest(columns: Sequence[str], instead: Mapping[str, Column] | None = None) -> Column:
    """The SHA-256 of a row's ``columns`` as lower-case hex.

    A value is written as its length in bytes, a colon and its text, a NULL as
    a dash, so different rows never give the same input. ``instead`` replaces
    the values of some columns.
    """
    values = [(instead or {}).get(c, F.col(c)).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``pos``, a row's place in its ``tree`` from 0, and ``n``, the rows of that tree.

    Rows are dealt into ranges and counted per range, so many tasks number a
    tree of any size. ``order`` must tell all rows apart.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, "tree", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    tree = Window.partitionBy("tree")
    sizes = dealt.groupBy("tree", "part").count()
    before = F.sum("count").over(tree.orderBy("part")) - F.col("count")
    sizes = sizes.select("tree", "part", before.alias("before"), F.sum("count").over(tree).alias("n"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return dealt.withColumn("pos", place).join(sizes, ["tree", "part"]).withColumn("pos", F.col("pos") + F.col("before")).drop("part", "before")


def _runs(nodes: DataFrame) -> DataFrame:
    """Runs of neighbouring nodes; ``levels`` holds a run's digests from its nodes up to the one above them all."""
    height = f"if(n > 1, least({DEPTH}, length(bin(n - 1))), 0)"
    pair = _PAIR.format(a="get(row, 2 * j)", b="get(row, 2 * j + 1)")
    above = f"transform(slice(done, -1, 1), row -> transform(sequence(0, cast((size(row) - 1) div 2 AS INT)), j -> {pair}))"
    held = nodes.groupBy("tree", F.expr(f"pos div {RUN}").alias("run"), "n").agg(
        F.sort_array(F.collect_list(F.struct("pos", "digest", "item"))).alias("members"), F.max("leaves").alias("leaves")
    )
    levels = f"aggregate(array_repeat(0, {height}), array(members.digest), (done, _) -> concat(done, {above}))"
    return held.withColumn("levels", F.expr(levels))


def _grow(nodes: DataFrame, store, name: str) -> DataFrame:
    """Build and store all levels over ``nodes``; returns each tree's root as ``tree``, ``digest`` and ``leaves``.

    ``nodes`` has ``tree``, ``pos``, ``n``, ``digest``, ``leaves`` (those of
    the tree) and ``item``, which names the node or describes the leaf.
    ``store(rows, level)`` keeps one level. ``name`` is an expression for the
    root's name, NULL if nothing is above it.
    """
    roots, level = None, 0
    while True:
        held = _runs(nodes).checkpoint()
        siblings = "transform(slice(levels, 1, size(levels) - 1), (row, k) -> unhex(get(row, shiftright(i, k) ^ 1)))"
        up = F.when(F.col("n") <= RUN, F.expr(name)).otherwise(F.concat_ws("/", F.lit(level + 1), "run", "tree"))
        members = F.expr(f"inline(transform(members, (m, i) -> struct(m.pos, m.digest, m.item, {siblings} AS siblings)))")
        store(held.withColumn("up", up).select("tree", "leaves", "up", members), level)
        above = held.select("tree", F.col("run").alias("pos"), "n", "leaves", F.expr("element_at(levels, -1)[0]").alias("digest"))
        done = above.where(F.col("n") <= RUN).select("tree", "digest", "leaves")
        roots = done if roots is None else roots.unionByName(done)
        level += 1
        nodes = above.where(F.col("n") > RUN).select(
            "tree", "pos", F.ceil(F.col("n") / RUN).alias("n"), "leaves", "digest", F.concat_ws("/", F.lit(level), "pos", "tree").alias("item")
        )
        if nodes.isEmpty():
            return roots


def build_manifest(
    docs: DataFrame, folder: str, columns: Sequence[str], group: str, id_column: str, received: Column | None = None
) -> None:
    """Store the Merkle manifest of ``docs`` as ``leaves``, ``nodes`` and ``root`` in ``folder``.

    Each value of ``group`` (NULL is one too) has its own tree, its rows in
    the order of ``id_column``, then of their digests; groups are in the order
    of their text, NULL first. ``columns`` are those that a row's digest covers.
    ``received`` is the digest of the row as a receiver holds it, by default
    the row's own; ``prove`` tells whether it fits. Repeated rows are leaves of
    their own. An empty table has no root.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = row_digest(columns)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # keeps the order, NULL first
    leaves = docs.select(
        tree.alias("tree"), F.col(id_column).alias("id"), own.alias("digest"),
        (own if received is None else received).alias("received"), F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    # Where a receiver holds the same row, its digest is not kept twice.
    other = F.when(F.col("received") != F.col("digest"), F.col("received"))
    leaves = numbered(leaves.withColumn("received", other), "id", "digest", "row")
    leaves = leaves.select("tree", "pos", "n", "digest", F.col("n").alias("leaves"), F.struct("id", "received").alias("item"))

    def store_leaves(rows: DataFrame, level: int) -> None:
        if level == 0:
            item = ["item.id", F.coalesce("item.received", "digest").alias("received")]
            rows.select("pos", "digest", *item, "siblings", "up").write.parquet(f"{folder}/leaves")
        else:
            store_nodes(rows, level, "trees")

    def store_nodes(rows: DataFrame, level: int, part: str = "top") -> None:
        # The leaves below a node: within a tree by its place, at the top those of the greatest tree.
        low = F.col("pos") * RUN**level if part == "trees" else F.lit(0)
        high = F.least("leaves", low + RUN**level) if part == "trees" else F.col("leaves")
        share = F.explode(F.sequence(F.floor(low / SHARE), F.floor((high - 1) / SHARE)))
        subroot = F.col("digest") if part == "top" and level == 0 else F.lit(None).cast("string")
        kept = rows.select(F.col("item").alias("node"), share.alias("share"), "pos", "siblings", "up", subroot.alias("subroot"))
        kept.write.parquet(f"{folder}/nodes/part={part}-{level}")

    roots = _grow(leaves, store_leaves, "concat('root/', tree)")
    top = numbered(roots.select(F.lit("top").alias("tree"), F.col("tree").alias("of"), "digest", "leaves"), "of")
    top = top.select("tree", "pos", "n", "digest", "leaves", F.concat(F.lit("root/"), "of").alias("item"))
    _grow(top, store_nodes, "CAST(NULL AS STRING)").select(F.col("digest").alias("root")).write.parquet(f"{folder}/root")


def prove(spark: SparkSession, folder: str) -> DataFrame:
    """Climb from every leaf of a stored manifest to its root.

    Returns ``id``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof``
    (the digests beside its way, NULL where there is none), ``folded`` (the
    root that the received row leads to) and ``verified``, which holds if that
    is the dataset's. The rows are stored as ``proofs`` in ``folder``.
    """
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # every leaf climbs, however many there are
    try:
        tables = {name: spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "nodes")}
        spark.sql(CLIMB_SQL, **tables).write.parquet(f"{folder}/proofs")
    finally:
        spark.conf.set(limit, before)
    root = spark.read.parquet(f"{folder}/root").scalar()
    proofs = spark.read.parquet(f"{folder}/proofs").withColumn("root", root)
    return proofs.select("id", "leaf", "subroot", "root", "proof", "folded", (F.col("folded") == F.col("root")).alias("verified"))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of a proof's digests, as lower-case hex in the order of the climb."""
    return F.sha2(F.array_join(F.transform(proof, lambda d: F.lower(F.hex(d))), ""), 256)
