"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingles gives two signature values, the least and
the greatest, so a signature costs half the hashing. Texts that agree in any
band of their signatures fall into one loose group. Within a group the full
shingle sets are compared, in blocks of bounded size, and the links found are
joined into components. Copies with equal sets count as one throughout, so a
text repeated millions of times costs as much as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.words import WHITE_SPACE, WordReader, Words, blocks, mixed
from epiwatch.session import ensure_checkpoint_dir

#: Texts with a similarity of 0.8 share none of the bands once in two million pairs.
BANDS, ROWS = 48, 6
#: Sets compared with each other at once, shingles in them, and the sets that all blocks of a group share.
BLOCK_SETS, BLOCK_SHINGLES, ANCHORS = 512, 1 << 20, 64


def shingle_sets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, ascending, and the texts' bounds in them.

    A text with fewer words than ``size`` has its whole sequence as one
    shingle; one without words has none.
    """
    n, words = len(w.starts), np.diff(w.word_bounds)
    whole = np.minimum(size, words)[w.text]
    place = np.arange(n) - w.word_bounds[w.text]
    keep = np.flatnonzero(place <= words[w.text] - whole)
    value = np.zeros(len(keep), np.uint64)
    for k in range(size):
        there = whole[keep] > k
        at = np.minimum(keep + k, max(n - 1, 0))
        value = np.where(there, mixed(value * np.uint64(3) + w.hashes[at]), value)
    text = w.text[keep]
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(words) + 1))


def band_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The band keys of each non-empty set (rows) from ``BANDS * ROWS / 2`` permutations.

    Each permutation gives two signature values, its least and its greatest.
    """
    full = bounds[:-1][np.diff(bounds) > 0]
    seeds = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
    keys = np.empty((len(full), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(full), band, np.uint64)
        for k in range(band * ROWS // 2, (band + 1) * ROWS // 2):
            moved = (values ^ seeds[2 * k]) * (seeds[2 * k + 1] | np.uint64(1))
            key = mixed(key * np.uint64(5) + np.minimum.reduceat(moved, full))
            key = mixed(key * np.uint64(5) + np.maximum.reduceat(moved, full))
        keys[:, band] = key
    return keys


def set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit value for each non-empty set; equal sets have equal values."""
    full = np.diff(bounds) > 0
    return mixed(np.add.reduceat(mixed(values), bounds[:-1][full]) + np.diff(bounds)[full].astype(np.uint64))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the ``node`` that stands for its set, and its ``bands``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(WHITE_SPACE)
        for block in blocks(batches):
            values, bounds = shingle_sets(reader.read(block["text"]), size)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            node = np.zeros(len(sizes), np.int64)
            bands = pa.array([], pa.int64())
            if len(full):
                node[full] = set_keys(values, bounds).view(np.int64)
                bands = pa.array(band_keys(values, bounds).view(np.int64).ravel())
            cuts = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"].cast(pa.int64()), pa.array(sizes), pa.array(node, mask=sizes == 0), pa.ListArray.from_arrays(pa.array(cuts), bands)],
                ["doc_id", "n_shingles", "node", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long, bands array<long>")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for all nodes but the roots.

    ``edges`` has columns ``a`` and ``b``. Each round ties the larger
    neighbours of every node, then the smaller ones, to the least of them,
    until only stars are left.
    """
    least = lambda pairs: pairs.groupBy("a").agg(F.min("b").alias("m"))
    # Links are few and short: two partitions a core keep the many small shuffles below small on disk.
    width = 2 * edges.sparkSession.sparkContext.defaultParallelism
    stored = lambda pairs: pairs.where("a <> b").distinct().coalesce(width).checkpoint()
    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.toDF("node", "root")
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(least(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        small = large.join(least(large), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        pairs = stored(small)


def loose_groups(sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all nodes that share a band with another, from ``node`` and ``bands``."""
    bands = sets.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("band", "a")
    found = components(bands.join(shared, "band").select("a", F.col("node").alias("b")))
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    keep = times[column] > 1
    rank = np.cumsum(times > 1) - 1
    row, column = row[keep], rank[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(rank[-1]) + 1, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        grid = np.zeros((n, 4096), np.float32)
        grid[row[a:b], column[a:b] - low] = 1
        common += grid @ grid.T
    near = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    np.fill_diagonal(near, True)
    label = np.arange(n)
    while True:
        new = np.where(near, label, n).min(1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Edges that join the linked sets of each ``block``, from ``block``, ``node`` and ``shingles``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(nodes: list[int], sets: list[bytes]) -> pa.RecordBatch:
            first = linked([np.frombuffer(s, np.uint64) for s in sets], percent)
            nodes = np.array(nodes, np.int64)
            joined = first != np.arange(len(nodes))
            return pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[first[joined]])], ["a", "b"])

        held, nodes, sets = None, [], []
        for batch in batches:
            for block, node, shingles in zip(*(batch[c].to_pylist() for c in ("block", "node", "shingles")), strict=True):
                if block != held and len(nodes) > 1:
                    yield edges(nodes, sets)
                if block != held:
                    held, nodes, sets = block, [], []
                nodes.append(node)
                sets.append(shingles)
        if len(nodes) > 1:
            yield edges(nodes, sets)

    # One block never exceeds BLOCK_SETS + ANCHORS sets by much, so a key is a bounded piece of work.
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = members.dropDuplicates(["block", "node"]).repartition(parts, "block").sortWithinPartitions("block")
    return dealt.select("block", "node", "shingles").mapInArrow(run, "a long, b long")


def _shingles(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """The full sets (sorted 64-bit values) of the texts named in ``chosen`` by ``doc_id`` and ``node``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(WHITE_SPACE)
        for block in blocks(batches):
            values, bounds = shingle_sets(reader.read(block["text"]), size)
            whole, cuts = values.tobytes(), (8 * bounds).tolist()
            own = np.zeros(block.num_rows, np.int64)
            if len(values):
                own[np.diff(bounds) > 0] = set_keys(values, bounds).view(np.int64)
            same = own == block["node"].to_numpy()  # else another text under the same id
            packed = pa.array([whole[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
            out = pa.RecordBatch.from_arrays([block["node"], block["root"], pa.array(np.diff(bounds)), packed], ["node", "root", "n", "shingles"])
            yield out.filter(pa.array(same))

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id")
    return texts.select("node", "root", "text").mapInArrow(run, "node long, root long, n long, shingles binary").dropDuplicates(["node"])


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    Documents are linked if their sets of distinct ``size``-word shingles
    (lower-cased in A-Z) have a Jaccard similarity of at least ``percent``
    hundredths. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that can be reached over links) and ``kept``, which holds for
    that document alone. Texts without words are linked with nothing. Rows
    without an id have no component of their own and are kept; rows that
    repeat an id and text share their result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    known = signatures(docs, size).checkpoint()
    ids = known.where("node is not null and doc_id is not null")
    sets = ids.groupBy("node").agg(F.any_value("bands").alias("bands"), F.min("doc_id").alias("doc_id"))
    groups = loose_groups(sets).checkpoint()
    members = _shingles(docs, groups.join(sets.select("node", "doc_id"), "node"), size).checkpoint()

    # First each group's blocks, whose shared anchors tie the blocks of one family together.
    blocks_of = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    extent = members.groupBy("root").agg(F.count("*").alias("sets"), blocks_of.alias("parts"))
    members = members.join(extent, "root")
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    anchor = (F.col("parts") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), "sets") < ANCHORS)
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    block = F.explode(F.when(anchor, every).otherwise(F.array(own)))
    dealt = members.withColumn("part", block).withColumn("block", F.xxhash64("root", "part"))
    edges = _links(dealt, percent).checkpoint()
    joined = components(edges)

    # Then whatever is not in the largest component of a divided group, with all of that group.
    divided = members.where("parts > 1")
    if not divided.isEmpty():
        label = divided.join(joined.withColumnRenamed("root", "label"), "node", "left").withColumn("label", F.coalesce("label", "node"))
        label = label.checkpoint()
        main = label.groupBy("root", "label").agg(F.count("*").alias("n")).groupBy("root").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("most"))
        label = label.join(main, "root").withColumn("rest", F.ceil((F.col("sets") - F.col("most")) * 2 / BLOCK_SETS).cast("int")).where("rest > 0")
        column = F.sequence(F.lit(0), F.col("rest") - 1)
        outside = label.where("label <> main").withColumn("i", F.pmod(F.xxhash64("node", F.lit(2)), "rest").cast("int")).withColumn("part", F.explode(every))
        whole = label.withColumn("part", own).withColumn("i", F.explode(column))
        crossed = outside.select("root", "part", "i", "node", "shingles").unionByName(whole.select("root", "part", "i", "node", "shingles"))
        more = _links(crossed.withColumn("block", F.xxhash64("root", "part", "i")), percent)
        joined = components(joined.toDF("a", "b").unionByName(more))

    root = F.coalesce("root", "node")
    named = sets.select("node", "doc_id").join(joined, "node", "left").select("node", root.alias("root"), "doc_id")
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = named.join(smallest, "root").select("node", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        known.join(found, "node", "left").withColumn("component_id", component)
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose two-word shingles agree to four fifths."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=2)
