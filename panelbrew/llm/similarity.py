"""Documents whose word shingles overlap: a set similarity join without all pairs.

Shingles are ordered rare first by the number of documents that hold them. Two sets with a
Jaccard similarity of ``s`` share a shingle among the first ``(1 - s) n + 1`` of each, so
documents meet only on those prefixes, and a shingle of one document alone meets nothing.
Filters on lengths, on positions in the prefixes and on the counts of all shingles by hash
class (which bound the overlap of what follows) drop pairs before whole sets are compared.

Copies do not multiply. Equal sets are one node. In a bucket of nodes with a common prefix
shingle, each is first compared with the node that has the fewest rare shingles. Nodes
already connected need no further comparison; every other pair that passes the filters is
then compared too, once, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.llm import slabs
from panelbrew.llm.components import components
from panelbrew.llm.storage import stored
from panelbrew.llm.words import shingles, words

WIDTH = 5
PERCENT = 80
# Hash classes whose shingle counts bound the overlap of two sets.
CLASSES = 32
# Documents counted per shingle; beyond it shingles are equally frequent.
MOST = 255
# Buckets of sets by which those without a near pair are left out before whole sets are moved.
BUCKETS = 1 << 20

_COUNTS = pa.schema([("slab", pa.int32()), ("part", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])
_SENT = "slab int, part int, hashes binary, counts binary"
_SETS = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()),
                   ("node", pa.binary()), ("slab", pa.int32()), ("alone", pa.int64()), ("prefix", pa.list_(pa.int64())),
                   ("classes", pa.list_(pa.int16())), ("tokens", pa.binary())])
_SET_COLUMNS = ("doc_id long, text_hash long, n_shingles long, node binary, slab int, alone long, "
                "prefix array<long>, classes array<smallint>, tokens binary")


def _sets(text: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row as (row, hash), by hash and then row."""
    row, hashes = shingles(words(text, lower=True), width)
    order = np.lexsort((row, hashes))
    row, hashes = row[order], hashes[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])][:len(row)]
    return row[new], hashes[new]


def _sum_counts(requests: pa.Table) -> pa.Table:
    """Documents of all slabs per shingle, returned to each slab for shingles of two or more."""
    lists = [slabs.unpack(x.as_py()) for x in requests["hashes"]]
    sizes = np.cumsum([len(x) for x in lists])[:-1]
    hashes = np.concatenate(lists)
    counts = np.frombuffer(b"".join(requests["counts"].to_pylist()), np.uint8).astype(np.int64)
    order = np.argsort(hashes)
    ordered = hashes[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    totals = np.empty(len(hashes), np.int64)
    totals[order] = np.repeat(np.add.reduceat(counts[order], first), np.diff(np.r_[first, len(ordered)]))
    part = requests["part"][0].as_py()
    return slabs.table(_COUNTS, [
        (slab, part, slabs.pack(h[t > 1]), np.minimum(t[t > 1], MOST).astype(np.uint8).tobytes())
        for slab, h, t in zip(requests["slab"].to_pylist(), lists, np.split(totals, sizes)) if (t > 1).any()])


def shingle_sets(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Each document's shingle count and, where others may be similar, its set in rare-first order."""
    plan = slabs.layout(docs)
    text_hash = F.xxhash64("text")
    grouped = docs.select(F.pmod(F.xxhash64("doc_id", text_hash), F.lit(plan.slabs)).cast("int").alias("slab"),
                          F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash"), "text")

    def count(rows: pa.Table) -> pa.Table:
        _, hashes = _sets(rows["text"], width)
        hashes = plan.coarse(hashes)
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
        counts = np.minimum(np.diff(np.r_[first, len(hashes)]), MOST).astype(np.uint8)
        slab, hashes = rows["slab"][0].as_py(), hashes[first]
        return slabs.table(_COUNTS, [(slab, part, slabs.pack(hashes[at]), counts[at].tobytes())
                                     for part, at in slabs.by_part(hashes, plan.part_bits)])

    def order(rows: pa.Table, shared: pa.Table) -> pa.Table:
        row, hashes = _sets(rows["text"], width)
        answers = sorted(zip(shared["part"].to_pylist(), shared["hashes"].to_pylist(), shared["counts"].to_pylist()))
        known = np.concatenate([np.zeros(0, np.uint64), *(slabs.unpack(h) for _, h, _ in answers)])
        found, at = slabs.member(plan.coarse(hashes), known)
        counts = np.frombuffer(b"".join(c for *_, c in answers), np.uint8)
        frequency = np.ones(len(hashes), np.uint8)
        frequency[found] = counts[at[found]]
        rare_first = np.lexsort((hashes, frequency, row))
        row, hashes, frequency = row[rare_first], hashes[rare_first], frequency[rare_first]
        bounds = np.searchsorted(row, np.arange(rows.num_rows + 1))
        alone = np.r_[0, np.cumsum(frequency == 1)]
        slab, sent, out = rows["slab"][0].as_py(), set(), []
        for k, (doc_id, text_hash) in enumerate(zip(rows["doc_id"].to_pylist(), rows["text_hash"].to_pylist())):
            a, b = bounds[k], bounds[k + 1]
            n, own = int(b - a), int(alone[b] - alone[a])
            prefix = n - -(-percent * n // 100) + 1
            if n == 0 or own >= prefix:
                out.append((doc_id, text_hash, n, None, None, None, None, None, None))
                continue
            node = xxhash.xxh3_128_digest(hashes[a:b].tobytes())
            if node in sent:
                out.append((doc_id, text_hash, n, node, None, None, None, None, None))
                continue
            sent.add(node)
            # a count too high for its type is lowered, which can only let more pairs pass
            classes = np.minimum(np.bincount((hashes[a:b] % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES),
                                 np.iinfo(np.int16).max)
            out.append((doc_id, text_hash, n, node, slab, own, hashes[a + own:a + prefix].view(np.int64),
                        classes, hashes[a + own:b].tobytes()))
        return slabs.table(_SETS, out)

    by_slab = grouped.groupBy("slab")
    shared = by_slab.applyInArrow(count, _SENT).groupBy("part").applyInArrow(_sum_counts, _SENT)
    return by_slab.cogroup(shared.groupBy("slab")).applyInArrow(order, _SET_COLUMNS)


def _least_overlap(n: Column, m: Column, percent: int) -> Column:
    """Smallest intersection of sets of ``n`` and ``m`` that reaches the similarity."""
    return F.ceil((n + m) * percent / F.lit(100 + percent))


def _may_link(x: str, y: str, percent: int) -> Column:
    """Length and positional filter for two nodes that meet on their first common shingle."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    rest = F.least(n - F.col(f"{x}.place"), m - F.col(f"{y}.place"))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (rest >= _least_overlap(n, m, percent))


def _members(nodes: DataFrame) -> DataFrame:
    """Each node ``x`` of each prefix shingle that several have, with the ``centre`` of these nodes.

    The centre is the node with the fewest rarer shingles: it stands closest to what a group
    has in common.
    """
    spread = nodes.select("node", "n", "root", "alone", F.posexplode("prefix").alias("at", "shingle"))
    members = spread.select("shingle", F.struct((F.col("alone") + F.col("at")).alias("place"), "n", "node", "root").alias("x"))
    centres = (members.groupBy("shingle").agg(F.min("x").alias("centre"), F.count("*").alias("members"))
               .where("members > 1").select("shingle", "centre"))
    return members.join(centres, "shingle")


def _similar(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar, each compared once.

    Whole sets are read from ``sets``, where a node may stand once in each slab; ``nodes``
    names the slab to take it from.
    """
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("n", "slab", "classes")))

    apart = F.aggregate(F.zip_with("a_classes", "b_classes", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    n, m = F.col("a_n"), F.col("b_n")
    # stored, so that Spark knows how few they are before it moves whole sets to them
    near = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                  .where(apart <= n + m - 2 * _least_overlap(n, m, percent)).drop("a_classes", "b_classes"), "near_pairs")
    ends = near.select("a", "b", "a_n", "b_n", F.inline(F.array(*(
        F.struct(F.col(x).alias("node"), F.col(f"{x}_slab").alias("slab")) for x in ("a", "b")))))
    bucket = F.pmod(F.xxhash64("node", "slab"), F.lit(BUCKETS)).alias("bucket")
    wanted = F.broadcast(ends.select(bucket).distinct())  # at most BUCKETS numbers, whatever the number of pairs
    whole = (sets.where("slab IS NOT NULL").select("node", "slab", "tokens", bucket).join(wanted, "bucket", "left_semi")
             .drop("bucket").join(ends, ["node", "slab"])
             .groupBy("a", "b", "a_n", "b_n")
             .agg(*(F.max(F.when(F.col("node") == F.col(x), F.col("tokens"))).alias(f"{x}_tokens") for x in ("a", "b"))))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = np.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True))
                             for x, y in zip(batch["a_tokens"].to_pylist(), batch["b_tokens"].to_pylist())], np.int64)
            both = batch["a_n"].to_numpy() + batch["b_n"].to_numpy() - same
            yield batch.select(["a", "b"]).filter(pa.array(100 * same >= percent * both))

    return whole.mapInArrow(verify, "a binary, b binary")


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of ``percent`` or more.

    One row per row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of the text),
    ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to. Sets are
    the distinct ``width``-word windows of the text with A-Z in lower case; a shorter text
    has its whole word sequence as one. Null texts and texts without words are linked with
    nothing. Rows with equal ids are told apart by their texts; a group of rows without ids
    has a null component. Other columns are not read.
    """
    sets = stored(shingle_sets(docs, width, percent), "shingle_sets")
    nodes = stored(sets.where("slab IS NOT NULL").withColumn("n", F.col("n_shingles"))
                   .select("node", "n", "slab", "alone", "prefix", "classes").dropDuplicates(["node"]), "set_nodes")
    stars = (_members(nodes.withColumn("root", F.col("node")))
             .where((F.col("x.node") != F.col("centre.node")) & _may_link("x", "centre", percent)))
    links = stored(_similar(stars.select(F.col("x.node").alias("a"), F.col("centre.node").alias("b")), nodes, sets, percent),
                   "similar_pairs")

    roots = components(links)

    def root_of(df: DataFrame, node: str, name: str) -> DataFrame:
        return (df.join(roots.select(F.col("node").alias("linked"), F.col("root").alias(name)),
                        F.col(node) == F.col("linked"), "left").drop("linked")
                .withColumn(name, F.coalesce(name, node)))

    # nodes get their roots before their prefixes are spread out, while they are few and short
    placed = stored(_members(root_of(nodes.drop("classes"), "node", "root"))
                    .where("x.node != centre.node").select("shingle", "x", (F.col("x.root") != F.col("centre.root")).alias("astray")),
                    "prefix_members")
    strays = placed.where("astray").select("shingle", F.col("x").alias("stray"))
    others = (strays.join(placed, "shingle")
              .where((F.col("x.root") != F.col("stray.root")) & _may_link("stray", "x", percent)))
    more = _similar(others.select(F.col("stray.node").alias("a"), F.col("x.node").alias("b")), nodes, sets, percent)
    roots = components(links.union(more))

    # rows without a node are in no group; as null keys they would all meet in one task
    columns = ("doc_id", "text_hash", "n_shingles")
    labelled = root_of(sets.where("node IS NOT NULL").select(*columns, "node"), "node", "root")
    smallest = labelled.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (labelled.join(smallest, "root").select(*columns, "component_id")
            .union(sets.where("node IS NULL").select(*columns, F.col("doc_id").alias("component_id"))))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
