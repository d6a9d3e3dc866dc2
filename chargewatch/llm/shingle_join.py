"""Join documents whose sets of word n-grams overlap, by Jaccard similarity.

Two sets can only be similar enough if their sizes are close and if they share
one of their first few shingles in some common order.  Documents therefore meet
in tiles: one shingle of those first ones, one band of sizes.  Frequent
shingles come last in the order, so a passage that many documents quote does
not bring them together.  In a tile, bitmap signatures are compared first:
every bit in which they differ stands for at least one shingle that only one
of the two has, which bounds the overlap from above.  A short signature of 1024
bits is checked when documents meet, a long one, with about two bits for each
shingle, right after.  Pairs that pass are decided by intersecting their sorted
shingle arrays.

Groups of near copies are not compared pair by pair.  Every document is first
compared with one or two leaders of its tile.  One is the member with the fewest
shingles that are rare everywhere: copies that were changed in different places
resemble the text they were made from more than each other.  Only other members
that are still in different components after that are compared with each other, so
every link between different texts is either found or already implied by others.
Two such members mostly share many tiles and are taken in the first of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewatch.llm.blocks import mix, text_blocks
from chargewatch.llm.bloom import Bitmap, may_contain
from chargewatch.llm.components import connected_components
from chargewatch.llm.shingles import shingle_sets
from chargewatch.llm.staging import Workspace

BLOCK_BYTES = 4 << 20
SIGNATURE_WORDS = 16
SIGNATURE = [f"bits{i}" for i in range(SIGNATURE_WORDS)]
# A shingle counts as frequent in more than this share of the documents, and in so many at least.
FREQUENT, FEW = 1e-5, 8
BITMAP_BITS = 27
# Only shingles whose hash is in the lowest part can be among a document's first ones, unless most of its own are frequent.
COUNTED = 0.35
# So many of a document's first shingles tell whether two members have met in an earlier tile.
REMEMBERED = 32


def _frequent_shingles(docs: DataFrame, size: int, work: Workspace) -> Bitmap:
    """Marks for shingles in many documents.

    The bitmap has a fixed size and the share bounds how many shingles it marks.
    A shingle that is marked or left out by mistake only moves in the order that
    all documents share, so no link is lost.
    """
    limit = np.uint64(int(COUNTED * 2**64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            found, _ = shingle_sets(block.column("text"), size)
            values, n = np.unique(found[found < limit], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    least = max(FEW, docs.count() * FREQUENT)
    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    frequent = work.save(counts.where(F.col("n") > least).select("shingle"), "frequent")
    return Bitmap(frequent, BITMAP_BITS)


def _signature(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap in which every shingle flips one bit; ``bits`` is a power of two."""
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8))


def _short_signatures(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each text's signature of ``SIGNATURE_WORDS`` numbers, from all texts' shingles."""
    bits = 64 * SIGNATURE_WORDS
    row = np.repeat(np.arange(len(sizes)) * bits, sizes)
    flips = np.bincount(row + (found & np.uint64(bits - 1)).astype(np.int64), minlength=bits * len(sizes)) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64).reshape(-1, SIGNATURE_WORDS)


def _profile(size: int, percent: int, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen, limit = frequent.value, set(), np.uint64(int(COUNTED * 2**64))
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            found, ends = shingle_sets(block.column("text"), size)
            sizes = np.diff(ends, prepend=0)
            sums = np.cumsum(mix(found + np.repeat(sizes, sizes).astype(np.uint64)), dtype=np.uint64)
            nodes = np.diff(np.concatenate([np.zeros(1, np.uint64), sums])[ends], prepend=np.uint64(0)).view(np.int64)
            known = common.marked(found)
            bits = _short_signatures(found, sizes)
            firsts, signatures, rare = [], [], []
            for node, n, end in zip(nodes.tolist(), sizes.tolist(), ends.tolist(), strict=True):
                own, often = found[end - n : end], known[end - n : end]
                first = own[:0]
                if n and node not in seen:  # copies in one task meet others once
                    seen.add(node)
                    needed = n - -(-n * percent // 100) + 1
                    first = np.concatenate([own[~often], own[often]])[:needed]
                firsts.append(first.view(np.int64))
                rare.append(np.count_nonzero(~often & (own < limit)))
                signatures.append(_signature(own, max(64, 1 << (2 * n - 1).bit_length())).tobytes() if n else None)
            if len(seen) > 1_000_000:
                seen.clear()
            edges = np.cumsum([0, *map(len, firsts)])
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    block.column("text_key"),
                    pa.array(sizes),
                    pa.array(nodes, mask=sizes == 0),
                    pa.array(rare, type=pa.int64()),
                    *(pa.array(bits[:, i].view(np.int64)) for i in range(SIGNATURE_WORDS)),
                    pa.array(signatures, type=pa.binary()),
                    pa.ListArray.from_arrays(pa.array(edges, type=pa.int32()), pa.array(np.concatenate(firsts))),
                ],
                names=["doc_id", "text_key", "n_shingles", "node", "n_rare", *SIGNATURE, "signature", "first"],
            )

    return run


def _may_overlap(percent: int, left: str, right: str) -> Column:
    """Whether sizes and signatures leave room for the similarity: a bound, never too strict."""
    differing = sum((F.bit_count(F.col(f"{left}.{b}").bitwiseXOR(F.col(f"{right}.{b}"))) for b in SIGNATURE), F.lit(0))
    x, y = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    close = F.least(x, y) * 100 >= F.greatest(x, y) * percent
    return close & (differing * (100 + percent) <= (x + y) * (100 - percent))


def _may_be_first(percent: int, own: str, other: str) -> Column:
    """Whether enough shingles are left in ``own`` if this one is the first that both have."""
    left = F.col(f"{own}.n_shingles") - F.col(f"{own}.before")
    return left * (100 + percent) >= (F.col(f"{own}.n_shingles") + F.col(f"{other}.n_shingles")) * percent


def _signatures_agree(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep pairs whose long signatures leave room for the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            possible = []
            totals = batch.column("total").to_numpy()
            for x, y, total in zip(batch.column("x"), batch.column("y"), totals, strict=True):
                small, large = sorted((np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)), key=len)
                # The longer one folds to the shorter one's size.
                folded = np.bitwise_xor.reduce(large.reshape(-1, len(small)), axis=0)
                differing = int(np.bitwise_count(small ^ folded).sum())
                possible.append(differing * (100 + percent) <= total * (100 - percent))
            yield batch.select(["a", "b"]).filter(pa.array(possible, type=pa.bool_()))

    return run


def _intersect(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            kept = batch.select(["a", "b"]).filter(pa.array(linked, type=pa.bool_()))
            yield kept

    return run


class _Verifier:
    """Decides pairs of nodes exactly."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, work: Workspace, size: int, percent: int):
        self.docs, self.nodes, self.work, self.size, self.percent = docs, nodes, work, size, percent

    def links(self, pairs: DataFrame, name: str) -> DataFrame:
        """Those of the distinct ``pairs`` (a, b) that are similar enough."""
        x = self.nodes.select(F.col("node").alias("a"), F.col("signature").alias("x"), F.col("n_shingles").alias("n"))
        y = self.nodes.select(F.col("node").alias("b"), F.col("signature").alias("y"), F.col("n_shingles").alias("m"))
        signed = pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y", (F.col("n") + F.col("m")).alias("total"))
        pairs = self.work.save(signed.mapInArrow(_signatures_agree(self.percent), "a long, b long"), f"{name}-pairs")
        needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        texts = self.work.save(self.nodes.select("node", "doc_id", "text_key").join(needed, "node"), f"{name}-texts")
        # Most texts are not needed and stay where they are.
        wanted = may_contain(texts.select("text_key"), texts.count(), F.col("text_key"))
        sources = self.docs.where(wanted).alias("d").join(
            texts.alias("t"),
            F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("d.text_key") == F.col("t.text_key")),
        )
        size = self.size

        def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, "text", BLOCK_BYTES):
                found, ends = shingle_sets(block.column("text"), size)
                sets = [own.tobytes() for own in np.split(found, ends[:-1])]
                yield pa.RecordBatch.from_arrays([block.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])

        sets = sources.select("t.node", "d.text").mapInArrow(arrays, "node long, shingles binary")
        sets = self.work.save(sets.dropDuplicates(["node"]), f"{name}-sets")
        joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(
            sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"
        )
        links = self.work.save(joined.mapInArrow(_intersect(self.percent), "a long, b long"), f"{name}-links")
        self.work.drop(f"{name}-pairs", f"{name}-texts", f"{name}-sets")
        return links


def _with_leaders(met: DataFrame, percent: int) -> DataFrame:
    """Members of tiles with two nodes or more, with the leaders that each may link to, and whether it leads itself.

    A pair that links passes in the first tile that both are in.  So every pair
    of a leader and a member is decided there or in an earlier tile.
    """
    tile = Window.partitionBy("shingle")
    own = F.struct("node", "n_shingles", "before")
    # Dealt out before the window adds its structs, as most rows are alone in their tile.
    met = met.repartition("shingle").withColumns(
        {
            "own": own,
            "low": F.min("node").over(tile),
            "high": F.max(own).over(tile),
            "central": F.min(F.struct("n_rare", "node", "n_shingles", "before")).over(tile),
        }
    )
    possible = [
        F.when(
            (F.col("node") != F.col(f"{leader}.node"))
            & _may_be_first(percent, "own", leader)
            & _may_be_first(percent, leader, "own"),
            F.col(f"{leader}.node"),
        )
        for leader in ("central", "high")
    ]
    leads = F.col("node").isin(F.col("central.node"), F.col("high.node"))
    return met.where("low != high.node").select(
        "shingle", "node", "before", F.array_compact(F.array(*possible)).alias("leaders"), leads.alias("leads")
    )


def _pairs_apart(mixed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a tile's members in different components that may link, from the first tile that both are in."""
    # The smaller document of a pair must share one of even fewer first shingles.
    early = (F.col("n_shingles") - F.col("before")) * (100 + percent) >= 2 * percent * F.col("n_shingles")
    smaller = mixed.where(early).withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    x, y = smaller.alias("x"), mixed.alias("y")
    ordered = F.struct("x.n_shingles", "x.node") < F.struct("y.n_shingles", "y.node")
    met_before = F.arrays_overlap(F.slice("x.first", 1, F.col("x.before")), F.slice("y.first", 1, F.col("y.before")))
    pairs = x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.band") == F.col("y.band"))
        & (F.col("x.component") != F.col("y.component"))
        & ordered
        & _may_be_first(percent, "x", "y")
        & _may_be_first(percent, "y", "x")
        & _may_overlap(percent, "x", "y")
        & ~met_before,
    )
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def join_similar(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document's ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents link when their shingles' intersection is at least
    ``percent`` hundredths of the union.  Texts that are null or have no words
    link with nothing and are their own component.  Repeated rows and copies
    link; null ids take part and are never the smallest unless all ids are
    null.  Only the id column is returned beside the results.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "shingle-join")
    docs = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    frequent = spark.sparkContext.broadcast(_frequent_shingles(docs, size, work))
    columns = ", ".join(f"{b} long" for b in SIGNATURE)
    profiles = work.save(
        docs.mapInArrow(
            _profile(size, percent, frequent),
            f"doc_id {id_type}, text_key long, n_shingles long, node long, n_rare long, {columns}, signature binary, first array<long>",
        ),
        "profiles",
    )
    of_node = [F.any_value(c).alias(c) for c in ("n_shingles", *SIGNATURE, "signature")]
    nodes = profiles.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("source"),
        F.min("doc_id").alias("least_id"),
        F.max(F.slice("first", 1, REMEMBERED)).alias("first"),  # copies may have none
        *of_node,
    )
    nodes = work.save(nodes.select("node", "source.*", "least_id", "first", "n_shingles", *SIGNATURE, "signature"), "nodes")
    verifier = _Verifier(docs, nodes, work, size, percent)

    tile = Window.partitionBy("shingle")
    met = _with_leaders(profiles.select("node", "n_rare", "n_shingles", F.posexplode("first").alias("before", "shingle")), percent)
    met = work.save(met, "tiles")
    leaders = met.select(F.col("node").alias("a"), F.explode("leaders").alias("b"))
    leaders = leaders.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    leaders = (
        leaders.join(nodes.alias("x"), F.col("a") == F.col("x.node"))
        .join(nodes.alias("y"), F.col("b") == F.col("y.node"))
        .where(_may_overlap(percent, "x", "y"))
        .select("a", "b")
    )
    links = verifier.links(leaders, "leaders")
    groups = connected_components(links, work, "groups")

    # Tiles whose members are not all in one component yet; pairs with a leader are decided.
    placed = met.where("NOT leads").select("shingle", "node", "before").join(groups, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    placed = placed.withColumns({"low": F.min("component").over(tile), "high": F.max("component").over(tile)})
    ratio = float(np.log(100 / percent))
    # Repeated rows go before the signatures come, which are many times as wide.
    mixed = placed.where("low != high").select("shingle", "node", "before", "component").distinct().join(nodes, "node")
    mixed = mixed.withColumn("band", F.floor(F.log("n_shingles") / ratio))
    mixed = work.save(mixed.select("shingle", "node", "before", "component", "band", "n_shingles", "first", *SIGNATURE), "mixed")
    rest = _pairs_apart(mixed, percent).distinct()
    more = verifier.links(rest, "rest")
    components = connected_components(groups.select("node", "component").union(more.select("a", "b")), work, "components")

    # Every node's component, and the smallest id in it.
    labelled = nodes.select("node", "least_id").join(components, "node")
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_least"))
    labels = labelled.join(least, "component").select("node", "component_least")
    labels = nodes.select("node", "least_id").join(labels, "node", "left")
    labels = work.save(labels.select("node", F.coalesce("component_least", "least_id").alias("component_id")), "labels")
    work.drop("tiles", "mixed", "nodes")
    return (
        profiles.select("doc_id", "n_shingles", "node")
        .join(labels, "node", "left")
        .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    )
