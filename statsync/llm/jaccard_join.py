"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their sets reaches a threshold. The work
grows with the text, not with the number of document pairs:

1. A set is reduced to a number, so that documents with equal sets are one node from here on.
2. Sets that may link are brought into one family by signatures. From a threshold of 90 percent
   on, linked sets differ in few n-grams: each set is cut by hash value into more slices than
   that, so two linked sets have a whole slice in common. Below it, slices would be so small
   that any shared line ties documents together. There the signatures are groups of minimum
   hashes, which miss a link with a chance of less than one in a hundred million.
3. Families are dealt into tiles by size band. In a tile, hashed bitmaps are compared first:
   the bits in which two of them differ bound the overlap from above. Pairs that pass are
   settled by intersecting the sorted arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.llm.components import connected_components
from statsync.llm.words import WordReader, Words, mix, ngrams
from statsync.session import new_work_dir
from statsync.sources.tables import read_table

#: 64-bit words in the bitmap of a set.
BITMAP_WORDS = 32
#: Signatures of a set made of minimum hashes, and the hashes in each: sets with a similarity of
#: 0.8 have none in common with a chance of (1 - 0.8 ** 6) ** 64 = 4e-9.
MINIMA = (64, 6)
#: Sizes of sets that share slices: each band reaches this many times its lowest size.
BAND_RATIO = 1.5


@dataclass(frozen=True)
class Similarity:
    """Documents link when ``100 * intersection >= percent * union`` of their n-gram sets."""

    words: int = 5
    percent: int = 80

    def most_apart(self, size: int) -> int:
        """How many n-grams a set of ``size`` and a linked set of at least that size can differ in."""
        return size * (100 - self.percent) // self.percent

    def bands(self, largest: int) -> list[tuple[int, int, int]]:
        """Lowest size, highest size and number of slices of each band up to ``largest``."""
        out, low = [], 1
        while low <= largest:
            high = max(low, int(low * BAND_RATIO))
            out.append((low, high, self.most_apart(high) + 1))
            low = high + 1
        return out


def _sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each row; a text of fewer words is one n-gram."""
    grams, first = ngrams(words, n)
    starts = np.searchsorted(first, words.offsets)
    for r in range(words.n_rows):
        a, b = words.offsets[r], words.offsets[r + 1]
        if b - a >= n:
            grams_r = np.sort(grams[starts[r]:starts[r + 1]])
            yield grams_r[np.r_[True, grams_r[1:] != grams_r[:-1]]]
        elif b > a:
            short = np.uint64(b - a)
            for h in words.hashes[a:b]:
                short = mix(np.array([short ^ h]))[0]
            yield np.array([short], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def _node(grams: np.ndarray) -> int:
    """One number for a set; equal sets have the same."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _slices(grams: np.ndarray, band: int, count: int, needed: int) -> np.ndarray:
    """A signature of each slice of a set.

    Slices without an n-gram say little and are left out, unless too few others remain.
    """
    part = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    sums, used = np.add.reduceat(mix(grams), first), part[first]
    if len(used) < needed:
        full = np.zeros(count, np.uint64)
        full[used.astype(np.int64)] = sums
        sums, used = full, np.arange(count, dtype=np.uint64)
    return mix(sums ^ mix(used + (np.uint64(band) << np.uint64(40))))


def _minima(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Signatures of a set from its smallest n-gram in many random orders."""
    low = np.full(len(factors), np.iinfo(np.uint64).max)
    for a in range(0, len(grams), 256):
        low = np.minimum(low, (grams[a:a + 256, None] * factors).min(axis=0))
    count, each = MINIMA
    total = np.arange(count, dtype=np.uint64)
    for k in range(each):
        total = mix(total ^ low[k * count:(k + 1) * count])
    return total


def _long(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _measure(like: Similarity):
    def run(batches):
        reader = WordReader(lower=True)
        for batch in batches:
            sizes, nodes = [], []
            for words in reader.chunks(batch.column(1)):
                for grams in _sets(words, like.words):
                    sizes.append(len(grams))
                    nodes.append(_node(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())], ["key", "size", "node"])
    return run


def _signatures(like: Similarity):
    """Rows of signature, node and peer, the smallest node of this batch with that signature.

    A signature leaves a batch once. Other nodes that have it in the batch are tied to the
    peer under a signature of their own, so a signature that very many documents share
    brings one row for each batch and not one for each document.
    """
    def run(batches):
        reader, bands = WordReader(lower=True), like.bands(1000)
        factors = mix(np.arange(1, MINIMA[0] * MINIMA[1] + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            signatures, nodes, seen = [], [], set()
            for words in reader.chunks(batch.column(0)):
                for grams in _sets(words, like.words):
                    size = len(grams)
                    if size > bands[-1][1]:
                        bands = like.bands(2 * size)
                    if not size or (node := _node(grams)) in seen:
                        continue
                    seen.add(node)
                    if like.percent < 90:
                        signatures.append(_minima(grams, factors))
                        nodes.append(np.full(len(signatures[-1]), node, np.int64))
                        continue
                    smallest = -(-size * like.percent // 100)
                    for k, (low, high, count) in enumerate(bands):
                        if low > size:
                            break
                        if high >= smallest and count > 1:
                            signatures.append(_slices(grams, k, count, like.most_apart(min(size, high)) + 1))
                            nodes.append(np.full(len(signatures[-1]), node, np.int64))
            if not signatures:
                continue
            signature, node = np.concatenate(signatures), np.concatenate(nodes)
            order = np.lexsort((node, signature))
            signature, node = signature[order], node[order]
            new = np.r_[True, signature[1:] != signature[:-1]]
            peer = node[np.flatnonzero(new)[np.cumsum(new) - 1]]
            signature = np.where(new, signature, mix(signature ^ mix(node.view(np.uint64))))
            for a in range(0, len(node), 100_000):
                yield pa.RecordBatch.from_arrays([_long(signature[a:a + 100_000]), pa.array(node[a:a + 100_000]), pa.array(peer[a:a + 100_000])], ["signature", "node", "peer"])
    return run


def _grams_of(like: Similarity):
    def run(batches):
        reader = WordReader(lower=True)
        for batch in batches:
            row = 0
            for words in reader.chunks(batch.column("text")):
                sets = list(_sets(words, like.words))
                grams = pa.array([g.view(np.int64) for g in sets], pa.list_(pa.int64()))
                part = batch.slice(row, words.n_rows)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in ("node", "copies", "tiles")] + [grams], ["node", "copies", "tiles", "grams"])
                row += words.n_rows
    return run


def link_sets(sets: list[np.ndarray], side: np.ndarray, copies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sorted sets: the root that each set is tied to, and how many documents it links to.

    ``side`` is 0 where a set meets every other one. Sets of sides 1 and 2 only meet sets of
    the other side. ``copies`` says how many documents have a set.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    side, weight = side[order], copies[order]
    ends = np.r_[0, np.cumsum(sizes)]
    flat = np.concatenate([sets[i] for i in order])
    bits = np.zeros((len(sets), BITMAP_WORDS * 64), bool)
    bits[np.repeat(np.arange(len(sets)), sizes), flat % np.uint64(BITMAP_WORDS * 64)] = True
    bits = np.packbits(bits, axis=1).view(np.uint64)
    root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(sets) - 1):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        others = np.arange(i + 1, last)
        others = others[(side[i] == 0) | (side[others] != side[i])]
        apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        # With o common n-grams, two sets differ in size + size - 2 * o.
        most = (sizes[others] + sizes[i] - apart) // 2
        others = others[100 * most >= percent * (sizes[others] + sizes[i] - most)]
        if not len(others):
            continue
        mine, lengths = flat[ends[i]:ends[i + 1]], sizes[others]
        starts = np.r_[0, np.cumsum(lengths)[:-1]]
        theirs = flat[np.repeat(ends[others] - starts, lengths) + np.arange(lengths.sum())]
        found = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
        common = np.add.reduceat(found, starts, dtype=np.int64)
        linked = others[100 * common >= percent * (sizes[others] + sizes[i] - common)]
        links[i] += weight[linked].sum()
        links[linked] += weight[i]
        for j in linked:
            root[top(j)] = top(i)
    out_root, out_links = np.empty(len(sets), np.int64), np.empty(len(sets), np.int64)
    out_root[order] = order[[top(i) for i in range(len(sets))]]
    out_links[order] = links
    return out_root, out_links


def _link_tile(like: Similarity):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table.column("grams").combine_chunks()
        values, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        node = table.column("node").to_numpy()
        root, links = link_sets([values[a:b] for a, b in zip(ends, ends[1:])], table.column("side").to_numpy(), table.column("copies").to_numpy(), like.percent)
        return pa.table({"a": node, "b": node[root], "links": links})
    return run


def _tiles(families: DataFrame, tile_grams: int) -> DataFrame:
    """Which tiles each set of a family goes to, as an array of (tile, side).

    A family of up to ``tile_grams`` n-grams is one tile. A larger one is cut into size bands
    and these into blocks of about that many n-grams; a block meets itself, the other
    blocks of its band and those of the next band. Linked sets are at most one band apart.
    """
    size = F.col("size").cast("double")
    bands = families.withColumn("band", F.floor(F.log(size) / F.log(F.lit(BAND_RATIO))))
    whole = bands.groupBy("component").agg(F.sum("size").alias("total"))
    blocks = bands.groupBy("component", "band").agg(F.ceil(F.sum("size") / tile_grams).cast("int").alias("blocks"))
    after = blocks.select("component", (F.col("band") - 1).alias("band"), F.col("blocks").alias("above"))
    before = blocks.select("component", (F.col("band") + 1).alias("band"), F.col("blocks").alias("below"))
    counts = blocks.join(after, ["component", "band"], "left").join(before, ["component", "band"], "left").join(whole, "component")
    placed = bands.join(counts, ["component", "band"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def tile(band, one, other_band, other, side):
        return F.struct(F.xxhash64("component", band, one, other_band, other).alias("tile"), side.alias("side"))

    def others(count):
        return F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))

    band, block = F.col("band"), F.col("block")
    met = F.concat(
        F.transform(others("blocks"), lambda o: tile(band, F.least(o, block), band, F.greatest(o, block), F.when(o == block, 0).when(block < o, 1).otherwise(2))),
        F.transform(others("above"), lambda o: tile(band, block, band + 1, o, F.lit(1))),
        F.transform(others("below"), lambda o: tile(band - 1, o, band, block, F.lit(2))),
    )
    alone = F.array(F.struct(F.xxhash64("component").alias("tile"), F.lit(0).alias("side")))
    return placed.select("node", "key", "copies", F.when(F.col("total") <= tile_grams, alone).otherwise(met).alias("tiles"))


def jaccard_join(docs: DataFrame, key: str = "doc_id", text: str = "text", like: Similarity = Similarity(), tile_grams: int = 1 << 20) -> DataFrame:
    """Group documents whose n-gram sets are alike.

    Returns one row for each row of ``docs``: ``key``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest key that it reaches by links, its own included) and
    ``n_links`` (documents that it links to). A-Z are lower-cased. A text of fewer words than an
    n-gram is one n-gram. A document without words links with nothing. Keys are integers
    without repeats; rows without a key are left out.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")).where("key is not null")
    path = new_work_dir(spark, "ngram-sets")
    source.mapInArrow(_measure(like), "key long, size long, node long").write.parquet(path)
    sets = spark.read.parquet(path)
    nodes = sets.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.first("size").alias("size"), F.count("*").alias("copies"))

    shared = source.select("text").mapInArrow(_signatures(like), "signature long, node long, peer long")
    lowest = shared.selectExpr("node", "min(peer) over (partition by signature) as low")
    families = connected_components(lowest.where("node <> low").selectExpr("node as a", "low as b"))

    tiles = _tiles(families.join(nodes, "node"), tile_grams)
    grams = source.join(tiles, "key").select("text", "node", "copies", "tiles").mapInArrow(
        _grams_of(like), "node long, copies long, tiles array<struct<tile:long,side:int>>, grams array<long>")
    linked = grams.select("node", "copies", "grams", F.inline("tiles")).groupBy("tile").applyInArrow(
        _link_tile(like), "a long, b long, links long").checkpoint()
    links = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select("a", "b"))

    named = nodes.join(groups, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("key").alias("component_id"))
    named = named.join(smallest, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).where("n_links > 0")
    return sets.join(named, "node", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"), like=Similarity(words=3, percent=90))
