"""Groups of near copies: documents linked by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.components import connected
from quantfold.llm.spans import Texts, mix, packs, window_texts, windows
from quantfold.session import StoredSteps, frees_shuffles

# A bitmap has at least so many bits, doubled until there are two for each shingle.
SIGNATURE_BITS = 1024
# Shingles that make up more than this share of all count as frequent; so fewer than 1,048,576 do.
FREQUENT_SHARE = 2.0 ** -20
# Shingles are first counted in lots of this many; a rarer one in each lot cannot be frequent in all.
LOT, LOT_COPIES = 1 << 22, 3
# Up to so many ids are sent to every task to pick documents; beyond that they are joined.
BROADCAST_IDS = 1_000_000


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """All shingles of some texts and the text of each; a shorter text is one shingle."""
    t = Texts(texts, lower=True)
    starts, ends, first = t.words()
    words = t.hashes(t.prefix(), starts, ends)
    at, owner = window_texts(first, size)
    hashes = windows(words, size)[at] if len(at) else np.zeros(0, np.uint64)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    whole = np.array([windows(words[first[k]:first[k + 1]], first[k + 1] - first[k])[0] for k in short], np.uint64)
    return np.concatenate([hashes, whole]), np.concatenate([owner, short]), t.n


def distinct_shingles(hashes: np.ndarray, owner: np.ndarray, level: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set, ordered by text, then level, then hash."""
    order = np.lexsort((hashes, owner) if level is None else (hashes, level, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def set_ids(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each set, whatever its order; 0 for an empty one."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    ends = np.cumsum(counts)
    return np.where(counts > 0, mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)), np.uint64(0)).view(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values))


def frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the most common shingles; they only decide an order, never a result."""
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(parts), return_counts=True)
        common = counts >= LOT_COPIES
        # the last row only carries the number of shingles
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(hashes[common].view(np.int64), 0)), pa.array(np.append(counts[common], 0)),
             pa.array(np.append(np.zeros(common.sum(), np.int64), counts.sum()))], ["shingle", "n", "total"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for _, texts in packs(batches):
            waiting.append(distinct_shingles(*shingle_sets(texts, size)[:2])[0])
            if sum(map(len, waiting)) >= LOT:
                yield counted(waiting)
                waiting = []
        if waiting:
            yield counted(waiting)

    found = (docs.select("text").mapInArrow(run, "shingle long, n long, total long")
             .groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    total = found.agg(F.sum("total")).first()[0] or 0
    rows = found.where(F.col("n") > max(LOT_COPIES, total * FREQUENT_SHARE)).select("shingle", "n").toArrow().sort_by("shingle")
    return rows["shingle"].to_numpy(), rows["n"].to_numpy()


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document its set's size and id, a bitmap of the hashed set, and the rarest shingles.

    Two sets that are similar enough share one of their rarest shingles when each
    lists its size, less the least overlap that a partner needs, plus one.
    """
    frequent, counts = frequent_shingles(docs, size)
    levels = np.log2(np.maximum(counts, 1)).astype(np.int8) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches):
            hashes, owner, n_texts = shingle_sets(texts, size)
            level = np.zeros(len(hashes), np.int8)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, hashes.view(np.int64)), len(frequent) - 1)
                level = np.where(frequent[at] == hashes.view(np.int64), levels[at], level)
            hashes, owner = distinct_shingles(hashes, owner, level)
            n = np.bincount(owner, minlength=n_texts)
            length = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
            place = np.arange(len(hashes)) - (np.cumsum(n) - n)[owner]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(set_ids(hashes, n)), signatures(hashes, owner, n_texts),
                 _lists(hashes[place < length[owner]].view(np.int64), length)], ["doc_id", "n_shingles", "set_id", "bits", "rare"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long, bits binary, rare array<long>")


def signatures(hashes: np.ndarray, owner: np.ndarray, n_texts: int) -> pa.Array:
    """A bitmap of each text's hashed shingles, longer for larger sets."""
    n = np.maximum(np.bincount(owner, minlength=n_texts), SIGNATURE_BITS // 2)
    length = SIGNATURE_BITS << np.ceil(np.log2(n / (SIGNATURE_BITS // 2))).astype(np.int64)
    ends = np.cumsum(length)
    bits = np.zeros(ends[-1] if n_texts else 0, bool)
    bits[(ends - length)[owner] + (hashes & (length[owner] - 1).astype(np.uint64)).astype(np.int64)] = True
    packed = np.packbits(bits)
    return pa.array([packed[a:b].tobytes() for a, b in zip((ends - length) // 8, ends // 8)], pa.binary())


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """Each document's whole set, sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in packs(batches):
            hashes, owner, n_texts = shingle_sets(texts, size)
            hashes, owner = distinct_shingles(hashes, owner)
            n = np.bincount(owner, minlength=n_texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_ids(hashes, n)), pa.array([x.tobytes() for x in np.split(hashes, np.cumsum(n)[:-1])], pa.binary())],
                ["set_id", "shingles"])

    return docs.select("text").mapInArrow(run, "set_id long, shingles binary")


def enough(both: int, a: int, b: int, percent: int) -> bool:
    """Whether sets of sizes ``a`` and ``b`` with ``both`` common elements are similar enough."""
    return 100 * both >= percent * (a + b - both)


def may_be_similar(bits_a: np.ndarray, bits_b: np.ndarray, a: int, b: int, percent: int) -> bool:
    """Whether the bitmaps leave room for enough common elements: a bit set on one side only stands for one that is not."""
    # a longer bitmap folds to the length of the other
    size = min(len(bits_a), len(bits_b))
    bits_a, bits_b = (np.bitwise_or.reduce(x.reshape(-1, size), axis=0) for x in (bits_a, bits_b))
    return enough(min(a - int(np.bitwise_count(bits_a & ~bits_b).sum()), b - int(np.bitwise_count(bits_b & ~bits_a).sum())), a, b, percent)


def are_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough."""
    if len(a) > len(b):
        a, b = b, a
    return enough(int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()), len(a), len(b), percent)


def judged(pairs: DataFrame, sets: DataFrame, value: str, test: Callable[..., bool]) -> DataFrame:
    """The pairs (a, b) of set ids whose values in ``sets`` pass a test."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("value_a"), batch.column("value_b")
            n, m = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
            keep = [test(np.frombuffer(x[k].as_buffer(), np.uint64), np.frombuffer(y[k].as_buffer(), np.uint64), int(n[k]), int(m[k]))
                    for k in range(batch.num_rows)]
            yield batch.select(["a", "b", "n_a", "n_b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.selectExpr("set_id as a", f"{value} as value_a"), "a")
            .join(sets.selectExpr("set_id as b", f"{value} as value_b"), "b")
            .mapInArrow(run, "a long, b long, n_a long, n_b long"))


def in_slices(pairs: DataFrame) -> list[DataFrame]:
    """The pairs in parts, so that comparing one part moves about as much as the sets themselves hold.

    A comparison sends a whole set along with each pair; sets with many partners would fill the disks if all went at once.
    """
    sides = pairs.selectExpr("a as node", "n_a as n").union(pairs.selectExpr("b", "n_b"))
    moved, held = sides.groupBy("node").agg(F.sum("n").alias("moved"), F.max("n").alias("held")).agg(F.sum("moved"), F.sum("held")).first()
    slices = -(-(moved or 1) // (2 * (held or 1)))
    return [pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(slices)) == k) for k in range(slices)]


def closest_leader(met: DataFrame) -> DataFrame:
    """For every set the one leader that it meets in most tiles, so that there are no more pairs than sets."""
    tiles = met.groupBy("set_id", "n_shingles", "other", "other_n").agg(F.count("*").alias("tiles"))
    best = F.max_by(F.struct("other", "other_n"), F.struct("tiles", F.xxhash64("set_id", "other"))).alias("best")
    return tiles.groupBy("set_id", "n_shingles").agg(best).select("set_id", "n_shingles", "best.other", "best.other_n")


def leader(seed: int) -> Column:
    """An aggregate that picks one set of a tile at random, by a hash with this seed."""
    return F.min(F.struct(F.xxhash64("set_id", F.lit(seed)).alias("rank"), F.col("set_id").alias("other"),
                          F.col("n_shingles").alias("other_n"), F.col("root").alias("other_root")))


def shared_tiles(listed: DataFrame, percent: int) -> DataFrame:
    """The listed shingles that several sets share, by tile: shingle, tile, set_id, n_shingles, place in the set's list, as_smaller.

    The smaller set of a pair meets a larger one by fewer shingles than it lists, as
    more of its elements must be common; only these also go to the next band of
    sizes, where larger partners are.
    """
    # a band's sizes differ by less than the similarity allows, so a larger partner is in the same band or in the next
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / float(np.log(100 / percent))).cast("int")
    as_smaller = F.expr(f"place < n_shingles - (2 * {percent} * n_shingles + {99 + percent}) div {100 + percent} + 1")
    postings = (listed.where("n_shingles > 0").select("set_id", "n_shingles", F.posexplode("rare").alias("place", "shingle"))
                # 40 bits tell shingles apart well enough to gather candidates, and move less
                .select("set_id", "n_shingles", "place", F.shiftrightunsigned("shingle", 24).alias("shingle"), as_smaller.alias("as_smaller")))
    shared = postings.groupBy("shingle").agg(
        F.min("set_id").alias("lo"), F.max("set_id").alias("hi"), F.max("as_smaller").alias("any")).where("lo < hi and any")
    tile = F.explode(F.when(F.col("as_smaller"), F.array(band, band + 1)).otherwise(F.array(band)))
    return postings.join(shared.select("shingle"), "shingle", "left_semi").select(
        "shingle", "set_id", "n_shingles", "place", "as_smaller", tile.alias("tile")).distinct()


@frees_shuffles
def similarity_groups(docs: DataFrame, size: int = 5, percent: int = 80, leader_rounds: int = 3) -> DataFrame:
    """The group of near copies of each document: doc_id, n_shingles and component_id.

    Documents with equal sets of shingles count as one set.  Sets that share a
    rare shingle meet in a tile of that shingle and a band of sizes.  To
    spare large groups of near copies all their pairs, each tile first names a
    leader, and each set is compared with the one leader that it meets most often;
    then all pairs are compared that are not yet in one group and that can still
    have enough in common after the shingle they share, so no link between groups is missed.  ``component_id`` is the smallest
    doc_id of the group.  Null and empty texts have no shingles and stay
    alone.  Every input row gives one row; rows that repeat a doc_id with other
    text are judged by their own text.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    steps = StoredSteps(spark, "jaccard")
    stored = steps.store
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")

    listed = stored(prefixes(docs, size, percent), "prefixes")
    heads = stored(listed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("head"), F.first("bits").alias("bits")), "heads")
    tiles = stored(shared_tiles(listed.join(heads.selectExpr("head as doc_id", "set_id"), ["doc_id", "set_id"], "left_semi"), percent), "tiles")
    rows = stored(listed.select("doc_id", "n_shingles", "set_id"), "rows")
    steps.drop("prefixes")

    def sets_of(pairs: DataFrame) -> DataFrame:
        wanted = (pairs.selectExpr("a as set_id").union(pairs.selectExpr("b")).distinct()
                  .join(heads, "set_id").select(F.col("head").alias("doc_id")).distinct())
        if wanted.count() <= BROADCAST_IDS:
            wanted = F.broadcast(wanted)
        return full_sets(docs.join(wanted, "doc_id", "left_semi"), size).dropDuplicates(["set_id"])

    links, done = None, None
    roots = spark.createDataFrame([], "node long, root long")
    # all lists have one order, so sets whose first common shingle is this one have no more in common than what follows it
    first_common = f"{100 + percent} * least(n_shingles - place, other_n - other_place) >= {percent} * (n_shingles + other_n)"
    comparable = f"root <> other_root and 100 * least(n_shingles, other_n) >= {percent} * greatest(n_shingles, other_n)"
    for turn in range(leader_rounds + 1):
        members = tiles.drop("root").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        # groups only grow, so a tile within one group stays out for good
        open_tiles = stored(members.groupBy("shingle", "tile").agg(
            F.min("root").alias("lo"), F.max("root").alias("hi"), F.max("as_smaller").alias("any"), leader(turn).alias("lead"))
            .where("lo < hi and any").select("shingle", "tile", "lead.other", "lead.other_n", "lead.other_root"), f"open-{turn}")
        members = tiles = stored(members.join(open_tiles, ["shingle", "tile"], "left_semi"), f"tiles-{turn}")
        steps.drop("tiles", f"tiles-{turn - 1}")
        if turn < leader_rounds:
            pairs = closest_leader(members.join(open_tiles, ["shingle", "tile"]).where(comparable))
        else:
            # sets of the tile's leading group need no comparison among themselves
            opened = members.join(open_tiles.selectExpr("shingle", "tile", "other_root as main"), ["shingle", "tile"])
            pairs = opened.where("root <> main").join(members.selectExpr(
                "shingle", "tile", "set_id as other", "n_shingles as other_n", "place as other_place", "root as other_root"),
                ["shingle", "tile"]).where(f"{comparable} and {first_common}")
        pairs = pairs.selectExpr("least(set_id, other) as a", "greatest(set_id, other) as b",
                                 "if(set_id < other, n_shingles, other_n) as n_a", "if(set_id < other, other_n, n_shingles) as n_b").distinct()
        if done is not None:
            pairs = pairs.join(done, ["a", "b"], "left_anti")
        pairs = stored(pairs, f"pairs-{turn}")
        steps.drop(f"open-{turn}")
        if pairs.isEmpty():
            continue
        maybe = stored(judged(pairs, heads, "bits", lambda a, b, n, m: may_be_similar(a, b, n, m, percent)), f"maybe-{turn}")
        sets = stored(sets_of(maybe), f"sets-{turn}")
        found = reduce(DataFrame.union, [
            stored(judged(part, sets, "shingles", lambda a, b, n, m: are_similar(a, b, percent)), f"links-{turn}-{k}").select("a", "b")
            for k, part in enumerate(in_slices(maybe))])
        steps.drop(f"maybe-{turn}", f"sets-{turn}")
        pairs = pairs.select("a", "b")
        done = pairs if done is None else done.union(pairs)
        links = found if links is None else links.union(found)
        if not found.isEmpty():
            roots = connected(links)
    steps.drop(*steps.names - {"rows", "heads"})

    grouped = heads.drop("bits").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = grouped.groupBy("root").agg(F.min("head").alias("component_id"))
    return (rows.select("doc_id", "n_shingles", "set_id").join(grouped.join(least, "root").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return similarity_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
