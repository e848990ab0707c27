"""Shards of nearly equal bytes, cut between groups of equal texts, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.session import checkpoint_root

ATOMS = 1 << 15
CELLS = 256


def smallest_capacity(sizes: str, shards: int) -> str:
    """SQL for the least capacity at which ``shards`` contiguous runs hold the array ``sizes``.

    The capacity lies between the larger of the biggest size and the mean load,
    and that plus the biggest size; halving this range 40 times leaves one value
    for any load below a terabyte per atom.  Each trial fills shards greedily.
    """
    used = f"""aggregate({sizes}, named_struct('load', 0L, 'shards', 1),
        (fill, size) -> if(fill.load + size <= (span.lo + span.hi) div 2,
            named_struct('load', fill.load + size, 'shards', fill.shards),
            named_struct('load', size, 'shards', fill.shards + 1)),
        fill -> fill.shards)"""
    return f"""aggregate(sequence(1, 40),
        named_struct('lo', greatest(array_max({sizes}), aggregate({sizes}, 0L, (a, b) -> a + b) div {shards}),
                     'hi', aggregate({sizes}, 0L, (a, b) -> a + b) div {shards} + array_max({sizes}) + 1),
        (span, i) -> if(span.lo >= span.hi, span, if({used} <= {shards},
            named_struct('lo', span.lo, 'hi', (span.lo + span.hi) div 2),
            named_struct('lo', (span.lo + span.hi) div 2 + 1, 'hi', span.hi))),
        span -> span.hi)"""


def even_cuts(shards: int, capacity: int) -> str:
    """SQL for the first place of every shard after the first, from the array ``atoms`` of (place, size).

    A shard is closed near the mean of the bytes left over the shards left.  It
    never exceeds ``capacity``, leaves no later shard empty, and goes on at least until
    the shards after it can hold the rest; filling shards from the end tells where that is.
    """
    latest = f"""aggregate(reverse(atoms), named_struct('load', 0L, 'place', 0, 'starts', cast(array() as array<int>)),
        (fill, a) -> if(fill.load + a.size <= {capacity},
            named_struct('load', fill.load + a.size, 'place', a.place, 'starts', fill.starts),
            named_struct('load', a.size, 'place', a.place, 'starts', array_append(fill.starts, fill.place))),
        fill -> fill.starts)"""
    # ``after`` counts the shards after the current one, ``rest`` the bytes not in closed shards
    close = f"""fill.load > 0 and fill.after > 0 and (fill.load + a.size > {capacity} or fill.atoms <= fill.after
        or (2 * fill.load + a.size) * (fill.after + 1) > 2 * fill.rest
            and a.place >= coalesce(try_element_at(fill.starts, fill.after), a.place))"""
    return f"""aggregate(atoms, named_struct('load', 0L, 'rest', aggregate(atoms, 0L, (b, a) -> b + a.size), 'after', {shards - 1},
            'atoms', size(atoms), 'starts', {latest}, 'cuts', cast(array() as array<int>)),
        (fill, a) -> if({close},
            named_struct('load', a.size, 'rest', fill.rest - fill.load, 'after', fill.after - 1,
                         'atoms', fill.atoms - 1, 'starts', fill.starts, 'cuts', array_append(fill.cuts, a.place)),
            named_struct('load', fill.load + a.size, 'rest', fill.rest, 'after', fill.after,
                         'atoms', fill.atoms - 1, 'starts', fill.starts, 'cuts', fill.cuts)),
        fill -> fill.cuts)"""


def minimax_shards(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Put documents into shards whose largest byte load is as small as possible.

    Equal texts form a group that is never split.  Groups are ordered by a hash
    of the text and gathered into at most 32,768 atoms, each a run of whole
    groups; so the list that is cut has a fixed bound and, while there are fewer
    groups than atoms, nearly every atom is one group.  The smallest feasible
    capacity is found by bisection with a greedy check.  It is the upper limit of
    every shard; below it, each shard comes within half an atom of an even share.  Atoms too large for an
    even share come first, so that they do not cut short the shards between them.
    ``slot`` numbers a shard's rows from 0 without gaps.  Null texts count as
    empty for their size and have a null ``text_crc32``; an empty table gives
    no rows.  Other columns of ``docs`` are not read.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 49).cast("int").alias("atom"),
        F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell"))
    # one row with at most ATOMS numbers, stored so that each search below starts from it
    checkpoint_root(docs.sparkSession)
    sizes = (rows.groupBy("atom").agg(F.sum("size").alias("size"))
             .agg(F.collect_list(F.struct("atom", "size")).alias("found"))
             # the even share of what is left when larger atoms have a shard each
             .withColumn("share", F.expr(f"""aggregate(sequence(1, {shards}), double(aggregate(found, 0L, (b, a) -> b + a.size)) / {shards},
                 (share, i) -> aggregate(found, named_struct('load', 0L, 'shards', {shards}),
                     (fill, a) -> if(a.size > share, named_struct('load', fill.load, 'shards', fill.shards - 1),
                                     named_struct('load', fill.load + a.size, 'shards', fill.shards)),
                     fill -> fill.load / greatest(fill.shards, 1)))""")))
    atoms = sizes.selectExpr(
        "transform(filter(found, a -> a.size > share), a -> a.atom) as large",
        f"""array_sort(transform(found, a -> named_struct(
            'place', if(a.size > share, a.atom - {ATOMS}, a.atom), 'size', a.size))) as atoms""").selectExpr(
        "large", "atoms", "transform(atoms, a -> a.size) as sizes").checkpoint()
    capacity = atoms.select(F.expr(smallest_capacity("sizes", shards)).alias("capacity")).first().capacity or 0
    # at most ``shards`` large atoms and shards - 1 cuts
    large, cuts = atoms.select("large", F.expr(even_cuts(shards, capacity)).alias("cuts")).first()
    rows = rows.withColumn("atom", F.when(F.col("atom").isin(large), F.col("atom") - ATOMS).otherwise(F.col("atom")))
    shard = sum((F.when(F.col("atom") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    rows = rows.withColumn("shard", shard.cast("int"))
    # rows are numbered inside small cells, so that a shard full of copies needs no single task
    before = (rows.groupBy("shard", "cell").count()
              .selectExpr("shard", "cell", "sum(count) over (partition by shard order by cell) - count as before"))
    return rows.join(before, ["shard", "cell"]).selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' as law", "shard",
        "before + row_number() over (partition by shard, cell order by doc_id, text_crc32) - 1 as slot",
        "cast(null as int) as grown_shard")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return minimax_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
