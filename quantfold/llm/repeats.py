"""Removal of long byte strings that occur more than once, by suffix sorting in shards."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.spans import PACK_BYTES, Texts, mix, packs
from quantfold.llm.suffixes import suffix_array
from quantfold.session import frees_shuffles, fresh_dir

SHARD_BYTES = 6_000_000
SEGMENT = "row long, anchor long, content long, start int, stop int"


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Least of each run of ``size`` neighbouring values."""
    n = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[size - 1:size - 1 + n])


def anchored_segments(texts: list[bytes], length: int, anchor: int) -> dict[str, np.ndarray]:
    """Cut the starts of all ``length``-byte strings into runs that share an anchor.

    A string's anchor is its ``anchor``-byte part with the least hash.  Equal strings have equal
    anchors, so it is enough to compare strings whose anchors are equal.
    """
    t = Texts(texts)
    prefix, n = t.prefix(), len(t.data)
    empty = np.zeros(0, np.int64)
    if n < length:
        return dict.fromkeys(("text", "start", "stop", "anchor", "content"), empty)
    at = np.arange(n - anchor + 1)
    hashes = t.hashes(prefix, at, at + anchor)
    low = np.uint64((1 << max(21, n.bit_length())) - 1)
    chosen = (window_minimum(mix(hashes) & ~low | at.astype(np.uint64), length - anchor + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(t.n), t.ends - t.starts + 1)[:len(chosen)]
    inside = np.arange(len(chosen)) + length <= t.ends[text]
    new = np.ones(len(chosen), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new & inside)
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    stops = last + length
    content = t.hashes(prefix, starts, stops)
    return {"text": text[starts], "start": starts - t.starts[text[starts]], "stop": stops - t.starts[text[starts]],
            "anchor": hashes[chosen[starts]].view(np.int64), "content": content.view(np.int64)}


def repeated_starts(segments: list[bytes], copies: np.ndarray, length: int) -> list[list[dict]]:
    """Per segment, the runs of places where a string starts that also starts elsewhere."""
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    ends = np.cumsum(sizes + 1)
    text = np.zeros(ends[-1], np.uint16)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    text[inside] = np.frombuffer(b"".join(segments), np.uint8).astype(np.uint16) + 1
    order, common = suffix_array(text, length)
    repeated = np.repeat(copies > 1, sizes + 1)
    same = np.flatnonzero(common >= length)
    repeated[order[same]] = True
    repeated[order[same - 1]] = True
    # a string has to end before its segment does
    repeated &= np.repeat(ends, sizes + 1) - np.arange(len(text)) > length
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]])))
    owner = np.searchsorted(ends, edges[::2], "right")
    out: list[list[dict]] = [[] for _ in segments]
    for k, a, b in zip(owner.tolist(), edges[::2].tolist(), edges[1::2].tolist()):
        base = int(ends[k] - sizes[k] - 1)
        out[k].append({"start": a - base, "stop": b - base})
    return out


def shared_segments(segments: DataFrame, path: str) -> DataFrame:
    """The segments whose anchor occurs more than once, with the bytes of all segments of that anchor; stored at ``path``."""
    shared = segments.groupBy("anchor").agg(F.count("*").alias("n"), F.sum(F.col("stop") - F.col("start")).alias("bytes"))
    # stored first: a join right after the aggregate could not split the segments of one anchor over tasks
    shared.where("n > 1").select("anchor", "bytes").write.parquet(f"{path}-anchors")
    spark = segments.sparkSession
    segments.join(spark.read.parquet(f"{path}-anchors"), "anchor").write.parquet(path)
    return spark.read.parquet(path)


def cut_again(rows: DataFrame, segments: DataFrame, length: int, anchor: int) -> DataFrame:
    """The same starts of strings as in ``segments``, cut by anchors of ``anchor`` bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches):
            parts, row, start = [], [], []
            for k, text, places in zip(batch.column("row").to_pylist(), texts, batch.column("places").to_pylist()):
                for x in places:
                    parts.append(text[x["start"]:x["stop"]])
                    row.append(k)
                    start.append(x["start"])
            # overlapping segments can hold many times the bytes of their texts
            ends = np.cumsum([len(x) for x in parts])
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(ends // PACK_BYTES)) + 1).tolist(), len(parts)]):
                s = anchored_segments(parts[a:b], length, anchor)
                base = np.array(start[a:b])[s["text"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(row[a:b])[s["text"]]), pa.array(s["anchor"]), pa.array(s["content"]),
                     pa.array(base + s["start"], pa.int32()), pa.array(base + s["stop"], pa.int32())],
                    ["row", "anchor", "content", "start", "stop"])

    places = segments.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("places"))
    return rows.dropDuplicates(["row"]).join(places, "row").select("row", "text", "places").mapInArrow(cut, SEGMENT)


def repeated_spans(rows: DataFrame, length: int, anchor: int, work: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Where repeated strings start in each text: columns ``row`` and ``spans``.

    A passage shared by many texts gives its anchors many segments that differ in
    the text around it.  Anchors with more than ``shard_bytes`` of distinct segments are
    cut again by longer ones, which leave less room for context, up to whole strings.
    """
    spark = rows.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches):
            s = anchored_segments(texts, length, anchor)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(s["text"])), pa.array(s["anchor"]), pa.array(s["content"]),
                 pa.array(s["start"], pa.int32()), pa.array(s["stop"], pa.int32())], ["row", "anchor", "content", "start", "stop"])

    rows.mapInArrow(cut, SEGMENT).write.parquet(f"{work}/segments")
    segments = shared_segments(spark.read.parquet(f"{work}/segments"), f"{work}/shared")
    for wider in sorted({max(anchor, length - x) for x in (length * 3 // 8, length // 25, 0)} - {anchor}):
        hot = (segments.where(F.col("bytes") > shard_bytes).dropDuplicates(["anchor", "content"])
               .groupBy("anchor").agg(F.sum(F.col("stop") - F.col("start")).alias("distinct_bytes"))
               .where(F.col("distinct_bytes") > shard_bytes).select("anchor"))
        hot.write.parquet(f"{work}/hot-{wider}")
        hot = spark.read.parquet(f"{work}/hot-{wider}")
        if not hot.head(1):
            break
        again = cut_again(rows, segments.join(hot, "anchor", "left_semi"), length, wider)
        again = shared_segments(again, f"{work}/shared-{wider}")
        segments = segments.join(hot, "anchor", "left_anti").unionByName(again)
    # equal segments are sorted once, with their number
    distinct = segments.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "stop")).alias("one"))
    texts = rows.join(distinct.selectExpr("anchor", "content", "copies", "one.*"), "row").selectExpr(
        "anchor", "content", "copies", "substring(encode(text, 'UTF-8'), start + 1, stop - start) as segment").dropDuplicates(["anchor", "content"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor", pa.int64()), ("content", pa.int64()),
                            ("runs", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])
        waiting: list[tuple] = []
        size = 0

        def found() -> pa.RecordBatch:
            anchors, contents, copies, parts = zip(*waiting)
            return pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(contents), pa.array(
                repeated_starts(list(parts), np.array(copies), length), schema.field("runs").type)], schema=schema)

        # rows come ordered by anchor; a shard ends between two anchors
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= shard_bytes and row[0] != waiting[-1][0]:
                    yield found()
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[3])
        if waiting:
            yield found()

    runs = texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        search, "anchor long, content long, runs array<struct<start: int, stop: int>>").where("size(runs) > 0")
    runs.write.parquet(f"{work}/runs")
    runs = spark.read.parquet(f"{work}/runs")
    return (segments.join(runs, ["anchor", "content"]).select("row", "start", F.explode("runs").alias("run")).distinct()
            .groupBy("row").agg(F.collect_list(F.struct((F.col("start") + F.col("run.start")).alias("start"),
                                                        (F.col("start") + F.col("run.stop")).alias("stop"))).alias("spans")))


@frees_shuffles
def without_repeats(docs: DataFrame, length: int = 400, anchor: int = 128, with_text: bool = True,
                    shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each document without the bytes of long strings that occur more than once.

    A byte goes when some ``length``-byte string over it also starts anywhere else,
    in the same text or another; overlaps count, and strings never cross
    texts.  Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256
    and, if asked for, the bytes kept, which may cut a character.  Null texts are
    empty; every input row gives one row; other columns are not read.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(cast(text as string), '') as text")
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select("row", "text"), length, anchor, fresh_dir(docs.sparkSession, "repeats"), shard_bytes)
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches):
            out = []
            for text, spans in zip(texts, batch.column("spans").to_pylist()):
                removed, at, kept = [], 0, []
                for a, b in sorted((x["start"], x["stop"] + length - 1) for x in spans or ()):
                    if removed and a <= removed[-1][1]:
                        removed[-1][1] = max(removed[-1][1], b)
                    else:
                        removed.append([a, b])
                for a, b in removed:
                    kept.append(text[at:a])
                    at = b
                rest = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(rest), len(removed), hashlib.sha256(rest).hexdigest(), rest))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, list(zip(*out))[:len(names) - 1])], names)

    return rows.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated 400-byte strings are gone."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), with_text=False)
