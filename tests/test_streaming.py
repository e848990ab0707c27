"""Streaming jobs equal their batch counterparts, with late input and restarts."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from quantfold.operators import tracking
from quantfold.sources import feed as feedlib
from quantfold.sources.tables import Tables
from quantfold.streaming import bars as sbars
from quantfold.streaming import curves as scurves
from quantfold.streaming.common import run_to_end
from tests.helpers import assert_same_rows


def _split_table(src: str, out_dir: str, parts: list[np.ndarray], start: int = 0):
    """Write row subsets of a Parquet file as separate files, in order."""
    os.makedirs(out_dir, exist_ok=True)
    table = pq.read_table(src)
    for k, idx in enumerate(parts):
        path = os.path.join(out_dir, f"part-{start + k:03d}.parquet")
        pq.write_table(table.take(idx), path)
        mtime = 1_700_000_000 + 10 * (start + k)
        os.utime(path, (mtime, mtime))


def _feed_parts(src_dir: str, n_parts: int, seed: int):
    feed = pq.read_table(os.path.join(src_dir, "bar_feed.parquet"))
    rng = np.random.default_rng(seed)
    order = rng.permutation(feed.num_rows)
    return np.array_split(order, n_parts)


def _download_parts(src_dir: str, feed_part: np.ndarray):
    """Downloads split so those of the first feed part arrive last."""
    dl = pq.read_table(os.path.join(src_dir, "downloads.parquet")).to_pandas()
    feed = pq.read_table(os.path.join(src_dir, "bar_feed.parquet")).to_pandas()
    late_ids = set(feed.iloc[feed_part]["download_id"])
    late = np.flatnonzero(dl["download_id"].isin(late_ids).to_numpy())
    early = np.flatnonzero(~dl["download_id"].isin(late_ids).to_numpy())
    return [early, late]


def test_stream_ingest_with_late_downloads_and_restart(spark, sf01, scratch):
    feed_dir, dl_dir = f"{scratch}/feed", f"{scratch}/downloads"
    feed_parts = _feed_parts(sf01, 4, seed=1)
    dl_parts = _download_parts(sf01, feed_parts[0])
    _split_table(os.path.join(sf01, "bar_feed.parquet"), feed_dir, feed_parts[:2])
    _split_table(os.path.join(sf01, "downloads.parquet"), dl_dir, dl_parts[:1])
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    run_to_end(sbars.start_bar_ingest(spark, feed_dir + "/", dl_dir + "/", state, ckpt,
                                      max_files_per_trigger=1))
    # the job stops; more files arrive, including the downloads of early bars
    _split_table(os.path.join(sf01, "bar_feed.parquet"), feed_dir, feed_parts[2:], start=2)
    _split_table(os.path.join(sf01, "downloads.parquet"), dl_dir, dl_parts[1:], start=1)
    run_to_end(sbars.start_bar_ingest(spark, feed_dir + "/", dl_dir + "/", state, ckpt,
                                      max_files_per_trigger=1))
    t = Tables(spark, sf01)
    want = [tuple(r) for r in feedlib.clean_bars(t.bar_feed, t.downloads).collect()]
    got = [tuple(r) for r in sbars.read_bars(spark, state).collect()]
    assert_same_rows(got, want)
    qwant = [tuple(r) for r in feedlib.quarantine(t.bar_feed, t.downloads).collect()]
    qgot = [tuple(r) for r in sbars.read_quarantine(spark, state).collect()]
    assert_same_rows(qgot, qwant)


def test_batches_cost_what_they_bring(spark, sf01, scratch, monkeypatch):
    """Twelve batches: none reads the logs of earlier ones, and the state holds a row per download."""
    feed_dir, dl_dir = f"{scratch}/feed", f"{scratch}/downloads"
    _split_table(os.path.join(sf01, "bar_feed.parquet"), feed_dir, _feed_parts(sf01, 12, seed=2))
    ids = pq.read_table(os.path.join(sf01, "downloads.parquet"))
    _split_table(os.path.join(sf01, "downloads.parquet"), dl_dir, np.array_split(np.arange(ids.num_rows), 12))

    def unread(*args):
        raise AssertionError("a batch read a log")

    with monkeypatch.context() as m:
        m.setattr(sbars, "read_log", unread)
        query = sbars.start_bar_ingest(spark, feed_dir + "/", dl_dir + "/", f"{scratch}/state", f"{scratch}/ckpt", max_files_per_trigger=1)
        run_to_end(query)
    batches = [p for p in query.recentProgress if p["numInputRows"]]
    t = Tables(spark, sf01)
    keys = t.bar_feed.select("download_id").union(t.downloads.select("download_id")).distinct().count()
    assert len(batches) == 12 and batches[-1]["stateOperators"][0]["numRowsTotal"] == keys
    assert_same_rows([tuple(r) for r in sbars.read_bars(spark, f"{scratch}/state").collect()],
                     [tuple(r) for r in feedlib.clean_bars(t.bar_feed, t.downloads).collect()])


def test_replayed_batch_has_no_second_effect(spark, sf01, scratch):
    t = Tables(spark, sf01)
    from quantfold.streaming.bars import _tagged
    # the rows as the state passes them on when all downloads are known
    known = _tagged(t.bar_feed, t.downloads)
    attributes = ["fetched_at", "status", "auto_adjust"]
    batch = known.where("kind = 'bar'").drop(*attributes).join(
        known.where("kind = 'download'").select("download_id", *attributes), "download_id")
    state = f"{scratch}/state"
    sbars.merge_batch(spark, batch, 0, state)
    first = sorted(tuple(r) for r in sbars.read_bars(spark, state).collect())
    sbars.merge_batch(spark, batch, 0, state)
    again = sorted(tuple(r) for r in sbars.read_bars(spark, state).collect())
    assert first == again
    assert len(first) == feedlib.clean_bars(t.bar_feed, t.downloads).count()
    compacted = sorted(tuple(r) for r in sbars.compact(spark, state, f"{scratch}/bars").collect())
    assert compacted == first


def test_stream_loss_curves_late_greater_ts(spark, odd, scratch):
    m_dir = f"{scratch}/metrics"
    table = pq.read_table(os.path.join(odd, "run_metrics.parquet"))
    order = np.argsort(table.column("ts").to_numpy())[::-1]   # newest rows first
    _split_table(os.path.join(odd, "run_metrics.parquet"), m_dir, np.array_split(order, 4))
    out, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    run_to_end(scurves.start_curves(spark, m_dir + "/", out, ckpt, max_files_per_trigger=1))
    got = [tuple(r) for r in scurves.read_curves(spark, out).collect()]
    want = [tuple(r) for r in tracking.loss_curves(Tables(spark, odd).run_metrics).collect()]
    assert_same_rows(got, want)


def test_batch_ingest_is_idempotent_and_mergeable(spark, sf01, scratch):
    t = Tables(spark, sf01)
    feed = t.bar_feed
    half_a, half_b = feed.randomSplit([0.5, 0.5], seed=3)
    bars_path, q_path = f"{scratch}/bars", f"{scratch}/quarantine"
    feedlib.run_ingest(spark, half_a, t.downloads, bars_path, q_path)
    feedlib.run_ingest(spark, half_b, t.downloads, bars_path, q_path)
    feedlib.run_ingest(spark, half_b, t.downloads, bars_path, q_path)
    got = [tuple(r) for r in feedlib.read_bars_table(spark, bars_path).collect()]
    want = [tuple(r) for r in feedlib.clean_bars(feed, t.downloads).collect()]
    assert_same_rows(got, want)
    rejected = {(r["download_id"], r["price_date"]) for r in spark.read.parquet(q_path).collect()}
    assert rejected == {(r["download_id"], r["price_date"]) for r in feedlib.quarantine(feed, t.downloads).collect()}


def test_late_download_clears_its_rejected_rows(spark, sf01, scratch):
    t = Tables(spark, sf01)
    late = t.bar_feed.agg({"download_id": "max"}).first()[0]
    bars_path, q_path = f"{scratch}/bars", f"{scratch}/quarantine"
    feedlib.run_ingest(spark, t.bar_feed, t.downloads.where(f"download_id <> {late}"), bars_path, q_path)
    waiting = spark.read.parquet(q_path).where("reason = 'unknown_download'")
    assert {r["download_id"] for r in waiting.collect()} == {late}
    # a feed without its rows leaves them listed
    feedlib.run_ingest(spark, t.bar_feed.where(f"download_id <> {late}"), t.downloads, bars_path, q_path)
    assert {r["download_id"] for r in spark.read.parquet(q_path).where("reason = 'unknown_download'").collect()} == {late}
    feedlib.run_ingest(spark, t.bar_feed, t.downloads, bars_path, q_path)
    columns = ["download_id", "price_date", "ticker", "reason", "copies"]
    assert_same_rows([tuple(r) for r in spark.read.parquet(q_path).select(*columns).collect()],
                     [tuple(r) for r in feedlib.quarantine(t.bar_feed, t.downloads).select(*columns).collect()])


def test_ingest_recovers_from_a_stop_before_publishing(spark, sf01, scratch, monkeypatch):
    t = Tables(spark, sf01)
    old, new = t.bar_feed.where("download_id % 2 = 0"), t.bar_feed.where("download_id % 2 = 1")
    bars_path, q_path = f"{scratch}/bars", f"{scratch}/quarantine"

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(feedlib, "publish", stop)
        with pytest.raises(RuntimeError):
            feedlib.run_ingest(spark, old, t.downloads, bars_path, q_path)
    # the next feed no longer holds the bars of the stopped run
    feedlib.run_ingest(spark, new, t.downloads, bars_path, q_path)
    got = [tuple(r) for r in feedlib.read_bars_table(spark, bars_path).collect()]
    assert_same_rows(got, [tuple(r) for r in feedlib.clean_bars(t.bar_feed, t.downloads).collect()])
