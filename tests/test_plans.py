"""Physical plans: pruned scans, pushed filters, few shuffles, no Python where not needed."""

import contextlib
import io
import re

import pytest

from quantfold.plans import bars, catalogue
from quantfold.session import checkpoint_root


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [bars.daily_returns, bars.moving_averages,
                                 bars.return_volatility, bars.bollinger_bands,
                                 bars.calendar_features, bars.candles, bars.head_bars,
                                 bars.rsi_wilder, bars.build_features,
                                 bars.latest_indicators])
def test_indicator_paths_stay_in_the_jvm(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    assert "Pandas" not in plan and "EvalPython" not in plan
    for part in re.findall(r"\(\d+\) Window\n.*?Arguments: (.*?)\n", plan, re.S):
        assert "[ticker#" in part, part


def test_features_use_two_shuffles(spark, sf01):
    plan = plan_of(bars.build_features(spark, sf01))
    exchanges = re.findall(r"\(\d+\) Exchange\n", plan)
    assert len(exchanges) == 2


def test_scans_are_pruned_and_filtered(spark, sf01):
    plan = plan_of(bars.daily_returns(spark, sf01))
    feed_scan = re.search(r"Location: .*bar_feed.parquet.*?ReadSchema: (struct<.*?>)", plan, re.S)
    assert feed_scan and "adj_close" not in feed_scan.group(1)
    dl_scan = re.search(r"Location: .*downloads.parquet.*?PushedFilters: \[(.*?)\]", plan, re.S)
    assert dl_scan and "EqualTo(status,ok)" in dl_scan.group(1)


@pytest.mark.parametrize("job", [catalogue.series_status])
def test_feed_is_read_once_and_never_sorted_to_aggregate(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    assert len(re.findall(r"Location: .*bar_feed.parquet", plan)) == 1
    newest = re.findall(r"\(\d+\) (\w+)\n.*\nKeys \[2\]: \[ticker#\d+, date#\d+\]", plan)
    assert newest and set(newest) == {"HashAggregate"}


def test_local_folder_is_refused_on_a_cluster():
    class Context:
        master = "spark://head:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()
        conf = {"spark.sql.warehouse.dir": "file:/home/me/warehouse"}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
