"""DuckDB SQL stating what each query returns, over tables registered as views.

Each query's SQL lives beside this module as ``{query}.sql``; shared steps
(clean bars, the recursive RSI, features, latest metrics, the served search)
are their own files and are prefixed as common table expressions when a
query refers to them.  The SQL is an independent statement of each query's
result, used by the tests.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared steps in dependency order; a query pulls in every step it names.
BLOCKS = ["checked_feed", "usable_rows", "clean_bars", "returns", "rsi_steps", "rsi_smooth",
          "rsi", "indicators", "features", "feature_positions", "sequence_rows", "scaled",
          "latest_metrics", "experiments", "parent_candidates", "best_parent", "best_trials"]

QUERIES = [
    "ingest_bar_downloads", "stream_ingest_bars", "normalize_bar_feed", "quarantine_bad_bars",
    "bar_revisions", "bars_from_lineitem", "trailing_period", "unmatched_tickers", "head_bars",
    "calendar_features", "candles", "daily_returns", "moving_averages", "return_volatility",
    "bollinger_bands", "rsi_wilder", "build_features", "latest_indicators", "next_close_target",
    "null_counts", "describe_bars", "return_histogram", "fit_scalers", "scale_features",
    "unscale_features", "chronological_split", "split_counts", "assign_batches",
    "future_business_dates", "experiment_names", "runs_wide", "best_trial", "best_parent_run",
    "best_params", "loss_curves", "stream_loss_curves", "training_summary", "trial_durations",
    "resume_training", "series_status", "check_requests", "stream_check_requests",
    "safe_names", "list_instruments", "bars_with_names", "naive_baseline_metrics",
    "load_best_models", "data_freshness", "adjusted_history", "audit_run_records", "plan_backfill",
]


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _needs(sql: str) -> set[str]:
    found: set[str] = set()
    todo = [sql]
    while todo:
        text = todo.pop()
        for block in BLOCKS:
            if block not in found and re.search(rf"\b{block}\b", text):
                found.add(block)
                todo.append(_text(block))
    return found


def compose(name: str) -> str:
    """Full SQL of one query: the shared steps it needs, then its own body."""
    body = _text(name)
    needs = _needs(body)
    ctes = [f"{b} AS (\n{_text(b).strip()}\n)" for b in BLOCKS if b in needs]
    ctes.append(f"result AS (\n{body.strip()}\n)")
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\nSELECT * FROM result"


def sql_statements() -> dict[str, str]:
    """Full SQL of every query that has a statement, by query name."""
    return {name: compose(name) for name in QUERIES}
