"""Line-first cleaning: judge every line, drop those that fail, then reject gutted documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quantfold.llm.spans import Texts, packs, per_text, repeated, salted, window_texts, windows

SYMBOLS = b"#*$%&|<>"
# Phrases that mark a line as licence text or page furniture, if it has at most
# SHORT_LINE words or at least PHRASE_SHARE of its words lie in such phrases.
SHORT_LINE, PHRASE_SHARE = 20, 0.2
BOILERPLATE = (b"all rights reserved", b"licensed under", b"general public license", b"terms of service",
               b"privacy policy", b"enable javascript", b"cookie policy", b"accept cookies", b"click here")

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, n_lines long, n_failed_lines long, n_failed_words long")


def _in(data: np.ndarray, chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table[data]


def judge(texts: list[bytes], max_loss: float) -> tuple[dict[str, np.ndarray], Texts, np.ndarray, np.ndarray, np.ndarray]:
    """The figures of each text; its lines' bounds and which of them fail."""
    t = Texts(texts)
    data, prefix = t.data, t.prefix()
    starts, ends, first = t.words()
    n_words = np.diff(first)
    symbol = _in(data, SYMBOLS)
    inner = (data & 0xC0) == 0x80  # bytes inside a character
    chars = np.concatenate([[0], np.cumsum(~inner)])
    text_bounds = np.append(t.starts, len(data))
    out = {"n_words": n_words, "word_chars": per_text(chars[ends] - chars[starts], first),
           "n_symbols": per_text(symbol, text_bounds)}

    at, owner = window_texts(first, 5)
    run = windows(t.hashes(prefix, starts, ends), 5)[at] if len(at) else np.zeros(0, np.uint64)
    twice = at[repeated(salted(run, owner))]
    cover = np.zeros(len(starts) + 6, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + 5, -1)
    out["n_repeat_words"] = per_text(np.cumsum(cover)[:len(starts)] > 0, first)

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    line_first = np.append(np.searchsorted(starts, line_starts), len(starts))
    words = np.diff(line_first)
    line_text = np.searchsorted(t.starts, line_starts, "right") - 1
    full = np.flatnonzero(words)
    keys = salted(t.hashes(prefix, line_starts[full], line_ends[full]), line_text[full])
    again = np.ones(len(full), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    out["n_dup_lines"] = np.bincount(line_text[full][again], minlength=t.n)

    bounds = np.append(line_starts, len(data))
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    def count(flags: np.ndarray) -> np.ndarray:
        return per_text(flags, bounds)

    capitals, small = count(upper), count(lower)
    bars, marks, stops = count(data == 124), count(symbol), count(_in(data, b".,;:!?") | (data >= 0xE2))
    size = np.maximum(words, 1)
    shouted = np.concatenate([[False], (data[1:] == 33) & (data[:-1] == 33)])
    failed = (
        (marks > 0.3 * size) & (marks >= 2)                           # symbols instead of prose
        | (count(shouted) > 0.3 * size) & (words >= 2)                # exclamation runs
        | (stops == 0) & (words >= 40)                                # long text without any punctuation
        | (bars > 0.2 * size) & (bars >= 2)                           # navigation and tables
        | (capitals > 0.6 * (capitals + small)) & (words >= 5)        # shouting
    ) & (words > 0)
    low = data.tobytes().lower()
    phrase_words = np.zeros(len(words), np.int64)
    for phrase in BOILERPLATE:
        at = low.find(phrase)
        while at >= 0:
            phrase_words[np.searchsorted(line_starts, at, "right") - 1] += len(phrase.split())
            at = low.find(phrase, at + len(phrase))
    failed |= (phrase_words > 0) & ((words <= SHORT_LINE) | (phrase_words >= PHRASE_SHARE * words))
    failed[full[again]] = True
    lost = np.bincount(line_text, weights=words * failed, minlength=t.n).astype(np.int64)
    out["base_failed"] = (n_words < 10) | (100 * out["n_repeat_words"] > 20 * n_words)
    out["kept"] = ~out["base_failed"] & (lost <= max_loss * n_words)
    out |= {"n_lines": np.bincount(line_text[full], minlength=t.n),
            "n_failed_lines": np.bincount(line_text, weights=failed, minlength=t.n).astype(np.int64), "n_failed_words": lost}
    return out, t, line_starts, line_ends, failed


def clean_lines(docs: DataFrame, max_loss: float = 0.6, with_text: bool = True) -> DataFrame:
    """Figures and verdict of each document, and its text without the failing lines.

    A line fails when it is mostly symbols, shouting, table or menu cells,
    short or dense licence text or page furniture, long without punctuation, or a repeat of an
    earlier line.  A document is rejected when it has fewer than ten words,
    when over a fifth of its words lie in repeated five-word runs, or when
    more than ``max_loss`` of its words stood in failing lines.  A null or
    empty text has zero figures and is rejected.  Every input row gives one
    row; other columns of ``docs`` are not read.
    """
    names = [x.split()[0] for x in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches):
            figures, t, line_starts, line_ends, failed = judge(texts, max_loss)
            columns = [batch.column("doc_id"), *(pa.array(figures[x]) for x in names[1:])]
            if with_text:
                keep = np.repeat(~failed, line_ends - line_starts + 1)
                data = t.data[keep].tobytes()
                ends = np.cumsum(per_text(keep, np.append(t.starts, len(t.data))))
                begins = np.concatenate([[0], ends[:-1]])
                columns.append(pa.array([data[a:b].strip(b"\n").decode() for a, b in zip(begins, ends)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names + ["text"] * with_text)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        run, SCHEMA + ", text string" * with_text)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and the verdict of line-first cleaning for every document."""
    return clean_lines(spark.read.parquet(f"{data_dir}/documents.parquet"), with_text=False)
