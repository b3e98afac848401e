"""Quality rules combined by weak supervision.

Each rule votes for (+) or against (-) a text or abstains (0).  The votes of all
documents are counted by pattern; expectation maximisation over these counts
estimates how often good and bad texts draw each vote, and so how far each rule
can be trusted.  Texts that fail the base rules take part as known bad ones.  A text
stays when its votes make it more likely good than bad, so one rule that misfires
does not remove it.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from sensorium.llm.scan import cut_lineage, scan_texts
from sensorium.session import ship_package

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + CAPITALS.lower()
WINDOW = 8

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclaims",
              "n_capitals", "n_letters", "n_echoes")


def repeated_words(words: list[bytes]) -> int:
    """Words inside 8-word windows that occur twice or more, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice).astype(np.int64)
    covered = np.cumsum(np.concatenate([starts, np.zeros(WINDOW, np.int64)]))
    covered[WINDOW:] -= covered[:-WINDOW].copy()
    return int((covered[:len(words)] > 0).sum())


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The values named in ``STATISTICS`` for a UTF-8 text; words are parted by ASCII white space."""
    words = text.split()
    lines = text.split(b"\n")
    filled = [line for line in lines if line.strip()]
    without = lambda chars: len(text) - len(text.translate(None, chars))
    continuation = sum(map(len, words)) - len(b"".join(words).decode("utf-8", "replace")) if not text.isascii() else 0
    return (len(words), sum(map(len, words)) - continuation, without(SYMBOLS), len(filled) - len(set(filled)),
            repeated_words(words), len(filled), without(b"!"), without(CAPITALS), without(LETTERS), sum(map(eq, words, words[1:])))


def votes(statistics: tuple[int, ...]) -> str:
    """One character for each rule: symbols, marks, capitals, repeated words, repeated lines, length of words.

    Words count as repeated in longer passages or, like an echo, right after themselves.
    """
    words, chars, symbols, dup_lines, repeats, lines, exclaims, capitals, letters, echoes = statistics
    if not words:
        return "000000"
    share = lambda part, whole, good, bad: "-" if part > bad * whole else "+" if part <= good * whole else "0"
    return "".join((
        share(symbols, words, -1, 0.2),
        share(symbols + exclaims, words, 0.05, 0.3),
        share(capitals, letters, -1, 0.5),
        "-" if max(repeats, echoes) > 0.3 * words else "0" if repeats else "+",
        share(dup_lines, lines, -1, 0.5),
        "+" if 2 * words <= chars <= 12 * words else "-",
    ))


def fit_votes(counts: dict[str, int], known_bad: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability that a text is good, for each pattern of votes.

    Expectation maximisation for two classes whose rules vote independently,
    starting from the balance of votes.  ``counts`` are texts by pattern,
    ``known_bad`` further ones that stay in the bad class.  Until enough texts tell
    otherwise, a rule is taken to object to every third bad text and to hardly any
    good one, and neither class to be very rare.  Patterns are few however many
    texts there are: three votes to the power of the number of rules.
    """
    patterns = sorted(counts.keys() | known_bad.keys())
    if not patterns:
        return {}
    seen = np.array([[["-0+".index(v) == k for k in range(3)] for v in p] for p in patterns], float)
    weight, bad = (np.array([c.get(p, 0) for p in patterns], float) for c in (counts, known_bad))
    balance = seen[:, :, 2].sum(1) - 3 * seen[:, :, 0].sum(1)  # a rule that objects is rarer, and tells more
    good = 1 / (1 + np.exp(-2.0 * balance))
    usual = np.einsum("p,prk->rk", weight + bad, seen)[:, 1:] + 0.1
    total = weight.sum() + bad.sum()
    usual /= usual.sum(1, keepdims=True)  # votes of a rule that does not object
    for _ in range(rounds):
        logs = []
        for part, objection in ((good * weight, 0.01), ((1 - good) * weight + bad, 0.5)):
            mass = np.einsum("p,prk->rk", part, seen) + np.insert(usual, 0, objection, axis=1)
            rates = np.log(mass / mass.sum(1, keepdims=True))
            logs.append(np.einsum("prk,rk->p", seen, rates) + np.log(part.sum() + 0.05 * total))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return dict(zip(patterns, good.tolist()))


def base_failed(n_words, n_repeat_words):
    """Too short, or mostly repeated; takes numbers or columns."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def quality_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the values named in ``STATISTICS`` and ``votes`` for each row; null texts count as empty."""
    def scanner():
        def scan(text: bytes) -> tuple:
            statistics = text_statistics(text)
            return *statistics, votes(statistics)
        return scan

    return scan_texts(docs, scanner, ", ".join(f"{name} BIGINT" for name in STATISTICS) + ", votes STRING")


def vote_model(statistics: DataFrame) -> dict[str, float]:
    """Fits the votes of all documents; those that fail the base rules are known to be bad."""
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words")).alias("failed")
    counts = statistics.groupBy("votes", failed).agg(F.count("*").alias("n")).collect()
    return fit_votes(*({r["votes"]: r["n"] for r in counts if r["failed"] == bad} for bad in (False, True)))


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``quality_statistics`` with ``base_failed``, ``p_good`` and ``kept``.

    Texts are kept that pass the base rules and whose ``p_good`` is at least ``least``.
    One row per input row; empty tables give empty results; other columns are
    ignored.
    """
    rows = cut_lineage(quality_statistics(docs))
    model = docs.sparkSession.createDataFrame(list(vote_model(rows).items()), "votes STRING, p_good DOUBLE")
    return (rows.join(F.broadcast(model), "votes", "left")  # at most one row for each pattern of votes
            .withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least)))


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns.

    Texts are read twice, once to count votes and once to filter, so no text is
    shuffled.
    """
    model = vote_model(quality_statistics(docs))
    ship_package(docs.sparkSession)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = []
            for text in batch.column(at).cast(pa.binary()).to_pylist():
                statistics = text_statistics(text or b"")
                failed = base_failed(statistics[0], statistics[4])
                mask.append(not failed and model[votes(statistics)] >= least)
            yield batch.filter(pa.array(mask, pa.bool_()))

    return docs.mapInArrow(run, StructType([StructField(f.name, f.dataType) for f in docs.schema]))
