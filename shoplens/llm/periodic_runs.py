"""Stretches of text that repeat a phrase over and over, and the text without the repeats.

Texts are compressed by recursive pairing: in every round the most frequent pairs
of neighbouring symbols are replaced by nonterminals, until each text is one
symbol. Whatever a run is, there is a nonterminal whose text holds it whole and
whose two halves meet inside it. So it is enough to look at that boundary, once for
each nonterminal; its runs are then carried over to every place where it stands.
Pieces cut off by the end of a nonterminal lie inside the whole run found further
up and are merged into it.

Texts are compressed some hundred thousand words at a time, so phrases that
many texts share are looked at once. How texts are grouped changes no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import ship_library

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words compressed together; a longer text is compressed on its own.
WORDS_AT_ONCE = 300_000
#: Neighbours compared for all periods at once, before single periods are followed.
PROBES = 6
RUNS = "array<struct<start:long,length:long,period:long>>"


def _chosen(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pairs to replace: those that outweigh both neighbours; in a stretch of equal pairs every other one.

    ``codes`` is -1 where two texts meet.
    """
    codes, weights = np.concatenate(([-1], codes, [-1])), np.concatenate(([-1], weights, [-1]))
    at = np.arange(len(codes))
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    even = (at - np.maximum.accumulate(np.where(new, at, 0))) % 2 == 0
    left = np.where(new[1:-1], weights[1:-1] > weights[:-2], even[1:-1])
    return np.flatnonzero((codes[1:-1] >= 0) & left & (weights[1:-1] >= weights[2:]))


def _pairings(words: np.ndarray, owners: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rounds of replacements: the nonterminal of each, and the start, middle and end of its text."""
    symbols, starts, ends, known = words, np.arange(len(words)), np.arange(len(words)) + 1, int(words.max(initial=0)) + 1
    while True:
        joint = owners[1:] == owners[:-1]
        if not joint.any():
            return
        pairs, kind, times = np.unique((symbols[:-1] * known + symbols[1:])[joint], return_inverse=True, return_counts=True)
        # the more frequent pair goes first; frequencies within a factor of two are in an order by hash, which keeps rounds few
        mixed = ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)).astype(np.int64)
        weight = (np.log2(times).astype(np.int64) << 41) | mixed
        codes, weights = np.full(len(joint), -1), np.full(len(joint), -1)
        codes[joint], weights[joint] = kind, weight[kind]
        first = _chosen(codes, weights)
        yield codes[first], starts[first], starts[first + 1], ends[first + 1]
        symbols = symbols.copy()
        symbols[first] = known + codes[first]
        ends = ends.copy()
        ends[first] = ends[first + 1]
        stay = np.ones(len(symbols), bool)
        stay[first + 1] = False
        symbols, starts, ends, owners, known = symbols[stay], starts[stay], ends[stay], owners[stay], known + len(pairs)


def _followed(words: np.ndarray, at: int, period: int, start: int, end: int) -> tuple[int, int]:
    """The stretch around word ``at`` where words a ``period`` apart are equal, inside [start, end), as a run's bounds."""
    low, high, step = at, at + 1, 32
    while high + period < end:
        stop = min(high + step, end - period)
        other = np.flatnonzero(words[high:stop] != words[high + period : stop + period])
        if len(other):
            high += int(other[0])
            break
        high, step = stop, step * 4
    step = 32
    while low > start:
        stop = max(low - step, start)
        other = np.flatnonzero(words[stop:low] != words[stop + period : low + period])
        if len(other):
            low = stop + int(other[-1]) + 1
            break
        low, step = stop, step * 4
    return low, high + period


def _crossing(words: np.ndarray, starts: np.ndarray, middles: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(nonterminal, start, end, period) of the runs that lie in [start, end) and across ``middle``.

    Such a run has a whole period right of the middle or else two left of it, so
    equal words one period apart stand at the middle or one period before it.
    """
    rules, periods, places = [], [], []
    for room, right in ((ends - middles, True), (middles - starts, False)):
        most = np.minimum((ends - starts) // LEAST_PERIODS, room)
        rule = np.repeat(np.arange(len(starts)), most)
        period = np.arange(len(rule)) - np.repeat(np.cumsum(most) - most, most) + 1
        place = middles[rule] - (1 if right else period)
        same = np.flatnonzero(words[place] == words[place + period])
        rules.append(rule[same]), periods.append(period[same]), places.append(place[same])
    rule, period, place = map(np.concatenate, (rules, periods, places))
    stretch = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
    onward = backward = np.ones(len(rule), bool)
    for k in range(1, PROBES + 1):  # at least half of the stretch lies on one side
        due = stretch // 2 >= k
        ahead, behind = np.minimum(place + k, ends[rule] - 1 - period), np.maximum(place - k, starts[rule])
        onward = onward & (~due | (ahead == place + k) & (words[ahead] == words[ahead + period]))
        backward = backward & (~due | (behind == place - k) & (words[behind] == words[behind + period]))
        keep = onward | backward
        rule, period, place, stretch, onward, backward = (x[keep] for x in (rule, period, place, stretch, onward, backward))
    found, runs, current = [], [], -1
    order = np.lexsort((period, rule))
    for r, q, at in zip(rule[order].tolist(), period[order].tolist(), place[order].tolist(), strict=True):
        if r != current:
            runs, current = [], r
        if any(q % p == 0 and a <= at < b - q for a, b, p in runs):
            continue  # a multiple of a smaller period
        a, b = _followed(words, at, q, int(starts[r]), int(ends[r]))
        if b - a >= max(LEAST_WORDS, LEAST_PERIODS * q):
            runs.append((a, b, q))
            found.append((r, a, b, q))
    return found


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of start, end and period of all runs in texts of so many words that stand one after another in ``words``."""
    found = [np.zeros((0, 3), np.int64)]
    for kinds, starts, middles, ends in _pairings(words, np.repeat(np.arange(len(lengths)), lengths)):
        large = ends - starts >= LEAST_WORDS
        _, one, rule = np.unique(kinds[large], return_index=True, return_inverse=True)
        starts, middles, ends = starts[large], middles[large], ends[large]
        runs = np.array(_crossing(words, starts[one], middles[one], ends[one]), np.int64).reshape(-1, 4)
        if len(runs):
            places = np.argsort(rule, kind="stable")
            first, times = np.searchsorted(rule[places], runs[:, 0]), np.bincount(rule)[runs[:, 0]]
            which = np.repeat(np.arange(len(runs)), times)
            place = places[np.repeat(first - (np.cumsum(times) - times), times) + np.arange(len(which))]
            shift = starts[place] - starts[one][runs[which, 0]]
            found.append(np.column_stack((runs[which, 1] + shift, runs[which, 2] + shift, runs[which, 3])))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 2] * (len(words) + 1) + runs[:, 1]
    whole = np.ones(len(runs), bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    runs = runs[whole]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, given as words, and its words without the repeats."""
    number = defaultdict(count().__next__)
    lengths = np.array([len(t) for t in texts], np.int64)
    words = np.fromiter((number[w] for t in texts for w in t), np.int64, int(lengths.sum()))
    runs, begins = find_runs(words, lengths), np.cumsum(lengths) - lengths
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    offsets = np.searchsorted(runs[:, 0], np.append(begins, len(words)))
    rest = [
        b" ".join([texts[i][k] for k in np.flatnonzero(kept[begins[i] : begins[i] + lengths[i]])] if offsets[i] < offsets[i + 1] else texts[i])
        for i in range(len(texts))]
    own = runs[:, 0] - np.repeat(begins, np.diff(offsets))
    records = pa.StructArray.from_arrays([pa.array(own), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), records), pa.array(rest, pa.binary()).cast(pa.string())


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The runs of every text and the text with each run cut down to its first period.

    A run is a stretch of at least six words and four periods that continues with
    its smallest period no further on either side. Words stand between ASCII white
    space and are numbered from 0. Returns the id, ``runs`` (start, length, period;
    by start, then period) and ``collapsed``, the words that are left, joined by one
    space. Null, empty and blank texts have no runs and an empty ``collapsed``.
    Every row counts for itself, repeated ones too.
    """
    ship_library(documents.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, held, first = [], 0, 0
            for i, text in enumerate(batch.column("text"), 1):
                texts.append((text.as_py() or "").encode("utf-8", "surrogatepass").split())
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE or i == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(first, i - first), *_collapsed(texts)], ["id", "runs", "collapsed"])
                    texts, held, first = [], 0, i

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        collapse, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_column)


def strongest(runs: Column) -> Column:
    """The run that repeats its phrase most often; of equals the one that starts first, then that of the smaller period."""

    def order(a: Column, b: Column) -> Column:
        ahead = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(ahead != 0, -F.signum(ahead)).when(
            a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of runs, the strongest one and digests of all runs and of the collapsed text, for each document."""
    found = collapse_runs(documents).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
