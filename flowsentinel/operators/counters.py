"""The expiring event counter behind the repeated-failure and sensitive-operation rules.

For each key, taking events in ``(event_time, flow_id)`` order, with window
length ``W`` seconds and threshold ``N``:

1. if no window is open, or ``t >= start + W``, a window opens at ``t`` with count 0;
2. the count rises by one and the event is a burst when ``count >= N``;
3. after a burst the window closes (``reset=True``) or stays open (``reset=False``).

A window starts at a key's first event and is never extended, so it is neither
a clock-aligned, a sliding nor a session window; no built-in expresses it.
Spark sorts the events by key and time into ranges, so a key with very many events
is spread over several tasks. Each range first tells how it would leave its last
key's window for every event at which a window may open first: every event points
to where the next window would open, and these pointers are doubled until they
reach the end. With that the state before each range follows, and all ranges are
folded at once. The fold streams through the sorted Arrow batches, carrying one
key's state from batch to batch. Within a batch, the windows of a key with a fixed window and threshold form a chain
(the next window opens at the ``N``-th event or the first event at or after
``start + W``, whichever comes first); where windows can be long (no reset,
or a high threshold) the fold steps from window to window with a binary
search and fills each window's counts as one vector.

A later run can go on from where an earlier one stopped: ``open_windows`` holds,
for each key, the start and count of the window that its earlier events left open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentinel.session import cut_lineage

_NO_LIMIT = np.iinfo(np.int64).max
_CLOSED = (False, 0, 0, 0)  # a counter's state: is a window open, its start, count and length
#: Events of a range for which it tells how it would be left; a later first window is followed by a job of its own.
_ENTRIES = 1000


def _read(b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Times, window lengths, thresholds and, for rows that are no events, the counts of windows left open."""
    w = b["_w"].to_numpy(dtype=np.float64, na_value=np.nan)
    w_us = np.full(len(b), _NO_LIMIT, dtype=np.int64)
    w_us[~np.isnan(w)] = np.round(w[~np.isnan(w)] * 1_000_000).astype(np.int64)
    lim, left_open = (b[c].to_numpy(dtype=np.float64, na_value=np.nan) for c in ("_n", "_open"))
    return b["_t"].to_numpy(dtype=np.int64), w_us, lim, left_open


def next_windows(t: np.ndarray, w_us: np.ndarray, lim: np.ndarray, reset: bool, opener_sets_window: bool):
    """For a window opening at each of one key's events: where the next opens, and whether it stays open until then."""
    n, every = len(t), np.arange(len(t))
    late, burst = np.full(n, n), np.full(n, n)

    def first(places: np.ndarray, k: np.ndarray) -> np.ndarray:
        return np.where(k < len(places), places[np.minimum(k, len(places) - 1)], n)

    for length in np.unique(w_us[w_us != _NO_LIMIT]):
        at = np.flatnonzero(w_us == length)
        if opener_sets_window:
            late[at] = np.maximum(np.searchsorted(t, t[at] + length), at + 1)
        else:
            k = np.maximum(np.searchsorted(t[at], t + length), np.searchsorted(at, every, "right"))
            late = np.minimum(late, first(at, k))
    for least in np.unique(lim[~np.isnan(lim)]):
        at = np.flatnonzero(lim == least)
        burst = np.minimum(burst, first(at, np.searchsorted(at, every + max(int(np.ceil(least)), 1) - 1)))
    closed = (burst < late) & reset
    return np.where(closed, burst + 1, late), ~closed


def _enter(state: tuple, t, w_us, lim, reset: bool, opener_sets_window: bool) -> tuple[int, tuple]:
    """The first event that opens a window after ``state``, and the state before it."""
    is_open, start, count, length = state
    for i in range(len(t)):
        if not is_open or t[i] - start >= (length if opener_sets_window else w_us[i]):
            return i, _CLOSED
        count += 1
        is_open = not (reset and count >= lim[i])
    return len(t), (is_open, start, count, length) if is_open else _CLOSED


def _leave(reset: bool, key_names: list[str], opener_sets_window: bool, before: tuple[int, tuple] | None = None):
    """Per range, its first and last key and how it leaves the last one's window.

    A range of one key alone gives ``exits`` for each event at which its first window may
    open. ``before`` names a single range and the state before it, which settles its exit.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        if before and before[0] != part:
            return
        first = last = None
        held: list[tuple] = []  # the last key's rows
        for b in batches:
            if not len(b):
                continue
            keys = list(zip(*[b[k].tolist() for k in key_names]))
            a = len(b)
            while a and keys[a - 1] == keys[-1]:
                a -= 1
            first = first or repr(keys[0])
            if a or repr(keys[-1]) != last:
                held = []
            last = repr(keys[-1])
            held.append(tuple(x[a:] for x in _read(b)))
        if last is None:
            return
        t, w_us, lim, left_open = (np.concatenate(x) for x in zip(*held))
        state = before[1] if before else None
        if not np.isnan(left_open[0]):
            state = (True, int(t[0]), int(left_open[0]), int(w_us[0]))
            t, w_us, lim = t[1:], w_us[1:], lim[1:]
        elif first != last:
            state = _CLOSED
        n = len(t)
        following, stays = next_windows(t, w_us, lim, reset, opener_sets_window)
        jump = np.where(following < n, following, np.arange(n))
        while (jump[jump] != jump).any():
            jump = jump[jump]

        def exit_of(entry: int) -> list[int]:
            q = jump[entry]
            return [int(stays[q]), int(t[q]), n - int(q), int(w_us[q])]

        if state is not None:
            entry, end = _enter(state, t, w_us, lim, reset, opener_sets_window)
            exits, heads = [exit_of(entry) if entry < n else [int(end[0]), *end[1:]]], []
        else:
            # with a threshold for every event, a window opens soon
            soon = int(np.nanmax(lim)) + 1 if reset and n and not np.isnan(lim).any() else n
            some = range(min(n, soon, _ENTRIES))
            exits = [exit_of(i) for i in some]
            heads = [[int(t[i]), int(w_us[i]), -1 if np.isnan(lim[i]) else int(np.ceil(lim[i]))] for i in some]
        yield pd.DataFrame({"part": [part], "first": [first], "last": [last], "n": [n], "exits": [exits], "heads": [heads]})

    return run


def _states_before(ordered: DataFrame, key_cols: list[str], reset: bool, opener_sets_window: bool) -> dict[int, tuple]:
    """The state before each range that goes on with the key of the one before; at most one entry a range."""
    rows = ordered.select(*key_cols, "_t", "_w", "_n", "_open")
    schema = "part int, first string, last string, n bigint, exits array<array<bigint>>, heads array<array<bigint>>"
    found, key, state = {}, None, _CLOSED
    for r in sorted(rows.mapInPandas(_leave(reset, key_cols, opener_sets_window), schema).collect()):
        goes_on = r.first == key
        if goes_on:
            found[r.part] = state
        if r.heads:
            t, w_us, lim = np.array(r.heads, np.int64).T
            lim = np.where(lim < 0, np.nan, lim)
            entry, end = _enter(state, t, w_us, lim, reset, opener_sets_window) if goes_on else (0, _CLOSED)
            if entry < len(r.exits):
                left = r.exits[entry]
            elif r.n == len(r.exits):
                left = end
            else:
                left = rows.mapInPandas(_leave(reset, key_cols, opener_sets_window, (r.part, state)), schema).first().exits[0]
        else:
            left = r.exits[0]
        key, state = r.last, (bool(left[0]), *left[1:])
    return found


def _fold(reset: bool, key_names: list[str], opener_sets_window: bool, before: dict[int, tuple]):
    def one_window(t, w_us, lim, i, z, start, count, out_start, out_count, out_burst):
        """Fill the window that holds events ``i..`` (at most to ``z``); return (next index, open, count)."""
        by_time = z if w_us == _NO_LIMIT else i + int(np.searchsorted(t[i:z], start + w_us, side="left"))
        by_time = max(by_time, i + 1)  # a window holds the event that opens it, however short it is
        end = by_time
        if lim == lim and reset:
            end = min(by_time, i + max(int(np.ceil(lim)) - count, 1))
        k = end - i
        out_start[i:end] = start
        counts = np.arange(count + 1, count + k + 1, dtype=np.int32)
        out_count[i:end] = counts
        if lim == lim:
            out_burst[i:end] = counts >= lim
        closed_by_burst = reset and k > 0 and bool(out_burst[end - 1])
        still_open = end == z and not closed_by_burst
        return end, still_open, count + k

    def segment(t, w_us, lim, a, z, state, out_start, out_count, out_burst):
        """Fold one key's events ``a..z`` with fixed window and threshold; return the state after them."""
        is_open, start, count, _ = state
        i = a
        if is_open and z > a and t[a] - start < w_us:
            i, is_open, count = one_window(t, w_us, lim, a, z, start, count, out_start, out_count, out_burst)
            if i == z:
                return is_open, start, count, w_us
        while i < z:
            start = t[i]
            i, is_open, count = one_window(t, w_us, lim, i, z, start, 0, out_start, out_count, out_burst)
        return is_open, start, count, w_us

    def rows(t, w_us, lim, a, z, state, out_start, out_count, out_burst):
        """Fold event by event, for segments whose window or threshold changes from row to row."""
        is_open, start, count, length = state
        for i in range(a, z):
            if not is_open or t[i] - start >= (length if opener_sets_window else w_us[i]):
                is_open, start, count, length = True, t[i], 0, w_us[i]
            count += 1
            out_start[i] = start
            out_count[i] = count
            if lim[i] == lim[i] and count >= lim[i]:
                out_burst[i] = True
                if reset:
                    is_open = False
        return is_open, start, count, length

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key = None
        state = before.get(TaskContext.get().partitionId())
        for b in batches:
            n = len(b)
            if n == 0:
                continue
            t, w_us, lim, left_open = _read(b)
            is_event = np.isnan(left_open)
            keys = list(zip(*[b[k].tolist() for k in key_names]))
            if carry_key is None and state:
                carry_key = keys[0]
            out_start = np.empty(n, dtype=np.int64)
            out_count = np.empty(n, dtype=np.int32)
            out_burst = np.zeros(n, dtype=bool)
            a = 0
            while a < n:
                z = a + 1
                while z < n and keys[z] == keys[a]:
                    z += 1
                if keys[a] != carry_key:
                    state = _CLOSED
                carry_key = keys[a]
                if not is_event[a]:  # sorted before the key's events
                    state = (True, int(t[a]), int(left_open[a]), int(w_us[a]))
                    a += 1
                    if a == z:
                        continue
                fixed = bool(np.all(w_us[a:z] == w_us[a])) and (
                    bool(np.all(lim[a:z] == lim[a])) or bool(np.all(np.isnan(lim[a:z])))
                )
                if fixed and not (opener_sets_window and state[0] and state[3] != w_us[a]):
                    state = segment(t, int(w_us[a]), float(lim[a]), a, z, state, out_start, out_count, out_burst)
                else:
                    state = rows(t, w_us, lim, a, z, state, out_start, out_count, out_burst)
                a = z
            res = b.drop(columns=["_w", "_n", "_open"])
            res["_start"] = out_start
            res["_count"] = out_count
            res["_burst"] = out_burst
            yield res[is_event]

    return run


def expiring_counter(
    events: DataFrame,
    key_cols: list[str],
    window_col: str,
    threshold_col: str,
    reset: bool = True,
    time_col: str = "event_time",
    tie_cols: tuple[str, ...] = ("flow_id",),
    open_windows: DataFrame | None = None,
    opener_sets_window: bool = False,
) -> DataFrame:
    """Add ``window_start``, ``count`` and ``burst`` to each event.

    ``events`` holds one row per counted event; ``window_col`` (seconds) and
    ``threshold_col`` may differ per row, so rule edits apply to the events
    they cover. A null window never expires and a null threshold never bursts.
    With ``opener_sets_window`` a window keeps the length given by the event that opened it.
    ``open_windows`` has the key columns, ``window_start`` and ``count``, at most one
    row per key, from events earlier than all of ``events``.
    """
    keep = [c for c in events.columns if c not in (window_col, threshold_col)]
    carried = [c for c in keep if c != time_col]  # times travel as whole microseconds
    prepared = events.select(
        *carried,
        F.unix_micros(F.col(time_col)).alias("_t"),
        F.col(window_col).cast("double").alias("_w"),
        F.col(threshold_col).cast("double").alias("_n"),
        F.lit(None).cast("double").alias("_open"),
    )
    out_fields = [f for f in prepared.schema.fields if f.name not in ("_w", "_n", "_open")]
    if open_windows is not None:
        before = open_windows.select(
            *key_cols, F.unix_micros("window_start").alias("_t"), F.col("count").cast("double").alias("_open")
        )
        prepared = prepared.unionByName(before, allowMissingColumns=True)
    schema = T.StructType(
        out_fields
        + [
            T.StructField("_start", T.LongType()),
            T.StructField("_count", T.IntegerType()),
            T.StructField("_burst", T.BooleanType()),
        ]
    )
    order = [*key_cols, F.col("_open").isNull(), "_t", *tie_cols]
    ordered = cut_lineage(events.sparkSession, prepared.repartitionByRange(*order).sortWithinPartitions(*order))
    before = _states_before(ordered, key_cols, reset, opener_sets_window)
    folded = ordered.mapInPandas(_fold(reset, key_cols, opener_sets_window, before), schema)
    return folded.select(
        *(F.timestamp_micros("_t").alias(c) if c == time_col else c for c in keep),
        F.timestamp_micros("_start").alias("window_start"),
        F.col("_count").alias("count"),
        F.col("_burst").alias("burst"),
    )
