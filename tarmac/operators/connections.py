"""Same-day connections between an arriving and a departing flight at a shared airport.

A connection pairs an arriving leg ``f`` and a departing leg ``g`` at the same airport on the same
day with ``g.dep_time > f.arr_time``. The number of pairs grows with the product of the two sides,
so the aggregate jobs never build the pairs:

1. each side is pre-aggregated per (keys, clock time, fractional delay); clock times are HHMM
   integers, so a key keeps at most a few thousand groups however many flights it holds;
2. the two aggregated sides are unioned and a running sum over clock time (arrivals sorted after
   departures at equal times, which makes the comparison strict) gives, for every departure group,
   the count and delay sum of the arrivals before it;
3. pair count and the sum of the rounded pair totals follow from those sums.

Rounding each pair total half up is exact in step 3 whenever at least one of the two delays is a
whole number (``round(a + b) = a + round(b)`` for whole ``a``). For pairs in which both delays have
a fraction, the same running window also collects the earlier fractional arrival groups, and each
fractional departure group sums ``round(a + b)`` over that list. With whole-minute delays the list
is always empty; either way the plan reads each input once and never builds the pairs.

Sums for every combination of the two other ends (where the arrivals come from, where the departures go)
follow from the same running sums, kept for each place of origin: per key they are a table of clock times by
origins, and its product with the table of departures gives all combinations at once. A key's groups are read
once, by one task, and are never repeated for each origin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import round_half_up


def _fraction(delay: Column) -> Column:
    """The delay itself when it is not a whole number, else null."""
    return F.when(delay != F.floor(delay), delay)


def leg_groups(legs: DataFrame, keys: list[str], time_col: str, delay_col: str,
               rounded: bool = True, squares: bool = False) -> DataFrame:
    """Pre-aggregate legs to ``keys, t, fd, c, s``: count ``c`` and delay sum ``s`` per clock time
    ``t``; ``fd`` is null for whole-number delays and the delay for fractional ones. With
    ``rounded=False`` pair totals are plain sums and every group is treated as whole. ``squares``
    adds ``s2``, the sum of squared delays, for :func:`pair_moments`."""
    delay = F.col(delay_col)
    fd = _fraction(delay) if rounded else F.lit(None).cast("double")
    sums = [F.count(F.lit(1)).alias("c"), F.sum(delay).alias("s")]
    if squares:
        sums.append(F.sum(delay * delay).alias("s2"))
    return legs.groupBy(*[F.col(k) for k in keys], F.col(time_col).alias("t"), fd.alias("fd")).agg(*sums)


def pair_totals(groups: DataFrame, keys: list[str], out_keys: list[str] | None = None,
                end: str | None = None) -> DataFrame:
    """Count and rounded-total sum of the pairs (arrival group, later departure group) per ``keys``.

    ``groups`` comes from :func:`leg_groups` with ``side`` (1 = arrival, 0 = departure) among its
    grouping columns, so both sides are read and aggregated in one pass; columns other than
    ``keys`` that are needed in ``out_keys`` must be departure attributes. The result has
    ``out_keys`` (default ``keys``) plus ``n_pairs`` and ``total``.

    ``end`` names the column with the other end of each leg. The result then has a row for each two
    different ends that pairs connect over all ``keys``; ``out_keys`` names the arrivals' end and the
    departures' end.
    """
    if end is not None:
        return _totals_by_ends(groups, keys, end, out_keys)
    out_keys = out_keys or keys
    arrival = F.col("side") == 1
    whole = F.col("fd").isNull()
    c, sm, fd = F.col("c"), F.col("s"), F.col("fd")
    measures = groups.select(
        *keys, *[k for k in out_keys if k not in keys], "t", "side", "fd", "c",
        F.when(arrival & whole, c).otherwise(0).alias("wc"),
        F.when(arrival & whole, sm).otherwise(0.0).alias("ws"),
        F.when(arrival & ~whole, c).otherwise(0).alias("fc"),
        F.when(arrival & ~whole, c * round_half_up(fd)).otherwise(0.0).alias("fr"),
        F.when(~arrival, c).otherwise(0).alias("n"),
        F.when(~arrival, F.when(whole, sm).otherwise(c * round_half_up(fd))).otherwise(0.0).alias("r"),
        F.when(~arrival & whole, c).otherwise(0).alias("wn"),
        F.when(~arrival & whole, sm).otherwise(0.0).alias("wsum"),
    )
    w = (
        Window.partitionBy(*keys)
        .orderBy("t", "side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    frac_arrival = F.when(arrival & ~whole, F.struct(fd.alias("v"), c.alias("c")))
    running = measures.select(
        *out_keys, "side", "fd", "n", "r", "wn", "wsum",
        F.sum("wc").over(w).alias("cwc"), F.sum("ws").over(w).alias("cws"),
        F.sum("fc").over(w).alias("cfc"), F.sum("fr").over(w).alias("cfr"),
        F.collect_list(frac_arrival).over(w).alias("fa"),
    ).where(F.col("side") == 0)
    both_fractional = F.when(
        F.col("fd").isNotNull(),
        F.col("n") * F.aggregate("fa", F.lit(0.0),
                                 lambda acc, x: acc + x["c"] * round_half_up(x["v"] + F.col("fd")))
    ).otherwise(F.lit(0.0))
    return (
        running.select(
            *out_keys,
            ((F.col("cwc") + F.col("cfc")) * F.col("n")).alias("n_pairs"),
            (F.col("cws") * F.col("n") + F.col("cwc") * F.col("r")
             + F.col("cfr") * F.col("wn") + F.col("cfc") * F.col("wsum") + both_fractional).alias("total"),
        )
        .groupBy(*out_keys)
        .agg(F.sum("n_pairs").alias("n_pairs"), F.sum("total").alias("total"))
        .where(F.col("n_pairs") > 0)
    )


def _totals_by_ends(groups: DataFrame, keys: list[str], end: str, names: list[str]) -> DataFrame:
    kind = groups.schema[end].dataType.simpleString()
    parts = groups.select(*keys, F.col(end).alias("_end"), "side", "t", "fd", "c", "s").repartition(*keys).sortWithinPartitions(
        *keys).mapInArrow(lambda batches: _sums_by_ends(batches, keys, names),
                          f"`{names[0]}` {kind}, `{names[1]}` {kind}, n_pairs double, total double")
    return parts.groupBy(*names).agg(F.sum("n_pairs").cast("bigint").alias("n_pairs"), F.sum("total").alias("total"))


def _sums_by_ends(batches: Iterator[pa.RecordBatch], keys: list[str], names: list[str]) -> Iterator[pa.RecordBatch]:
    for rows, starts in whole_keys(batches, keys):
        yield from _sums_of_keys(rows, starts, names)


def whole_keys(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of batches sorted by ``keys``, cut so that each key's rows come together, with the place of
    every key's first row."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*rest, batch]).combine_chunks()
        if not rows.num_rows:
            continue
        starts = _key_starts(rows, keys)
        rest = rows.slice(starts[-1]).to_batches()
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts[:-1]
    if rest:
        yield pa.Table.from_batches(rest), np.array([0])


def _key_starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.arange(rows.num_rows) == 0
    for key in keys:
        codes = rows[key].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def _sums_of_keys(rows: pa.Table, starts: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Pairs and totals between different ends, summed over the keys that begin at ``starts``."""
    ends = rows["_end"].combine_chunks().dictionary_encode()
    code = ends.indices.to_numpy()
    side, t, fd, c, s = (rows[name].to_numpy() for name in ("side", "t", "fd", "c", "s"))
    sums = np.zeros((2, len(ends.dictionary), len(ends.dictionary)))
    for a, b in zip(starts, [*starts[1:], rows.num_rows]):
        present, local = np.unique(code[a:b], return_inverse=True)
        sums[:, present[:, None], present] += _sums_of_key(side[a:b] == 1, t[a:b], local, len(present), fd[a:b], c[a:b], s[a:b])
    np.einsum("kii->ki", sums)[:] = 0
    origin, target = np.nonzero(sums[0])
    if len(origin):
        yield pa.RecordBatch.from_arrays([ends.dictionary.take(pa.array(origin)), ends.dictionary.take(pa.array(target)),
                                          *(pa.array(x[origin, target]) for x in sums)], [*names, "n_pairs", "total"])


def _sums_of_key(arrival: np.ndarray, t: np.ndarray, end: np.ndarray, n: int, fd: np.ndarray, c: np.ndarray, s: np.ndarray) -> np.ndarray:
    """Number of pairs and sum of their rounded totals, each by arrivals' end and departures' end."""
    times, leaves = np.unique(t[~arrival], return_inverse=True)
    whole = np.isnan(fd)
    slot = np.searchsorted(times, t[arrival], side="right") * n + end[arrival]
    leaves = leaves * n + end[~arrival]

    def before(values: np.ndarray) -> np.ndarray:
        """Per arrivals' end and departure time: the sum over the arrivals before it."""
        table = np.bincount(slot, values[arrival], (len(times) + 1) * n).reshape(-1, n)
        return table[:-1].cumsum(axis=0).T

    def leaving(values: np.ndarray) -> np.ndarray:
        return np.bincount(leaves, values[~arrival], len(times) * n).reshape(-1, n)

    earlier, later = before(c), leaving(c)
    pairs = earlier @ later
    if whole.all():
        return np.stack([pairs, before(s) @ later + earlier @ leaving(s)])
    rounded = np.where(whole, s, c * np.floor(fd + 0.5))
    total = (before(whole * s) @ later + before(whole * c) @ leaving(rounded)
             + before(~whole * rounded) @ leaving(whole * c) + before(~whole * c) @ leaving(whole * s))
    late = ~arrival & ~whole
    for i in np.flatnonzero(arrival & ~whole):  # both delays have a fraction
        after = late & (t > t[i])
        total[end[i]] += np.bincount(end[after], c[i] * c[after] * np.floor(fd[i] + fd[after] + 0.5), n)
    return np.stack([pairs, total])


def with_side(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Stack separately built arrival and departure groups for :func:`pair_totals`."""
    return arrivals.withColumn("side", F.lit(1)).unionByName(
        departures.withColumn("side", F.lit(0)), allowMissingColumns=True)


def mean_of_totals(totals: DataFrame, by: list[str], count_name: str = "n_itineraries") -> DataFrame:
    """Reduce :func:`pair_totals` output to ``by`` + count + mean rounded total."""
    agg = totals.groupBy(*by).agg(F.sum("n_pairs").alias("_n"), F.sum("total").alias("_t"))
    return agg.select(
        *by,
        F.col("_n").cast("bigint").alias(count_name),
        (F.col("_t") / F.col("_n")).alias("avg_delay"),
    )


def overall_mean(totals: DataFrame) -> DataFrame:
    """One row (always): ``avg_delay`` (null without pairs) and ``n_itineraries`` (0 without)."""
    agg = totals.agg(F.sum("n_pairs").alias("_n"), F.sum("total").alias("_t"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return agg.select(
        F.when(n > 0, F.col("_t") / F.col("_n")).cast("double").alias("avg_delay"),
        n.alias("n_itineraries"),
    )


def pair_moments(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Sums over the connecting pairs and over each leg's pairs, in one row, without building the
    pairs; they give the sampling variance of pair counts and means.

    ``groups`` comes from :func:`leg_groups` with ``squares=True`` and ``side`` (1 = arrival,
    0 = departure) among its grouping columns, so it can share one aggregation of the legs with
    :func:`pair_totals`. It is summed per (keys, clock time, side) to the count ``c`` of legs and
    the sums of the delay ``x1`` and of its square ``x2``. All legs of a group have the same partners -- for a departure the
    arrivals strictly before it (a running sum over clock time, arrivals ordered after departures
    at equal times), for an arrival the departures strictly after it (the key's totals minus the
    running sum) -- with count ``d`` and delay sums ``y1``, ``y2``. With pair totals ``z = x + y``
    (unrounded) the row holds:

    * ``n_pairs`` = sum of ``c d`` over departure groups; ``z1``, ``z2`` = sums of ``z`` and ``z**2``
      over the pairs (``d x1 + c y1`` and ``d x2 + 2 x1 y1 + c y2`` per departure group);
    * ``k0``, ``k1``, ``k2`` over the groups of both sides, such that for any ``R`` the sum over all
      legs of ``(sum of z - R over the leg's pairs)**2`` is ``k0 - 2 R k1 + R**2 k2``; ``k2`` alone
      is the sum of squared partner counts.
    """
    per_time = groups.groupBy(*keys, F.col("t").alias("_t"), "side").agg(
        F.sum("c").cast("double").alias("c"), F.sum("s").alias("x1"), F.sum("s2").alias("x2"))
    arrival = F.col("side") == 1
    upto = Window.partitionBy(*keys).orderBy("_t", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)

    def running(side: Column, col: str, w: Window) -> Column:
        return F.sum(F.when(side, F.col(col)).otherwise(F.lit(0.0))).over(w)

    partners = {
        name: F.when(arrival, running(~arrival, col, whole) - running(~arrival, col, upto))
               .otherwise(running(arrival, col, upto))
        for name, col in (("d", "c"), ("y1", "x1"), ("y2", "x2"))
    }
    g = per_time.select("side", "c", "x1", "x2", *[v.alias(k) for k, v in partners.items()])
    c, x1, x2, d, y1, y2 = (F.col(n) for n in ("c", "x1", "x2", "d", "y1", "y2"))
    departure = F.col("side") == 0
    return g.agg(
        F.sum(F.when(departure, c * d)).alias("n_pairs"),
        F.sum(F.when(departure, d * x1 + c * y1)).alias("z1"),
        F.sum(F.when(departure, d * x2 + 2 * x1 * y1 + c * y2)).alias("z2"),
        F.sum(d * d * x2 + 2 * d * y1 * x1 + c * y1 * y1).alias("k0"),
        F.sum(d * d * x1 + d * y1 * c).alias("k1"),
        F.sum(c * d * d).alias("k2"),
    )
