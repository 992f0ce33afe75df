"""Approximate answers: distinct counts (HyperLogLog++), frequent tokens (frequent-items
sketch), delay quantiles (Greenwald-Khanna) and a sampled two-leg mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.connections import leg_groups, overall_mean, pair_moments, pair_totals
from tarmac.operators.filters import completed, require
from tarmac.operators.sketches import frequent_items
from tarmac.operators.tokens import tokenize
from tarmac.plans.two_leg import PAIR_KEYS, leg_rows, qualifying
from tarmac.session import checkpoint_root
from tarmac.sources.tables import CORPUS_LINES, ONTIME, read_table


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++ with relative standard deviation
    ``rsd``) and the exact number of token occurrences, in one aggregation without a shuffle of
    the tokens."""
    words = tokenize(read_table(spark, data_dir, CORPUS_LINES), "line")
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_distinct"),
                     F.count(F.lit(1)).alias("n_tokens"))


APPROX_TOP_WORDS_SQL = """
WITH t AS (
  SELECT unnest(list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+'), lambda t: t <> '')) AS word
  FROM corpus_lines),
c AS (SELECT word, count(*) AS n FROM t GROUP BY word)
SELECT word, CAST(n AS DOUBLE) AS est_count FROM c WHERE n >= 0.001 * (SELECT count(*) FROM t)
"""


def approx_top_words(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``min_share`` of all token occurrences, found with a
    bounded-memory sketch and recounted exactly for its candidates."""
    words = tokenize(read_table(spark, data_dir, CORPUS_LINES), "line")
    top = frequent_items(words, "word", min_share)
    return top.select(F.col("item").alias("word"), F.col("count").cast("double").alias("est_count"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile delay per carrier from a quantile sketch (rank error at
    most ``1 / accuracy`` of the carrier's flights); flight counts are exact."""
    df = (read_table(spark, data_dir, ONTIME).transform(require, ["carrier", "arr_delay_minutes"])
          .transform(completed))
    q = F.percentile_approx("arr_delay_minutes", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("carrier").agg(F.count(F.lit(1)).alias("n_flights"), q.alias("q")).select(
        "carrier", "n_flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


APPROX_DISTINCT_ROUTES_SQL = """
SELECT carrier, year, CAST(count(DISTINCT (origin, dest)) AS DOUBLE) AS approx_routes, count(*) AS n_flights
FROM ontime
WHERE carrier IS NOT NULL AND year IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY carrier, year
"""


def approx_distinct_routes(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (origin, dest) routes per carrier and year, exact flight counts."""
    df = read_table(spark, data_dir, ONTIME).transform(require, ["carrier", "year", "origin", "dest"])
    return df.groupBy("carrier", "year").agg(
        F.approx_count_distinct(F.struct("origin", "dest"), rsd).cast("double").alias("approx_routes"),
        F.count(F.lit(1)).alias("n_flights"))


def two_leg_avg_delay_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.3,
                               seed: int = 7) -> DataFrame:
    """Estimate the ORD -> X -> JFK two-leg mean delay from a Bernoulli sample of each leg set,
    with standard errors.

    Each first and second leg is kept independently with probability ``p = fraction``, so every
    pair survives with probability ``p**2``: the sampled pairs' mean estimates the mean and their
    count divided by ``p**2`` estimates the number of pairs. The sample is paired with the same
    running-sum plan as the exact job.

    Two pairs that share a leg survive together with probability ``p**3``, so for weights ``w`` on
    the pairs ``Var(sum of sampled w) = (p**2 - p**4) * sum w**2 + (p**3 - p**4) * sum w w'`` over
    ordered pairs of pairs sharing a leg. Both population sums are estimated without bias by the
    sample's sums divided by ``p**2`` and ``p**3`` (:func:`pair_moments` gives them without
    building pairs). ``w = 1`` gives the count's standard error; ``w = z - mean`` gives the mean's
    (delta method, pair totals taken unrounded; null below two sampled pairs). Both are 0 with
    ``fraction`` 1.
    """
    legs = leg_rows(qualifying(read_table(spark, data_dir, ONTIME))).sample(fraction=fraction, seed=seed)
    # The sampled legs, grouped per (day, hub, clock time): small, and written once to the shared
    # checkpoint folder so that both sums below read one scan of the table and the same sample.
    checkpoint_root(spark)
    groups = leg_groups(legs, PAIR_KEYS + ["side"], "t", "delay", squares=True).checkpoint(eager=True)
    # A union and one aggregation put the two one-row results side by side.
    sides = overall_mean(pair_totals(groups, PAIR_KEYS)).unionByName(
        pair_moments(groups, PAIR_KEYS), allowMissingColumns=True)
    both = sides.agg(*[F.first(c, ignorenulls=True).alias(c)
                       for c in ("avg_delay", "n_itineraries", "n_pairs", "z1", "z2", "k0", "k1", "k2")])
    p2, p3, p4 = fraction ** 2, fraction ** 3, fraction ** 4
    n, z1, z2, k0, k1, k2 = (F.col(c) for c in ("n_pairs", "z1", "z2", "k0", "k1", "k2"))
    has_pairs = F.coalesce(n, F.lit(0.0)) > 0
    r = F.when(has_pairs, z1 / n)
    w2 = z2 - 2 * r * z1 + r * r * n
    shared = k0 - 2 * r * k1 + r * r * k2 - 2 * w2
    var_total = ((p2 - p4) * w2 / p2 + (p3 - p4) * shared / p3) / p4
    var_count = ((p2 - p4) * n / p2 + (p3 - p4) * (k2 - 2 * n) / p3) / p4
    n_hat = n / F.lit(p2)
    return both.select(
        F.col("avg_delay"),
        F.when(n >= 2, F.sqrt(F.greatest(var_total, F.lit(0.0))) / n_hat).alias("avg_delay_stderr"),
        (F.col("n_itineraries") / F.lit(p2)).alias("est_n_itineraries"),
        F.when(has_pairs, F.sqrt(F.greatest(var_count, F.lit(0.0)))).alias("est_n_itineraries_stderr"),
        F.col("n_itineraries").alias("n_sampled_pairs"),
        F.lit(fraction).alias("sample_fraction"))
