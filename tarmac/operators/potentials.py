"""Offsets between the nodes of a graph, from the differences that its edges state.

Edges compete: the strongest one that joins two parts not yet joined is kept (a maximum spanning
forest), and offsets add up along the kept edges. Each round, every part takes its strongest edge to
another part, so the number of parts at least halves. All steps are joins and aggregations over one row
for each node or edge; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import kept


def wrapped(minutes: Column, period: int = 1440) -> Column:
    """``minutes`` on a clock of ``period``, from ``-period / 2 + 1`` to ``period / 2``."""
    half = period // 2
    return (F.pmod(minutes + (half - 1), F.lit(period)) - (half - 1)).cast("int")


def _rooted(choice: DataFrame) -> DataFrame:
    """``comp, root, lead``: follows every part's choice up to a part that is its own root. Two parts that
    chose each other are the only cycles; the smaller one becomes the root."""
    other = choice.select(F.col("comp").alias("parent"), F.col("parent").alias("back"))
    own = (F.col("back") == F.col("comp")) & (F.col("comp") < F.col("parent"))
    up = kept(choice.join(other, "parent").select(
        "comp", F.when(own, F.col("comp")).otherwise(F.col("parent")).alias("root"),
        F.when(own, F.lit(0)).otherwise(F.col("lead")).alias("lead")), "jumps")
    while True:
        above = up.select(F.col("comp").alias("root"), F.col("root").alias("top"), F.col("lead").alias("more"))
        jumped = kept(up.join(above, "root").select(
            "comp", F.col("top").alias("root"), wrapped(F.col("lead") + F.col("more")).alias("lead"),
            (F.col("top") != F.col("root")).alias("moved")), "jumps")
        up = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return up


def spanning_offsets(edges: DataFrame) -> DataFrame:
    """``node, reference, offset`` from ``edges(a, b, lead, n)``, where ``lead`` is b's lead over a.

    Edges count in the order of ``n`` descending, then ``a, b, lead``. ``reference`` is the smallest node of
    the connected part, ``offset`` the node's lead over it."""
    pair = F.struct((-F.col("n")).alias("n"), "lead")
    # Of parallel edges only the first can ever join two parts.
    first = kept(edges.groupBy("a", "b").agg(F.min(pair).alias("e")).select("a", "b", "e.lead", "e.n"), "edges")
    ends = first.select(F.col("a").alias("node")).union(first.select("b")).distinct()
    labels = kept(ends.select("node", F.col("node").alias("comp"), F.lit(0).alias("offset")), "offsets")
    while True:
        side = lambda end: labels.select(F.col("node").alias(end), F.col("comp").alias(f"{end}_comp"), F.col("offset").alias(f"{end}_offset"))
        across = first.join(side("a"), "a").join(side("b"), "b").where(F.col("a_comp") != F.col("b_comp"))
        order, lead = F.struct("n", "a", "b"), F.col("lead") + F.col("a_offset") - F.col("b_offset")  # of b's part over a's
        both = across.select(F.col("b_comp").alias("comp"), F.col("a_comp").alias("parent"), order.alias("order"), wrapped(lead).alias("lead")).union(
            across.select("a_comp", "b_comp", order, wrapped(-lead)))
        choice = kept(both.groupBy("comp").agg(F.min(F.struct("order", "parent", "lead")).alias("c")).select("comp", "c.parent", "c.lead"), "strongest-edges")
        if choice.isEmpty():
            break
        up = _rooted(choice).withColumnRenamed("lead", "up")
        labels = kept(labels.join(up, "comp", "left").select(
            "node", F.coalesce("root", "comp").alias("comp"), wrapped(F.col("offset") + F.coalesce("up", F.lit(0))).alias("offset")), "offsets")
    heads = labels.groupBy("comp").agg(F.min(F.struct("node", "offset")).alias("head"))
    return labels.join(heads, "comp").select(
        "node", F.col("head.node").alias("reference"), wrapped(F.col("offset") - F.col("head.offset")).alias("offset"))
