"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but no more than ``max_epochs`` times
its own size; what a capped source cannot take goes to the others by weight, until none is above its
cap. A source's documents are then taken whole as often as fits, and once more in the order of a seeded
hash until the source's target is reached; the document at the border is taken in part. So each source
meets its target to the word, and a rerun takes the same documents.

The hashes are cut into ranges whose sizes are summed first. Only the documents of the range where the
target is reached are put in order, so a source with most of the rows costs no more than the others.

Rules: a text's size is its number of words; null and empty texts have size 0 and are taken like
others. Sources are ordered by code point, a null source last, and the weights repeat over them. Rows
that are equal in id, source and text share what is left at the border equally. An empty table gives an
empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of the hash for each source.
RANGES = 1 << 16
#: Rows of the per-source table that are sent to every task; a longer table is joined by shuffling.
BROADCAST_SOURCES = 50_000


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its word number ``n``."""
    space = r"[\x20\x09-\x0D]+"
    pieces = n + 1 + F.when(text.rlike("^" + space), 1).otherwise(0)
    split = F.split(text, space, pieces)
    rest = F.when(F.size(split) == pieces, F.length(F.element_at(split, -1))).otherwise(0)
    return F.rtrim(F.left(text, F.length(text) - rest), F.lit(" \t\n\x0b\f\r"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """``source, source_size, target`` for ``sizes(source, source_size)``.

    With the sources in ascending order of cap / weight, the capped ones come first, and the others
    share what those leave. Each row's level (words for each unit of weight) takes the sources before it
    as capped; the highest level that its own source has room for is the common one."""
    order = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))) \
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    rising = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(W.unboundedPreceding, -1)
    rest = rising.rowsBetween(0, W.unboundedFollowing)
    whole = W.partitionBy()
    level = weighed.withColumn("level", (F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(
        F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    open_ = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return level.withColumn("common", F.max(open_).over(whole)).select(
        "source", "source_size",
        F.least(F.col("cap"), F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target"))


def _plan(sized: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Per source: size, target, whole repetitions, and the document where the last one ends."""
    spread = stored(sized.groupBy("source", "range").agg(F.sum("size").alias("words")), "range-sizes")
    targets = source_targets(spread.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_epochs)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    targets = stored(targets.withColumn("whole", repeats.cast("long")).withColumn(
        "rest", F.round(F.col("target")).cast("long") - F.col("whole") * F.col("source_size")), "source-targets")

    upto = F.sum("words").over(W.partitionBy("source").orderBy("range"))
    ranges = spread.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words"))
    t = targets.select(F.col("source").alias("s"), "rest")
    last = ranges.join(t, ranges["source"].eqNullSafe(t["s"])).where(
        (F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("upto"))).select(
        F.col("source").alias("s"), F.col("range").alias("r"), (F.col("rest") - F.col("before")).alias("left"))
    inside = sized.join(F.broadcast(last) if targets.count() <= BROADCAST_SOURCES else last,
                        sized["source"].eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    place = ["hash", "copy"]
    rows = inside.groupBy("source", *place).agg(F.sum("size").alias("words"), F.count("*").alias("rows"), F.first("left").alias("left"))
    upto = F.sum("words").over(W.partitionBy("source").orderBy(*place))
    border = rows.withColumn("before", upto - F.col("words")).where(
        (F.col("before") < F.col("left")) & (F.col("left") <= F.col("before") + F.col("words"))).select(
        "source", *[F.col(c).alias("border_" + c) for c in place],
        F.floor((F.col("left") - F.col("before")) / F.col("rows")).alias("border_words"))
    b = border.withColumnRenamed("source", "s")
    return targets.join(b, targets["source"].eqNullSafe(b["s"]), "left").drop("s")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                report: bool = False) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as it is taken, the last time perhaps
    only its first words. The whole mix has ``share`` times the words of ``docs``.

    ``report=True`` returns one row for each row of ``docs`` instead: ``doc_id, size, source_size,
    target`` (of its source) and ``taken`` (words taken, repeats counted)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"), F.col(source_col), text)
    facts = F.struct(F.col(source_col).alias("source"), F.col(id_col).alias("doc_id"), n_words(F.col(text_col)).alias("size"),
                     hashed.alias("hash"), F.xxhash64(F.lit(seed + 1), text).alias("copy"),
                     F.shiftrightunsigned(hashed, 64 - RANGES.bit_length() + 1).cast("int").alias("range"))
    sized = stored(docs.select(facts.alias("f")).select("f.*"), "document-sizes")
    plan = stored(_plan(sized, weights, share, max_epochs), "mixing-plan")
    plan = plan.select(F.struct(*plan.columns).alias("plan"))
    few = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    key = F.struct("f.range", "f.hash", "f.copy")
    border_range = F.shiftrightunsigned("plan.border_hash", 64 - RANGES.bit_length() + 1).cast("int")
    border = F.struct(border_range.alias("range"), F.col("plan.border_hash").alias("hash"), F.col("plan.border_copy").alias("copy"))
    again = F.when(key < border, F.col("f.size")).when(key == border, F.col("plan.border_words")).otherwise(0)
    if report:
        rows = sized.select(F.struct("*").alias("f"))
        return rows.join(few, F.col("f.source").eqNullSafe(F.col("plan.source"))).select(
            "f.doc_id", "f.size", "plan.source_size", "plan.target",
            (F.col("plan.whole") * F.col("f.size") + again).cast("long").alias("taken"))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), facts.alias("f"))
    joined = rows.join(few, F.col("f.source").eqNullSafe(F.col("plan.source")))
    # What the row's last repetition takes: all (-1), its first words, or nothing (0).
    last = F.when(key < border, -1).when(key == border, F.col("plan.border_words")).otherwise(0).cast("int")
    copies = F.concat(F.array_repeat(F.lit(-1), F.col("plan.whole").cast("int")), F.filter(F.array(last), lambda n: n != 0))
    taken = joined.select("row", F.explode(copies).alias("words"))
    full = F.col("row").getField(text_col)
    part = F.when(F.col("words") < 0, full).otherwise(first_words(full, F.col("words")))
    return taken.select(F.col("row").withField(f"`{text_col}`", part).alias("row")).select("row.*")
