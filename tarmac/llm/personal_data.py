"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A name or place beside an address
can reveal it just as well, so the corpus is asked how much a word tells about a found value, in bits. A value
that stands in few of all texts holds much information, the logarithm of all texts over those with it. Whoever reads a word
that stands beside the value in a share of its texts lacks only the logarithm of that share. A word that tells the disclosure part of a value's
information, and stands beside it in several different texts, is protected in every text.

All steps are DataFrame expressions. Texts are counted over the whole corpus; copies of a text count once.

Rules: places count code points, ends are exclusive. A null or empty text has no findings. A word that
overlaps a pattern's finding is part of it. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

_LOCAL = "A-Za-z0-9._%+-"
#: Each pattern matches what its plain form does, but enters a run of characters only at its start (or
#: where the last match ended), so that long runs take linear time and bounded depth.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for its pattern to be tried.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
BYTE = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
SPAN = "array<struct<start:int,end:int,value:string>>"
#: Whoever lacks fewer bits than this knows a value; four of five texts with a word hold the value then.
LACKING = 0.322
#: Findings that are collected together.
GROUP = 300
#: Protected words that are sent to every task; more are joined by shuffling.
BROADCAST_WORDS = 100_000
NOT_WORD = r"[^\p{L}\p{N}]+"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(BYTE))
    if kind == "card":
        return F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: Column) -> Column:
    """Start, end and value of every match: the lengths of the pieces between matches, and of the
    matches, add up to the places. Spans are collected in groups, since adding to a long array copies it."""
    def places(parts: Column) -> Column:
        found, between = parts["found"], parts["between"]

        def add(state: Column, i: Column) -> Column:
            value = F.element_at(found, i)
            start = state["at"] + F.length(F.element_at(between, i))
            span = F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))
            return _bound(span, lambda s: F.struct(s["end"].alias("at"), F.concat(state["spans"], F.array(s)).alias("spans")))

        def add_group(state: Column, first: Column) -> Column:
            numbers = F.sequence(first, F.least(first + (GROUP - 1), F.size(found)))
            group = F.aggregate(numbers, F.struct(state["at"].alias("at"), F.array().cast(SPAN).alias("spans")), add)
            return _bound(group, lambda g: F.struct(g["at"].alias("at"), F.concat(state["groups"], F.array(g["spans"])).alias("groups")))

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("groups"))
        groups = F.aggregate(F.sequence(F.lit(1), F.size(found), F.lit(GROUP)), begin, add_group)["groups"]
        return F.when(F.size(found) > 0, F.flatten(groups)).otherwise(F.array().cast(SPAN))

    parts = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.split(text, pattern, F.lit(-1)).alias("between"))
    return _bound(parts, places)


def find_patterns(text: Column, kind: str) -> Column:
    """The valid findings of one kind."""
    there = text.contains(HINTS[kind]) & text.rlike(PATTERNS[kind])
    return F.when(there, F.filter(matches(text, F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["value"]))).otherwise(F.array().cast(SPAN))


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _words_beside(line: Column) -> Column:
    """The distinct words of a line outside its findings."""
    for pattern in PATTERNS.values():
        line = F.regexp_replace(line, pattern, " ")
    return F.filter(F.array_distinct(F.split(line, NOT_WORD)), lambda w: w != "")


def revealing_words(docs: DataFrame, found: DataFrame, disclosure: float, min_texts: int) -> DataFrame:
    """``word`` for each word that tells at least the part ``disclosure`` of a found value's information.

    With ``n`` texts in all, ``v`` with the value, ``w`` with the word and ``b`` with both on one line, the value holds log(n / v)
    bits and the word tells log(n / v) - log(w / b) of them. So the word may stand in up to b * (n / v) ** (1 - disclosure) texts.
    Values that hold few bits, as all do in a small corpus, count as told if less than ``LACKING`` bits are missing."""
    n_texts = found.select("key").distinct().count()
    held = F.array_distinct(F.flatten(F.array(*[F.col(kind)["value"] for kind in PATTERNS])))
    # Copies of a text count once, on both sides of the share.
    once = stored(found.where(F.size("lines") > 0).dropDuplicates(["key"]).select("key", "lines", held.alias("values")), "texts-with-values")
    # A value in too few texts reveals no word, so only the lines of the others are taken apart.
    often = once.select(F.explode("values").alias("value")).groupBy("value").agg(F.count("*").alias("texts"))
    slack = F.greatest(F.pow(F.lit(float(n_texts)) / F.col("texts"), F.lit(1 - disclosure)), F.lit(2.0 ** LACKING))
    often = stored(often.where(F.col("texts") >= min_texts).select("value", slack.alias("slack")), "frequent-values")
    often = F.broadcast(often) if often.count() <= BROADCAST_WORDS else often
    values = F.array_distinct(F.flatten(F.array(*[F.transform(find_patterns(F.col("line"), kind), lambda s: s["value"]) for kind in PATTERNS])))
    lines = once.select("key", F.explode(F.array_distinct("lines")).alias("line")).select("key", "line", F.explode(values).alias("value"))
    pairs = lines.join(often, "value").select("key", "value", "slack", F.explode(_words_beside(F.col("line"))).alias("word")).distinct()
    near = pairs.groupBy("value", "slack", "word").agg(F.count("*").alias("together")).where(F.col("together") >= min_texts)
    # Rounding must not protect or spare a word that is just at the limit.
    near = near.groupBy("word").agg(F.max(F.col("together") * F.col("slack") + 1e-9).alias("most"))
    # Common words stand beside many values. The texts with findings that hold them are already too many
    # for any one value, so they needn't be counted in all texts.
    beside = once.select(F.explode(F.array_distinct(F.flatten(F.transform("lines", lambda line: F.split(line, NOT_WORD))))).alias("word"))
    least = beside.groupBy("word").agg(F.count("*").alias("least"))
    near = stored(near.join(least, "word").where(F.col("most") >= F.col("least")).drop("least"), "words-near-values")
    few = near.count()
    if not few:
        return near.select("word")
    wanted = F.broadcast(near.select("word")) if few <= BROADCAST_WORDS else near.select("word")
    texts = docs.select(_text_key(F.col("text")).alias("key"), F.explode(F.array_distinct(F.split("text", NOT_WORD))).alias("word"))
    total = texts.join(wanted, "word").distinct().groupBy("word").agg(F.count("*").alias("texts"))
    return near.join(total, "word").where(F.col("most") >= F.col("texts")).select("word")


def find_personal_data(docs: DataFrame, disclosure: float = 0.97, min_texts: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, key`` (a hash of the text), one array of ``start, end, value`` for each kind of
    ``PATTERNS``, and ``term`` for the revealing words, for every row."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = texts.select("doc_id", _text_key(F.col("text")).alias("key"), "text", *[find_patterns(F.col("text"), kind).alias(kind) for kind in PATTERNS])
    any_ = F.size(F.concat(*PATTERNS)) > 0
    hint = "|".join(["@", r"\+[0-9]", r"[0-9]\.[0-9]", r"[0-9][\x20-]?[0-9][\x20-]?[0-9]"])
    lines = F.when(any_, F.filter(F.split("text", "\n"), lambda line: line.rlike(hint))).otherwise(F.array().cast("array<string>"))
    found = stored(spans.select("doc_id", "key", *PATTERNS, lines.alias("lines")), "personal-data")
    words = stored(revealing_words(texts, found, disclosure, min_texts), "revealing-words")
    few = words.count()
    found = found.drop("lines")
    if not few:
        return found.withColumn("term", F.array().cast(SPAN))
    held = texts.select("text", F.explode(F.array_distinct(F.split("text", NOT_WORD))).alias("word")).join(
        F.broadcast(words) if few <= BROADCAST_WORDS else words, "word")
    alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), F.col("word"), F.lit(r"(?![\p{L}\p{N}])"))
    terms = held.select(_text_key(F.col("text")).alias("key"), "word", matches(F.col("text"), alone).alias("spans")).dropDuplicates(["key", "word"])
    terms = terms.groupBy("key").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("term"))
    apart = lambda s: ~F.exists(F.concat(*PATTERNS), lambda base: (s["start"] < base["end"]) & (base["start"] < s["end"]))
    return found.join(terms, "key", "left").withColumn("term", F.filter(F.coalesce("term", F.array().cast(SPAN)), apart))


def span_list(*kinds: str) -> Column:
    """``kind:start:end`` of all findings, comma-joined, in the order of the kinds and of the text."""

    def labels(kind: str) -> Column:
        return F.transform(F.col(kind), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(labels, kinds)), ",")


def generalise(docs: DataFrame, disclosure: float = 0.97, min_texts: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every finding replaced by its kind, as in ``<email>``."""
    kinds = [*PATTERNS, "term"]
    found = find_personal_data(docs, disclosure, min_texts, id_col, text_col)

    def tag(kind: str) -> Column:
        return F.transform(F.col(kind), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    tagged = F.array_sort(F.concat(*map(tag, kinds)))
    spans = found.where(F.size(F.concat(*kinds)) > 0).dropDuplicates(["key"]).select(F.struct("key", tagged.alias("spans")).alias("found"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text, at = F.col("row").getField(text_col), F.col("found.spans")

    def cut(state: Column, s: Column) -> Column:
        piece = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">"))
        new = F.struct(s["end"].alias("at"), F.concat(state["out"], F.array(piece)).alias("out"))
        return F.when(s["start"] >= state["at"], new).otherwise(state)

    clean = F.aggregate(at, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), cut,
                        lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    joined = rows.join(spans, _text_key(text) == F.col("found.key"), "left")
    return joined.select(F.col("row").withField(f"`{text_col}`", F.when(at.isNull(), text).otherwise(clean)).alias("row")).select("row.*")
