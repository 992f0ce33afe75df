"""Each operator on small rows that hold nulls, empty and long texts, ties, repeated rows and columns
with clashing names, against plain Python versions. All texts and personal data are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import (
    bin_completion,
    conversation_repair,
    decontamination,
    hard_negatives,
    line_dedup,
    mixing,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    quality_rules,
    token_blocks,
    token_files,
    toxicity,
    web_archives,
    zip_archives,
)
from tarmac.llm.tokens import encoder, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, `Key` string"


def _texts() -> list[str | None]:
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(60, 160))) for _ in range(30)]
    near = [" ".join(["changed", *t.split()[1:]]) for t in base[:10]]
    menu = "  HOME | Products | Contact us | Terms of use | Imprint \t"
    shared = [f"{t}\n{menu.lower() if k % 2 else menu}\n{menu}" for k, t in enumerate(base[10:20])]
    return [*base, *near, *shared, base[0], base[0], None, "", " \n\t ", "one", " ".join(words * 40), "a\x1cb c  d\r\n\n e"]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    made = [(None if k == 7 else k, t, ["en", "de", None][k % 3], ["s0", "s1", "s2", None][min(k % 7, 3)], len(t or ""), k, "x") for k, t in enumerate(texts)]
    return [*made, made[3], made[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _sorted(found) -> list[tuple]:
    return sorted(map(tuple, found), key=repr)


def _ids(text: str | None) -> np.ndarray:
    whole = encoder(tokenizer_path())._tokenizer.encode(text or "", add_special_tokens=False)
    return np.array([*whole.ids, 2], "<u4")


def test_pieces_have_the_ids_of_whole_texts():
    rng = random.Random(2)
    parts = [" ", "\n", "\t", "\xa0", "\x1c", "\x01", " ", ".", ",", "'s", "word", "Ab", "é", "中", "7", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    assert encoder(tokenizer_path()).encode(texts) == [_ids(t)[:-1].tobytes() for t in texts]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_token_blocks_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.2, n).clip(0, 2**32 - 1).astype(np.uint32)
    assert (token_blocks.decode(token_blocks.encode(ids)) == ids).all()


def test_token_files(spark, docs, rows, nothing):
    found = token_files.read_token_digest(spark, token_files.write_token_files(docs, tokenizer_path(), 2)).collect()
    expected, start = [], 0
    for doc, text in sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = _ids(text)
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected
    assert token_files.read_token_digest(spark, token_files.write_token_files(nothing, tokenizer_path(), 2)).count() == 0


def test_packing(docs, rows, nothing):
    found = packing.pack_documents(docs, tokenizer_path(), capacity=128, with_ids=True).collect()
    whole = Counter((r[0], _ids(r[1]).tobytes()) for r in rows)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        assert r.length == 128 or r.piece == 0
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and sum(places[-1]) <= 128
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    total = sum(len(ids) // 4 * n for (_, ids), n in whole.items())
    assert sum(r.length for r in found) == total
    assert len(sequences) <= bin_completion.least_bins(Counter(r.length for r in found), 128) + 1
    assert b"".join(np.array(r.ids, "<u4").tobytes() for r in sorted(pieces[30], key=lambda r: r.piece)) == _ids(rows[30][1]).tobytes()
    assert packing.pack_documents(nothing, tokenizer_path()).count() == 0


def test_bin_completion_covers_all_items_and_beats_no_bound():
    rng = random.Random(3)
    for top in (60, 99, 100):
        counts = Counter(rng.randint(1, top) for _ in range(700))
        solution, packed = bin_completion.complete_bins(counts, 100), Counter()
        for lengths, times in solution:
            assert sum(lengths) <= 100
            for length in lengths:
                packed[length] += times
        assert packed == counts
        assert bin_completion.least_bins(counts, 100) <= sum(times for _, times in solution) <= 1.03 * bin_completion.least_bins(counts, 100) + 1


def _key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def test_shared_lines(docs, rows, nothing):
    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            if r[0] is not None and len(_key(line)) >= 40:
                holders[_key(line)].add(r[0])
    expected = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(holders[_key(x)]) < 5 or max(holders[_key(x)]) == r[0]]
        expected.append((r[0], len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert sum(e[2] for e in expected) > 10
    assert _sorted(line_dedup.drop_shared_lines(docs, report=True).collect()) == _sorted(expected)
    same = line_dedup.drop_shared_lines(docs)
    assert same.columns == docs.columns and _sorted(same.select("doc_id", "text").collect()) == _sorted((e[0], e[3]) for e in expected)
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_mixing(docs, rows, nothing):
    found = mixing.mix_sources(docs, report=True).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, capped = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        share = sum(weights[s] for s in order if s not in capped)
        target = {s: 2 * sizes[s] if s in capped else left * weights[s] / share for s in order}
        over = {s for s in order if target[s] > 2 * sizes[s]}
        if not over:
            break
        capped |= over
    source = {r[0]: r[3] for r in rows}
    taken = Counter()
    for r in found:
        taken[source[r.doc_id]] += r.taken
        assert r.target == pytest.approx(target[source[r.doc_id]]) and r.taken <= 2 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 3 for s in order)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) == sum(taken.values())
    assert _sorted(found) == _sorted(mixing.mix_sources(docs.repartition(5), report=True).collect())
    assert mixing.mix_sources(nothing, report=True).count() == 0


def test_near_duplicates(docs, rows, nothing):
    bags = []
    for r in rows:
        words = WORD.findall(r[1] or "")
        bags.append(Counter(zip(*[words[k:] for k in range(5)])) if len(words) > 4 else Counter([tuple(words)] if words else []))
    group = list(range(len(rows)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            both = sum((a & b).values())
            if both and both / (a.total() + b.total() - both) >= 0.8:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in set(group)}
    assert _sorted(near_duplicates.group_near_duplicates(docs).collect()) == _sorted((r[0], names[g]) for r, g in zip(rows, group))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_duplicates.group_near_duplicates(nothing).count() == 0


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = {k: v.tolist() for k, v in enumerate(rng.normal(size=(300, 12)).astype(np.float32))}
    vectors |= {300 + k: vectors[0] for k in range(40)}  # equal vectors: ties
    odd = [(900, None), (920, [0.0] * 12), (940, [None] + [1.0] * 11), (960, [float("nan")] * 12), (980, [1.0]), (None, vectors[1])]
    vectors |= {400 + k: v.tolist() for k, v in enumerate(rng.normal(size=(45, 3)).astype(np.float32))}  # shorter: compared among themselves
    df = spark.createDataFrame([*vectors.items(), *odd, (5, vectors[5])], "vec_id long, embedding array<float>").repartition(4)
    found = nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    expected = []
    for q in (k for k in vectors if k % 20 == 0):
        scores = sorted((-float((np.array(vectors[q]) * np.array(v)).sum()), k) for k, v in vectors.items() if k != q and len(v) == len(vectors[q]))[:20]
        expected += [(q, rank, k) for rank, (_, k) in enumerate(scores, 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == sorted(expected)
    assert nearest.nearest_neighbours(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_personal_data(spark, nothing):
    people = [f"Ask Zelda Quorn at zelda@made.up about case {k}." for k in "abcdefg"]
    texts = ["😀 x@y.zz, 10.0.0.255 or 10.0.0.256", "card 4111-1111 1111 1111 not 4111111111111112", "+49 (30) 1234-567 +1 2", "Zelda wrote.", None, "", *people]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = [*personal_data.PATTERNS, "term"]
    found = {r.doc_id: r.s for r in personal_data.find_personal_data(df).select("doc_id", personal_data.span_list(*names).alias("s")).collect()}
    assert [found[k] for k in range(6)] == ["email:2:8,ip:10:20", "card:5:24", "phone:0:17", "term:0:5", "", ""]
    assert "email:19:32" in found[6] and "term:4:9" in found[6]
    clean = {r.doc_id: r.text for r in personal_data.generalise(df).collect()}
    assert clean[0] == "😀 <email>, <ip> or 10.0.0.256" and clean[3] == "<term> wrote." and clean[4] is None
    assert personal_data.find_personal_data(nothing).count() == 0


def test_addresses_with_long_host_names_are_found_whole(spark):
    text = "to x@y" + ".a" * 300_000 + " now"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert personal_data.find_personal_data(df).select(personal_data.span_list("email")).first()[0] == f"email:3:{len(text) - 4}"
    assert personal_data.generalise(df).first().text == "to <email> now"


def _terms(spark, texts: list[str]) -> list[str]:
    """The protected words of all texts."""
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return sorted({r.value for r in found.select(F.explode("term.value").alias("value")).collect()})


def test_copies_of_a_text_do_not_hide_revealing_words(spark):
    people = [f"Ask Zelda at zelda@made.up about case {k}." for k in ["one", "two", "three", "four", "five", "six"]]
    assert "Zelda" in _terms(spark, [*people, "Zelda wrote.", *people[:1] * 10])
    # On several lines of a text, a common word still counts once for it.
    common = [f"Call Quorn: q@made.up {k}\nor Quorn: q@made.up, {k}" for k in ["one", "two", "three", "four", "five", "six"]]
    assert "Quorn" not in _terms(spark, [*common, *[f"Quorn was here {k}" for k in range(6)]])


def test_names_in_repeated_signatures_are_revealing(spark):
    signed = [f"Case {k}.\nBo Quorn, bo@made.up" for k in ["one", "two", "three", "four", "five"]]
    assert _terms(spark, [*signed, "Bo wrote."]) == ["Bo", "Quorn"]
    assert _terms(spark, signed[:4]) == []


def test_toxicity_learns_words_and_ignores_held_out_labels(spark, nothing):
    rng = random.Random(6)
    words = ["".join(rng.choices("klmnop", k=5)) for _ in range(200)]
    rows = [(k, " ".join([*rng.choices(words, k=30), *(["Grobian!"] if k % 4 == 0 else [])]), int(k % 4 == 0)) for k in range(800)]
    df = spark.createDataFrame([*rows, (9000, None, None), (None, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(df, df)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(df, model).collect()}
    held = [r.doc_id for r in df.where(toxicity.is_held_out(F.col("doc_id"))).collect() if r.doc_id < 800]
    assert len(held) > 100 and sum((scores[k] >= 0.5) == (k % 4 == 0) for k in held) >= 0.97 * len(held)
    assert toxicity.drop_toxic(df, model).count() == sum(s < 0.5 for s in scores.values())
    assert toxicity.score_documents(nothing, model).count() == 0


def test_quality_rules(spark, rows, docs, nothing):
    assert quality_rules.loss_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)
    assert quality_rules.loss_bound(3, 100, 0.05) == pytest.approx(0.0757107, abs=1e-6)
    rng = random.Random(8)
    words = ["".join(rng.choices("klmnop", k=5)) for _ in range(3000)]
    texts = [" ".join((w + "##" * (k % 5 == 0)) for w in rng.sample(words, 60)) for k in range(3000)]
    df = spark.createDataFrame([(k, t, "en", int(k % 5 != 0)) for k, t in enumerate(texts)], "doc_id long, text string, lang string, quality int")
    judged = quality_rules.judge_documents(df, df).groupBy((F.col("doc_id") % 5 == 0).alias("bad"), "kept").count().collect()
    assert {(r.bad, r.kept): r["count"] for r in judged} == {(True, False): 600, (False, True): 2400}
    plain = quality_rules.judge_documents(docs, df.limit(0)).collect()
    assert len(plain) == len(rows) and all(r.kept == (not r.base_failed) for r in plain)
    assert quality_rules.judge_documents(nothing, df).count() == 0


def test_web_archives(spark):
    big = "<p>é</p>" * 200
    rows = [(1, "http://a.example/ü", big), (2, None, big), (3, "u", big), (3, "v", big), (4, "w", "small"), (5, "x", "small"), (6, "y", None), (None, "z", big)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = web_archives.read_archives(spark, web_archives.write_archives(df), with_payload=True).collect()
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        again = html == big and page != 3
        expected.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 3 if again else None, b"" if again else data))
    assert _sorted((*r[:5], bytes(r[5])) for r in found) == _sorted(expected)
    assert web_archives.read_archives(spark, web_archives.write_archives(df.limit(0))).count() == 0


def test_archived_payloads_are_measured_as_stored(spark, tmp_path):
    # A deliberately wrong record, made up for the test: its headers describe another payload.
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>", "WARC-Target-URI": "u",
               "WARC-Payload-Digest": f"sha1:{hashlib.sha1(b'whole page').hexdigest()}", "Payload-Length": "10"}
    with open(tmp_path / "a.wacz", "wb") as out:
        writer = zip_archives.Writer(out)
        writer.add(headers, b"whole")
        writer.close()
    spark.createDataFrame([(str(tmp_path / "a.wacz"),)], "file string").write.parquet(str(tmp_path / "packages"))
    found = web_archives.read_archives(spark, str(tmp_path)).first()
    assert (found.payload_bytes, found.payload_digest) == (5, hashlib.sha1(b"whole").hexdigest())


def test_texts_with_very_many_addresses(spark):
    """Places are right however many findings a text has, and take time in proportion."""
    text = " ".join(f"u{k}@made.up" for k in range(20_000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.find_personal_data(df).select("email").first().email
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer(r"\S+", text)]


def test_words_are_weighed_by_the_information_of_the_value(spark):
    """The same share of texts gives a rare value away but not a frequent one."""
    beside = lambda k, n: [f"{name} writes from {name.lower()}@made.up about {i}." for name in [f"Name{k}"] for i in range(n)]
    others = [f"{name} again, number {i}." for name in ("Name1", "Name2") for i in range(3)]
    rest = [f"nothing {i}" for i in range(4_000)]
    texts = beside(1, 8) + beside(2, 8) + others
    assert _terms(spark, texts) == []  # 8 of 11 texts, among few
    df = spark.createDataFrame(list(enumerate(texts + rest)), "doc_id long, text string")
    found = personal_data.find_personal_data(df, disclosure=0.9).select(F.explode("term.value").alias("value")).distinct().collect()
    assert {"Name1", "Name2"} <= {r.value for r in found}


def test_near_duplicates_fetch_texts_once(docs, monkeypatch):
    """Both passes compare the texts of the same buckets, so the documents are shuffled for them once."""
    fetched, write = [], near_duplicates.stored

    def stored(df, name):
        if "_keyed(" in df._jdf.queryExecution().executedPlan().toString():
            fetched.append(name)
        return write(df, name)

    monkeypatch.setattr(near_duplicates, "stored", stored)
    near_duplicates.group_near_duplicates(docs)
    assert fetched == ["bucket-texts"]


def test_near_duplicates_with_columns_named_like_its_own(spark):
    text = " ".join(f"word{k}" for k in range(30))
    df = spark.createDataFrame([(2, text, 1, "a", "x"), (1, text, 2, "b", "y"), (3, "other", 3, None, "z"), (4, None, 4, "c", "w")],
                               "doc_id long, text string, kept_id int, kept_key string, near_0_key string")
    assert _sorted(near_duplicates.drop_near_duplicates(df).collect()) == _sorted([r for r in df.collect() if r.doc_id != 2])


def _plain_matches(texts, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    keys = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - 10, 0) + 1 if w else 0):
            keys[tuple(w[k:k + 10])].add("" if item is None else str(item))
    out = []
    for doc, text in texts:
        w, hit, found = words(text), set(), set()
        for key, of in keys.items():
            for k in range(len(w) - len(key) + 1):
                if tuple(w[k:k + len(key)]) == key:
                    hit |= set(range(k, k + len(key)))
                    found |= of
        out.append((doc, len(w), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("part_words", [100_000, 12])
def test_test_items_in_texts(spark, nothing, monkeypatch, part_words):
    """Also when the items need several automatons."""
    monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choices(["Ab", "c", "É", "d1", "ab"], k=n))
    items = [(k, say(n)) for k, n in enumerate([30, 10, 9, 1, 14, 25])] + [(6, None), (7, " .,"), (None, "c É, ab d1 d1 c"), (1, say(12))]
    items += [items[0]]
    texts = [f"{say(5)} -- {items[k][1].replace(' ', '... ').upper() if k % 2 else items[k][1]}\n{say(8)}" for k in range(6)]
    texts += [None, "", "?!", say(3_000), items[0][1][3:], texts[0], "É" * 5_000]
    rows = [(k, text, 1) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, items int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_test_items(df, tests).collect()
    assert _sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == _sorted(_plain_matches([r[:2] for r in rows], items))
    for r in found:
        inside = " ".join(texts[r.doc_id][s.start:s.end] for s in r.spans)
        assert len(re.findall("[0-9A-Za-zÉ]+", inside)) == r.n_hit
    assert decontamination.find_test_items(nothing, tests).count() == 0
    assert {r.n_hit for r in decontamination.find_test_items(df, tests.limit(0)).collect()} == {0}


def _cheapest(turns: list[tuple[str, str, int]]) -> tuple[int, str, list[str]]:
    """The cheapest edits, by trying all of them in the order of cost and initials."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, last, out = heapq.heappop(heap)
        if (k, last) in done:
            continue
        done.add((k, last))
        if k == len(turns) and last in ("", "a"):
            return cost, audit, list(out)
        due = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[due]
        heapq.heappush(heap, (cost + 2, audit + "I", k, due, (*out, f"{name}:")))
        if k < len(turns):
            role, text, fault = turns[k]
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, last, out))
            if fault in (conversation_repair.WHOLE, conversation_repair.TRUNCATED):
                cut = fault == conversation_repair.TRUNCATED
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", k + 1, due, (*out, f"{name}:{text}")))
                if role[:1] == due or role[:1] == "s" and last == "":
                    heapq.heappush(heap, (cost + cut, audit + "K", k + 1, role[:1], (*out, f"{role}:{text}")))


def test_conversations_are_repaired_at_the_least_cost(spark):
    """Conversations of up to 700 turns, made up at random, with nulls, repeated turns and unknown roles."""
    rng, rows, want = random.Random(6), [], []
    for conv, n in enumerate([1, 2, 3, 5, 8, 13, 40, 41, 150, 700] * 4):
        rows += [(conv, rng.choice([None, *range(2 * n)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                  rng.choice([f"Text {rng.randrange(4 * n)}.", f"Cut {rng.randrange(4 * n)}", " \n", "Same!", None]), "x") for _ in range(n)]
    by_turn = lambda r: (r[1] is not None, r[1] or 0, " " if r[2] is None else r[2], " " if r[3] is None else r[3])
    repaired = []
    for conv in range(40):
        seen, turns, numbers = set(), [], []
        for _, turn, role, text, _ in sorted((r for r in rows if r[0] == conv), key=by_turn):
            role, text = " " if role is None else role, " " if text is None else text
            fault = 1 if not text.strip() else 2 if (role, text) in seen else 3 if text[-1] not in ".!?" else 0
            seen.add((role, text))
            turns.append((role, text, fault))
            numbers += [turn] if turn is not None else []
        cost, audit, out = _cheapest(turns)
        faults = [sum(t[2] == kind for t in turns) for kind in (1, 2, 3)]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        want.append((conv, gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()))
        repaired += [(conv, k, line) for k, line in enumerate(out, 1)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string")
    assert _sorted(map(tuple, conversation_repair.report_repairs(df).collect())) == _sorted(want)
    assert _sorted((r.conv_id, r.turn, f"{r.role}:{r.text}") for r in conversation_repair.repair_conversations(df).collect()) == _sorted(repaired)
    assert conversation_repair.report_repairs(df.limit(0)).count() == 0


def test_checkpoints_stay_few():
    points = conversation_repair.Checkpoints()
    for _ in range(100_000):
        points.add("u", conversation_repair.WHOLE)
    assert len(points._kept) <= 2 * points.gap <= 4 * 100_000 ** 0.5


def test_hard_negatives(spark):
    """Against all scores, with ties, two vector lengths, hot cells and unusable rows."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 8))
    x = (centres[rng.integers(0, 6, 900)] + 0.3 * rng.normal(size=(900, 8))).round(2)
    x[300:500] = x[300]  # many equal vectors
    rows = [(k, v.tolist(), int(k % 4)) for k, v in enumerate(x)] + [(1000 + k, [float(k % 5), 1.0, -0.5], k % 3) for k in range(60)]
    odd = [(2000, None, 1), (2100, [1.0, None], 1), (2200, [float("nan")] * 8, 1), (2300, [float("inf")] * 8, 1), (2400, x[0].tolist(), None),
           (None, x[0].tolist(), 1), (2500, [], 1), (2600, [0.5], 1), (2700, [0.0] * 8, 2), rows[100]]
    want = []
    usable = [*rows, (2600, [0.5], 1), (2700, [0.0] * 8, 2)]
    for anchor, a, label in usable:
        if anchor % 100:
            continue
        near = sorted((-int(np.floor(np.array(v) * 256) @ np.floor(np.array(a) * 256)), k, kind) for k, v, kind in usable if len(v) == len(a) and k != anchor)
        for score, positive, _ in [n for n in near if n[2] == label][:5]:
            fits = [n for n in near if n[2] != label and 30 * -score <= 100 * -n[0] <= 90 * -score][:10]
            want += [(anchor, positive, rank, k, -score, -other) for rank, (other, k, _) in enumerate(fits, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    assert _sorted(map(tuple, hard_negatives.hard_negatives(df, F.col("vec_id") % 100 == 0).collect())) == _sorted(want)
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_cells_are_visited_by_their_bounds():
    first, second = np.array([3.0, 9.0, 1.0]), np.array([2.0, 2.0, 7.0, -1.0])
    visited = list(hard_negatives.cells_by_bound(first, second))
    assert [v[0] for v in visited] == sorted((a + b for a in first for b in second), reverse=True)
    assert len({v[1:] for v in visited}) == 12
