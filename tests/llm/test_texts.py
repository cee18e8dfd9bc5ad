"""Operators on texts against brute-force versions.  All rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wqflow.llm import (components, decontamination, fingerprints, near_duplicates, personal_data, repeated_passages,
                        site_lines, source_mixing, warc)

SCHEMA = "doc_id long, text string, source string, n_shingles string, score string"


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, (sources or {}).get(i, "a"), "x", "y") for i, t in texts], SCHEMA)


def word_lists(seed=3, n=60):
    """Random texts, some of them edited copies, repeated rows or odd ones."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(0, 90))) for _ in range(n)]
    for i in range(0, n, 3):
        words = texts[i].split()
        if words:
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    return [*enumerate(texts), (900, None), (901, ""), (902, " \t\n"), (903, "word"), (904, "WORD"), (905, "w " * 30_000)]


def test_components_of_chains_loops_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100)] + [(200, i) for i in range(201, 230)] + [(7, 3), (3, 7)]
    got = {r.id: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 200 for i in range(200, 230)}


@pytest.mark.parametrize("block", [400, 7])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = word_lists() + [(1000 + i, " ".join([*map(str, range(80)), f"x{i}"])) for i in range(25)]
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicate_groups(documents(spark, texts), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_comparisons_grow_with_a_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    dealt, compare = [], near_duplicates.compare_blocks

    def counted(rows, *limits):
        dealt.append(rows.count())
        return compare(rows, *limits)

    monkeypatch.setattr(near_duplicates, "compare_blocks", counted)
    for n in 300, 600:
        texts = [(i, " ".join([*map(str, range(80)), f"x{i}"])) for i in range(n)]
        assert {r.component_id for r in near_duplicates.near_duplicate_groups(documents(spark, texts), 3, 85).collect()} == {0}
    assert len(dealt) == 2 and dealt[0] < 2 * 300 and dealt[1] < 2 * 600


def test_near_duplicates_among_many_short_texts(spark):
    texts = documents(spark, [(i, f"short text {i // 2}") for i in range(5000)]).coalesce(1)
    got = near_duplicates.near_duplicate_groups(texts, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(5000)}


def test_repeated_passages_match_a_direct_search(spark):
    texts, size = word_lists(), 6
    seen, expected = {}, {}
    for i, text in sorted(texts):
        words = (text or "").split()
        for k in range(len(words) - size + 1):
            seen.setdefault(tuple(words[k:k + size]), i)
    for i, text in texts:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - size + 1) if seen[tuple(words[k:k + size])] < i for j in range(size)}
        expected[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    got = repeated_passages.without_repeated_passages(documents(spark, texts), size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected


def test_leaks_with_and_without_edits(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    items = [(i, " ".join(word() for _ in range(rng.randint(15, 50)))) for i in range(60)]
    texts, expected = [], set()
    for i, item in items:
        words = item.split()
        for place in rng.sample(range(len(words)), i % 4 if len(words) >= 20 else 0):
            words[place] = word()
        texts.append((i, " ".join([word() for _ in range(30)] + words + [word() for _ in range(30)])))
        expected.add((i, i))
    texts += [(500, None), (501, ""), (502, " ".join(word() for _ in range(500)))]
    benchmark = spark.createDataFrame([*items, (700, None), (701, ""), (702, "too short")], "item_id long, text string")
    got = decontamination.benchmark_leaks(documents(spark, texts), benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert found <= expected and len(found) >= 0.95 * len(expected)
    assert all(r.first_word == 30 and r.distance == 0 for r in got if r.doc_id % 4 == 0)


def test_leaks_at_the_limit_of_edits(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(rng.randint(10, 80)))) for i in range(300)]
    texts = []
    for i, item in items:
        words = item.split()
        for _ in range(len(words) // 5):
            place, change = rng.randrange(len(words)), i % 4 if i % 4 < 3 else rng.randrange(3)
            words[place:place + (change != 0)] = [] if change == 1 else [word()]
        around = [[word() for _ in range(rng.choice([0, 20]))] for _ in range(2)]
        texts.append((i, " ".join(around[0] + words + around[1])))
    got = decontamination.benchmark_leaks(
        documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id and r.distance <= len(items[r.item_id][1].split()) // 5 for r in got)
    assert len(got) >= 0.98 * len(items)


def test_nearest_run_matches_a_plain_search():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, above = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(3)
    for _ in range(150):
        item, words = ([rng.randrange(4) for _ in range(rng.randint(low, 9))] for low in (1, 0))
        least = min(distance(item, words[i:j]) for i in range(len(words) + 1) for j in range(i, len(words) + 1))
        found, start, length = decontamination.nearest_run(item, words)
        assert found == least == distance(item, words[start:start + length])


def test_site_lines(spark):
    texts = [(i, f"menu\nown {i}\n\n menu ") for i in range(20)] + [(50 + i, "menu\nrare") for i in range(2)] + [(90, None), (91, "menu")]
    sources = {i: "b" for i in range(50, 52)} | {90: None}
    got = {r.doc_id: r.text for r in site_lines.drop_site_lines(documents(spark, texts, sources)).collect()}
    assert got == {i: f"own {i}\n" for i in range(20)} | {50: "menu\nrare", 51: "menu\nrare", 90: None, 91: ""}


def test_copies_of_a_page_are_no_boilerplate(spark):
    texts = [(i, f"menu\nown {i}") for i in range(40)] + [(100 + i, "menu\nclean text\nin two lines") for i in range(20)]
    got = {r.doc_id: r.text for r in site_lines.drop_site_lines(documents(spark, texts)).collect()}
    assert got == {i: f"own {i}" for i in range(40)} | {100 + i: "clean text\nin two lines" for i in range(20)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    sources = {i: rng.choice(["a", "b", "b", "b", "c", None]) for i in range(900)}
    texts = [(i, "w " * rng.choice([0, 3, 20, 200])) for i in range(900)]
    mixed = source_mixing.with_copies(documents(spark, texts, sources)).withColumn("size", source_mixing.word_count())
    assert mixed.where("copies > 3 or copies < 0").count() == 0 and mixed.count() == 900
    rows = mixed.groupBy("source", "target", "source_size").agg(
        F.sum("size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert sum(r.target for r in rows) == pytest.approx(sum(r["size"] for r in rows))
    assert all(r.source_size == r["size"] and r.target <= 3 * r["size"] + 1e-6 for r in rows)
    assert all(abs(r.taken - r.target) <= 0.02 * r.target for r in rows)


def test_fingerprints_estimate_likeness(spark):
    texts = word_lists()
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents(spark, texts)).collect()}
    order = sorted(texts, reverse=True)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        n = len(text) // 3
        edited = text[:len(text) - n] + following[:n]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = ({x.encode()[k:k + 8] for k in range(len(x.encode()) - 7)} for x in (text, edited))
        if len(a | b) > 50:
            assert abs(got[i].near_edited - len(a & b) / len(a | b)) < 0.35
    a, b = (fingerprints.sketch(x * 50) for x in ("some words é ", "some words é "))
    assert fingerprints.likeness(a, b) == 1 and (fingerprints.from_string(fingerprints.as_string(a)) == a).all()


def test_fingerprints_merge_and_tell_containment():
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(60_000)]
    part, whole, other = (" ".join(words[a:b]) for a, b in ((20_000, 20_800), (0, 50_000), (50_000, 60_000)))
    a, b, c = map(fingerprints.sketch, (part, whole, other))
    assert fingerprints.containment(a, b) > 0.97 and fingerprints.likeness(a, b) < 0.05 and fingerprints.containment(c, b) < 0.05
    both = fingerprints.merged(b, c)
    assert fingerprints.containment(c, both) == 1 and fingerprints.likeness(both, fingerprints.sketch(whole + other)) > 0.98
    short, empty = fingerprints.sketch("a few words"), fingerprints.sketch("")
    assert (fingerprints.merged(short, empty) == short).all() and fingerprints.containment(short, short) == 1
    assert fingerprints.containment(empty, b) is None


def test_personal_data_and_contexts(spark):
    # The addresses, numbers and badge ids are invented.
    text = "é mail a.b@x.example.com, ip 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111 call +1 (555) 010-9999 end"
    known = personal_data.known_spans(text)
    assert [(kind, text[a:b]) for kind, a, b in known] == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    texts = [(i, f"write to p{i}@mail{i}.example.com") for i in range(40)] + [(90, "write to p7@mail9"), (91, None), (92, "in 1999")]
    texts += [(93, "write to p3@mail3.example.com, or at p4@mail4")]
    got = {r.doc_id: r for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert len(got) == 44 and got[5].n_email == 1 and got[91].spans == got[92].spans == ""


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/", "é" * 50_000), (2, None, None), (3, "b c\r\n", ""), (4, "d", "same"), (5, "e", "same"), (6, "f", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = warc.write_archives(pages, str(tmp_path / "archives"), segment=999)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert [got[i].refers_to for i in range(1, 7)] == [None, 3, None, 5, None, None]
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].problem) == (len(payload), warc.payload_digest(payload), None)
        assert got[i].refers_to or bytes(got[i].payload) == payload
    parts = [{"number": n, "total": None, "type": "response", "page_id": 1, "url": "", "refers_to": None, "digest": "", "block": b""}
             for n in (1, 3)]
    assert warc.reassembled(parts)["problem"]


def test_empty_tables(spark):
    none, items = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicate_groups(none), repeated_passages.without_repeated_passages(none),
                   decontamination.benchmark_leaks(none, items), site_lines.drop_site_lines(none), source_mixing.with_copies(none),
                   fingerprints.fingerprint_edits(none), personal_data.personal_data(none)):
        assert result.count() == 0


def test_targets_follow_the_weights_also_beside_a_source_without_words(spark):
    # Sources a to f weigh 5, 2, 1, 5, 2, 1; b has no words, and c and d are too small for their shares.
    sizes = {"a": 4000, "b": 0, "c": 30, "d": 200, "e": 3000, "f": 5000}
    texts = [(i, "w " * 10 if size else " \n", source) for source, size in sizes.items() for i in range(max(size // 10, 3))]
    rows = documents(spark, [(i, text) for i, (_, text, _) in enumerate(texts)], {i: source for i, (_, _, source) in enumerate(texts)})
    weights, left, targets = dict(zip("abcdef", (5, 2, 1, 5, 2, 1))), float(sum(sizes.values())), {}
    while len(targets) < 6:
        open_ = {s: left * weights[s] / sum(weights[o] for o in sizes if o not in targets) for s in sizes if s not in targets}
        full = {s: 3.0 * sizes[s] for s in open_ if open_[s] > 3 * sizes[s]} or open_
        targets |= full
        left -= sum(full.values())
    got = source_mixing.with_copies(rows).groupBy("source").agg(F.first("target").alias("target"), F.sum("copies").alias("copies")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(targets)
    assert {r.source: 10.0 * r.copies for r in got if r.source != "b"} == pytest.approx({s: t for s, t in targets.items() if s != "b"}, abs=10)
    blank = source_mixing.with_copies(documents(spark, [(1, None), (2, "")])).collect()
    assert [(r.copies, r.target) for r in blank] == [(0, 0.0), (0, 0.0)]


def test_near_copies_of_a_page_keep_their_text(spark):
    # A third of the site's pages are near copies: one made-up text in which a single word differs.
    text = [f"line {i} of a text that was copied over and over, word {i} by word" for i in range(12)]
    copies = {100 + i: "\n".join(["menu", *text[:i % 12], text[i % 12] + f" x{i}", *text[i % 12 + 1:]]) for i in range(40)}
    texts = [(i, f"menu\nown {i}") for i in range(80)] + [*copies.items()]
    got = {r.doc_id: r.text for r in site_lines.drop_site_lines(documents(spark, texts)).collect()}
    assert got == {i: f"own {i}" for i in range(80)} | {i: t.removeprefix("menu\n") for i, t in copies.items()}


def test_rows_that_repeat_an_id_keep_their_own_passages(spark):
    old, own = " ".join(f"old{i}" for i in range(60)), " ".join(f"own{i}" for i in range(60))
    rows = documents(spark, [(1, old), (2, old), (2, own), (2, own), (3, f"{old} end"), (3, own)])
    got = repeated_passages.without_repeated_passages(rows).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept) for r in got) == [
        (1, 0, old), (2, 0, own), (2, 0, own), (2, 60, ""), (3, 60, ""), (3, 60, "end")]


def test_short_benchmark_items_are_found_unchanged(spark):
    items = spark.createDataFrame([(1, "Two Words"), (2, "one two three four five six seven"), (3, "word")], "item_id long, text string")
    texts = [(1, "here are two words"), (2, "two other words"), (3, "x one two three four five six seven y"), (4, "one two three four six seven"), (5, "word")]
    got = decontamination.benchmark_leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words, r.distance) for r in got} == {(1, 1, 2, 2, 0), (3, 2, 1, 7, 0), (5, 3, 0, 1, 0)}
