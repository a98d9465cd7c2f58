"""Quality, leaks, line rules, personal data and page verdicts on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from aerofare.llm.decontamination import Passages, benchmark_leaks, masks, seeds
from aerofare.llm.host_trust import judge_pages, spread
from aerofare.llm.line_rules import apply_line_rules
from aerofare.llm.quality_model import document_quality, learn_quality, score_quality
from aerofare.llm.surrogates import replace_personal_data
from aerofare.llm.words import tiles, words


def test_held_out_quality(spark, mid_dir):
    found = document_quality(spark, mid_dir)
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet"))
    judged = found.filter("held_out").join(labels, "doc_id").selectExpr("avg(int(predicted = quality)) share", "count(*) n").first()
    assert judged.n > 50 and judged.share > 0.95
    assert found.filter("score is null or score < 0 or score > 1").isEmpty()


def test_quality_without_labels_or_text(spark):
    documents = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "some words", "z")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    scored = score_quality(documents, learn_quality(documents, labels)).collect()
    assert [r.score for r in scored] == [0.5] * 3 and scored[0].asDict().keys() == {"doc_id", "text", "score", "predicted"}


def test_leaks_survive_substituted_words(spark):
    draw = random.Random(5)
    words = lambda n: ["".join(draw.choices("abcdefg", k=5)) for _ in range(n)]
    items = [words(n) for n in (10, 14, 25, 60)]
    rows = [(100, " ".join(words(300))), (101, None), (102, "")]
    for k, item in enumerate(items):
        changed = item.copy()
        for at in range(6, len(item), 13):
            changed[at] = "changed"
        rows.append((k, " ".join(words(40) + [w.upper() for w in changed] + words(9))))
    benchmark = [(k, "\n".join(item)) for k, item in enumerate(items)] + [(8, None), (9, "too short")]
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")
    for size in (2_000_000, 40):
        found = benchmark_leaks(spark, documents, benchmark, words_a_scan=size).collect()
        assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(k, k, 40) for k in range(4)]
    assert benchmark_leaks(spark, documents, benchmark.limit(0)).count() == 0


def test_masks_catch_every_allowed_change():
    for length in range(1, 14):
        changes = length - -(-80 * length // 100)
        for changed in combinations(range(length), changes):
            assert any(
                all(mark == "0" or at + k not in changed for k, mark in enumerate(mask))
                for mask in masks(length) for at in range(length - len(mask) + 1)
            ), (length, changed)


def test_leaks_with_two_neighbours_changed_and_short_items(spark):
    draw = random.Random(6)
    words = lambda n: ["".join(draw.choices("abcdefg", k=6)) for _ in range(n)]
    items = {13: words(13), 9: words(9), 5: words(5), 3: words(3)}
    changed = {13: (3, 4), 9: (4,), 5: (0,), 3: ()}
    rows = [(n, " ".join(words(20) + ["new" if k in changed[n] else w for k, w in enumerate(item)] + words(20))) for n, item in items.items()]
    rows.append((99, " ".join(words(20) + ["new", *items[3][1:]] + ["new", "new", *items[9][2:]])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.matched_words, r.start_word) for r in benchmark_leaks(spark, documents, benchmark).collect())
    assert found == [(n, n, n - len(changed[n]), 20) for n in sorted(items)]


def test_lines_shared_by_different_documents_go(spark):
    menu = [f"menu entry {chr(97 + k)}" for k in range(10)]
    rows = [(k, "\n".join([*menu, " ".join(f"{chr(97 + k % 26)}{'x' * (k // 26)}{'y' * j}" for j in range(30))]), "h") for k in range(50)]
    rows += [(100 + k, "one text in many copies\n" + " ".join(f"copied{'z' * j}" for j in range(30)), "h") for k in range(20)]
    found = {r.doc_id: r.cleaned for r in apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {k: text.split("\n")[-1] if k < 100 else text for k, text, _ in rows}


def test_line_rules_measure_and_clean(spark):
    menu = "Home  Products  Contact 7 now"
    rows = [(k, f"{menu}\n" + " ".join(f"{chr(97 + k % 26)}{'x' * (k // 26)}{'y' * j}" for j in range(30)), "h", 1) for k in range(40)]
    rows += [(50, menu, "h", 1), (51, None, "h", 1), (52, "", None, 1), (53, "a b c d e f # " * 3 + "\nx\nx", "h", 1)]
    found = {r.doc_id: r for r in apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string, kept int")).collect()}
    assert found[3].kept and found[3].cleaned == rows[3][1].split("\n")[1]
    assert not any(found[k].kept for k in (50, 51, 52, 53)) and found[51].cleaned is None
    for k, text, *_ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[j : j + 5]) for j in range(len(own) - 4)]
        times = Counter(windows)
        repeated = {j + i for j, w in enumerate(windows) if times[w] > 1 for i in range(5)}
        assert (found[k].n_words, found[k].n_repeat_words, found[k].word_chars) == (len(own), len(repeated), sum(map(len, own)))
    assert (found[53].n_symbols, found[53].n_dup_lines) == (3, 1)


def test_surrogates_are_consistent_and_distinct(spark):
    # All names, numbers and addresses are made up for the test.
    rows = [
        "Mr. John Smith and Mrs. Smith, call +1 (407) 555-7710", "or +1 407 555-7710, ask for Frau SMITH",
        "Господин Иванов pays with 1234-5678-1234-5670 or 1234567812345670", None, "", "nothing here 12.5",
        "mail a.b@mail1.example.com, c@mail1.example.com from 10.0.0.7 and 10.0.0.71",
    ]
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(rows)], "doc_id long, text string, value string")
    new = {r.doc_id: r.text for r in replace_personal_data(spark, documents, "key").collect()}
    assert [new[k] for k in (3, 4, 5)] == [None, "", "nothing here 12.5"]
    surname = re.match(r"Mr\. \w+ (\w+) and Mrs\. (\w+), call \+1 \((\d{3})\) (\d{3})-(\d{4})$", new[0])
    assert surname and surname[1] == surname[2] != "Smith"
    assert new[1] == f"or +1 {surname[3]} {surname[4]}-{surname[5]}, ask for Frau {surname[1].upper()}"
    assert re.match(r"Господин [А-Я][а-я]+ pays", new[2]) and "Иванов" not in new[2]
    card = re.search(r"(\d{4})-(\d{4})-(\d{4})-(\d{4}) or (\d{16})", new[2])
    assert "".join(card.groups()[:4]) == card[5] != "1234567812345670"
    mails = re.findall(r"\S+@([\w.]+)", new[6])
    addresses = re.findall(r"\d+\.\d+\.\d+\.\d+", new[6])
    assert mails[0] == mails[1] and len(set(addresses)) == 2 and not {"10.0.0.7", "10.0.0.71"} & set(addresses)
    assert new != {r.doc_id: r.text for r in replace_personal_data(spark, documents, "other key").collect()}


def test_repeated_words_are_laid_at_each_place_once():
    draw = random.Random(8)
    items = [(k, " ".join(draw.choices(["no", "no", "no", "yes"], k=30))) for k in range(5)] + [(9, "no " * 400)]
    passages = Passages(items)
    text = words(next(tiles(pa.array([" ".join(draw.choices(["no", "no", "yes"], k=300)), "no " * 50]))), lower=True)
    expected = {
        (document, owner, at - place)
        for owner, (_, item) in enumerate(items) for mask in masks(len(item.split()))
        for place, seed in enumerate(seeds(words(next(tiles(pa.array([item])))).codes, mask))
        for at in np.flatnonzero(seeds(text.codes, mask) == seed).tolist() for document in [text.documents()[at]]
    }
    found = passages.hits(text.codes, text.documents())
    assert len(found) == len(expected) and set(map(tuple, found.tolist())) == expected
    long = words(next(tiles(pa.array(["no " * 250_000]))))
    assert len(passages.hits(long.codes, long.documents())) > 250_000


def test_later_mentions_and_local_numbers_go_too(spark):
    # The person and the number are made up for the test.
    rows = [
        (1, "Mr. John Smith left. Smith came back; John Smith paid. Smithson did not. Call (407) 555-7710."),
        (2, "Smith alone, +1 407 555-7710 or 407-555-7710"), (3, "x" * 1_000_000), (4, "a." * 200_000 + "@"),
        (5, "at 1700000000000 and 1234-5678-1234-5678"),
    ]
    new = {r.doc_id: r.text for r in replace_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    found = re.match(r"Mr\. (\w+) (\w+) left\. (\w+) came back; (\w+) (\w+) paid\. Smithson did not\. Call \((\d{3})\) (\d{3})-(\d{4})\.$", new[1])
    assert found[1] == found[4] != "John" and found[2] == found[3] == found[5] != "Smith" and found[6] + found[7] + found[8] != "4075557710"
    assert new[2] == f"Smith alone, +1 {found[6]} {found[7]}-{found[8]} or {found[6]}-{found[7]}-{found[8]}"
    assert [new[k] for k in (3, 4, 5)] == [text for k, text in rows if k > 2]


def test_repeated_rows_keep_their_share_of_own_lines(spark):
    menu = "Home | Search | Contact us today"
    rows = [(k, f"{menu}\nthis page number {chr(97 + k)} says something of its own in many plain words", "h") for k in range(26)]
    judged = apply_line_rules(spark.createDataFrame(rows + rows[:1] * 3, "doc_id long, text string, source string")).collect()
    assert {r.left_share for r in judged if r.doc_id == 0} == {next(r.left_share for r in judged if r.doc_id == 1)}
    assert all(menu not in r.cleaned and 0 < r.left_share < 1 for r in judged)


def test_page_verdicts(spark):
    link = '<a href="{}">x</a>'.format
    pages = [
        (1, "https://a.EXAMPLE.net/en/1?x#y", link("/home")), (2, "http://b.example.net/de/", link("//good.info/x")),
        (3, "http://b.example.net", ""), (4, None, None), (5, "no scheme/en", link("mailto:x")),
        (6, "https://spam.info/", link("http://b.example.net/de/") * 3), (7, "https://good.info?q=/a", ""), (8, "https://xnet/a", ""),
    ] + [(k, f"https://plain{k}.info/", "") for k in range(20, 30)]
    found = {r.page_id: r for r in judge_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [(found[k].host, found[k].path, found[k].rule, found[k].verdict) for k in (1, 2, 3, 4, 5, 7, 8)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.example.net", "/de/", "net/", "block"), ("b.example.net", "", None, "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("good.info", "", None, "allow"), ("xnet", "/a", None, "allow"),
    ]
    assert found[6].verdict == "block" and len(found) == len(pages)


def test_spread_matches_plain_iteration(spark):
    links = [("t", "a", "b", 0.5), ("t", "a", "c", 0.5), ("t", "b", "a", 1.0), ("t", "c", "c", 1.0)]
    score = {"a": 1.0}
    for _ in range(10):
        score = {h: 0.6 * sum(score.get(s, 0) * w for _, s, t, w in links if t == h) + (0.4 if h == "a" else 0) for h in "abc"}
    found = spread(spark, spark.createDataFrame(links, "kind string, source string, target string, share double"), spark.createDataFrame([("t", "a", 1.0)], "kind string, host string, seed double"))
    assert {r.host: round(r.score, 9) for r in found.collect()} == {h: round(x, 9) for h, x in score.items()}
