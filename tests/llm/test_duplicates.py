"""Near duplicates and repeated text against brute force, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from aerofare.llm.byte_repeats import PERIOD, difference_cover, remove_repeated_strings
from aerofare.llm.components import connected_components
from aerofare.llm.near_duplicates import near_duplicate_groups
from aerofare.llm.phrase_repeats import remove_repeated_phrases
from aerofare.llm.repeats import GROUP_BYTES

SCHEMA = "doc_id long, text string, band long, run long"


def texts(seed: int = 3) -> list[str | None]:
    """Random texts with edited copies, shared passages, repeats inside a text and odd rows."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdéß", k=draw.randint(1, 7))) for _ in range(400)]
    words = lambda n: draw.choices(vocabulary, k=n)
    passage, out = words(70), []
    for _ in range(12):
        own = words(draw.randint(60, 200))
        out.append(" ".join(own))
        for _ in range(draw.randint(0, 4)):
            copy = own.copy()
            for _ in range(draw.randint(0, 9)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            out.append("\n".join(copy))
        out.append(" ".join(words(30) + passage[draw.randint(0, 15):] + words(20)))
    period = "".join(draw.choices("xyz", k=37))
    return [*out, None, "", "  \t\n", "one two", "ONE  two", "a" * 900, period * 9, "ü" * 150, out[0], out[0], "\x00 nul " * 60]


def table(spark, rows):
    return spark.createDataFrame([(k, text, 1, 2) for k, text in enumerate(rows)], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    own = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set()


@pytest.mark.parametrize("block_characters", [16_000_000, 2_000])
def test_groups_follow_all_links(spark, block_characters):
    rows = texts()
    sets = [shingles(t) for t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r for r in near_duplicate_groups(spark, table(spark, rows), block_characters).collect()}
    assert {k: r.component_id for k, r in found.items()} == dict(enumerate(group))
    assert all(r.n_shingles == len(sets[k]) and r.kept == (k == r.component_id) for k, r in found.items())


@pytest.mark.parametrize("block_characters", [16_000_000, 100_000])
def test_one_member_links_a_text_to_a_large_group(spark, block_characters):
    draw = random.Random(11)
    edited = lambda own, places: ["".join(draw.choices("abcdefgh", k=9)) if k in places else w for k, w in enumerate(own)]
    base = edited([""] * 1004, range(1004))
    members = [edited(base, [5 + 3 * k]) for k in range(300)]
    linked_by = {300 + k: 150 + 12 * k for k in range(12)}
    rows = [" ".join(own) for own in members]
    rows += [" ".join(edited(members[of], draw.sample([at for at in range(8, 990, 10) if abs(at - 5 - 3 * of) > 5], 28))) for of in linked_by.values()]
    sets = [shingles(t) for t in rows]
    near = {a: [b for b in range(len(rows)) if b != a and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])] for a in linked_by}
    assert near == {a: [of] for a, of in linked_by.items()}
    assert {r.component_id for r in near_duplicate_groups(spark, table(spark, rows), block_characters).collect()} == {0}


def test_groups_of_odd_tables(spark):
    assert near_duplicate_groups(spark, table(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_groups(spark, rows).collect())
    assert found == [(0, None, True), (1, 1, True), (1, 1, True), (4, 1, False)]


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(40)] + [(90, 100), (95, 100), (7, 7)]
    found = dict(connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect())
    assert {k: found.get(k, k) for k in (1, 17, 40, 95, 100)} == {1: 0, 17: 0, 40: 0, 95: 90, 100: 90}


def unbroken() -> list[str]:
    """Long texts of one unit or of a few in turn, over and over, with a break in some."""
    rows = ["a " * n for n in (40, 700, 1300, 1900)] + ["b a c " * 500, "a c b " * 450 + "a " * 300]
    return rows + ["x" * 1500, "x" * 2100 + "y" + "x" * 900, "xyz" * 700, "xyz" * 400 + "q" + "zxy" * 300]


@pytest.mark.parametrize("made", [texts, unbroken])
@pytest.mark.parametrize("group_bytes", [GROUP_BYTES, 2])
def test_phrases_of_earlier_documents_go(spark, made, group_bytes):
    rows = made()
    first: dict[tuple[str, ...], int] = {}
    for k, text in enumerate(rows):
        own = words_of(text)
        for at in range(len(own) - 49):
            first.setdefault(tuple(own[at : at + 50]), k)
    found = {r.doc_id: r for r in remove_repeated_phrases(spark, table(spark, rows), group_bytes=group_bytes).collect()}
    for k, text in enumerate(rows):
        own = words_of(text)
        gone = {at + j for at in range(len(own) - 49) if first[tuple(own[at : at + 50])] < k for j in range(50)}
        assert found[k].kept_text == " ".join(w for j, w in enumerate(own) if j not in gone)
        assert (found[k].n_words, found[k].n_removed) == (len(own), len(gone))


@pytest.mark.parametrize("made", [texts, unbroken])
@pytest.mark.parametrize("group_bytes", [GROUP_BYTES, 2])
def test_strings_that_occur_twice_go(spark, made, group_bytes):
    rows = made()
    data = [(t or "").encode() for t in rows]
    seen: dict[bytes, int] = {}
    for own in data:
        for at in range(len(own) - 199):
            seen[own[at : at + 200]] = seen.get(own[at : at + 200], 0) + 1
    found = {r.doc_id: r for r in remove_repeated_strings(spark, table(spark, rows), group_bytes=group_bytes).collect()}
    for k, own in enumerate(data):
        gone = {at + j for at in range(len(own) - 199) if seen[own[at : at + 200]] > 1 for j in range(200)}
        assert bytes(found[k].kept) == bytes(b for j, b in enumerate(own) if j not in gone)
        assert (found[k].n_removed, found[k].n_spans) == (len(gone), sum(j - 1 not in gone for j in gone))


def test_empty_tables_lose_nothing(spark):
    assert remove_repeated_phrases(spark, table(spark, [])).count() == 0
    assert remove_repeated_strings(spark, table(spark, [])).count() == 0


def test_cover_reaches_every_difference():
    cover = difference_cover(PERIOD)
    assert {(a - b) % PERIOD for a in cover for b in cover} == set(range(PERIOD))
