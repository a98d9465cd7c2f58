"""Token alignment against a comparison of every pair of byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from aerofare.llm.token_alignment import PIECES, RANKS, gallop, token_links

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")


def texts() -> list[str | None]:
    draw = random.Random(4)
    words = ["fare", "Flüge", "très", "  ", "\n", "don't", "2026", "日本", "🙂", "antidisestablishment", "\x00", "<s>", "<|endoftext|>", "▁", "ﬁ", "á", "\t\t", "<0x41>"]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(40)]
    plain = ["".join(draw.choices("abc de.", k=200)) for _ in range(20)]
    return [None, "", " ", "a", "a", "zz" * 3000, *made, *plain, *plain[:5]]


def by_hand(rows) -> list[tuple]:
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECES))
    # Byte-level entries write the bytes without a visible form as characters from 256 on.
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in seen} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in seen)}
    bytes_a = lambda i: bytes(letters[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, held = [], Counter()
    for text in rows:
        spans = []
        for ids, table in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, bytes_a), (b.encode(text or ""), bytes_b)):
            at, own = 0, []
            for i in ids:
                own.append((i, at, at := at + len(table(i))))
            spans.append((own, b"".join(table(i) for i in ids)))
        if not text or any(joined != (" " + text).encode() for _, joined in spans):
            found.append(None)
            continue
        (one, _), (two, _) = spans
        links = [(i, j) for i, s, e in one for j, t, f in two if s < f and t < e]
        ends, groups, start = sorted({e for *_, e in one} & {e for *_, e in two}), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in own if start <= s < end) for own in (one, two)))
            start = end
        held.update(set(links))
        found.append((len(one), len(two), len(ends), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [
        (k, 0, 0, 0, 0, 0, 0, "") if f is None
        else (k, *f[:3], len(f[3]), sum(held[p] == most[p[0]] for p in f[3]), sum(held[p] for p in f[3]), f[4])
        for k, f in enumerate(found)
    ]


@pytest.mark.parametrize("common_pairs", [0, 60, 1 << 19])
def test_links_equal_all_overlaps(spark, common_pairs):
    rows = texts()
    table = spark.createDataFrame([(k, text, 1, 1) for k, text in enumerate(rows)], "doc_id long, text string, row long, n_a long")
    found = token_links(spark, table, os.path.join(FOLDER, RANKS), os.path.join(FOLDER, PIECES), common_pairs)
    assert sorted(map(tuple, found.collect())) == by_hand(rows)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_links(spark, none, os.path.join(FOLDER, RANKS), os.path.join(FOLDER, PIECES)).collect() == []


def test_gallop_finds_each_place_from_any_guess():
    draw = np.random.default_rng(1)
    longer = np.unique(draw.integers(0, 5000, 900))
    shorter = np.append(np.unique(draw.integers(0, longer[-1], 200)), longer[-1])
    guess = draw.integers(0, len(longer), len(shorter))
    assert (gallop(longer, shorter, guess) == np.searchsorted(longer, shorter)).all()
