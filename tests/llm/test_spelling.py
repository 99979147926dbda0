"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from staffcast.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(counts: dict[str, int], times: int) -> set[tuple]:
    near = {w: sorted((-counts[x], x) for x in counts if _near(w, x)) for w in counts}
    form = {w: x[0][1] if x and -x[0][0] >= times * counts[w] else None for w, x in near.items()}
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def _variant(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abcé")
    return rng.choice((word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]))


def _vocabulary(size: int) -> dict[str, int]:
    """Made-up words, many of them variants of each other, with tied counts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé", k=rng.randrange(6, 12))) for _ in range(size // 4)]
    while len(words) < size:
        words.append(_variant(rng, rng.choice(words)))
    return {w: rng.choice((5, 6, 30, 31, 160, 900)) for w in words if len(w) >= 6}


def test_near_words_match_all_pairs(spark):
    counts = _vocabulary(700) | {"x" * 3_000: 5, "x" * 3_001: 50}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    expected = {}
    for word in counts:
        if near := sorted((-counts[x], x) for x in counts if _near(word, x)):
            expected[word] = (len(near), near[0][1], -near[0][0])
    for index_words in (4_096, 20):  # the second deals crowded halves over several indexes
        found = spelling.near_words(table, index_words).collect()
        assert {r["word"]: (r["n_near"], r["near"], r["near_n"]) for r in found} == expected
        assert len(found) == len(expected)


def test_spelling_variants_match_all_pairs(spark):
    counts = _vocabulary(150)
    runs = [w.upper() if i % 3 == 0 and "é" not in w else w for w, n in counts.items() for i in range(n)]
    random.Random(1).shuffle(runs)
    texts = [" 1-".join(runs[i : i + 200]) for i in range(0, len(runs), 200)]
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, "", "short words", "z" * 50_000, "É" * 6])]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "doc_id bigint, text string, word string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    read = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs)
    assert read == counts
    assert {tuple(r) for r in found.collect()} == _plain(counts, 5)


def test_empty_tables(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
