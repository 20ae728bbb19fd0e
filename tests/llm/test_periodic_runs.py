"""Periodic runs against a search over all periods. All texts are made up for these tests."""

import random

from sysvault.llm.periodic_runs import collapse, find_runs, lyndon_lengths, periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)  # the smallest period comes first
            start = max(end, start + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_texts(count: int) -> list[list[bytes]]:
    rng = random.Random(8)
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(6)):
            phrase = [rng.choice([b"a", b"b", b"c", b"d", b"e"]) for _ in range(rng.randrange(1, 6))]
            words += (phrase * 9)[: rng.randrange(1, 40)]
        texts.append(words)
    return texts


def test_lyndon_lengths():
    rng = random.Random(9)
    for _ in range(2000):
        s = [rng.randrange(3) for _ in range(rng.randrange(30))]
        expected = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i for i in range(len(s))]
        assert lyndon_lengths(s) == expected


def test_runs_equal_a_search_over_all_periods():
    for words in made_texts(2000):
        assert find_runs(words) == plain_runs(words)


def test_rows_of_a_table(spark):
    long_text = "start " + "one two three " * 30_000 + "end"
    rows = [(1, "a a a a a a a b", "x"), (2, None, "x"), (3, "", None), (4, "A a A a A a A a", None), (None, long_text, None), (1, "a a a a a a a b", "x")]
    rows += [(10 + i, b" \n".join(w).decode(), None) for i, w in enumerate(made_texts(100))]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    expected = []
    for i, text, _ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words) if i is not None else [(1, 90_000, 3)]
        expected.append((i, runs, collapse(words, runs).decode()))
    assert sorted([(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found], key=str) == sorted(expected, key=str)


def test_collapse_keeps_the_first_period():
    assert collapse(b"say it say it say it say it now".split(), [(0, 8, 2)]) == b"say it now"
    assert collapse([], []) == b""


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
