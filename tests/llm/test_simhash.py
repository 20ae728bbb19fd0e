"""SimHash groups against a comparison of all fingerprints. All texts are made up for these tests."""

import numpy as np
import xxhash

from sysvault.llm.simhash import _segment_masks, simhash, simhash_groups

SCHEMA = "doc_id long, text string, print string, component string"
WORDS = "red orange yellow green blue indigo violet black white grey brown pink".split()


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    width = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in range(len(words) - width + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(WORDS, 120)) for _ in range(12)]
    edited = []
    for _ in range(60):  # one large group of copies that differ in a word or two
        words = base[0].split()
        for place in rng.integers(0, 120, rng.integers(1, 3)):
            words[place] = "edited"
        edited.append(" ".join(words))
    return [*base, *edited, base[1].upper(), base[2], None, None, "", " \n", "two words", "Ünïcode é 漢字", " ".join(rng.choice(WORDS, 70_000))]


def plain_groups(rows: list[tuple]) -> list[tuple]:
    prints = [plain_fingerprint(r[1]) for r in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for r, x in zip(rows, label):
        if r[0] is not None:
            least[x] = min(r[0], least.get(x, r[0]))
    return sorted(((r[0], f"{p:016x}", least.get(x)) for r, p, x in zip(rows, prints, label)), key=str)


def found_groups(docs) -> list[tuple]:
    return sorted(((r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash_groups(docs).collect()), key=str)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = [(i, t, "other", "9") for i, t in enumerate(made_texts())]
    rows += [rows[3], (None, rows[4][1], None, None), (None, "nothing like the others at all", None, None)]
    assert found_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)) == plain_groups(rows)


def test_empty_table(spark):
    assert found_groups(spark.createDataFrame([], SCHEMA)) == []


def test_close_fingerprints_share_a_variant():
    rng = np.random.default_rng(3)
    for bits in (2, 3, 4, 7):
        masks = [m % (1 << 64) for m in _segment_masks(bits)]
        for _ in range(200):
            a = int(rng.integers(0, 2**63))
            b = a
            for place in rng.choice(64, bits, replace=False):
                b ^= 1 << int(place)
            assert any(a & m == b & m for m in masks)


def test_simhash_of_text_without_words():
    assert simhash(b"") == simhash(b" \t\n") == 0


def test_no_table_of_fingerprints_is_gathered_on_the_driver(spark):
    docs = spark.createDataFrame([(i, f"one two three four five {i % 7}") for i in range(40)], "doc_id long, text string")
    found = simhash_groups(docs)
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
