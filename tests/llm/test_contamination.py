"""The inverted index against a direct search; documents and items are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tilecat.llm import contamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(contamination.CAPITALS, contamination.CAPITALS.lower())


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(documents, items):
    windows = {}
    for item_id, text in items:
        w = words_of(text)
        size = min(10, len(w))
        for j in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[j:j + size]), set()).add(item_id)
    out = []
    for doc_id, text in documents:
        w, hit, found = words_of(text), set(), set()
        for size in {len(x) for x in windows}:
            for j in range(len(w) - size + 1):
                ids = windows.get(tuple(w[j:j + size]))
                if ids:
                    hit.update(range(j, j + size))
                    found |= ids
        out.append((doc_id, len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


@pytest.fixture(scope="module")
def items():
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice("aé b c d Ee f g1".split()) for _ in range(n))) for i, n in enumerate([30, 12, 10, 14, 45])]
    return rows + [(10, "Zebra!"), (11, "blue, Moon"), (12, None), (13, " .,"), (None, "lone item"), (14, rows[0][1]),
                   (15, "never seen words " * 5)]


def test_hits_match_a_direct_search(spark, items):
    rng = random.Random(2)
    documents = []
    for i in range(80):
        w = [rng.choice("aé b c d Ee f g1 x y".split()) for _ in range(rng.randint(0, 60))]
        source = rng.choice(items)[1] or ""
        at = rng.randint(0, 8)
        w[5:5] = source.upper().replace("É", "é").split()[at:at + rng.randint(5, 40)]
        documents.append((i, rng.choice([" ", "\n", ", ", "--"]).join(w)))
    documents += [documents[3], (None, items[0][1]), (90, None), (91, ""), (92, " ?"), (93, "ZEBRA zebra Éebra"), (94, "x " * 20000 + items[1][1])]
    df = spark.createDataFrame([(*d, "old") for d in documents], "doc_id long, text string, n_hit string").repartition(4)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in contamination.mark_contaminated(df, tests).collect()]
    want = brute_force(documents, items)
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(bool(w[2]) for w in want) > 10


def test_changed_quotations_are_proximity_matches(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    documents = [(1, item), (2, item.replace("six", "six and a half")), (3, " ".join(reversed(item.split()))), (4, "one two " * 9)]
    got = {r.doc_id: r for r in contamination.mark_contaminated(
        spark.createDataFrame(documents, "doc_id int, text string"),
        spark.createDataFrame([("q", item)], "item_id string, text string")).collect()}
    assert (got[1].item_ids, got[1].near_item_ids, got[1].n_hit) == (["q"], [], 12)
    assert (got[2].item_ids, got[2].near_item_ids, got[2].n_hit) == ([], ["q"], 0)
    assert not got[4].item_ids and not got[4].near_item_ids


def test_empty_tables(spark, items):
    documents = spark.createDataFrame([], "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert contamination.mark_contaminated(documents, tests).count() == 0
    [row] = contamination.mark_contaminated(spark.createDataFrame([(1, "a b")], documents.schema), tests.limit(0)).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.near_item_ids) == (2, 0, [], [])
