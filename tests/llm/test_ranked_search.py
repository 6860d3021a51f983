"""Ranked search against a search of all documents, one by one."""

import collections
import math
import random
import re

import pytest

from tierwise.llm import ranked_search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(docs, items, k):
    own = [(i, t, collections.Counter(t)) for i, text in docs if (t := terms(text))]
    n, total = len(own), sum(len(t) for _, t, _ in own)
    df = collections.Counter(x for *_, c in own for x in c)
    out = []
    for item, text in items:
        scores = []
        for i, t, c in own:
            m = 75 + 25 * len(t) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[x] + 1))) * (10**9 * c[x] // (1000 * c[x] + 12 * m)) for x in terms(text) if x in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard_docs,group_queries,block_docs", [(10_000, 100, 64), (40, 3, 4)])
def test_results_match_a_direct_search(spark, shard_docs, group_queries, block_docs):
    rng = random.Random(4)
    vocabulary = ["The", "of", "É", "中文", *[f"w{i}" for i in range(60)]]
    draw = lambda n: " ".join(rng.choices(vocabulary, [40, 30, 5, 5, *[60 / (i + 1) for i in range(60)]], k=n))
    docs = [(i, draw(rng.choice([0, 1, 5, 30, 200]))) for i in range(300)]
    docs += [(300 + i, docs[7][1] + " w59 w58") for i in range(60)] + [(900, None), (901, ""), (902, "?!"), (None, draw(20)), (5, draw(9)), (903, "x" * 300_000 + " of w3")]
    items = [(f"i{i}", draw(rng.randint(1, 25))) for i in range(12)] + [("none", None), ("odd", "unseen"), (None, "W59 w59, of"), ("i1", "w40 w41")]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item_id string, score int").repartition(7)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id string, text string, doc_id int")
    got = ranked_search.ranked(df, asked, k=6, shard_docs=shard_docs, group_queries=group_queries, block_docs=block_docs).collect()
    assert sorted(map(tuple, got), key=repr) == direct(docs, items, 6)


def test_empty_tables_give_no_results(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked(docs.limit(0), items).count() == 0
    assert ranked_search.ranked(docs, items.limit(0)).count() == 0
