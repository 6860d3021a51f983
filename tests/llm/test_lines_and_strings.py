"""Line runs, repeated strings and near-duplicates against direct searches
over all pairs of places in small tables."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tierwise.llm.components import components
from tierwise.llm.line_dedup import remove_repeated_lines
from tierwise.llm.ngram_join import keep_one_of_each, near_duplicates
from tierwise.llm.substring_dedup import remove_repeated_strings, repeated_starts

SCHEMA = "doc_id long, text string"


def lines_left(docs, min_words):
    """Each text without every run of lines that occurs earlier."""
    texts = [t.split("\n") for _, t in docs]
    first, runs = {}, []
    for d, lines in enumerate(texts):
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(len(x.split()) for x in lines[a : b + 1]) >= min_words:
                    first.setdefault(tuple(lines[a : b + 1]), (d, a, b))
                    runs.append((d, a, b))
    gone = defaultdict(set)
    for d, a, b in runs:
        e = first[tuple(texts[d][a : b + 1])]
        if e != (d, a, b):
            gone[d].update(range(max(a, e[2] + 1) if e[0] == d else a, b + 1))
    return {i: "\n".join(x for k, x in enumerate(texts[d]) if k not in gone[d]) for d, (i, _) in enumerate(docs)}


@pytest.mark.parametrize("seed", [1, 2])
def test_line_runs_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    docs = [(i, "\n".join(rng.choice(["a b", "c", "d e f", "", "g h", "x"]) for _ in range(rng.randint(1, 12)))) for i in range(30)]
    docs += [(50 + i, docs[i][1]) for i in range(4)]
    got = remove_repeated_lines(spark.createDataFrame(docs, SCHEMA), min_words=6).collect()
    assert {r.doc_id: r.text for r in got} == lines_left(docs, 6)


def test_line_runs_odd_rows(spark):
    passage = "\n".join(["one two three four", "five six"])
    rows = [(None, passage, 1), (2, None, 2), (3, "", 3), (4, f"own\n{passage}", 4), (5, "alone", 5), (5, "alone", 6)]
    table = spark.createDataFrame(rows, "doc_id long, text string, removed_lines long")
    got = {(r.doc_id, r.text, len(r.removed_lines)) for r in remove_repeated_lines(table, min_words=6).collect()}
    assert got == {(None, passage, 0), (2, None, 0), (3, "", 0), (4, "own", 1), (5, "alone", 0)}
    assert remove_repeated_lines(table.limit(0)).count() == 0


def test_interval_expansion_matches_counts():
    rng = random.Random(3)
    for _ in range(300):
        text = [0]
        for _ in range(rng.randint(1, 4)):
            text += [rng.choice([1, 2]) for _ in range(rng.randint(1, 30))] + [0]
        for length in (7, 10):
            strings = [tuple(text[i : i + length]) for i in range(len(text) - length + 1)]
            count, found = Counter(strings), repeated_starts(np.array(text), length)
            assert all(found[i] == (count[s] > 1) for i, s in enumerate(strings) if 0 not in s)


def bytes_left(docs, length):
    data = [(i, (t or "").encode()) for i, t in docs]
    count = Counter(b[k : k + length] for _, b in data for k in range(len(b) - length + 1))
    out = []
    for i, b in data:
        gone = {k + j for k in range(len(b) - length + 1) if count[b[k : k + length]] > 1 for j in range(length)}
        out.append((i, len(b), len(gone), bytes(x for k, x in enumerate(b) if k not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [2_000_000, 300])
def test_repeated_strings_match_counts(spark, block_bytes):
    rng = random.Random(4)
    parts = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(5, 60))) for _ in range(12)]
    docs = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 6)))) for i in range(60)] + [(60, None), (61, ""), (None, parts[0] * 3), (1, "x" * 90), (1, "x" * 90)]
    got = remove_repeated_strings(spark.createDataFrame(docs, SCHEMA), length=40, anchor=12, block_bytes=block_bytes).collect()
    assert sorted(((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), bytes(r.kept)) for r in got), key=str) == bytes_left(docs, 40)


def groups(docs, n=5, percent=80):
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: min((docs[i][0] for i in range(len(docs)) if root[i] == r and docs[i][0] is not None), default=None) for r in root}
    return sorted(((d, len(s), least[r]) for (d, _), s, r in zip(docs, sets, root, strict=True)), key=str)


@pytest.mark.parametrize("block_ngrams", [3_000_000, 400])
def test_near_duplicates_match_all_pairs(spark, block_ngrams):
    rng = random.Random(5)
    base = [[rng.choice("abcdefghijklmnop") + str(rng.randint(0, 9)) for _ in range(60)] for _ in range(6)]
    docs = []
    for i in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice(["New", "edit", "z"])
        docs.append((i, " ".join(words)))
    docs += [(200, None), (201, ""), (202, " \n"), (203, "Two words"), (204, "two  WORDS"), (None, docs[0][1]), (3, docs[3][1])]
    # Near copies of each other, none of them with an id.
    docs += [(None, " ".join(f"n{j}" if j != i else "edit" for j in range(60))) for i in [*range(12), 3, 3]]
    got = near_duplicates(spark.createDataFrame(docs, SCHEMA), block_ngrams=block_ngrams).collect()
    assert sorted(map(tuple, got), key=str) == groups(docs)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(4, text, "x"), (2, text, "y"), (2, text, "y"), (7, "other words here", "z"), (8, None, "n")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, n string"))
    assert sorted(map(tuple, kept.collect())) == [(2, text, "y"), (7, "other words here", "z"), (8, None, "n")]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}
