import random

import pyarrow as pa

from starmart.llm import repeats
from starmart.llm.shingles import word_hashes
from tests.llm.texts import SCHEMA, rows


def brute_force(words):
    """All runs of a list of words, by trying every period at every place."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        end = 0
        while end + period < n:
            start = end
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            passage = words[start:start + length]
            if length >= max(6, 4 * period) and not any(passage[p:] == passage[:-p] for p in range(1, period)):
                found.append((start, length, period))
            end += end == start or end + period < n
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(draw):
    """Words of few kinds, with blocks that repeat and end early."""
    words, kinds = [], draw.choice(["ab", "abcA", "abcdefgh"])
    while len(words) < draw.choice([1, 8, 60, 150]):
        words += [draw.choice(kinds) for _ in range(draw.randint(1, 14))] * draw.choice([1, 1, 3, 4, 5, 9])
        del words[len(words) - draw.randint(0, 5):]
    return words


def test_runs_match_brute_force():
    draw = random.Random(8)
    for _ in range(150):
        texts = [made_up(draw) for _ in range(draw.randint(1, 6))] + [[]]
        got = repeats.periodic_runs(*word_hashes(pa.array([" ".join(t) for t in texts]), fold=False))
        assert [tuple(map(int, r)) for r in got] == [(i, *r) for i, t in enumerate(texts) for r in brute_force(t)]


def test_collapsing_whole_texts(spark):
    docs = rows() + [(900, "so  so so\nso so so ends", None, None, None), (900, None, None, None, None), (None, "a b c " * 4, None, None, None),
                     (901, "So so so so so so", None, None, None), (902, "x y " * 200_000 + "z", None, None, None)]
    found = repeats.collapse_runs(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(found) == len(docs)
    told = {(r.doc_id, r.collapsed): [tuple(run) for run in r.runs] for r in found}
    assert told[900, "so ends"] == [(0, 6, 1)] and told[900, ""] == [] and told[None, "a b c"] == [(0, 12, 3)]
    assert told[901, "So so so so so so"] == [] and told[902, "x y z"] == [(0, 400_000, 2)]
    for doc_id, text, *_ in docs[:len(rows())]:
        words = (text or "").encode().split()
        assert [r for (i, _), r in told.items() if i == doc_id] == [brute_force(words)] if len(words) < 2000 else True


def test_empty_table(spark):
    assert repeats.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
