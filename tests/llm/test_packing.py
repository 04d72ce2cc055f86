import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import packing
from starmart.llm.queries import WORD_MODEL
from tests.llm.texts import SCHEMA, rows


@pytest.fixture(scope="module")
def model(spark):
    return packing.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], WORD_MODEL))


def best_fit(counts, capacity):
    """Sequences that best fit needs, one piece after the other, longest first."""
    rooms, used = np.zeros(capacity + 1, int), 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = np.flatnonzero(rooms[length:])
            room = fits[0] + length if len(fits) else capacity
            used += not len(fits)
            rooms[room] -= bool(len(fits))
            rooms[room - length] += 1
    return used


def laid_out(plan, counts):
    """Every piece as (sequence, offset, length), in order."""
    found = []
    for length, n in counts.items():
        sequence, offset = plan.place(np.full(n, length), np.arange(n))
        found += zip(sequence.tolist(), offset.tolist(), [length] * n)
    return sorted(found)


@pytest.mark.parametrize("low, high, n", [(1, 2049, 4000), (600, 800, 4000), (500, 1100, 4000), (1, 2049, 9), (1, 60, 500), (1, 2, 3), (2048, 2049, 5)])
def test_plans_are_gapless_and_no_worse_than_best_fit(low, high, n):
    lengths, numbers = np.unique(np.random.default_rng(n).integers(low, high, n), return_counts=True)
    counts = dict(zip(lengths.tolist(), numbers.tolist()))
    plan = packing.plan(counts, 2048)
    last, end = None, 0
    for sequence, offset, length in laid_out(plan, counts):
        assert offset == (end if sequence == last else 0) and offset + length <= 2048
        last, end = sequence, offset + length
    assert len({s for s, _, _ in laid_out(plan, counts)}) == plan.sequences <= best_fit(counts, 2048)


def test_configurations_beat_best_fit():
    # three of the longest fit into a sequence only with the right mix
    lengths, numbers = np.unique(np.random.default_rng(1).integers(600, 800, 20_000), return_counts=True)
    counts = dict(zip(lengths.tolist(), numbers.tolist()))
    assert packing.plan(counts, 2048).sequences < 0.95 * best_fit(counts, 2048)


def test_small_plans_of_every_kind():
    draw = np.random.default_rng(3)
    for _ in range(300):
        capacity = int(draw.integers(4, 50))
        lengths, numbers = np.unique(draw.integers(1, capacity + 1, draw.integers(0, 50)), return_counts=True)
        counts = dict(zip(lengths.tolist(), numbers.tolist()))
        found = laid_out(packing.plan(counts, capacity), counts)
        assert len({(s, o) for s, o, _ in found}) == len(found) and all(o + length <= capacity for _, o, length in found)


def test_token_pieces_match_the_library(spark, model):
    library = Tokenizer.from_str(model)
    library.encode_special_tokens = True
    odd = ["It's I'LL we've 12³", "a\x0bb\x0cc\r\nd", "x\xa0y　z \x85", "é ́e ΑΣ ΑΣ.", "a<|endoftext|>b", "日本語 🙂‍🙂", "\x1c\x1d a",
           "x" * 3000, "İstanbul ǅ ß"]
    docs = rows() + [(1000 + i, text, None, None, None) for i, text in enumerate(odd)]
    found = packing.token_pieces(spark.createDataFrame(docs, SCHEMA), model, capacity=500, end=7).collect()
    for doc_id, text, *_ in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids + [7]
        pieces = sorted((p for p in found if p.doc_id == doc_id), key=lambda p: p.piece)
        assert [p.start for p in pieces] == list(range(0, len(ids), 500)) and all(p.length == len(p.ids) // 4 for p in pieces)
        assert np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist() == ids, text


def test_packed_rows(spark):
    """Repeated rows, NULL keys and other columns keep their places and values."""
    given = [(None, 5, "x"), (1, 5, None), (1, 5, None), (2, 10, "y"), (3, 1, "z")] * 40
    pieces = spark.createDataFrame(given, "doc_id long, length long, sequence string")
    found = packing.pack(pieces, capacity=10).collect()
    assert sorted((r.doc_id or 0, r.length, r.sequence or "") for r in found) == sorted((a or 0, b, c or "") for a, b, c in given)
    taken = {(r.sequence_id, r.offset + i) for r in found for i in range(r.length)}
    assert len(taken) == sum(g[1] for g in given) and max(o for _, o in taken) < 10
    assert len({r.sequence_id for r in found}) == -(-len(taken) // 10)
    assert packing.pack(pieces.limit(0)).count() == 0


def test_slots_number_every_piece_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "SLOT_ROWS", 7)
    found = packing.pack(spark.range(500).select("id", (1 + F.col("id") % 3).alias("length")), capacity=4).collect()
    assert len({(r.sequence_id, r.offset) for r in found}) == 500
    assert len({r.sequence_id for r in found}) == -(-sum(r.length for r in found) // 4)
