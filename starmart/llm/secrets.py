"""Secrets in text: written patterns, and strings that a tokenizer can hardly shorten.

Prose takes few tokens for its length; a random string takes many.  Strings
with few characters per token are reported, except digests and identifiers,
which look random but are public.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import SPLIT

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# The longest runs of characters that keys are written in; a hex run of 32 lies inside one.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

# Digests by their number of hex digits, UUIDs, and what names are made of: words, numbers and joints.
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.I)
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
NAME = re.compile(r"[_/=+-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[_/=+-]+)*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[_/=+-]*")


# Shorter ones are mostly abbreviations, which say nothing.
WORD = re.compile(r"[a-z]{4,}")
WORDS = 0.8
# With fewer letters in its words, a name is too short to judge.
LEAST_LETTERS = 10


def looks_random(run: str, encoding: tiktoken.Encoding, most: float) -> bool:
    """Fewer than ``most`` characters per token, and neither a digest nor an identifier.

    Numbers and joints take many tokens in any identifier, so one that is made
    of separate words is judged by its words alone; one without words is a number.
    Rare words take more tokens than prose, so words must stay below ``WORDS`` of the bound;
    about half of all random strings of letters alone do.
    """
    if DIGEST.fullmatch(run) or UUID.fullmatch(run) or len(run) >= most * len(encoding.encode_ordinary(run)):
        return False
    if not NAME.fullmatch(run):
        return True
    words = WORD.findall(run.lower())
    return LEAST_LETTERS <= sum(map(len, words)) < WORDS * most * sum(len(encoding.encode_ordinary(word)) for word in words)


def find(text: str, encoding: tiktoken.Encoding, most: float) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` in order; kinds count as in ``KINDS``, ends are exclusive."""
    low, spans = text.lower(), []
    if any(word in low for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    for run in RUN.finditer(text):
        spans += [(run.start() + m.start(), 2, run.start() + m.end()) for m in HEX.finditer(run[0])]
        if looks_random(run[0], encoding, most):
            spans.append((run.start(), 3, run.end()))
    return sorted(spans)


def scan(docs: DataFrame, tokens: list[bytes], most_per_token: float = 1.9) -> DataFrame:
    """``doc_id, secrets`` with an array of ``(kind, start, end)`` in code points for every whole text.

    NULL and empty texts have no secrets.  Spans of different kinds may
    overlap.  Repeated rows are scanned each; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("secrets", pat_str=SPLIT, special_tokens={},
                                     mergeable_ranks={token: rank for rank, token in enumerate(ranks.value)})
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": start, "end": end} for start, k, end in
                      find(text.as_py() or "", encoding, most_per_token)] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, secrets array<struct<kind: string, start: int, end: int>>"))
