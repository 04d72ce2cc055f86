"""Byte-level BPE by a sentencepiece model that is written directly from a rank file.

Each byte becomes one printable character, each token of the vocabulary a
piece scored by its negative rank, and the normaliser changes nothing, so the
model merges just as the ranks say.  Texts are cut into pre-tokens first.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import pieces

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+"
         rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
# White space that touches other white space decides together where it is cut.
_CLOSE = regex.compile(rf"[{_WHITE}]{{2}}")
# Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED = 300_000


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` file (base64 token and rank per line) in rank order."""
    lines = sorted((int(rank), base64.b64decode(token)) for token, rank in
                   (row.value.split() for row in spark.read.text(path).where("value != ''").collect()))
    if [rank for rank, _ in lines] != list(range(len(lines))):
        raise ValueError(f"ranks in {path} are not 0, 1, 2 ...")
    return [token for _, token in lines]


def byte_characters() -> str:
    """256 characters, one for each byte; none is white space or a control character."""
    return "".join(chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(256 + b) for b in range(256))


def _number(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(key: int, value: bytes | int) -> bytes:
    """One protocol buffer field: a number, or bytes with their length."""
    if isinstance(value, int):
        return _number(key << 3) + _number(value)
    return _number(key << 3 | 2) + _number(len(value)) + value


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    shown = byte_characters()

    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + _number(2 << 3 | 5) + struct.pack("<f", score) + _field(3, kind))

    pieces = [piece("".join(shown[b] for b in token), -rank, 1) for rank, token in enumerate(tokens)]
    trainer = _field(3, 2) + _field(4, len(tokens) + 1)  # model type BPE, vocabulary size
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join([*pieces, piece("<unk>", 0, 2), _field(2, trainer), _field(3, normaliser)])


class Encoder:
    """Encodes texts to arrays of ids; remembers the words it has met."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT)
        self.shown = dict(enumerate(byte_characters()))
        self.words: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        cut = [self.split.findall(word) for word in words]
        flat = [part.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.shown)
                for parts in cut for part in parts]
        ids = iter(self.pieces.encode(flat, num_threads=1))
        for word, parts in zip(words, cut):
            found = [i for _ in parts for i in next(ids)]
            self.words[word] = np.array(found, "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        # " word" is cut alike wherever it stands, unless white space meets white space
        if _CLOSE.search(text):
            words = self.split.findall(text)
        else:
            first, *rest = text.split(" ")
            words = [first, *[" " + word for word in rest]]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        if new := [word for word in dict.fromkeys(words) if word not in self.words]:
            self._learn(new)
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4")


def spell(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def encode(docs: DataFrame, tokens: list[bytes], check: bool = False) -> DataFrame:
    """``doc_id, token_ids`` of every whole text; NULL and empty texts have no ids.

    With ``check``, the ids are decoded in the same pass, which spares sending
    them to a second set of workers: ``decoded`` holds the bytes they stand for.
    """
    model = docs.sparkSession.sparkContext.broadcast(piece_model(tokens))
    known = docs.sparkSession.sparkContext.broadcast(tokens) if check else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value)
        for batch in pieces(batches):
            ids = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            found = {"doc_id": batch.column(0), "token_ids": pa.ListArray.from_arrays(ends, np.concatenate(ids))}
            if known:
                found["decoded"] = pa.array([spell(row, known.value) for row in ids], pa.binary())
            yield pa.RecordBatch.from_pydict(found)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, token_ids array<int>" + ", decoded binary" * check))


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``token_ids`` stand for; NULL ids give no bytes."""
    known = encoded.sparkSession.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def spelled(ids):
        return ids.map(lambda row: b"" if row is None else spell(row, known.value))

    return encoded.withColumn("decoded", spelled("token_ids"))
