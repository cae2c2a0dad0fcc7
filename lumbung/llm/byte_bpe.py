"""Byte-level BPE with a sentencepiece model made from a rank file.

The vocabulary's byte strings are spelled with one character per byte and
scored by falling rank, so sentencepiece merges the same pairs in the same
order as the rank file prescribes.  Nothing is trained.  Token ids travel as
packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType
from sentencepiece import SentencePieceProcessor

#: How texts are cut before merging; merges never cross a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte b is written as the character FIRST_CHARACTER + b.
FIRST_CHARACTER = 0x100
SPELLING = {byte: FIRST_CHARACTER + byte for byte in range(256)}

#: Encoded pre-tokens that a worker remembers, and pre-tokens handled at a time in a long text.
REMEMBERED = 400_000
AT_A_TIME = 200_000

#: Texts are handed to Python in batches of about so many rows.
BATCH_ROWS = 512


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def spell(token: bytes) -> str:
    return token.decode("latin-1").translate(SPELLING)


def model_of(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model with the vocabulary's pieces in rank order."""
    from sentencepiece import sentencepiece_model_pb2 as messages

    model = messages.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=spell(token), score=-rank, type=messages.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=messages.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = messages.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(model.pieces) - 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBPE(dict):
    """Encoder and decoder; as a dict it maps pre-tokens met so far to their packed ids."""

    def __init__(self, ranks: dict[bytes, int], model: bytes | None = None, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = ranks
        self.ids = sorted(ranks.values())
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.pieces = SentencePieceProcessor(model_proto=model or model_of(ranks))

    def __missing__(self, piece: str) -> bytes:
        token = piece.encode()
        rank = self.ranks.get(token)
        found = [rank] if rank is not None else [self.ids[k] for k in self.pieces.encode(spell(token))]
        packed = self[piece] = struct.pack(f"<{len(found)}I", *found)
        return packed

    def encode(self, text: str) -> bytes:
        """Packed token ids of the whole text."""
        if len(self) > REMEMBERED:
            self.clear()
        if len(text) <= AT_A_TIME:
            return b"".join([self[piece] for piece in self.split.findall(text)])
        found, packed = (match.group() for match in self.split.finditer(text)), []
        while pieces := list(islice(found, AT_A_TIME)):
            packed += [self[piece] for piece in pieces]
            if len(self) > REMEMBERED:
                self.clear()
        return b"".join(packed)

    def decode(self, packed: bytes) -> bytes:
        """Bytes of the text that the packed ids stand for."""
        tokens = self.tokens
        return b"".join([tokens[rank] for rank in struct.unpack(f"<{len(packed) // 4}I", packed)])


#: The coder of this worker process by the digest of its model, kept from task to task.
_READY: dict[str, ByteBPE] = {}


@dataclass
class Vocabulary:
    """A vocabulary on its way to the executors; its size does not depend on the data."""

    shared: Broadcast
    digest: str

    @staticmethod
    def load(spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Read a rank file on the driver; by default the multilingual one in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        ranks = read_ranks(path)
        model = model_of(ranks)
        return Vocabulary(spark.sparkContext.broadcast((ranks, model)), hashlib.sha256(model).hexdigest())

    def coder(self) -> ByteBPE:
        """The encoder and decoder of the process that calls."""
        if self.digest not in _READY:
            _READY.clear()
            _READY[self.digest] = ByteBPE(*self.shared.value)
        return _READY[self.digest]


def _with_column(rows: DataFrame, source: str, name: str, code) -> DataFrame:
    """``rows`` with the binary column ``name``, made from ``source`` value by value."""
    rows = rows.select(*[c for c in rows.columns if c != name])
    where = rows.columns.index(source)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                made = pa.array([code(value.as_py()) for value in batch.column(where)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, name])

    schema = StructType([*rows.schema.fields, StructField(name, BinaryType())])
    return rows.mapInArrow(add, schema)


def encode_texts(rows: DataFrame, vocabulary: Vocabulary, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Add the packed token ids of ``text``; a null text has none, like an empty one.

    Special tokens' strings are ordinary text.  A column of the name
    ``tokens`` is replaced; other columns, repeated rows included, stay.
    """
    return _with_column(rows, text, tokens, lambda value: vocabulary.coder().encode(value or ""))


def decode_tokens(rows: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Add the UTF-8 bytes that the packed ids in ``tokens`` stand for; none for null."""
    return _with_column(rows, tokens, decoded, lambda value: vocabulary.coder().decode(value or b""))
