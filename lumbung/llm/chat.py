"""Pack conversations for training so that shared beginnings are stored once.

Conversations that start with the same turns form a tree.  A pack holds a
piece of that tree depth first: every turn's tokens once, their position in
their own conversation, and the stretches of the pack that they may attend to,
which are the turns before them in that conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.byte_bpe import ByteBPE, Vocabulary

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"

#: A pack is closed once it holds so many tokens or conversations.
PACK_TOKENS = 16_384
PACK_CONVERSATIONS = 512

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """The text without ``<|``: every ``<``, backslashes, ``|`` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """The role in one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass
class Turn:
    """A turn in a pack: tokens ``first`` to ``last`` (exclusive), and the turns it continues."""

    key: tuple[str, str]
    first: int
    last: int
    before: list[tuple[int, int]]
    conversations: list = field(default_factory=list)


class Pack:
    """Tokens, positions and loss mask of a piece of the tree."""

    def __init__(self, coder: ByteBPE):
        self.coder = coder
        self.start, self.end = (max(coder.ids) + k for k in (1, 2))
        self.tokens, self.positions, self.learnt = [], [], []
        self.turns: list[Turn] = []
        self.path: list[Turn] = []
        self.size = self.conversations = 0

    def add(self, name, turns: list[tuple[str, str]]) -> None:
        """Add a conversation; the turns that it shares with the one before are there already."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared].key == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            head = np.frombuffer(self.coder.encode(escape_role(role) + "\n"), "<u4")
            body = np.frombuffer(self.coder.encode(escape(text)), "<u4")
            tail = np.frombuffer(self.coder.encode("\n"), "<u4")
            tokens = np.concatenate([[self.start], head, body, [self.end], tail]).astype("<u4")
            learnt = np.zeros(len(tokens), np.uint8)
            if role == LEARNT_ROLE:
                learnt[1 + len(head) : 1 + len(head) + len(body)] = 1
            before = [(turn.first, turn.last) for turn in self.path]
            depth = sum(last - first for first, last in before)
            turn = Turn((role, text), self.size, self.size + len(tokens), before)
            self.tokens.append(tokens)
            self.positions.append(np.arange(depth, depth + len(tokens), dtype="<u4"))
            self.learnt.append(learnt)
            self.size = turn.last
            self.turns.append(turn)
            self.path.append(turn)
        self.path[-1].conversations.append(name)
        self.conversations += 1

    def row(self) -> dict:
        return {
            "tokens": np.concatenate(self.tokens).tobytes(),
            "positions": np.concatenate(self.positions).tobytes(),
            "learnt": np.concatenate(self.learnt).tobytes(),
            "turns": [
                {
                    "first": turn.first,
                    "last": turn.last,
                    "attends": [{"first": first, "last": last} for first, last in turn.before],
                    "conversations": turn.conversations,
                }
                for turn in self.turns
            ],
        }


def _pack_type(id_type: str) -> str:
    span = "first: int, last: int"
    turn = f"struct<{span}, attends: array<struct<{span}>>, conversations: array<{id_type}>>"
    return f"tokens binary, positions binary, learnt binary, turns array<{turn}>"


def pack_conversations(
    rows: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Packs of all conversations: ``tokens``, ``positions``, ``learnt`` and ``turns``.

    Tokens and positions are packed little-endian 32-bit integers; ``learnt``
    has a byte per token, 1 where the loss counts (the assistant's texts).  Each
    of the ``turns`` names its stretch of the pack, the earlier stretches that
    it attends to, and the conversations that end with it.

    Rows are ordered by turn, then role and text; null turns come first, null
    roles and texts are empty, and a repeated row is a turn of its own.  The
    conversations are dealt to tasks by ranges of their whole content, so a
    beginning that a third of them share is spread like any other; it is
    stored once per pack.
    """
    turn = F.struct(
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    whole = rows.groupBy(F.col(id_column).alias("_id")).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    path = F.transform("_turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = whole.withColumn("_path", path).repartitionByRange("_path", "_id").sortWithinPartitions("_path", "_id")
    id_type = whole.schema["_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = Pack(vocabulary.coder())
        for batch in batches:
            schema = _pack_schema(batch.schema.field("_id").type)
            for name, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                pack.add(name, [(turn["role"], turn["text"]) for turn in turns])
                if pack.size >= PACK_TOKENS or pack.conversations >= PACK_CONVERSATIONS:
                    yield pa.RecordBatch.from_pylist([pack.row()], schema)
                    pack = Pack(pack.coder)
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], schema)

    return ordered.select("_id", "_turns").mapInArrow(build, _pack_type(id_type))


def _pack_schema(id_type: pa.DataType) -> pa.Schema:
    span = [("first", pa.int32()), ("last", pa.int32())]
    turn = pa.struct([*span, ("attends", pa.list_(pa.struct(span))), ("conversations", pa.list_(id_type))])
    return pa.schema([("tokens", pa.binary()), ("positions", pa.binary()), ("learnt", pa.binary()), ("turns", pa.list_(turn))])


def unpack_conversations(packs: DataFrame, vocabulary: Vocabulary, id_column: str = "conv_id") -> DataFrame:
    """Every conversation as its packs hold it: id, ``formatted`` text, ``turns`` and ``learnt`` text.

    ``turns`` are the roles and texts parsed back from the formatted text, and
    ``learnt`` is what lies under the loss mask, both without escapes.
    """
    id_type = packs.select(F.explode("turns.conversations").alias("ids")).schema["ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary.coder()
        marks = {max(coder.ids) + 1: START.encode(), max(coder.ids) + 2: END.encode()}
        spelt = coder.tokens | marks

        def text(tokens: np.ndarray) -> str:
            return b"".join([spelt[token] for token in tokens.tolist()]).decode()

        for batch in batches:
            kind = batch.schema.field("turns").type.value_type.field("conversations").type.value_type
            turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            schema = pa.schema([(id_column, kind), ("formatted", pa.string()), ("turns", turn_type), ("learnt", pa.string())])
            for pack in batch.to_pylist():
                tokens, learnt = np.frombuffer(pack["tokens"], "<u4"), np.frombuffer(pack["learnt"], np.uint8) == 1
                found = []
                for turn in pack["turns"]:
                    if not turn["conversations"]:
                        continue
                    spans = [slice(span["first"], span["last"]) for span in (*turn["attends"], turn)]
                    formatted = "".join([text(tokens[span]) for span in spans])
                    row = {
                        "formatted": formatted,
                        "turns": [{"role": unescape_role(r), "text": unescape(t)} for r, t in _TURN.findall(formatted)],
                        "learnt": "".join([unescape(text(tokens[span][learnt[span]])) for span in spans]),
                    }
                    found += [{id_column: name, **row} for name in turn["conversations"]]
                yield pa.RecordBatch.from_pylist(found, schema)

    turns = "array<struct<role: string, text: string>>"
    return packs.mapInArrow(read, f"{id_column} {id_type}, formatted string, turns {turns}, learnt string")


def conversation_digests(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Sizes and digests of unpacked conversations, to compare them with their source."""
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return conversations.select(
        id_column,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
