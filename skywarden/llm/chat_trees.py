"""Chat conversations as token sequences in which shared beginnings stand once.

Conversations are sorted by their turns, so those that begin alike follow each
other, and are laid out depth-first as a prefix tree: a conversation adds only
the turns that the one before it doesn't share. Position ids count along each
conversation, and every token carries the end of the interval in which later
tokens attend to it. With that a sequence trains all its conversations at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Strings that chat models read as control marks.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
OPEN, CLOSE = "<s>", "</s>"

_INNER = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_INNER})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_INNER})")

PART = 1024  # turns in a sequence's conversation at most
MEMBERS = 4096  # conversations in a sequence at most

SEQUENCE = ("tokens array<int>, position_ids array<int>, attended_until array<int>, loss_mask array<boolean>, "
            "conversations array<struct<conv_id: bigint, part: bigint, last: int>>")


def escape(text: str) -> str:
    r"""``text`` without control marks: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class _Turn(NamedTuple):
    """A turn laid out in a sequence: its tokens from ``start`` on, and the position of the first one."""

    turn: tuple[str, str]
    tokens: np.ndarray
    loss: np.ndarray
    start: int
    position: int


class _Sequence:
    """A sequence being laid out. ``path`` has the turns of the conversation added last."""

    def __init__(self):
        self.laid: list[_Turn] = []
        self.path: list[_Turn] = []
        self.until: dict[int, int] = {}  # for each start, where attention to the turn ends
        self.conversations: list[dict] = []
        self.size = 0

    def leave(self, depth: int) -> None:
        """Nothing that follows attends to the turns of ``path`` from ``depth`` on."""
        self.until.update((turn.start, self.size) for turn in self.path[depth:])
        del self.path[depth:]

    def add(self, conv_id: int, part: int, turns: list[tuple], coded: list[tuple]) -> None:
        """Lay out the last turns of a conversation, whose tokens and loss masks are ``coded``."""
        shared = len(turns) - len(coded)
        self.leave(shared)
        position = self.path[-1].position + len(self.path[-1].tokens) if shared else 0
        for turn, (tokens, loss) in zip(turns[shared:], coded):
            self.path.append(_Turn(turn, tokens, loss, self.size, position))
            self.laid.append(self.path[-1])
            self.size += len(tokens)
            position += len(tokens)
        last = self.path[-1].start + len(self.path[-1].tokens) - 1
        self.conversations.append({"conv_id": conv_id, "part": part, "last": last})

    def row(self) -> list:
        self.leave(0)
        return [np.concatenate([t.tokens for t in self.laid]),
                np.concatenate([np.arange(t.position, t.position + len(t.tokens), dtype=np.int32) for t in self.laid]),
                np.concatenate([np.full(len(t.tokens), self.until[t.start], np.int32) for t in self.laid]),
                np.concatenate([t.loss for t in self.laid]), self.conversations]


class _Coder:
    """Tokens and loss masks of turns. A turn is a mark with its role, its text, and a closing mark."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.marks: dict[str, np.ndarray] = {}

    def mark(self, text: str) -> np.ndarray:
        if text not in self.marks:
            if len(self.marks) > 1000:
                self.marks.clear()
            self.marks[text] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        return self.marks[text]

    def code(self, turns: list[tuple]) -> list[tuple]:
        out, close = [], self.mark(CLOSE)
        for (role, _), body in zip(turns, self.tokenizer.encode_batch([escape(text) for _, text in turns], add_special_tokens=False)):
            tokens = np.concatenate([self.mark(f"{OPEN}{_role(role)}\n"), np.array(body.ids, np.int32), close])
            loss = np.zeros(len(tokens), bool)
            if role == "assistant":
                loss[len(tokens) - len(close) - len(body.ids):len(tokens) - len(close)] = True
            out.append((tokens, loss))
        return out


def format_conversations(turns: DataFrame, tokenizer: str, window: int = 8192) -> DataFrame:
    """Token sequences of all conversations in ``turns`` (``conv_id, turn, role, text``).

    A sequence has ``tokens``; ``position_ids``, which count along each
    conversation; ``attended_until``: a token at place q attends to the one at
    k if k <= q < attended_until[k]; ``loss_mask``, set on the texts of the
    assistant; and ``conversations`` with the place of each one's last token.
    Sequences hold up to ``window`` tokens, longer ones a single conversation.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file. Control
    marks inside texts are escaped, so that only the format's own marks stand.
    A NULL role or text is empty. Turns of a conversation go by number, NULL
    first, then by role and text; repeated rows are turns too. Rows without a
    ``conv_id`` make up one conversation. Turns are taken 1,024 numbers at a
    time: a longer conversation goes on as a further ``part`` with positions of
    its own, so that no task has to hold all of it. A beginning that very many
    conversations share stands once in each of their sequences. An empty table
    gives no sequences.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, sequence = _Coder(vocabulary), _Sequence()
        for batch in batches:
            for row in batch.to_pylist():
                said = [(turn["role"], turn["text"]) for turn in row["turns"]]
                shared = 0
                while shared < min(len(said), len(sequence.path)) and sequence.path[shared].turn == said[shared]:
                    shared += 1
                coded = coder.code(said[shared:])
                more = sum(len(tokens) for tokens, _ in coded)
                if sequence.size and (sequence.size + more > window or len(sequence.conversations) >= MEMBERS):
                    coded = [(turn.tokens, turn.loss) for turn in sequence.path[:shared]] + coded
                    yield _record(sequence.row())
                    sequence = _Sequence()
                sequence.add(row["conv_id"], row["part"], said, coded)
        if sequence.size:
            yield _record(sequence.row())

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    part = F.coalesce(F.floor(F.col("turn") / PART), F.lit(-1)).cast("long").alias("part")
    whole = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), part, F.struct("turn", role, text).alias("said"))
             .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("turns")))
    order = ["path", "conv_id", "part"]
    return (whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
            .repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "part", "turns")
            .mapInArrow(lay_out, SEQUENCE))


def _record(row: list) -> pa.RecordBatch:
    member = pa.struct([("conv_id", pa.int64()), ("part", pa.int64()), ("last", pa.int32())])
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.bool_(), member]
    columns = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind)) for values, kind in zip(row, kinds)]
    return pa.record_batch(columns, ["tokens", "position_ids", "attended_until", "loss_mask", "conversations"])


_TURN = re.compile(f"{re.escape(OPEN)}([^\n]*)\n(.*?){re.escape(CLOSE)}", re.S)


def read_conversations(sequences: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id, part, formatted, turns, trained``: each conversation as its last token sees it.

    ``formatted`` is the text of the tokens it attends to, ``turns`` has the
    ``role`` and ``text`` of each turn in it, and ``trained`` the texts under
    the loss mask, both without escapes.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(turn)),
                        ("trained", pa.list_(pa.string()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Tokenizer.from_str(vocabulary)
        for batch in batches:
            for i in range(len(batch)):
                tokens, until, loss = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("tokens", "attended_until", "loss_mask"))
                rows = []
                for own in batch["conversations"][i].as_py():
                    seen = np.flatnonzero(until[:own["last"] + 1] > own["last"])
                    ids, trained = tokens[seen], np.concatenate([[False], loss[seen], [False]])
                    edges = np.flatnonzero(trained[1:] != trained[:-1]).reshape(-1, 2)
                    whole, *parts = coder.decode_batch([ids.tolist(), *(ids[a:b].tolist() for a, b in edges)], skip_special_tokens=False)
                    rows.append({"conv_id": own["conv_id"], "part": own["part"], "formatted": whole,
                                 "turns": [{"role": _read_role(r), "text": unescape(t)} for r, t in _TURN.findall(whole)],
                                 "trained": [unescape(text) for text in parts]})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return sequences.select("tokens", "attended_until", "loss_mask", "conversations").mapInArrow(
        read, "conv_id long, part long, formatted string, turns array<struct<role: string, text: string>>, trained array<string>")
