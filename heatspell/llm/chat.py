"""Chat formatting: conversations as text segments with a loss flag on each.

A template says declaratively how turns are marked, which roles are trained
on and which role may follow which.  A finite-state machine checks the order
of turns.  Control strings inside texts are escaped, so that a text can never
open or close a turn, and ``read_segments`` restores every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written.

    opening, separator, closing: ``opening role separator text closing``.
    loss_roles: roles whose texts are trained on.
    follows: roles that may come after a role; "" is the start.
    controls: further strings that no text may contain as they are.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    loss_roles: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    controls: tuple[str, ...] = (
        "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    )

    def escape(self, text: str) -> str:
        """``text`` with every control string and backslash written as a backslash and one character."""
        codes = {c: f"\\{chr(97 + i)}" for i, c in enumerate(self.controls)} | {"\\": "\\\\"}
        return re.sub("|".join(map(re.escape, codes)), lambda m: codes[m[0]], text)

    def unescape(self, text: str) -> str:
        return re.sub(
            r"\\(.)", lambda m: "\\" if m[1] == "\\" else self.controls[ord(m[1]) - 97], text, flags=re.DOTALL
        )


_SEGMENTS = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("in_order", T.BooleanType()),
        T.StructField("text", T.StringType()),
        T.StructField("loss", T.BooleanType()),
    ]
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Segments of every conversation: id column, position (from 0), in_order, text and loss.

    The texts of a conversation's segments, joined by position, are the
    formatted conversation; each partition holds whole conversations with
    their segments in order.  ``in_order`` is false from the first turn that
    the template does not allow.  Conversations are written turn by turn, so
    one of any length needs little memory.

    A null role or text counts as empty; rows with a null id form one
    conversation; repeated rows are turns of their own; rows with the same
    turn are ordered by role and text; other columns are ignored; no rows
    give no rows.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state, in_order = object(), 0, "", True
        for part in parts:
            source, rows = [], []
            for row, (conversation, role, text) in enumerate(zip(*(part.column(i).to_pylist() for i in range(3)))):
                if conversation != current:
                    current, position, state, in_order = conversation, 0, "", True
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                name = template.escape(role).replace("\n", "\\n")
                for segment, loss in (
                    (f"{template.opening}{name}{template.separator}", False),
                    (template.escape(text), role in template.loss_roles),
                    (template.closing, False),
                ):
                    source.append(row)
                    rows.append((position, in_order, segment, loss))
                    position += 1
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int64(), pa.bool_(), pa.string(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(source, pa.int64())), *map(pa.array, columns, kinds)],
                names=[id_column, *_SEGMENTS.names],
            )

    named = turns.select(
        F.col(id_column).alias("conversation"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.col(turn_column).alias("turn"),
    )
    kind = T.StructField(id_column, named.schema["conversation"].dataType)
    return (
        named.repartition("conversation")
        .sortWithinPartitions("conversation", "turn", "role", "text")
        .drop("turn")
        .mapInArrow(batches, T.StructType([kind, *_SEGMENTS]))
    )


def read_segments(
    segments: Iterator[tuple[object, str, bool]], template: ChatTemplate
) -> Iterator[tuple[object, str, str, bool, int]]:
    """Turns read back from ordered segments: conversation, role, text, loss and formatted characters."""
    for conversation, opening, _ in segments:
        _, text, loss = next(segments)
        _, closing, _ = next(segments)
        name = opening[len(template.opening) : -len(template.separator)]
        role = template.unescape(re.sub(r"(\\\\)|\\n", lambda m: m[1] or "\n", name))
        yield conversation, role, template.unescape(text), loss, len(opening) + len(text) + len(closing)


def conversation_digests(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation, counts and digests of what its segments say once read back.

    ``segments`` comes from ``format_conversations`` (same template), which
    keeps each conversation whole and in order.  Returns the id column,
    n_turns, turns_sha256 (role, newline, text, newline of each turn),
    loss_chars, loss_sha256 (all text under the loss flag) and
    formatted_chars.
    """
    id_column = segments.columns[0]
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows() -> Iterator[tuple[object, str, bool]]:
            nonlocal kind
            for part in parts:
                kind = part.schema.field(0).type
                yield from zip(*(part.column(c).to_pylist() for c in (id_column, "text", "loss")))

        def batch(done: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done), kinds)), names=[id_column, *names])

        def closed() -> tuple:
            return (current, turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), formatted)

        done, turns = [], 0
        current = all_text = loss_text = None
        loss_chars = formatted = 0
        for conversation, role, text, loss, chars in read_segments(rows(), template):
            if turns and conversation != current:
                done.append(closed())
                turns = 0
                if len(done) == 1000:
                    yield batch(done)
                    done = []
            if not turns:
                current, loss_chars, formatted = conversation, 0, 0
                all_text, loss_text = hashlib.sha256(), hashlib.sha256()
            turns += 1
            formatted += chars
            all_text.update(f"{role}\n{text}\n".encode())
            if loss:
                loss_chars += len(text)
                loss_text.update(text.encode())
        if turns:
            yield batch([*done, closed()])

    kinds = [T.LongType(), T.StringType(), T.LongType(), T.StringType(), T.LongType()]
    schema = T.StructType([segments.schema[0], *map(T.StructField, names, kinds)])
    return segments.mapInArrow(batches, schema)
