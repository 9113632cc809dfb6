"""Token-level chat templating that converts conversations to token ids with a loss mask.

Roles and texts are encoded separately, so no token spans a boundary. Template markers are never encoded: they are
inserted as reserved ids. The loss mask is positioned using prefix sums of the segment lengths.
Control strings in the text are reversibly escaped, which prevents marker injection even if the conversation is
rendered and re-encoded.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import ByteBpe
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.workers import (
    to_list_array,
    expand_ranges,
    flatten_values,
    lengths_to_offsets,
    once_per_worker,
    map_chunks,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.session import materialize

PART_BYTES = 1 << 20

_TURN_BYTES = 64
_ASSEMBLED_SCHEMA = "input_ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = "turns array<struct<role: string, text: string>>, trained_texts array<string>, rendered string"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format, which by default renders as ``<s>[ROLE]user[/ROLE]Hi</s>[ROLE]assistant[/ROLE]Hello</s>``.

    The four markers are assigned the first ids after the vocabulary. The control strings are these markers, the
    vocabulary's special tokens and ``foreign_markers``.
    """

    conversation_start: str = "<s>"
    role_start: str = "[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    foreign_markers: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False

    @property
    def markers(self) -> tuple[str, ...]:
        return self.conversation_start, self.role_start, self.role_end, self.turn_end


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to ``input_ids`` and a ``loss_mask`` of equal length.

    Each conversation becomes one row, with ``part`` 0 and ``is_whole`` set. Conversations larger than ``part_bytes``
    are split at turn boundaries into rows of about that size, ordered by ``part``, so no task has to hold one in full.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns. Null
    roles and texts are treated as empty, rows with a null ``conv_id`` form one conversation, and empty input gives
    empty output. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit("")).alias("role")
    keyed_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            F.isnull("turn").alias("unnumbered"),
            "turn",
            role,
            text_or_empty().alias("text"),
        ).alias("turn"),
    )
    turn_size = F.octet_length("turn.role") + F.octet_length("turn.text") + _TURN_BYTES
    conversation_sizes = keyed_turns.groupBy("conversation").agg(
        F.sum(turn_size).alias("size")
    )
    oversized = materialize(
        conversation_sizes.filter(F.col("size") > part_bytes).drop("size")
    )

    def aggregate_turns(df: DataFrame, is_whole: bool) -> DataFrame:
        sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
        return (
            df.groupBy("conversation", "part")
            .agg(sorted_turns)
            .withColumn("is_whole", F.lit(is_whole))
        )

    parts = aggregate_turns(
        lookup(keyed_turns, oversized, "conversation", "left_anti").withColumn(
            "part", F.expr("0L")
        ),
        True,
    )
    if not oversized.isEmpty():
        to_split = lookup(keyed_turns, oversized, "conversation", "left_semi")
        with_totals = with_running_totals(
            to_split, ["conversation"], ["turn"], {"size": turn_size}
        )
        parts = parts.union(
            aggregate_turns(
                with_totals.withColumn("part", F.expr(f"size_before div {part_bytes}")),
                False,
            )
        )

    get_assembler = _broadcast_assembler(tokenizer_path, template)
    part = F.struct((F.col("part") == 0).alias("opens"), "turns")
    assembled = map_chunks(
        part, lambda chunk: get_assembler().assemble(chunk), _ASSEMBLED_SCHEMA
    )
    return parts.withColumn("tokens", assembled).select(
        "conversation.conv_id", "part", "is_whole", "tokens.*"
    )


def decode_conversations(
    formatted: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode the output of :func:`format_conversations` using only its token ids and loss mask.

    ``turns`` holds the original roles and texts, and ``trained_texts`` holds each span where the loss mask is set.
    ``rendered`` is the text as the model sees it, including markers and escapes.
    """
    get_assembler = _broadcast_assembler(tokenizer_path, template)
    decoded = map_chunks(
        F.struct("input_ids", "loss_mask"),
        lambda chunk: get_assembler().read_back(chunk),
        _DECODED_SCHEMA,
    )
    return formatted.withColumn("decoded", decoded).select(
        "conv_id", "part", "is_whole", "decoded.*"
    )


class ControlTokenEscaper:
    r"""Breaks control strings with a backslash after their first character: ``</s>`` becomes ``<\/s>``.

    What already looks escaped gains one more backslash, which makes this reversible. All other text stays as it is.
    """

    def __init__(self, control_strings: Iterable[str]):
        heads, tails = zip(*((string[0], string[1:]) for string in control_strings))
        if not all(tails) or {*heads, "\\"} & {*"".join(tails)} or "\\" in heads:
            raise ValueError(
                "A control string needs two characters, no backslash, and no other's first inside it."
            )
        head_pattern = "|".join(
            rf"{re.escape(head)}(?=\\*{re.escape(tail)})"
            for head, tail in zip(heads, tails)
        )
        self._plain = re.compile(f"({head_pattern})")
        self._escaped = re.compile(rf"({head_pattern})\\")

    def add(self, text: str) -> str:
        return self._plain.sub(r"\1\\", text)

    def remove(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)


def _broadcast_assembler(
    tokenizer_path: str, template: ChatTemplate
) -> Callable[[], "_Assembler"]:
    assembler = _Assembler(ByteBpe.from_file(tokenizer_path), template)
    return once_per_worker(lambda: assembler)


class _Assembler:
    def __init__(self, codec: ByteBpe, template: ChatTemplate):
        self._codec, self._template = codec, template
        self._escapes = ControlTokenEscaper(
            [*template.markers, *template.foreign_markers, *codec.specials]
        )
        self._reserved_ids = range(codec.size, codec.size + len(template.markers))

    def assemble(self, parts: pa.StructArray) -> pa.StructArray:
        turns = parts.field("turns").flatten()
        turn_offsets = lengths_to_offsets(parts.field("turns").value_lengths())
        roles = turns.field("role").to_pylist()
        texts = turns.field("text").to_pylist()
        encoded = self._codec.encode(
            pa.array(map(self._escapes.add, roles + texts), pa.string())
        )

        # Each turn has six segments, taken from this pool: the markers, an empty segment, all roles and all texts.
        pool = pa.concat_arrays(
            [pa.array([*([n] for n in self._reserved_ids), []], encoded.type), encoded]
        )
        (
            conversation_start,
            role_start,
            role_end,
            turn_end,
            empty_segment,
            first_role,
        ) = range(6)
        prefix_indices = np.full(len(turns), empty_segment)
        prefix_indices[
            turn_offsets[:-1][parts.field("opens").to_numpy(zero_copy_only=False)]
        ] = conversation_start
        role_indices = first_role + np.arange(len(turns))
        text_indices = role_indices + len(turns)
        segments = np.column_stack(
            np.broadcast_arrays(
                prefix_indices,
                role_start,
                role_indices,
                role_end,
                text_indices,
                turn_end,
            )
        )
        ids, offsets = flatten_values(pool.take(segments.ravel()))

        trained_offsets = offsets[1:].reshape(segments.shape)[
            [role in self._template.trained_roles for role in roles]
        ]
        *_, text_starts, text_ends, turn_ends = trained_offsets.T
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[text_starts] += 1
        mask_deltas[turn_ends if self._template.train_on_turn_end else text_ends] -= 1
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

        part_offsets = offsets[turn_offsets * segments.shape[1]]
        return pa.StructArray.from_arrays(
            [to_list_array(ids, part_offsets), to_list_array(mask, part_offsets)],
            ["input_ids", "loss_mask"],
        )

    def read_back(self, parts: pa.StructArray) -> list[tuple]:
        ids, part_offsets = flatten_values(parts.field("input_ids"))
        is_marker = ids >= self._codec.size
        marker_positions = np.flatnonzero(is_marker)
        markers = [
            self._template.markers[i] for i in ids[marker_positions] - self._codec.size
        ]
        text_after_marker = self._decode(
            ids, marker_positions + 1, np.append(marker_positions[1:], len(ids))
        )

        is_trained = flatten_values(parts.field("loss_mask"))[0] & ~is_marker
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_trained, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        trained_texts = list(
            map(self._escapes.remove, self._decode(ids, run_starts, run_ends))
        )

        rows = []
        marker_offsets = np.searchsorted(marker_positions, part_offsets)
        run_offsets = np.searchsorted(run_starts, part_offsets)
        for part_idx in range(len(parts)):
            marker_indices = range(*marker_offsets[part_idx : part_idx + 2])
            role_indices = (
                i for i in marker_indices if markers[i] == self._template.role_start
            )
            turns = [
                tuple(map(self._escapes.remove, text_after_marker[i : i + 2]))
                for i in role_indices
            ]
            rendered = "".join(
                markers[i] + text_after_marker[i] for i in marker_indices
            )
            rows.append(
                (
                    turns,
                    trained_texts[slice(*run_offsets[part_idx : part_idx + 2])],
                    rendered,
                )
            )
        return rows

    def _decode(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[str]:
        _, positions = expand_ranges(starts, ends - starts)
        return self._codec.decode(
            to_list_array(ids[positions], lengths_to_offsets(ends - starts))
        ).to_pylist()
