"""Format conversations for fine-tuning using vectorised byte operations on Arrow batches.

To avoid string concatenation, output offsets are computed from the lengths of each turn's header,
role, text and footer. Each of these columns is then scattered into one buffer that backs the Arrow
array of formatted texts. The loss mask is computed from the same lengths in code points.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm import arrays
from riskframe.llm.arrays import SPANS_TYPE, Batches, Ranges
from riskframe.llm.corpus import text_or_empty
from riskframe.llm.tasks import map_batches
from riskframe.sources.scratch import materialize

# Concatenating parts in this key order reconstructs the full conversation.
PART_KEY = ["conv_id", "block", "part"]

BLOCK_TURNS = 1024

_LAST_BLOCK = 2**63 - 1
_SCATTER_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: a header line ``{opening} {role}:``, followed by the text and ``closing``.

    Both markers are escaped in roles and texts, so a message cannot inject a fake turn.
    """

    opening: str = "###"
    closing: str = "</turn>"
    trained_role: str = "assistant"

    def escapes(self) -> dict[str, str]:
        """Map each control string to its escape sequence. Newlines are escaped in roles only."""
        return {"\\": "\\\\", self.opening: "\\o", self.closing: "\\c", "\n": "\\n"}

    def unescape(self, text: str) -> str:
        """Restore an escaped role or text to its original value."""
        originals = {escape: original for original, escape in self.escapes().items()}
        return re.sub(r"\\.", lambda match: originals[match[0]], text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a formatted conversation."""
        for turn in formatted.split(f"{self.closing}\n")[:-1]:
            role, _, text = turn.removeprefix(f"{self.opening} ").partition(":\n")
            yield self.unescape(role), self.unescape(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as texts with a loss mask.

    Returns ``PART_KEY``, ``n_turns``, ``text`` and ``loss_spans`` (the code point ranges of the
    trained role's texts). A typical conversation produces one row. Large ones are distributed
    across tasks in blocks of ``block_turns`` turn numbers, with a new part every ``part_bytes``.
    A single turn is never split, regardless of length.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input returns no rows.
    """
    normalised_turns = turns.select(
        F.col("conv_id").cast("long"),
        _block(block_turns).alias("block"),
        F.col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    turn_bytes = F.octet_length("role") + F.octet_length("text") + len(template.opening)
    preceding_bytes = (
        F.sum(turn_bytes).over(block_window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes
    )
    return (
        normalised_turns.withColumn("part", F.floor(preceding_bytes / part_bytes))
        .sortWithinPartitions(*PART_KEY, "turn", "role", "text")
        .select(*PART_KEY, "role", "text")
        .transform(
            map_batches,
            partial(_format_batches, template),
            f"conv_id long, block long, part long, n_turns long, text string, "
            f"loss_spans {SPANS_TYPE}",
        )
    )


def format_conversations_ordered(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Run :func:`format_conversations`, keeping a conversation's parts consecutive in one partition.

    Single-block conversations already satisfy this, so only multi-block ones are reshuffled.
    """
    block = _block(block_turns)
    multi_block_ids = (
        turns.groupBy(F.col("conv_id").alias("spread_id"))
        .agg((F.min(block) < F.max(block)).alias("is_spread"))
        .where("is_spread")
    )
    multi_block_ids = materialize(multi_block_ids.select("spread_id"), "spread")
    turns = turns.select("conv_id", "turn", "role", "text")
    join_condition = F.col("conv_id").eqNullSafe(F.col("spread_id"))
    single_block_parts, multi_block_parts = (
        format_conversations(
            turns.join(multi_block_ids, join_condition, how), template, block_turns
        )
        for how in ("left_anti", "left_semi")
    )
    return single_block_parts.unionByName(
        multi_block_parts.repartition("conv_id").sortWithinPartitions(PART_KEY)
    )


def _block(block_turns: int) -> Column:
    return F.coalesce(
        F.floor(F.col("turn").cast("long") / block_turns), F.lit(_LAST_BLOCK)
    )


def _format_batches(template: ChatTemplate, batches: Batches) -> Batches:
    """Format each batch, buffering its last part because it may continue in the next batch."""
    pending = []
    for batch in arrays.split_by_text_size(batches):
        batch = pa.concat_batches([*pending, batch])
        last_part_start = _part_starts(batch)[-1]
        if last_part_start:
            yield _assemble_parts(template, batch.slice(0, last_part_start))
        pending = [batch.slice(last_part_start)]
    yield from (_assemble_parts(template, batch) for batch in pending)


def _part_starts(batch: pa.RecordBatch) -> np.ndarray:
    keys = [batch[name].fill_null(0).to_numpy() for name in PART_KEY]
    is_null_id = batch["conv_id"].is_null().to_numpy(zero_copy_only=False)
    return np.flatnonzero(arrays.run_start_mask(is_null_id, *keys))


def _assemble_parts(template: ChatTemplate, batch: pa.RecordBatch) -> pa.RecordBatch:
    roles, texts = batch["role"], batch["text"]
    for control, escape in template.escapes().items():
        roles = pc.replace_substring(roles, control, escape)
        texts = (
            texts if control == "\n" else pc.replace_substring(texts, control, escape)
        )
    opening, colon, closing = (
        pa.repeat(delimiter, len(batch))
        for delimiter in (f"{template.opening} ", ":\n", f"{template.closing}\n")
    )
    segments = {
        "opening": opening,
        "role": roles,
        "colon": colon,
        "text": texts,
        "end": closing,
    }

    def compute_offsets(length_fn) -> np.ndarray:
        return arrays.lengths_to_offsets(
            np.column_stack([length_fn(s) for s in segments.values()]).ravel()
        )

    n_segments = len(segments)
    byte_offsets = compute_offsets(pc.binary_length)
    char_offsets = compute_offsets(pc.utf8_length)
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for i, segment in enumerate(segments.values()):
        _scatter(segment, output, byte_offsets[i:-1:n_segments])

    starts = _part_starts(batch)
    boundaries = np.append(starts, len(batch))
    trained_turns = np.flatnonzero(pc.equal(batch["role"], template.trained_role))
    parts = arrays.positions_to_rows(starts, trained_turns)
    text_idx = trained_turns * n_segments + list(segments).index("text")
    part_offsets = char_offsets[starts * n_segments]
    loss_mask = Ranges(
        parts,
        char_offsets[text_idx] - part_offsets[parts],
        char_offsets[text_idx + 1] - part_offsets[parts],
    )
    return (
        batch.select(PART_KEY)
        .take(starts)
        .append_column("n_turns", pa.array(np.diff(boundaries)))
        .append_column(
            "text",
            arrays.to_binary_array(output, byte_offsets[boundaries * n_segments]).view(
                "utf8"
            ),
        )
        .append_column(
            "loss_spans", arrays.to_list_array(parts, loss_mask.spans(), len(starts))
        )
    )


def _scatter(values: pa.Array, output: np.ndarray, target_offsets: np.ndarray) -> None:
    """Copy each value to its target offset, in blocks that keep the index array small."""
    data, offsets = arrays.to_flat_bytes(values)
    shifts = target_offsets - offsets[:-1]
    for start in range(0, len(data), _SCATTER_BLOCK_BYTES):
        end = min(start + _SCATTER_BLOCK_BYTES, len(data))
        indices = np.arange(start, end) + np.repeat(
            shifts, np.diff(offsets.clip(start, end))
        )
        output[indices] = data[start:end]
