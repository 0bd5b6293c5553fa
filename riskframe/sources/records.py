"""Lossless, parallel parsing of delimited text into records and fields.

Spark's CSV reader must read each file in a single task if fields can contain line breaks. It also
consumes the rest of the file after an unclosed quote, normalizes line endings inside quotes, and
skips rows of empty fields. This module instead reads files as lines, in blocks (input splits), and
merges a line with the next only if it ends inside a quoted field.

A field is quoted if it starts with a quote, and quotes inside it are escaped by doubling. Quotes
anywhere else are literal characters. Lines end in LF or CRLF.
"""

import csv
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.sources.scratch import materialize
from riskframe.sources.shipping import ship_library

_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_BLOCK_KEY = ["file", "block"]


def read_records(
    spark: SparkSession, path: str, sep: str, quoted: bool = True
) -> tuple[list[str], DataFrame]:
    """Read a file or directory and return its header and a ``fields`` array for each record.

    If ``quoted`` is false, all quotes are literal characters. A wrong field count, an unclosed
    quote, text after a closing quote or a mismatched file header raises an error. Empty lines
    (except in single-column files) and repeated headers are skipped.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"),
    )
    first_row = lines_df.where("block = 0").first()
    header_line = first_row.text.removesuffix("\r") if first_row else ""
    if "\r" in header_line:
        raise ValueError(f"The lines of {path} do not end in LF or CRLF")
    header = (
        next(csv.reader([header_line], delimiter=sep))
        if quoted
        else header_line.split(sep)
    )

    if quoted and not lines_df.where(_ends_in_quotes(F.col("text"), sep)).isEmpty():
        lines_df = _merge_multiline_records(lines_df, sep)
    text = F.col("text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    lines_to_skip = [header_line, ""] if len(header) > 1 else [header_line]
    records_df = lines_df.select(record.alias("text")).where(~text.isin(lines_to_skip))

    fields = F.col("fields")
    names = [name.lower() for name in header if name]
    is_header = F.forall(fields, lambda field: F.lower(field).isin(names))
    is_valid = (F.size(fields) == len(header)) & ~is_header
    error = F.raise_error(
        F.concat(F.lit(f"Malformed record in {path}: "), text.substr(1, 200))
    )
    parsed_df = records_df.withColumn("fields", _parse_fields(text, sep, quoted))
    return header, parsed_df.select(
        F.when(is_valid, fields).otherwise(error).alias("fields")
    )


def _field_pattern(sep: str) -> str:
    return f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^{re.escape(sep)}]*+)'


def _ends_in_quotes(line: Column, sep: str) -> Column:
    """Return whether a line ends inside a quoted field, assuming it starts a record."""
    closed_fields = f"(?:{_field_pattern(sep)}{re.escape(sep)})*+"
    return line.contains('"') & line.rlike(
        rf'\A{closed_fields}"{_QUOTED_CONTENT_PATTERN}\z'
    )


def _parse_fields(record: Column, sep: str, quoted: bool) -> Column:
    """Split a record into unquoted fields, returning an empty array if its quoting is malformed."""
    field_re = _field_pattern(sep)
    sep_re = re.escape(sep)

    def unquote(value: Column) -> Column:
        unescaped = F.replace(
            F.substring(value, 2, F.length(value) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(value.startswith('"'), unescaped).otherwise(value)

    values = F.regexp_extract_all(
        F.concat(record, F.lit(sep)), F.lit(f"({field_re}){sep_re}")
    )
    return (
        F.when(~(F.lit(quoted) & record.contains('"')), F.split(record, sep_re))
        .when(
            record.rlike(rf"\A{field_re}(?:{sep_re}{field_re})*+\z"),
            F.transform(values, unquote),
        )
        .otherwise(F.array())
    )


def _merge_multiline_records(lines_df: DataFrame, sep: str) -> DataFrame:
    """Merge lines into one ``text`` row per record. Only cross-block records are merged per file.

    ``opens`` is true if a line ends inside quotes when it starts outside them, and ``stays`` is
    true if it does when it starts inside them. The same two flags summarize a whole block, so each
    block's initial quote state can be derived from the preceding blocks. With that state, the task
    reading a block can merge its lines in a streaming pass.
    """
    text = F.col("text")
    lines_df = lines_df.withColumns(
        {
            "opens": _ends_in_quotes(text, sep),
            "stays": ~text.contains('"')
            | _ends_in_quotes(F.concat(F.lit('"'), text), sep),
        }
    )
    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("line")
    file_window = Window.partitionBy("file").orderBy("block")

    end_states = {
        "opens": _in_quotes_after_row(block_window, False),
        "stays": _in_quotes_after_row(block_window, True),
    }
    transitions_df = (
        lines_df.where(F.col("opens") | ~F.col("stays"))
        .withColumn("line", F.monotonically_increasing_id())
        .withColumns(end_states)
        .groupBy(_BLOCK_KEY)
        .agg(*(F.max_by(name, "line").alias(name) for name in end_states))
    )
    blocks_df = (
        lines_df.select(_BLOCK_KEY)
        .distinct()
        .join(transitions_df, _BLOCK_KEY, "left")
        .fillna({"opens": False, "stays": True})
        .select(
            *_BLOCK_KEY, _in_quotes_after_row(file_window, False).alias("ends_open")
        )
        .withColumn("starts_open", F.lag("ends_open", default=False).over(file_window))
        .withColumn("number", F.monotonically_increasing_id())
    )
    # Safe to broadcast: one row per input split, and the query plan already lists every split.
    blocks_df = F.broadcast(materialize(blocks_df, "blocks"))
    lines_df = lines_df.join(blocks_df, _BLOCK_KEY)
    ship_library(lines_df.sparkSession)

    def assemble_records(df: DataFrame) -> DataFrame:
        input_df = df.select("number", "starts_open", "opens", "stays", "text")
        records_df = input_df.mapInArrow(
            _assemble_block_records,
            "number long, record long, open boolean, text string",
        )
        return records_df.join(blocks_df, "number")

    is_partial = F.col("open") | (F.col("starts_open") & (F.col("record") == 0))
    partial_df = assemble_records(
        lines_df.where(F.col("starts_open") | F.col("ends_open"))
    ).where(is_partial)
    merged_df = _concatenate(partial_df, ["file"], "block", "record")
    return (
        assemble_records(lines_df)
        .where(~is_partial)
        .select("text")
        .union(merged_df.select("text"))
    )


def _assemble_block_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield numbered records per block. A block's last record may be incomplete (``open``)."""

    def split_by_block() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(
                np.diff(batch["number"].to_numpy(), prepend=-1)
            ).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    def build_batch(end_offsets: Iterable[int], is_partial: bool) -> pa.RecordBatch:
        records = pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype("i4"), buffer
        )
        text = pc.binary_join(records, pa.scalar("\n", buffer.type))
        size = len(text)
        columns = [
            np.full(size, block_id),
            np.arange(size) + num_emitted,
            np.full(size, is_partial),
            text,
        ]
        return pa.record_batch(columns, ["number", "record", "open", "text"])

    for block_id, chunks in groupby(
        split_by_block(), lambda lines: lines["number"][0].as_py()
    ):
        buffer, num_emitted = None, 0
        for lines in chunks:
            if buffer is None:
                in_quotes, buffer = lines["starts_open"][0].as_py(), lines["text"]
            else:
                in_quotes, buffer = len(buffer) > 0, pa.concat_arrays(
                    [buffer, lines["text"]]
                )
            end_offsets = (
                np.flatnonzero(~_compute_open_quote_mask(lines, in_quotes))
                + 1
                + len(buffer)
                - len(lines)
            )
            if len(end_offsets):
                yield build_batch(end_offsets, False)
                buffer, num_emitted = buffer[int(end_offsets[-1]) :], num_emitted + len(
                    end_offsets
                )
        if len(buffer):
            yield build_batch([len(buffer)], True)


def _compute_open_quote_mask(
    lines: pa.RecordBatch, starts_in_quotes: bool
) -> np.ndarray:
    """Compute :func:`_in_quotes_after_row` in NumPy for an in-memory batch of consecutive lines."""
    opens, stays = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    toggles = np.cumsum(opens & ~stays)
    reset_idx = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(lines)), -1)
    )
    return (
        np.where(reset_idx < 0, starts_in_quotes, (opens - toggles)[reset_idx])
        + toggles
    ) % 2 == 1


def _in_quotes_after_row(window: WindowSpec, starts_in_quotes: Column | bool) -> Column:
    """Return whether each row ends inside quotes. A row preserves, toggles or resets that state."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens, stays = F.col("opens"), F.col("stays")
    toggles = F.count_if(opens & ~stays).over(running_window)
    reset_offset = F.last(
        F.when(opens == stays, opens.cast("int") - toggles), True
    ).over(running_window)
    return (
        F.pmod(
            F.coalesce(reset_offset, F.lit(starts_in_quotes).cast("int")) + toggles, 2
        )
        == 1
    )


def _concatenate(df: DataFrame, group_cols: list[str], *order_cols: str) -> DataFrame:
    """Concatenate each row that has ``open`` quotes with the next and assign ``record`` numbers."""
    preceding_window = (
        Window.partitionBy(group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parts = F.sort_array(F.collect_list("part"))
    return (
        df.withColumn("part", F.struct(*order_cols, "text", "open"))
        .withColumn("record", F.count_if(~F.col("open")).over(preceding_window))
        .groupBy(*group_cols, "record")
        .agg(
            F.array_join(parts["text"], "\n").alias("text"),
            F.element_at(parts, -1)["open"].alias("open"),
        )
    )
