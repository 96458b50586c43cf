"""Read CSV records from a file system, using the same record boundary rules as delivered text.

A newline ends a record only outside quotes, but a task that starts mid-file doesn't know the quote
state. Records in each block are therefore numbered for both initial states, outside and inside
quotes, and cumulative quote counts then determine which applies. This lets any file be split
across tasks and read only once.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    isnull,
    lit,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from draftlake.functions.csv_text import header_names, is_well_quoted
from draftlake.plans.joins import lookup_join
from draftlake.plans.ranking import with_row_number
from draftlake.plans.workspace import materialize, materialize_as_parquet
from draftlake.sources.deliveries import RECORD_COLUMNS, file_fault

Paths = str | Sequence[str]

_FILE_KEY = ("file_path", "feed")
_NUMBERING_SCHEMA = (
    "line_no bigint, flipped boolean, starts_if_outside bigint, starts_if_inside bigint"
)


def read_csv_records(spark: SparkSession, paths: Mapping[str, Paths]) -> DataFrame:
    """Read each feed's CSV files into records, in the same format as `delivered_records`.

    File IDs are assigned in path order, and `received_at` is the file's modification time. Spark
    doesn't list zero-byte files, so they produce no rows.
    """
    lines = materialize_as_parquet(_read_numbered_lines(spark, paths))
    blocks = materialize(_resolve_block_states(lines))
    initial_states = blocks.select(
        "block", "file_id", "inside", "records_before"
    ).filter("NOT broken")
    lines_with_state = lookup_join(
        lines.drop(*_FILE_KEY, "received_at"),
        initial_states,
        ["block"],
        spread_by="line_no",
    )
    records = _assemble_records(lines_with_state)

    headers = records.filter("record_no = 0").select(
        "file_id", header_names(col("record"))
    )
    files = materialize(
        blocks.select("file_id", *_FILE_KEY, "received_at", "broken")
        .distinct()
        .join(headers.toDF("file_id", "header"), "file_id", "left")
        .withColumn("file_fault", file_fault(when(col("broken"), "broken_quoting")))
    )
    valid_files = files.filter(isnull("file_fault"))
    data_records = lookup_join(
        records.filter("record_no > 0"), valid_files, ["file_id"], spread_by="record_no"
    )
    file_records = files.withColumn("record_no", lit(0))
    return file_records.unionByName(data_records, allowMissingColumns=True).select(
        *RECORD_COLUMNS
    )


def _read_numbered_lines(spark: SparkSession, paths: Mapping[str, Paths]) -> DataFrame:
    """Read lines and number them per block; `flips` marks lines that toggle the quote state."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    feed_lines = [
        spark.read.text(
            [files] if isinstance(files, str) else list(files), lineSep="\n"
        ).select(
            lit(feed).alias("feed"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").alias("line"),
            (quote_count % 2 == 1).alias("flips"),
        )
        for feed, files in paths.items()
    ]
    lines = reduce(DataFrame.union, feed_lines).withColumn(
        "block", xxhash64(*_FILE_KEY, "file_block_start")
    )
    return lines.mapInArrow(
        _number_block_lines,
        StructType([*lines.schema, *StructType.fromDDL(_NUMBERING_SCHEMA)]),
    )


def _number_block_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add line numbers, quote parity and running counts of record starts within each block.

    This relies on a task reading each block's lines contiguously and in order.
    """
    current_block = None
    for batch in batches:
        run_ends = pc.run_end_encode(batch["block"]).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            lines = batch[start:end]
            if lines["block"][0] != current_block:
                current_block = lines["block"][0]
                prior_flips = 0
                counts = np.zeros((3, 1), np.int64)
            flips = np.asarray(lines["flips"])
            flipped = (prior_flips + np.cumsum(flips) - flips) % 2 == 1
            prior_flips += flips.sum()
            is_nonempty = ~np.asarray(pc.is_in(lines["line"], pa.array(["", "\r"])))
            increments = [
                np.ones(len(lines), bool),
                is_nonempty & ~flipped,
                is_nonempty & flipped,
            ]
            counts = counts[:, -1:] + np.cumsum(increments, axis=1)
            yield (
                lines.append_column("line_no", counts[0])
                .append_column("flipped", flipped)
                .append_column("starts_if_outside", counts[1])
                .append_column("starts_if_inside", counts[2])
            )


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and record offset, and flag malformed files."""

    def has_malformed_quotes(begins_inside: Column) -> Column:
        ends_inside = begins_inside != col("flips")
        opening_quote, closing_quote = (
            when(in_quotes, '"').otherwise("")
            for in_quotes in (begins_inside, ends_inside)
        )
        balanced_line = concat(opening_quote, "line", closing_quote, lit("\n"))
        return bool_or(col("line").contains('"') & ~is_well_quoted(balanced_line))

    blocks = materialize(
        lines.groupBy("block", *_FILE_KEY, "received_at", "file_block_start").agg(
            count_if("flips").alias("flips"),
            F.max("starts_if_outside").alias("starts_if_outside"),
            F.max("starts_if_inside").alias("starts_if_inside"),
            has_malformed_quotes(col("flipped")).alias("broken_if_outside"),
            has_malformed_quotes(~col("flipped")).alias("broken_if_inside"),
        )
    )
    file_ids = with_row_number(
        blocks.select(*_FILE_KEY).distinct(), "file_id", order=_FILE_KEY
    )
    file_window = Window.partitionBy(*_FILE_KEY)
    running_window = file_window.orderBy("file_block_start")
    has_unclosed_quote = F.sum("flips").over(file_window) % 2 == 1
    return (
        blocks.join(file_ids, list(_FILE_KEY))
        .withColumn(
            "inside", (F.sum("flips").over(running_window) - col("flips")) % 2 == 1
        )
        .withColumn(
            "records_before",
            F.sum(_select_by_quote_state("starts")).over(running_window)
            - _select_by_quote_state("starts"),
        )
        .withColumn(
            "broken",
            has_unclosed_quote
            | bool_or(_select_by_quote_state("broken")).over(file_window),
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records; the header is record 0. Only multiline records are shuffled."""
    lines = lines.withColumn(
        "record_no", col("records_before") + _select_by_quote_state("starts") - 1
    )
    is_multiline = (col("inside") != col("flipped")) | col("flips")
    sorted_lines = sort_array(
        collect_list(struct("file_block_start", "line_no", "line"))
    )
    multiline_record = array_join(sorted_lines["line"], "\n")
    without_trailing_cr = expr(
        "if(endswith(line, '\\r'), left(line, length(line) - 1), line)"
    )
    return (
        lines.filter(~is_multiline & ~col("line").isin("", "\r"))
        .select("file_id", "record_no", "line")
        .union(
            lines.filter(is_multiline)
            .groupBy("file_id", "record_no")
            .agg(multiline_record)
        )
        .withColumn("record", without_trailing_cr)
        .drop("line")
    )


def _select_by_quote_state(prefix: str) -> Column:
    return expr(f"if(inside, {prefix}_if_inside, {prefix}_if_outside)")
