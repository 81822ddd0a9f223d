"""Split large CSV files into record-aligned chunks, each with a header, using DataFrame operations.

Spark's text source splits files into lines, but a newline inside quotes doesn't end a record, and the quote state
depends on the preceding lines. Each line sets, preserves or toggles that state, so running aggregates propagate it:
first within blocks of lines, for both possible initial states, and then across a file's blocks. This sorts only
flags, not line text. The quoting rules match those in `records`, so chunked and whole-file reads give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyfork.operators.sizing import broadcast_if_small
from tallyfork.sources import records
from tallyfork.sources.folders import literal_path
from tallyfork.sources.scratch import materialize

_BLOCK_KEY = ["path", "split", "block"]


def read_chunks_with_header(
    spark: SparkSession, paths: Sequence[str], chunk_bytes: int
) -> DataFrame:
    """Read files as chunks, each containing the file's header and about `chunk_bytes` of records.

    Returns one row per chunk with `path`, `modified`, `records_before` and `text`.
    """
    lines_df = _read_numbered_lines(spark, paths, chunk_bytes)
    blocks_df = broadcast_if_small(
        materialize(_assign_blocks_to_chunks(lines_df), "line-blocks")
    )
    # The chunk ID (`piece`) is the number of records before the chunk, including the header.
    assigned_df = lines_df.join(blocks_df, _BLOCK_KEY).withColumn(
        "piece", F.expr("IF(line_no >= first_start, own_piece, open_piece)")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_no", "line")))
    chunks_df = assigned_df.groupBy("path", "modified", "piece").agg(
        F.array_join(sorted_lines.line, "").alias("text")
    )
    headers_df = chunks_df.filter("piece = 0").select(
        "path", records.extract_first_record(F.col("text")).alias("header")
    )
    header = F.when(F.col("piece") > 0, F.col("header")).otherwise("")
    return chunks_df.join(
        broadcast_if_small(materialize(headers_df, "headers")), "path"
    ).select(
        "path",
        "modified",
        F.expr("greatest(piece - 1, 0) AS records_before"),
        records.prepend_header(header, F.col("text")).alias("text"),
    )


def _read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], chunk_bytes: int
) -> DataFrame:
    """Read each `line` with its line feed, plus the `split` and `line_no` that define its order.

    The lines are materialized to keep the numbering stable.
    """
    raw_df = spark.read.text([*map(literal_path, paths)], lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
        "unix_seconds(_metadata.file_modification_time) AS modified",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
        "octet_length(value) + 1 AS line_bytes",
        "value AS line",
    )
    lines_df = materialize(raw_df, "lines")
    position = F.struct("split", "line_no")
    lines_per_block = max(
        int(chunk_bytes / (lines_df.agg(F.avg("line_bytes")).first()[0] or 1)), 1
    )
    # The text source strips the 3-byte BOM and doesn't report whether the last line ends with a line feed.
    lacks_line_feed = F.expr("(max(file_bytes) - sum(line_bytes)) % 3 <> 0")
    bounds_df = lines_df.groupBy("path").agg(
        F.min(position).alias("first"),
        F.when(lacks_line_feed, F.max(position)).alias("bare"),
    )
    line_without_bom = F.when(
        position == F.col("first"), F.ltrim("line", F.lit(records.BYTE_ORDER_MARK))
    ).otherwise(F.col("line"))
    line = F.concat(
        line_without_bom, F.when(position == F.col("bare"), "").otherwise("\n")
    )
    joined_df = lines_df.join(
        broadcast_if_small(materialize(bounds_df, "file-ends")), "path"
    )
    return joined_df.withColumns(
        {"line": line, "block": F.expr(f"line_no DIV {lines_per_block}")}
    )


def _assign_blocks_to_chunks(lines_df: DataFrame) -> DataFrame:
    """Find each block's first record boundary (`first_start`) and the chunk IDs on either side of it.

    Lines from `first_start` onward belong to `own_piece`; earlier lines belong to `open_piece`.
    """
    line, block_aggs = F.col("line"), []
    ends_quoted = F.array(
        *(
            records.ends_within_quotes(line, starts_quoted)
            for starts_quoted in (False, True)
        )
    )
    is_blank = records.is_blank_line(line).alias("blank")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    flags_df = lines_df.select(
        *_BLOCK_KEY, "line_no", ends_quoted.alias("ends_quoted"), is_blank
    )
    for starts_quoted in (False, True):
        is_continuation = F.col(f"continues_{starts_quoted}")
        flags_df = flags_df.withColumn(
            f"continues_{starts_quoted}",
            _starts_inside_quotes(block_window, starts_quoted),
        )
        block_aggs.append(
            F.struct(
                F.max_by(
                    F.col("ends_quoted")[is_continuation.cast("int")], "line_no"
                ).alias("ends_quoted"),
                F.min(F.when(~is_continuation, F.col("line_no"))).alias("first_start"),
                F.count_if(~is_continuation & ~F.col("blank")).alias("records"),
            )
        )
    file_window = Window.partitionBy("path").orderBy("split", "block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        flags_df.groupBy(*_BLOCK_KEY)
        .agg(F.array(*block_aggs).alias("outcomes"))
        .withColumn("ends_quoted", F.col("outcomes.ends_quoted"))
        .withColumn(
            "outcome",
            F.col("outcomes")[_starts_inside_quotes(file_window, False).cast("int")],
        )
        .select(
            *_BLOCK_KEY,
            "outcome.first_start",
            F.zeroifnull(F.sum("outcome.records").over(preceding_window)).alias(
                "own_piece"
            ),
        )
        .withColumn(
            "open_piece",
            F.max(F.expr("nvl2(first_start, own_piece, NULL)")).over(preceding_window),
        )
    )


def _starts_inside_quotes(window: WindowSpec, initially_quoted: bool) -> Column:
    """Return whether each row starts inside a quoted field.

    `ends_quoted` holds each row's end state if it starts outside quotes (index 0) or inside them (index 1).
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_unquoted = F.col("ends_quoted")[0]
    end_if_quoted = F.col("ends_quoted")[1]
    is_toggled = (
        F.count_if(end_if_unquoted & ~end_if_quoted).over(preceding_window) % 2 == 1
    )
    base_state = F.last(
        F.when(end_if_unquoted == end_if_quoted, end_if_unquoted != is_toggled),
        ignorenulls=True,
    ).over(preceding_window)
    return F.coalesce(base_state, F.lit(initially_quoted)) != is_toggled
