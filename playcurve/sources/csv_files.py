"""Read CSV files as numbered records, in parallel within each file.

Spark's CSV reader cannot split a file across tasks when quoted fields may contain line breaks.
This module reads the files as lines and treats each line as a record unless it starts a valid
multiline record: the line ends inside a quoted field, the first later line that does not stay
inside quotes closes the record properly, and the field count matches. Otherwise the line is its
own record and parsing resumes on the next line, so a malformed record does not affect any other.
There is no limit on record length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playcurve.functions.csv_fields import FIELD, QUOTED_TEXT
from playcurve.functions.text import full_match
from playcurve.operators.balance import lookup_join
from playcurve.operators.ranking import sum_preceding_rows
from playcurve.operators.stacking import stack

_LINES_PER_WINDOW = 1 << 20

_OPENS_QUOTE_PATTERN = rf'(?:{FIELD},)*+"{QUOTED_TEXT}'
_CONTINUES_QUOTE_PATTERN = rf'{QUOTED_TEXT}(?:",{_OPENS_QUOTE_PATTERN})?'
_CLOSES_QUOTE_PATTERN = rf'{QUOTED_TEXT}"(?:,{FIELD})*+\r?'
_LINE_KEY = ["file_name", "record_seq"]


def _read_numbered_lines(
    spark: SparkSession,
    files: Mapping[str, list[str]],
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Number lines consecutively across each name's files, shuffling only per-split totals."""

    def read_lines(paths: list[str]) -> DataFrame:
        return spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS line",
            "value AS text",
        )

    split_key = {"split": F.xxhash64("file_path", "file_block_start")}
    lines = save(
        stack({name: read_lines(paths) for name, paths in files.items()}, "file_name")
    )
    split_window = Window.partitionBy("file_name").orderBy(
        "file_path", "file_block_start"
    )
    split_offsets = (
        lines.groupBy("file_name", "file_path", "file_block_start")
        .agg(F.min("line").alias("first_line"), F.count("*").alias("lines"))
        .withColumns(
            {**split_key, "before": F.sum("lines").over(split_window) - F.col("lines")}
        )
        .select("split", "first_line", "before")
    )
    return lookup_join(
        lines.withColumns(split_key), save(split_offsets), ["split"], "line"
    ).selectExpr(
        "file_name",
        "before + line - first_line + 1 AS record_seq",
        "file_path",
        "file_block_start = 0 AND line = first_line AS opens_file",
        "text",
    )


def _count_unquoted_commas(text: Column) -> Column:
    return F.regexp_count(F.regexp_replace(text, '"[^"]*+"?', ""), F.lit(","))


def _find_record_spans(lines: DataFrame, field_counts: Mapping[str, int]) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each candidate multiline record.

    A line that does not continue an open quoted field is a boundary, numbered in ``stop``. An
    opening line is also a boundary, so it can only pair with the next one.
    """
    text = F.col("text")
    quoted_lines = lines.filter(text.contains('"')).select(
        "file_name",
        "file_path",
        "record_seq",
        F.expr(f"record_seq DIV {_LINES_PER_WINDOW} AS part"),
        (~full_match(text, _CONTINUES_QUOTE_PATTERN)).cast("int").alias("stops"),
        full_match(text, _CLOSES_QUOTE_PATTERN).alias("closes"),
        F.when(
            full_match(text, _OPENS_QUOTE_PATTERN), _count_unquoted_commas(text)
        ).alias("opening_commas"),
        _count_unquoted_commas(F.concat(F.lit('"'), text)).alias("commas"),
    )
    running_totals = {"stops": "stop", "commas": "commas_before"}
    quoted_lines = sum_preceding_rows(
        quoted_lines, running_totals, ["file_path"], ["part"], "record_seq"
    )
    endpoints_sql = """stack(2,
        if(opening_commas IS NOT NULL, stop, NULL), opening_commas - commas - commas_before,
        if(closes, stop - 1, NULL), commas + commas_before) AS (stop, commas)"""
    expected_field_count = F.coalesce(
        *(
            F.when(F.col("file_name") == name, count)
            for name, count in field_counts.items()
        ),
        "fields",
    )
    return (
        quoted_lines.selectExpr("file_name", "file_path", "record_seq", endpoints_sql)
        .filter("stop IS NOT NULL")
        .groupBy("file_name", "file_path", "stop")
        .agg(
            F.min("record_seq").alias("first"),
            F.max("record_seq").alias("last"),
            (F.sum("commas") + 1).alias("fields"),
        )
        .filter(
            (F.col("first") < F.col("last")) & (F.col("fields") == expected_field_count)
        )
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop every second span in an overlapping chain: a line cannot both close and open a record."""
    ranked = spans.selectExpr("*", "1 AS one", f"stop DIV {_LINES_PER_WINDOW} AS part")
    ranked = sum_preceding_rows(
        ranked, {"one": "rank"}, ["file_path"], ["part"], "stop"
    )
    chained = ranked.withColumn("chain", F.col("stop") - F.col("rank"))
    chain_starts = chained.groupBy("file_path", "chain").agg(
        F.min("stop").alias("head")
    )
    with_chain_start = lookup_join(
        chained, chain_starts, ["file_path", "chain"], "stop"
    )
    return with_chain_start.filter("(stop - head) % 2 = 0")


def read_csv_records(
    spark: SparkSession,
    files: Mapping[str, list[str]],
    field_counts: Mapping[str, int],
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read the CSV records for each ``file_name``, along with their source ``file_path``.

    ``record_seq`` is a record's starting line number, counted across a name's files in path order.
    ``opens_file`` marks the first record of each file. ``field_counts`` maps names to their expected
    field count, where known. ``save`` must write a DataFrame to shared storage and read it back.
    """
    records = lines = _read_numbered_lines(spark, files, save)
    spans = save(_find_record_spans(lines, field_counts))
    if multiline_files := [
        name for (name,) in spans.select("file_name").distinct().collect()
    ]:
        explode_sql = "explode(sequence(first, last)) AS record_seq"
        span_lines = save(
            _drop_overlapping_spans(spans).selectExpr("file_name", explode_sql, "first")
        )
        has_spans = F.col("file_name").isin(multiline_files)
        tagged_lines = lookup_join(
            lines.filter(has_spans), span_lines, _LINE_KEY, "record_seq", "left"
        )
        merged_text = F.expr(
            r"array_join(sort_array(collect_list((record_seq, text))).text, '\n')"
        )
        multiline_records = (
            tagged_lines.filter("first IS NOT NULL")
            .groupBy("file_name", "first", "file_path")
            .agg(F.bool_or("opens_file"), merged_text)
        )
        single_line_records = tagged_lines.filter("first IS NULL").select(
            *lines.columns
        )
        records = (
            lines.filter(~has_spans).union(single_line_records).union(multiline_records)
        )
    record_text = r"regexp_replace(text, r'\r\z', '') AS record_text"
    return records.selectExpr(
        "record_seq", "file_name", record_text, "file_path", "opens_file"
    )
