"""Parse and validate records from the collectors' CSV files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.functions.csv_fields import parse_field_sql, split_record_sql
from playcurve.functions.text import let_sql, sql_literal
from playcurve.schemas import Table

# Integer columns that are written as floats (12.0) whenever the same page has a missing value.
_FLOAT_FORMATTED_COLUMNS = ("peak_players",)


def _validate_record_sql(table: Table, all_columns: Mapping[str, str]) -> str:
    """Build SQL that parses ``fields`` into a struct of ``table_name``, ``typed``, ``reason``."""
    column_exprs = {
        name: f"CAST(NULL AS {sql_type})" for name, sql_type in all_columns.items()
    }
    parse_error_cases = []
    for position, (name, sql_type) in enumerate(table.fields.items()):
        field_sql = f"get(fields, {position})"
        cleaned_sql = (
            rf"regexp_replace({field_sql}, r'\.0\z', '')"
            if name in _FLOAT_FORMATTED_COLUMNS
            else field_sql
        )
        column_exprs[name] = parse_field_sql(cleaned_sql, sql_type)
        parse_error_cases.append(
            f"WHEN typed.{name} IS NULL AND {field_sql} <> '' THEN 'unfit_{name}'"
        )
    reason_sql = f"""CASE
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN size(fields) <> {len(table.fields)} THEN 'wrong_field_count'
        {" ".join(parse_error_cases)} END"""
    typed_sql = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    result_sql = (
        f"struct('{table.name}' AS table_name, typed AS typed, {reason_sql} AS reason)"
    )
    return let_sql("typed", f"struct({typed_sql})", result_sql)


def validate_records(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Parse the tables' CSV records, adding ``table_name`` and that table's typed columns.

    Invalid records get a rejection ``reason``. Blank records and header rows are dropped; headers
    may be repeated each time a collector restarts.
    """

    def build_file_case_sql(build_sql: Callable[[Table], str]) -> str:
        cases = (
            f"WHEN '{table.as_csv().name}' THEN {build_sql(table)}" for table in tables
        )
        return f"CASE file_name {' '.join(cases)} END"

    all_columns = {
        name: sql_type for table in tables for name, sql_type in table.fields.items()
    }
    header_sql = build_file_case_sql(lambda table: sql_literal(",".join(table.fields)))
    validation_sql = build_file_case_sql(
        lambda table: _validate_record_sql(table, all_columns)
    )
    return (
        records.filter(
            F.col("file_name").isin([table.as_csv().name for table in tables])
        )
        .filter(f"record_text NOT IN ('', {header_sql})")
        .withColumn(
            "record",
            F.expr(let_sql("fields", split_record_sql("record_text"), validation_sql)),
        )
        .select(
            *records.columns, "record.table_name", "record.typed.*", "record.reason"
        )
    )
