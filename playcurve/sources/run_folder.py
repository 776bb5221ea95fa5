"""Read the CSV files and ledgers produced by a collection run.

A run folder either holds plain files such as ``genres.csv`` and ``processed_details.txt`` or is a
collector's store. Output from a resumed run is kept in a store in the ``resumed`` subfolder and is
read as if appended to the plain files. The landing tables for these files, ``csv_records`` and
``processed_ids``, are also supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcurve.functions.csv_fields import (
    parse_id_field,
    parse_leading_id,
    split_record_sql,
)
from playcurve.operators.balance import lookup_join
from playcurve.operators.stacking import union_all
from playcurve.schemas import (
    APP_SOURCES,
    CSV_RECORDS,
    CSV_RECORDS_RUN,
    PROCESSED_IDS,
    Table,
)
from playcurve.sources.csv_files import read_csv_records
from playcurve.sources.ledger import read_ledger_entries, parse_ledger_id
from playcurve.sources.runs import RUN_MONTH_PATTERN, validate_run_month
from playcurve.sources.store import Store
from playcurve.sources.tables import (
    get_input_fingerprint,
    input_table_reader,
    read_optional_table,
)
from playcurve.sources.workspace import materialize

Save = Callable[[DataFrame], DataFrame]

# Sentinel for `run_month`: infer the run from the folders that contain the files.
FROM_FOLDER = "folder"


def ledger_file_name(source: str) -> str:
    return f"processed_{source}.txt"


class RunFolder:
    """Reader for the CSV files and ledgers at ``path``, which may also be a single table's file.

    ``run_month`` identifies the run that the files belong to. ``FROM_FOLDER`` infers it from a folder
    named ``YYYY-MM`` or from a collector's ``run_month=`` partitions. If neither exists, accessing
    the run raises an error, unless ``guess_run`` enables a fallback to the folder's last-modified month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        run_month: str | None = FROM_FOLDER,
        guess_run: bool = False,
    ):
        self.spark = spark
        self._store = Store(spark, path)
        self.root = self._store.root
        self.resumed = Store(spark, self.root / "resumed")
        self._given_run = (
            None if run_month == FROM_FOLDER else validate_run_month(run_month)
        )
        self._guess_run = guess_run

    @property
    def run_month(self) -> str:
        """The run month that the plain files belong to."""
        name_match = re.fullmatch(
            f"(?:run_month=)?({RUN_MONTH_PATTERN})", basename(self.root.path)
        )
        if run := self._given_run or (name_match and name_match[1]):
            return run
        if self._guess_run:
            return f"{self.root.modified():%Y-%m}"
        raise ValueError(
            f"run_month is missing, and the name of {self.root.path} does not tell it"
        )

    def csv_files(self, tables: Sequence[Table]) -> dict[str, list[str]]:
        """Map each table's CSV file name to its data paths, omitting tables without data."""
        names = [table.as_csv().name for table in tables]
        if self.root.is_file():
            (name,) = names
            return {name: [self.root.path]}
        base_snapshot = self._store.snapshot()
        resumed_snapshot = self.resumed.snapshot()

        def find_paths(name: str) -> list[str]:
            plain_paths = (
                [self.root / name]
                if not base_snapshot.version and self.root.exists(name)
                else []
            )
            return (
                plain_paths + base_snapshot.paths(name) + resumed_snapshot.paths(name)
            )

        return {name: paths for name in names if (paths := find_paths(name))}

    def state(self, tables: Sequence[Table]) -> str:
        """Return a fingerprint for detecting changes to the tables' CSV data."""
        if files := self.csv_files(tables):
            return self.root.digest(path for paths in files.values() for path in paths)
        return get_input_fingerprint(self._store, CSV_RECORDS)

    def runs(self, tables: Sequence[Table]) -> list[str]:
        """Return the run months that can appear in ``records``."""
        paths = [path for paths in self.csv_files(tables).values() for path in paths]
        if self._given_run or not paths:
            return [self._given_run or CSV_RECORDS_RUN]
        matches = (
            re.search(f"/run_month=({RUN_MONTH_PATTERN})/commit=", path)
            for path in paths
        )
        return sorted({match[1] if match else self.run_month for match in matches})

    def records(self, tables: Sequence[Table], save: Save) -> DataFrame:
        """Read the tables' records with the ``csv_records`` schema plus a ``run_month`` column."""
        runs = self.runs(tables)
        if files := self.csv_files(tables):
            field_counts = {table.as_csv().name: len(table.fields) for table in tables}
            records = read_csv_records(self.spark, files, field_counts, save)
        else:
            records = input_table_reader(self.spark, self.root.path)(CSV_RECORDS)
        run_from_path = F.regexp_extract(
            "file_path", f"/run_month=({RUN_MONTH_PATTERN})/commit=", 1
        )
        run = run_from_path if len(runs) > 1 else F.lit(runs[0])
        return records.select(*CSV_RECORDS.columns, run.alias("run_month"))

    def ids(
        self, tables: Sequence[Table], required: bool, save: Save = materialize
    ) -> DataFrame:
        """Return ``record_seq``, ``file_name`` and ``id`` for each record with an integer id.

        The id column is located from each file's header; a header without it raises an error.
        Missing files yield no ids, but if ``required`` is set, at least one file must exist.
        """
        if files := self.csv_files(tables):
            records = read_csv_records(self.spark, files, {}, save)
            id_positions = records.filter("opens_file").select(
                "file_path", _id_column_index(tables)
            )
            records = lookup_join(
                records, save(id_positions), ["file_path"], "record_seq"
            )
            parsed_id = parse_id_field(F.col("record_text"), F.col("position"))
        else:
            records = input_table_reader(self.spark, self.root.path, required)(
                CSV_RECORDS
            )
            records = records.filter(
                F.col("file_name").isin([t.as_csv().name for t in tables])
            )
            parsed_id = parse_leading_id("record_text")
        return records.select("record_seq", "file_name", parsed_id.alias("id")).dropna()

    def ledger(self) -> DataFrame:
        """Return the union of the ``processed_ids`` table and ``ledger_lines``."""
        landed_ids = read_optional_table(self.spark, self.root.path, PROCESSED_IDS)
        return union_all([landed_ids, self.ledger_lines()])

    def ledger_lines(self) -> DataFrame:
        """Read one row per text ledger line, with a null id if blank. A missing ledger is empty."""
        ledger_dfs = [
            read_ledger_entries(store.snapshot())
            for store in (self._store, self.resumed)
        ]
        for source in APP_SOURCES:
            if self.root.exists(name := ledger_file_name(source)):
                ids = self.spark.read.text(self.root / name).select(
                    parse_ledger_id(F.col("value"))
                )
                partition_cols = {
                    "source": F.lit(source),
                    "run_month": F.lit(self.run_month),
                }
                ledger_dfs.append(ids.toDF("appid").withColumns(partition_cols))
        return union_all(ledger_dfs)


def _id_column_index(tables: Sequence[Table]) -> Column:
    """Return the zero-based index of the table's id column in each file's header."""
    id_column = F.coalesce(
        *(F.when(F.col("file_name") == t.as_csv().name, t.key[0]) for t in tables)
    )
    position = F.array_position(F.expr(split_record_sql("record_text")), id_column)
    missing_column_error = F.raise_error(
        F.concat("file_path", F.lit(" has no column "), id_column)
    )
    return (
        F.when(position > 0, position - 1)
        .otherwise(missing_column_error)
        .alias("position")
    )
