"""The core model: deduplicated apps, monthly facts, tags and links with referential integrity."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcurve.functions.dates import is_month_key, normalize_release_date
from playcurve.functions.pricing import cents_to_dollars
from playcurve.operators.dedup import keep_first, keep_last
from playcurve.operators.stacking import union_all
from playcurve.schemas import (
    APP_COMBINED_DETAILS,
    APP_DETAILS,
    APP_PLAYERS,
    APP_REVIEWS,
    FOREIGN_KEYS,
    PLAYER_METRICS,
    REVIEW_TOTALS,
    CORE_TO_STAGING,
    TAG_KINDS,
    Table,
    TableReader,
    TagKind,
)


def has_valid_key(table: Table) -> Column:
    """Return a predicate for whether a staged row's key is valid in core. Never null."""
    has_key = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in table.key))
    return has_key & is_month_key("month") if "month" in table.key else has_key


def get_latest_monthly_records(player_rows: DataFrame) -> DataFrame:
    """Return the latest staged player row per app and month, with the month cast to a date."""
    valid_rows = player_rows.filter(has_valid_key(APP_PLAYERS))
    typed_rows = valid_rows.withColumn("month", F.expr("try_cast(month AS date)"))
    return keep_last(typed_rows, PLAYER_METRICS.key, "load_seq")


def clean_details(details: DataFrame) -> DataFrame:
    """Parse the release date and add the price in dollars."""
    return details.withColumns(
        {
            "release_date": normalize_release_date("release_date"),
            "price_usd": cents_to_dollars("price"),
        }
    )


def drop_orphans(
    child: DataFrame, parent: DataFrame, join_key: str = "appid"
) -> DataFrame:
    """Return the child rows whose join key exists in the parent."""
    return child.join(parent.select(join_key), join_key, "semi").select(*child.columns)


def detect_key_changes(
    table: Table, existing: DataFrame, appended: DataFrame
) -> DataFrame:
    """Return ``rows``, ``appended_rows`` and change flags for each key of a staging table.

    A valid key ``is_new`` if it occurs only in appended rows, and ``is_changed`` if the append
    changed its latest values. Tags keep their first row, so only the other tables can change.
    """
    combined = union_all(
        df.withColumn("appended", F.lit(df is appended)) for df in (existing, appended)
    )
    values_sql = ", ".join(name for name in table.fields if name not in table.key)
    latest_value_exprs = (
        f"max_by(struct({values_sql}), if({condition}, load_seq, NULL))"
        for condition in ("NOT appended", "true")
    )
    differs_sql = (
        " <> ".join(latest_value_exprs) if "run_month" in table.columns else "false"
    )
    key_stats = combined.groupBy(*table.key).agg(
        *map(
            F.expr,
            (
                "count(*) rows",
                "count_if(appended) appended_rows",
                f"{differs_sql} AS differs",
            ),
        )
    )
    return key_stats.select(
        "rows",
        "appended_rows",
        (has_valid_key(table) & F.expr("rows = appended_rows")).alias("is_new"),
        (has_valid_key(table) & F.col("differs")).alias("is_changed"),
    )


class Core:
    """Read access to the materialized core tables for analyses.

    Unlike ``facts`` and ``links``, ``months`` and ``tag_pairs`` may contain orphans. An analysis
    that already joins them to the apps drops the orphans in that join, which saves a pass over its
    largest input.
    """

    def __init__(self, read: TableReader):
        self._read = read

    @cached_property
    def apps(self) -> DataFrame:
        """One row per app, with its details and review totals."""
        return self._read(APP_COMBINED_DETAILS)

    @cached_property
    def details(self) -> DataFrame:
        """``apps`` without the review totals."""
        return self.apps.drop(*REVIEW_TOTALS)

    @cached_property
    def months(self) -> DataFrame:
        """One row per app and month, possibly including orphans."""
        return self._read(PLAYER_METRICS)

    @cached_property
    def facts(self) -> DataFrame:
        """One row per app and month, excluding orphans."""
        return self.months

    def dimension(self, kind: TagKind) -> DataFrame:
        """Return one row per tag id, with its description."""
        return self._read(kind.dimension)

    def tag_pairs(self, kind: TagKind, distinct: bool = True) -> DataFrame:
        """Return app-tag id pairs. May include orphans and, unless ``distinct``, duplicates."""
        return self._read(kind.links)

    def tags(self, kind: TagKind, distinct: bool = True) -> DataFrame:
        """Inner join ``tag_pairs`` to the dimension, aliasing the description as ``kind.name``."""
        dimension = self.dimension(kind).withColumnRenamed("description", kind.name)
        pairs = self.tag_pairs(kind, distinct).join(dimension, kind.id_column)
        return pairs.select("appid", kind.id_column, kind.name)

    def links(self, kind: TagKind) -> DataFrame:
        """Return the distinct app-tag id pairs whose app and tag both exist."""
        return self.tag_pairs(kind)

    def table(self, table: Table) -> DataFrame:
        """Return the DataFrame for any of the six core table definitions."""
        for kind in TAG_KINDS:
            if table is kind.dimension:
                return self.dimension(kind)
            if table is kind.links:
                return self.links(kind)
        return self.apps if table is APP_COMBINED_DETAILS else self.facts


class StagedCore(Core):
    """Core derived on the fly from the staging tables.

    Deduplication keeps the latest row per key, except for tags, which keep their first description.
    """

    def _valid(self, table: Table) -> DataFrame:
        return self._read(table).filter(has_valid_key(table))

    @cached_property
    def apps(self) -> DataFrame:
        reviews = keep_last(self._valid(APP_REVIEWS), ["appid"], "load_seq")
        return self.details.join(reviews, "appid", "left").selectExpr(
            *APP_COMBINED_DETAILS.columns
        )

    @cached_property
    def details(self) -> DataFrame:
        # Clean first so that curve queries, which need no string columns, use hash aggregation.
        latest = keep_last(
            clean_details(self._valid(APP_DETAILS)), ["appid"], "load_seq"
        )
        columns = [
            name for name in APP_COMBINED_DETAILS.columns if name not in REVIEW_TOTALS
        ]
        return latest.selectExpr(*columns)

    @cached_property
    def months(self) -> DataFrame:
        return get_latest_monthly_records(self._read(APP_PLAYERS)).selectExpr(
            *PLAYER_METRICS.columns
        )

    @cached_property
    def facts(self) -> DataFrame:
        return drop_orphans(self.months, self.details)

    def dimension(self, kind: TagKind) -> DataFrame:
        first_seen = keep_first(
            self._valid(kind.staged_dimension), [kind.id_column], "load_seq"
        )
        return first_seen.selectExpr(*kind.dimension.columns)

    def tag_pairs(self, kind: TagKind, distinct: bool = True) -> DataFrame:
        pairs = self._valid(kind.staged_links).selectExpr(*kind.links.columns)
        return pairs.distinct() if distinct else pairs

    def links(self, kind: TagKind) -> DataFrame:
        return drop_orphans(self.tags(kind).drop(kind.name), self.details)

    def screened(self, table: Table, buckets: int = 0) -> DataFrame:
        """Return a core table's valid and rejected rows in the ``get_rejects_table`` schema.

        ``reason`` is null for a valid row, ``invalid_key`` for a staged row with an invalid key,
        and ``unknown_<column>`` for a deduplicated row that references a missing app or tag.
        With ``buckets``, the shuffle by app required for the join yields one bucket per task.
        """
        df = self._before_foreign_keys(table).withColumn(
            "reason", F.lit(None).cast("string")
        )
        if buckets:
            df = df.repartition(buckets, table.key[0])
        for fk in (fk for fk in FOREIGN_KEYS if fk.child is table):
            parent_keys = (
                self._valid(CORE_TO_STAGING[fk.parent]).select(fk.column).distinct()
            )
            df = df.join(
                parent_keys.withColumn("known", F.lit(True)), fk.column, "left"
            )
            reason_sql = f"coalesce(reason, if(known, NULL, 'unknown_{fk.column}'))"
            df = df.withColumn("reason", F.expr(reason_sql)).drop("known")
        staging_table = CORE_TO_STAGING[table]
        invalid_rows = self._read(staging_table).filter(~has_valid_key(staging_table))
        rejects = invalid_rows.selectExpr(
            "to_json(struct(*)) staged_row", "'invalid_key' reason"
        )
        return union_all([df, rejects])

    def _before_foreign_keys(self, table: Table) -> DataFrame:
        for kind in TAG_KINDS:
            if table is kind.links:
                return self.tag_pairs(kind)
        return self.months if table is PLAYER_METRICS else self.table(table)


def get_rejects_table(table: Table) -> Table:
    """Return a core table's rejects table. Rows with an invalid key are stored in full as JSON."""
    reject_columns = {"staged_row": "string", "reason": "string"}
    return Table(f"{table.name}_rejects", {**table.columns, **reject_columns})
