"""Table schemas and keys for the landing, staging and core layers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and storage layout.

    In staging, ``key`` is the logical key and is not enforced.
    If ``buckets`` is set, rows are hashed into that many buckets by the first key column.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    buckets: int = 0

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def fields(self) -> dict[str, str]:
        """The columns provided by a collector, excluding load metadata."""
        return {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name not in LOAD_METADATA_COLUMNS
        }

    def by_run(self) -> Table:
        """Return a copy of this table definition partitioned by ``run_month``."""
        columns = {**self.columns, "run_month": "string"}
        return replace(self, columns=columns, partition_by=("run_month",))

    def as_csv(self) -> Table:
        """Return this table's definition in the collectors' CSV format, without load metadata."""
        return Table(f"{self.name}.csv", self.fields, self.key, format="csv")


TableReader = Callable[[Table], DataFrame]

LOAD_METADATA_COLUMNS = {"load_seq": "bigint", "run_month": "string"}
REVIEW_TOTALS = {
    "review_score": "int",
    "total_positive": "int",
    "total_negative": "int",
    "total_reviews": "int",
}
PLAYER_MEASURES = {
    "avg_players": "double",
    "gain": "double",
    "percent_gain": "double",
    "peak_players": "int",
}

# Landing: raw fetcher output and state from previous attempts.

APP_SOURCES = ("details", "reviews", "players")

RAW_PAYLOADS = Table(
    "raw_payloads",
    {
        "fetch_seq": "bigint",
        "source": "string",
        "appid": "bigint",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
        "run_month": "string",
    },
    key=("fetch_seq",),
)
GAME_LIST = Table("game_list", {"appid": "bigint", "name": "string"}, key=("appid",))
PROCESSED_IDS = Table(
    "processed_ids",
    {"appid": "bigint", "source": "string", "run_month": "string"},
    key=("source", "run_month", "appid"),
)
CSV_RECORDS = Table(
    "csv_records",
    {"record_seq": "bigint", "file_name": "string", "record_text": "string"},
    key=("record_seq",),
)
# Default run month for `csv_records` when a job is not given one.
CSV_RECORDS_RUN = "2025-04"

# Staging: rows appended from every run, with no constraints enforced.

APP_DETAILS = Table(
    "app_details",
    {
        **LOAD_METADATA_COLUMNS,
        "appid": "bigint",
        "name": "string",
        "type": "string",
        "is_free": "boolean",
        "coming_soon": "boolean",
        "release_date": "string",
        "price": "int",
        "recommendations": "int",
        "developers": "string",
        "publishers": "string",
    },
    key=("appid",),
)
APP_REVIEWS = Table(
    "app_reviews",
    {**LOAD_METADATA_COLUMNS, "appid": "bigint", "num_reviews": "int", **REVIEW_TOTALS},
    key=("appid",),
)
APP_PLAYERS = Table(
    "app_players",
    {**LOAD_METADATA_COLUMNS, "appid": "bigint", "month": "string", **PLAYER_MEASURES},
    key=("appid", "month"),
)

# Core: deduplicated by primary key, with referential integrity enforced.

APP_COMBINED_DETAILS = Table(
    "app_combined_details",
    {
        "appid": "bigint",
        "name": "string",
        "is_free": "boolean",
        "coming_soon": "boolean",
        "release_date": "date",
        "price_usd": "decimal(10,2)",
        "recommendations": "int",
        **REVIEW_TOTALS,
        "developers": "string",
        "publishers": "string",
    },
    key=("appid",),
)
PLAYER_METRICS = Table(
    "player_metrics",
    {"appid": "bigint", "month": "date", **PLAYER_MEASURES},
    key=("appid", "month"),
)


@dataclass(frozen=True, eq=False)
class TagKind:
    """A tag type (genre or category) with its dimension and link tables in staging and core."""

    name: str
    plural: str
    id_column: str
    staged_dimension: Table
    staged_links: Table
    dimension: Table
    links: Table


def _build_tag_kind(name: str, plural: str) -> TagKind:
    id_column = f"{name}_id"
    dimension_columns = {id_column: "bigint", "description": "string"}
    link_columns = {"appid": "bigint", id_column: "bigint"}
    return TagKind(
        name,
        plural,
        id_column,
        staged_dimension=Table(
            plural, {"load_seq": "bigint", **dimension_columns}, key=(id_column,)
        ),
        staged_links=Table(f"app_{plural}", link_columns, key=tuple(link_columns)),
        dimension=Table(plural, dimension_columns, key=(id_column,)),
        links=Table(f"app_{name}", link_columns, key=tuple(link_columns)),
    )


GENRE = _build_tag_kind("genre", "genres")
CATEGORY = _build_tag_kind("category", "categories")
TAG_KINDS = (GENRE, CATEGORY)

# Maps each core table to its source staging table.
CORE_TO_STAGING = {
    APP_COMBINED_DETAILS: APP_DETAILS,
    PLAYER_METRICS: APP_PLAYERS,
    **{kind.dimension: kind.staged_dimension for kind in TAG_KINDS},
    **{kind.links: kind.staged_links for kind in TAG_KINDS},
}
CORE_TABLES = tuple(CORE_TO_STAGING)
STAGING_TABLES = (APP_REVIEWS, *CORE_TO_STAGING.values())


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every ``column`` value in ``child`` exists in that column of ``parent``."""

    name: str
    child: Table
    column: str
    parent: Table


FOREIGN_KEYS = (
    ForeignKey("fk_players_game", PLAYER_METRICS, "appid", APP_COMBINED_DETAILS),
    ForeignKey("fk_genre_game", GENRE.links, "appid", APP_COMBINED_DETAILS),
    ForeignKey("fk_app_genre", GENRE.links, "genre_id", GENRE.dimension),
    ForeignKey("fk_category_game", CATEGORY.links, "appid", APP_COMBINED_DETAILS),
    ForeignKey("fk_app_category", CATEGORY.links, "category_id", CATEGORY.dimension),
)
