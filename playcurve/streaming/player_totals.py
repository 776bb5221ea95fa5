"""Incremental fact table aggregates that handle new, duplicate and updated player rows.

Each batch looks up the stored values for its keys, retracts them from the running sums and adds
the new values. The stored facts are never re-aggregated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playcurve.operators.balance import prefilter_by_ids
from playcurve.operators.core import Core, drop_orphans, get_latest_monthly_records
from playcurve.operators.curves import (
    AGE,
    BY_GENRE,
    THREE_YEARS,
    segment_members,
    segment_rows,
)
from playcurve.schemas import PLAYER_METRICS, Table
from playcurve.sources.store import Commit, Snapshot, Store
from playcurve.sources.upsert import UpsertTable
from playcurve.streaming.micro_batches import store_writer

AGGREGATED_FACTS = UpsertTable(
    Table(
        "counted_facts",
        {
            "appid": "bigint",
            "month": "date",
            "load_seq": "bigint",
            "avg_players": "double",
            "replaced_seq": "bigint",
            "replaced_players": "double",
        },
        key=PLAYER_METRICS.key,
    ),
    shards=16,
)

# Keep a partial sum per order of magnitude (about 530 for doubles). Retracting a huge or infinite
# value then affects only its own partial sum, so ordinary values do not lose precision.
_MAGNITUDE_SQL = (
    "signum(avg_players) * nvl(pow(256, floor(log(256, abs(avg_players)))), 0)"
)
_IS_INFINITE_SQL = "abs(magnitude) = double('inf')"


def _upsert_and_get_deltas(commit: Commit, players_df: DataFrame) -> DataFrame:
    """Upsert new and updated facts. Return them with sign 1 and the replaced values with -1."""
    join_keys = list(PLAYER_METRICS.key)
    incoming_df = get_latest_monthly_records(players_df)
    stored_df = AGGREGATED_FACTS.read_apps(commit, needed_by=players_df).selectExpr(
        *join_keys, "load_seq AS replaced_seq", "avg_players AS replaced_players"
    )
    updates_df = incoming_df.join(stored_df, join_keys, "left").filter(
        "(load_seq <= replaced_seq) IS NOT TRUE"
    )
    delta_expr = """stack(2,
        1, avg_players,
        if(replaced_seq IS NULL, 0, -1), replaced_players) AS (sign, avg_players)"""
    return (
        AGGREGATED_FACTS.upsert(commit, updates_df)
        .selectExpr(*join_keys, delta_expr)
        .filter("sign <> 0")
    )


@dataclass(frozen=True)
class RunningTotals:
    """Incrementally maintained player totals and game counts per group.

    ``select_apps`` selects the app attributes that ``place`` needs from the core tables. ``place``
    expands each monthly row into one row per group, adding the ``group`` columns and a ``counts``
    flag for whether the row contributes to that group's game count.
    """

    group: Mapping[str, str]
    apps: Table
    select_apps: Callable[[Core], DataFrame]
    place: Callable[[DataFrame, DataFrame], DataFrame]

    @property
    def totals(self) -> Table:
        """The output table, including the per-magnitude ``sums`` that the next batch updates."""
        measures = {
            "total_players": "double",
            "avg_players": "double",
            "games": "bigint",
        }
        sums_type = "array<struct<magnitude: double, entries: bigint, games: bigint, players: double>>"
        return Table("totals", {**self.group, **measures, "sums": sums_type})

    def writer(
        self, players_df: DataFrame, store: Store, core: Core
    ) -> DataStreamWriter:
        """Return a writer that updates the totals in ``store`` from a stream of staged player rows.

        The app lookup table is saved on the first run, so a value is always retracted from the
        groups it was added to, and no batch has to recompute the table.
        """
        if not store.snapshot().holds(self.apps):
            store.save(self.apps, self.select_apps(core))
        projected_df = players_df.select("load_seq", "appid", "month", "avg_players")
        return store_writer(projected_df, store, self.apply)

    def apply(self, commit: Commit, players_df: DataFrame) -> None:
        """Update the stored facts and running sums with one micro-batch."""
        deltas_df = _upsert_and_get_deltas(commit, players_df)
        group_deltas_df = self.place(
            deltas_df,
            prefilter_by_ids(commit.read(self.apps), "appid", needed_by=deltas_df),
        )
        increments_df = group_deltas_df.withColumn(
            "magnitude", F.expr(_MAGNITUDE_SQL)
        ).selectExpr(
            *self.group,
            "magnitude",
            "sign AS entries",
            "if(counts, sign, 0) AS games",
            f"if({_IS_INFINITE_SQL}, 0, sign * avg_players) AS players",
        )
        total_expr = f"sum(if({_IS_INFINITE_SQL}, magnitude, players))"
        totals_df = (
            increments_df.unionByName(
                commit.read(self.totals).selectExpr(*self.group, "inline(sums)")
            )
            .groupBy(*self.group, "magnitude")
            .agg(*(F.sum(name).alias(name) for name in ("entries", "games", "players")))
            .filter("entries > 0")
            .groupBy(*self.group)
            .agg(
                F.expr(f"{total_expr} AS total_players"),
                F.expr(
                    f"{total_expr} / sum(if(magnitude IS NULL, NULL, entries)) AS avg_players"
                ),
                F.expr("sum(games) AS games"),
                F.expr("collect_list((magnitude, entries, games, players)) AS sums"),
            )
        )
        commit.replace(self.totals, totals_df)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return ``total_players``, ``avg_players`` and ``games`` per group as of the last batch."""
        return snapshot.read(self.totals).drop("sums")


MONTHLY_TOTALS = RunningTotals(
    group={"month": "date"},
    apps=Table("apps", {"appid": "bigint"}),
    select_apps=lambda core: core.details,
    place=lambda df, apps_df: drop_orphans(df, apps_df).withColumn(
        "counts", F.lit(True)
    ),
)
GENRE_TOTALS = RunningTotals(
    group={"segment": "string", AGE: "int"},
    apps=Table(
        "apps",
        {
            "appid": "bigint",
            "release_date": "date",
            "segments": "array<struct<segmentation: int, segment: string, counts: boolean>>",
        },
    ),
    select_apps=lambda core: segment_members(core, [BY_GENRE]),
    place=lambda df, apps_df: segment_rows(df, apps_df, THREE_YEARS),
)
