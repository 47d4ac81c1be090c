"""Evaluate any of the report's 32 measures for any combination of groupings and slicers.

Measures that read the same rows are computed in a single aggregation.
"""

import datetime as dt
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrack.functions import labels
from reeltrack.functions.numbers import return_on_investment
from reeltrack.model import measures
from reeltrack.model.filters import (
    RELATIONSHIPS,
    COMPANIES,
    EPISODES,
    FACT,
    GROUP_PREFIX,
    NETWORK_NAME_KEYS,
    NETWORKS,
    TITLES,
    Selection,
    Slicer,
    get_column_name,
    get_short_name,
    get_table_name,
)
from reeltrack.operators.joins import skew_join, union_all
from reeltrack.warehouse.listings import LISTING_COLUMNS, load_date_in

_FACT_DAY = f"{FACT.table}.load_date"
_TITLE_IDENTITY = (f"{TITLES.table}.content_id", f"{TITLES.table}.title")

# Fields that an aggregate applies its own filter to, overriding any slicer or grouping on them.
_OVERRIDDEN_FILTERS = {
    "quick_watch": ("dim_content.score", "dim_content.runtime_min"),
    "global_reach": ("dim_content.revenue",),
    "oncoming": ("dim_content.release_date",),
    "risers": ("fact_popularity.rank_change",),
    "min_popularity": (
        "fact_popularity.is_leaver",
        "fact_popularity.is_leaver_display",
    ),
}

# Title columns that a counter needs in addition to the ``_REQUIRED_COLUMNS`` of its source.
_COUNTER_COLUMNS = {
    "quick_watch": ("runtime_min",),
    "binge_worthy": ("total_runtime", "avg_episode_runtime"),
    "oncoming": ("release_date",),
}


class _BaseAggregates:
    """Builds the base aggregates that the ``wanted`` measures are derived from.

    Each aggregate method returns one DataFrame or a list of them, grouped by the grouping columns that apply to it.
    """

    def __init__(
        self, selection: Selection, days: Sequence[dt.date], wanted: Collection[str]
    ):
        self.model = selection.model
        self.selection = selection
        self.days = days
        self.wanted = wanted
        self.at_titles = selection.at_titles()
        # The "today" and "yesterday" measures apply their own load date filter.
        self.any_day = self.at_titles.ignoring(lambda field: field == _FACT_DAY)

    @property
    def latest_date(self) -> Column:
        return F.lit(self.days[-1] if self.days else None).cast("date")

    def latest(self) -> DataFrame:
        return (
            self.model[FACT.table]
            .sparkSession.range(1)
            .select(self.latest_date.alias("latest_date"))
        )

    def titles(self) -> list[DataFrame]:
        score_aggregates = {
            "score_sum": F.sum("score"),
            "all_movies": F.bool_and(F.col("type_display") == labels.MOVIE),
        }
        counters = measures.title_counters(self.latest_date)
        requested_counters = {
            name: counter for name, counter in counters.items() if name in self.wanted
        }
        aggregates = measures.title_totals() | score_aggregates | requested_counters
        return _aggregate_with_overrides(
            self.at_titles, lambda selection: selection.rows(TITLES), aggregates
        )

    def episodes(self) -> DataFrame:
        return _aggregate(
            self.selection.rows(EPISODES, measures.episode_sums),
            measures.episode_totals(),
        )

    def networks(self) -> DataFrame:
        per_title_df = self.at_titles.rows(
            NETWORKS, lambda df, *keys: df.groupBy(*keys).count()
        )
        return _aggregate(per_title_df, {"network_links": F.sum("count")})

    def companies(self) -> DataFrame:
        aggregates = {
            "links": F.count("*"),
            "lowest": F.min("company_id"),
            "highest": F.max("company_id"),
        }
        per_title_df = self.at_titles.rows(
            COMPANIES,
            lambda df, *keys: df.groupBy(*keys).agg(
                *measures.alias_aggregates(aggregates)
            ),
        )
        return _aggregate(
            per_title_df,
            {
                "sole_company_links": F.when(
                    F.min("lowest") == F.max("highest"), F.sum("links")
                )
            },
        )

    def today(self) -> DataFrame:
        aggregates = {
            "popularity": measures.total_popularity(),
            "rank": F.sum("rank"),
            "rank_change": F.sum("rank_change"),
        }
        return _aggregate(self._on_latest_day(self.any_day), aggregates)

    def risers(self) -> list[DataFrame]:
        def get_matched_facts(selection: Selection) -> DataFrame:
            return skew_join(
                self._on_latest_day(selection),
                self.model[TITLES.table],
                "content_id",
                "semi",
            )

        return _aggregate_with_overrides(
            self.any_day, get_matched_facts, {"risers": measures.risers()}
        )

    def extremes(self) -> list[DataFrame]:
        """Return the minimum and maximum of the popularity gauge, ignoring slicers and groupings on the title table."""
        listed_popularity = F.when(~F.col("is_leaver"), F.col("popularity"))
        bounds = {
            "max_popularity": F.max("popularity"),
            "min_popularity": F.min(listed_popularity),
        }
        return _aggregate_with_overrides(
            self.any_day.ignoring(TITLES.holds), self._on_latest_day, bounds
        )

    def yesterday(self) -> DataFrame:
        """Return the maximum popularity on each group's last load date before today.

        The maximum ignores slicers and groupings on title columns other than ``content_id`` and ``title``.
        """
        date_filter = F.col("load_date") < self.latest_date
        if not self.any_day.uses(FACT):
            date_filter &= load_date_in(measures.get_comparison_days(self.days))
        previous_dates = _aggregate(
            self.any_day.rows(FACT).filter(date_filter),
            {"load_date": F.max("load_date")},
        )
        relaxed_selection = self.any_day.ignoring(
            lambda field: TITLES.holds(field) and field not in _TITLE_IDENTITY
        )
        join_keys = [*relaxed_selection.groups, "load_date"]
        max_popularity_df = (
            relaxed_selection.rows(FACT)
            .filter(date_filter)
            .groupBy(*join_keys)
            .agg(F.max("popularity").alias("popularity_before"))
        )
        return _join_coarser_aggregates(
            previous_dates, max_popularity_df, join_keys
        ).drop("load_date")

    def type_ranks(self) -> DataFrame:
        """Return the current and previous rank within content type for single-title groups.

        A title with no fact row today ranks after all titles of its type with positive popularity.
        """
        fact_df = self.model[FACT.table]
        titles = self.model[TITLES.table]
        comparison_df = fact_df.filter(
            load_date_in(measures.get_comparison_days(self.days))
        )
        comparison_df = comparison_df.select(
            "load_date", "content_id", "popularity", "is_leaver"
        )
        ranks = measures.type_ranks(comparison_df, titles, self.latest_date).drop(
            "type_display"
        )
        popular_df = comparison_df.filter(
            (F.col("load_date") == self.latest_date) & (F.col("popularity") > 0)
        )
        counts_by_type = (
            titles.join(popular_df, "content_id", "semi")
            .groupBy("type_display")
            .agg(F.count("*").alias("ahead"))
        )
        ranked_df = skew_join(self.at_titles.rows(TITLES), ranks, "content_id", "left")
        if self.any_day.uses(FACT):
            join_keys = [*self.any_day.groups, "content_id"]
            ranked_df = _join_coarser_aggregates(
                ranked_df.drop("rank_yesterday"), self._ranks_on_last_days(), join_keys
            )
        return _aggregate_single_title_groups(
            ranked_df.join(F.broadcast(counts_by_type), "type_display", "left"),
            type_rank=F.coalesce("rank_today", F.col("ahead") + 1, F.lit(1)).cast(
                "int"
            ),
            type_rank_before=F.coalesce("rank_yesterday", F.lit(1)),
        )

    def _ranks_on_last_days(self) -> DataFrame:
        """Return each title's rank on its last load date before today within the selection."""
        history_df = self.any_day.rows(FACT).filter(
            F.col("load_date") < self.latest_date
        )
        previous_dates = history_df.groupBy(*self.any_day.groups, "content_id").agg(
            F.max("load_date").alias("load_date")
        )
        fact_df = self.model[FACT.table].filter(
            load_date_in(previous_dates.agg(F.collect_set("load_date")).first()[0])
        )
        ranks = measures.with_daily_type_rank(
            fact_df.select(*LISTING_COLUMNS), self.model[TITLES.table]
        )
        ranked_df = previous_dates.join(ranks, ["content_id", "load_date"])
        return ranked_df.select(
            *self.any_day.groups,
            "content_id",
            F.col("type_rank").alias("rank_yesterday"),
        )

    def gems(self) -> DataFrame:
        ranks = measures.rank_hidden_gems(
            self.model[TITLES.table].select("content_id", "score", "total_vote")
        )
        ranked_df = skew_join(
            self.at_titles.rows(TITLES),
            ranks.select("content_id", "gem_rank"),
            "content_id",
            "left",
        )
        return _aggregate_single_title_groups(ranked_df, gem_rank=F.col("gem_rank"))

    def _on_latest_day(self, selection: Selection) -> DataFrame:
        return selection.rows(FACT).filter(F.col("load_date") == self.latest_date)


_REQUIRED_COLUMNS = {
    _BaseAggregates.latest: {FACT.table: ()},
    _BaseAggregates.titles: {
        TITLES.table: ("type_display", "score", "total_vote", "budget", "revenue")
    },
    _BaseAggregates.episodes: {
        EPISODES.table: (
            "score",
            "total_vote",
            "runtime_min",
            "season_key",
            "air_date",
        ),
        EPISODES.lookup: ("season_key",),
    },
    _BaseAggregates.networks: {NETWORKS.table: ()},
    _BaseAggregates.companies: {COMPANIES.table: ("company_id",)},
    _BaseAggregates.today: {
        FACT.table: ("load_date", "popularity", "rank", "rank_change")
    },
    _BaseAggregates.risers: {FACT.table: ("load_date", "rank_change")},
    _BaseAggregates.extremes: {FACT.table: ("load_date", "popularity", "is_leaver")},
    _BaseAggregates.yesterday: {FACT.table: ("load_date", "popularity")},
    _BaseAggregates.type_ranks: {
        FACT.table: ("load_date", "popularity", "is_leaver"),
        TITLES.table: ("type_display",),
    },
    _BaseAggregates.gems: {TITLES.table: ("score", "total_vote")},
}


def _aggregate_with_overrides(
    selection: Selection,
    get_rows: Callable[[Selection], DataFrame],
    aggregates: dict[str, Column],
) -> list[DataFrame]:
    """Compute each aggregate, ignoring the fields it overrides. Aggregates that ignore the same fields share a pass."""
    by_ignored_fields: dict[frozenset[str], dict[str, Column]] = {}
    for name, aggregate in aggregates.items():
        by_ignored_fields.setdefault(
            frozenset(_OVERRIDDEN_FILTERS.get(name, ())).intersection(selection.fields),
            {},
        )[name] = aggregate
    return [
        _aggregate(get_rows(selection.ignoring(fields.__contains__)), exprs)
        for fields, exprs in by_ignored_fields.items()
    ]


def _get_group_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(GROUP_PREFIX)]


def _aggregate(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    return df.groupBy(*_get_group_columns(df)).agg(
        *measures.alias_aggregates(aggregates)
    )


def _aggregate_single_title_groups(df: DataFrame, **exprs: Column) -> DataFrame:
    """Evaluate ``exprs`` for groups with exactly one title. Other groups get null, since ranks are per title."""
    return _aggregate(
        df,
        {name: F.when(F.count("*") == 1, F.max(expr)) for name, expr in exprs.items()},
    )


def _join_coarser_aggregates(
    df: DataFrame, coarser_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add coarser-grained aggregates to ``df`` with a null-safe left join on ``join_keys``."""
    value_columns = [name for name in coarser_df.columns if name not in join_keys]
    if not join_keys:
        return df.withColumn(
            "_all", coarser_df.select(F.struct(*value_columns)).scalar()
        ).select(*df.columns, "_all.*")
    group_key = F.struct(*join_keys).alias("_group")
    return skew_join(
        df.select("*", group_key),
        coarser_df.select(group_key, *value_columns),
        "_group",
        "left",
    ).drop("_group")


def _type_rank_change() -> Column:
    return F.col("type_rank") - F.col("type_rank_before")


def _revenue_and_budget() -> tuple[Column, Column]:
    return F.col("total_revenue"), F.col("total_budget")


def _score_for_type() -> Column:
    return F.when(F.col("all_movies"), F.col("score_sum")).otherwise(
        F.col("avg_series_score")
    )


class Measure:
    """A base aggregate's name or an expression over base aggregates, with the ``sources`` that compute them."""

    def __init__(
        self,
        value: str | Callable[[], Column],
        *sources: Callable[[_BaseAggregates], DataFrame | list[DataFrame]],
    ):
        self._value = value
        self.sources = sources

    def column(self) -> Column:
        return F.col(self._value) if isinstance(self._value, str) else self._value()


MEASURES = {
    "latest_popularity_date": Measure("latest_date", _BaseAggregates.latest),
    "popularity_today": Measure("popularity", _BaseAggregates.today),
    "popularity_yesterday": Measure("popularity_before", _BaseAggregates.yesterday),
    "max_popularity_today": Measure("max_popularity", _BaseAggregates.extremes),
    "min_popularity_today": Measure("min_popularity", _BaseAggregates.extremes),
    "rank_today": Measure("rank", _BaseAggregates.today),
    "rank_change_today": Measure("rank_change", _BaseAggregates.today),
    "rank_change_display": Measure(
        lambda: labels.change_label(F.col("rank_change")), _BaseAggregates.today
    ),
    "type_rank_today": Measure("type_rank", _BaseAggregates.type_ranks),
    "type_rank_yesterday": Measure("type_rank_before", _BaseAggregates.type_ranks),
    "type_rank_change": Measure(_type_rank_change, _BaseAggregates.type_ranks),
    "type_rank_change_display": Measure(
        lambda: labels.change_label(_type_rank_change()), _BaseAggregates.type_ranks
    ),
    "contents_raise": Measure("risers", _BaseAggregates.risers),
    "total_content": Measure("title_count", _BaseAggregates.titles),
    "quick_watch": Measure(lambda: F.zeroifnull("quick_watch"), _BaseAggregates.titles),
    "binge_worthy": Measure(
        lambda: F.zeroifnull("binge_worthy"), _BaseAggregates.titles
    ),
    "global_reach": Measure(
        lambda: F.zeroifnull("global_reach"), _BaseAggregates.titles
    ),
    "oncoming": Measure(lambda: F.zeroifnull("oncoming"), _BaseAggregates.titles),
    "hidden_gems_rank": Measure("gem_rank", _BaseAggregates.gems),
    "total_vote": Measure("total_vote", _BaseAggregates.titles),
    "total_budget": Measure("total_budget", _BaseAggregates.titles),
    "total_revenue": Measure("total_revenue", _BaseAggregates.titles),
    "roi": Measure(
        lambda: return_on_investment(*_revenue_and_budget()), _BaseAggregates.titles
    ),
    "roi_percent": Measure(
        lambda: labels.roi_label(*_revenue_and_budget()), _BaseAggregates.titles
    ),
    "network_count": Measure("network_links", _BaseAggregates.networks),
    "sole_company_count": Measure("sole_company_links", _BaseAggregates.companies),
    "total_runtime_series": Measure("total_runtime", _BaseAggregates.episodes),
    "avg_series_score": Measure("avg_series_score", _BaseAggregates.episodes),
    "episode_votes": Measure("episode_votes", _BaseAggregates.episodes),
    "earliest_air_date": Measure("earliest_air_date", _BaseAggregates.episodes),
    "latest_air_date": Measure("latest_air_date", _BaseAggregates.episodes),
    "score_display": Measure(
        _score_for_type, _BaseAggregates.titles, _BaseAggregates.episodes
    ),
}

# Display strings for the measures that have a custom format in the report.
FORMATTED_MEASURES = {
    "vote_display": Measure(
        lambda: labels.votes_label(F.col("total_vote")), _BaseAggregates.titles
    ),
    "budget_display": Measure(
        lambda: labels.money_label(F.col("total_budget")), _BaseAggregates.titles
    ),
    "revenue_display": Measure(
        lambda: labels.money_label(F.col("total_revenue")), _BaseAggregates.titles
    ),
    "episode_votes_display": Measure(
        lambda: labels.episode_votes_label(F.col("episode_votes")),
        _BaseAggregates.episodes,
    ),
    "earliest_air_date_display": Measure(
        lambda: labels.date_label(F.col("earliest_air_date")), _BaseAggregates.episodes
    ),
    "latest_air_date_display": Measure(
        lambda: labels.date_label(F.col("latest_air_date")), _BaseAggregates.episodes
    ),
    "latest_popularity_date_display": Measure(
        lambda: labels.date_label(F.col("latest_date")), _BaseAggregates.latest
    ),
    "roi_display": Measure(
        lambda: labels.decimal_label(return_on_investment(*_revenue_and_budget()), 2),
        _BaseAggregates.titles,
    ),
    "avg_series_score_display": Measure(
        lambda: labels.decimal_label(F.col("avg_series_score"), 1),
        _BaseAggregates.episodes,
    ),
    "score_text": Measure(
        lambda: labels.decimal_label(_score_for_type(), 1),
        _BaseAggregates.titles,
        _BaseAggregates.episodes,
    ),
}


def get_measure_sources(names: Sequence[str]) -> list[Callable]:
    """Return the distinct base aggregate methods that the named measures depend on."""
    all_measures = MEASURES | FORMATTED_MEASURES
    if not names or not set(names) <= set(all_measures):
        raise ValueError(f"choose measures from: {', '.join(all_measures)}")
    return list(
        dict.fromkeys(source for name in names for source in all_measures[name].sources)
    )


def get_required_columns(
    names: Sequence[str], fields: Iterable[str]
) -> dict[str, set[str]]:
    """Return the columns needed from each table to compute the named measures and to group or filter on ``fields``."""
    required = {
        TITLES.table: {"content_id"}.union(
            *(_COUNTER_COLUMNS.get(name, ()) for name in names)
        )
    }
    for source in get_measure_sources(names):
        for table, columns in _REQUIRED_COLUMNS[source].items():
            required.setdefault(table, {"content_id"}).update(columns)
    for field in fields:
        for relationship in (rel for rel in RELATIONSHIPS if rel.holds(field)):
            columns = required.setdefault(relationship.table, {"content_id"})
            if get_table_name(field) == relationship.lookup:
                join_keys = {
                    relationship.key,
                    relationship.lookup_key,
                    *(NETWORK_NAME_KEYS if relationship == NETWORKS else ()),
                }
                columns.update(join_keys)
                columns = required.setdefault(relationship.lookup, join_keys)
            columns.add(get_column_name(field))
    return required


def evaluate(
    model: Mapping[str, DataFrame],
    days: Sequence[dt.date],
    names: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] | Mapping[str, str] = (),
    slicers: Mapping[str, Slicer] | None = None,
) -> DataFrame:
    """Return one row per group with the named measures. ``days`` are the fact table's load dates in ascending order.

    ``by`` lists fields such as ``"dim_genre.genre"``, or maps output names to them. If a grouping does not apply to
    a measure, the measure repeats across that grouping's values, as it does in a report. If the grouping has no
    values (e.g. seasons of a film), the measure appears in a row with a null grouping key. Requesting an additional
    measure therefore never removes a row.
    """
    all_measures = MEASURES | FORMATTED_MEASURES
    sources = get_measure_sources(names)
    grouping = (
        dict(by)
        if isinstance(by, Mapping)
        else {get_short_name(field): field for field in by}
    )
    if len({*grouping, *names}) < len(by) + len(names):
        raise ValueError(
            "two output columns have the same name; pass `by` as a mapping to rename the groupings"
        )
    selection = Selection(model, grouping, slicers or {})

    base_aggregates, aggregate_dfs = _BaseAggregates(selection, days, names), []
    for source in sources:
        source_output = source(base_aggregates)
        aggregate_dfs += (
            source_output if isinstance(source_output, list) else [source_output]
        )
    output_grain_dfs = [
        df for df in aggregate_dfs if _get_group_columns(df) == selection.groups
    ]
    coarser_dfs = [
        df for df in aggregate_dfs if _get_group_columns(df) != selection.groups
    ]
    union_df = union_all(
        output_grain_dfs
        + (_get_output_groups(selection, coarser_dfs) if coarser_dfs else [])
    )
    aggregates = {
        name: F.max(name) for name in union_df.columns if name not in selection.groups
    }
    result_df = _aggregate(union_df, aggregates) if aggregates else union_df.distinct()
    for df in coarser_dfs:
        result_df = _join_coarser_aggregates(result_df, df, _get_group_columns(df))
    group_columns = (F.col(GROUP_PREFIX + name).alias(name) for name in grouping)
    return result_df.select(
        *group_columns, *(all_measures[name].column().alias(name) for name in names)
    )


def _get_output_groups(
    selection: Selection, coarser_dfs: list[DataFrame]
) -> list[DataFrame]:
    """Return the groups that contain titles, plus the groups in ``coarser_dfs`` that match none of them."""
    title_groups = selection.rows(TITLES).select(*selection.groups).distinct()
    group_dfs = [title_groups]
    for df in coarser_dfs:
        if keys := _get_group_columns(df):
            group_dfs.append(df.select(*keys).subtract(title_groups.select(*keys)))
    return group_dfs
