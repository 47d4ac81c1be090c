"""Ad hoc queries against the report model."""

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reeltrack import schemas
from reeltrack.model.explorer import (
    FORMATTED_MEASURES,
    MEASURES,
    get_required_columns,
    evaluate,
    get_measure_sources,
)
from reeltrack.model.filters import Slicer
from reeltrack.model.tables import DATE_TABLE, MODEL_FACT, model_table
from reeltrack.session import run_in_parallel
from reeltrack.sources import files
from reeltrack.sources.scratch import Scratch, checkpoint
from reeltrack.sources.tables import read_days, list_stored_days
from reeltrack.warehouse.star import StoredStar, open_star

# A query takes the model's tables and the dates in its fact table.
ModelQuery = Callable[[Mapping[str, DataFrame], Sequence[dt.date]], DataFrame]


def measure_explorer(
    spark: SparkSession,
    folder: str,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] | Mapping[str, str] = (
        "dim_genre.genre",
        "dim_content.type_display",
    ),
    slicers: Mapping[str, Slicer] | None = None,
) -> DataFrame:
    """Evaluate report measures, grouped and filtered by any ``table.column`` fields of the model."""
    fields = [*(by.values() if isinstance(by, Mapping) else by), *(slicers or ())]
    return _run_query(
        spark,
        folder,
        measures,
        fields,
        partial(evaluate, names=measures, by=by, slicers=slicers),
    )


def title_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw and formatted measures for every title, as shown on the detail pages."""
    measure_names = [*MEASURES, *FORMATTED_MEASURES]

    def build_scorecard(
        model: Mapping[str, DataFrame], days: Sequence[dt.date]
    ) -> DataFrame:
        title_metrics = evaluate(model, days, measure_names, ["dim_content.content_id"])
        return (
            model["dim_content"]
            .select("content_id", "title", "type_display")
            .join(title_metrics, "content_id")
        )

    return _run_query(
        spark, folder, measure_names, ["dim_content.title"], build_scorecard
    )


def _run_query(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    fields: Iterable[str],
    question: ModelQuery,
) -> DataFrame:
    """Run a query, loading only the tables required by the named measures and ``fields``.

    A stored model or gold folder is read in place. Derived tables that feed multiple aggregations are materialised
    in scratch storage for the duration of the query: ``dim_content`` for a gold folder, or all tables for staging.
    """
    required_columns = get_required_columns(names, fields)
    if files.exists(spark, files.join_path(folder, DATE_TABLE)):
        fact_path = files.join_path(folder, schemas.FACT_TABLE)
        model = {
            name: spark.read.parquet(files.join_path(folder, name))
            for name in required_columns
            if name != schemas.FACT_TABLE
        }
        if schemas.FACT_TABLE in required_columns:
            model[schemas.FACT_TABLE] = read_days(spark, fact_path, MODEL_FACT)
        return question(model, list_stored_days(spark, fact_path))
    star = open_star(spark, folder)
    model = {
        name: model_table(star, name, columns)
        for name, columns in required_columns.items()
    }
    if len(get_measure_sources(names)) == 1:
        return question(model, star.days)
    derived_tables = ["dim_content"] if isinstance(star, StoredStar) else list(model)
    with Scratch(spark) as scratch:
        model.update(
            zip(
                derived_tables,
                run_in_parallel(
                    spark,
                    *(partial(scratch.store, model[name]) for name in derived_tables)
                ),
            )
        )
        return checkpoint(question(model, star.days))
