"""Plain Python reference implementation that computes measures per cell, treating group values as extra slicers."""

from pathlib import Path

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq

from reeltrack.model.filters import (
    RELATIONSHIPS,
    EPISODES,
    FACT,
    NETWORKS,
    TITLES,
    TableRelationship,
)

MEASURES = (
    "total_content",
    "total_vote",
    "network_count",
    "popularity_today",
    "total_runtime_series",
)


class ReferenceReport:
    def __init__(self, model_dir: str):
        self.tables = {
            path.name: [
                {f"{path.name}.{name}": value for name, value in row.items()}
                for row in _read(path)
            ]
            for path in Path(model_dir).iterdir()
        }
        self.rows = {
            relation: self._with_lookup(relation) for relation in RELATIONSHIPS
        }

    def values(self, field: str) -> set:
        """Return a field's distinct group values. Title columns always include null, for rows of unknown titles."""
        values = {
            row.get(field)
            for relation in RELATIONSHIPS
            if relation.holds(field)
            for row in self.rows[relation]
        }
        return values | {None} if TITLES.holds(field) else values

    def cell(self, slicers: dict[str, list]) -> tuple:
        """Compute the ``MEASURES`` with the given slicers applied."""
        date_field = f"{FACT.table}.load_date"
        latest_day_slicers = slicers | {
            date_field: [max(row[date_field] for row in self.rows[FACT])]
        }
        titles = self._seen(TITLES, slicers)
        return (
            len(titles) or None,
            _sum_or_none(titles, f"{TITLES.table}.total_vote"),
            len(self._seen(NETWORKS, slicers)) or None,
            _sum_or_none(
                self._seen(FACT, latest_day_slicers), f"{FACT.table}.popularity"
            ),
            _sum_or_none(
                self._seen(EPISODES, slicers), f"{EPISODES.table}.runtime_min"
            ),
        )

    def _with_lookup(self, relation: TableRelationship) -> list[dict]:
        lookup = {
            row[f"{relation.lookup}.{relation.lookup_key}"]: row
            for row in self.tables.get(relation.lookup, [])
        }
        lookup.pop(None, None)
        return [
            row | lookup.get(row.get(f"{relation.table}.{relation.key}"), {})
            for row in self.tables[relation.table]
        ]

    def _seen(self, target: TableRelationship, slicers: dict[str, list]) -> list[dict]:
        rows = [
            row for row in self.rows[target] if _matches_slicers(row, target, slicers)
        ]
        for relation in RELATIONSHIPS:
            if relation not in (target, EPISODES) and any(map(relation.holds, slicers)):
                matched_ids = {
                    _get_content_id(row, relation)
                    for row in self.rows[relation]
                    if _matches_slicers(row, relation, slicers)
                }
                if relation == TITLES and _matches_slicers({}, TITLES, slicers):
                    matched_ids |= {_get_content_id(row, target) for row in rows} - {
                        _get_content_id(row, TITLES) for row in self.rows[TITLES]
                    }
                season_key = f"{EPISODES.lookup}.{EPISODES.lookup_key}"
                rows = [
                    row
                    for row in rows
                    if _get_content_id(row, target) in matched_ids
                    and (target != EPISODES or season_key in row)
                ]
        return rows


def _read(path: Path) -> list[dict]:
    partitioning = (
        ds.partitioning(pa.schema({"load_date": pa.date32()}), flavor="hive")
        if path.name == FACT.table
        else None
    )
    return pq.read_table(path, partitioning=partitioning).to_pylist()


def _get_content_id(row: dict, relation: TableRelationship) -> str:
    return row[f"{relation.table}.content_id"]


def _matches_slicers(
    row: dict, relation: TableRelationship, slicers: dict[str, list]
) -> bool:
    return all(
        row.get(field) in values
        for field, values in slicers.items()
        if relation.holds(field)
    )


def _sum_or_none(rows: list[dict], field: str):
    values = [row[field] for row in rows if row[field] is not None]
    return sum(values) if values else None
