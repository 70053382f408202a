"""Route wrapped messages by source table and parse each with that table's schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from rowrelay.functions.rows import quoted
from rowrelay.model import MESSAGE_KEY, SOURCE_TABLE, VALUE
from rowrelay.operators.parsing import with_payload

UNROUTED = "unrouted"

_CONTENT = "_content"


@dataclass(frozen=True)
class Route:
    """A source table to match messages on, and the schema used to parse its events."""

    source_table: str
    schema: StructType


def split_by_route(messages: DataFrame, routes: Mapping[str, Route]) -> DataFrame:
    """Parse each message and assign it to the first matching route, for `get_route_rows`."""
    metadata_columns = [
        name for name in messages.columns if name not in (MESSAGE_KEY, VALUE)
    ]
    events = {}
    for index, (schema, route_names) in enumerate(_merge_route_schemas(routes)):
        column = f"_event_{index}"
        messages = with_payload(messages, column, schema)
        for name in route_names:
            events[name] = F.struct(
                *(f"{column}.{quoted(f.name)}" for f in routes[name].schema)
            )

    source_table = F.col(f"_event_0.{SOURCE_TABLE}")
    is_routed = F.lit(False)
    route_columns = []
    for name, route in routes.items():
        is_first_match = source_table.eqNullSafe(route.source_table) & ~is_routed
        route_columns.append(F.when(is_first_match, events[name]).alias(name))
        is_routed |= source_table.eqNullSafe(route.source_table)
    route_columns.append(
        F.when(~is_routed, F.struct(MESSAGE_KEY, VALUE)).alias(UNROUTED)
    )
    return messages.select(*metadata_columns, F.struct(*route_columns).alias(_CONTENT))


def get_route_rows(routed: DataFrame, route_name: str) -> DataFrame:
    """Return a route's parsed events or, for `UNROUTED`, the raw unmatched messages."""
    content = f"{_CONTENT}.{quoted(route_name)}"
    return (
        routed.filter(f"{content} IS NOT NULL")
        .selectExpr("*", f"{content}.*")
        .drop(_CONTENT)
    )


def _merge_route_schemas(
    routes: Mapping[str, Route],
) -> list[tuple[StructType, list[str]]]:
    """Merge compatible route schemas, returning each merged schema with its route names.

    Parsing dominates the cost, so routes with compatible schemas share a single pass.
    """
    groups = [({SOURCE_TABLE: StringType()}, [])]
    for name, route in routes.items():
        route_fields = {field.name: field.dataType for field in route.schema}
        group = next(
            (
                group
                for group in groups
                if _are_schemas_compatible(group[0], route_fields)
            ),
            None,
        )
        if group is None:
            groups.append((route_fields, [name]))
        else:
            group[0].update(route_fields)
            group[1].append(name)
    return [
        (StructType([StructField(*field) for field in fields.items()]), route_names)
        for fields, route_names in groups
    ]


def _are_schemas_compatible(
    left: Mapping[str, DataType], right: Mapping[str, DataType]
) -> bool:
    """Return whether shared fields have the same type and no two names differ only by case."""
    merged = {**left, **right}
    return merged == {**right, **left} and len(
        {name.lower() for name in merged}
    ) == len(merged)
