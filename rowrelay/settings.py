"""Configuration-driven replication of any table. See the README for the available settings."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from rowrelay.files import Location
from rowrelay.functions.binary import unsigned_long, decode_variable_decimal
from rowrelay.functions.rows import quoted
from rowrelay.model import (
    DELETED,
    IGNORE,
    MESSAGE_SCHEMA,
    METADATA_FIELDS,
    POSITION_COLUMNS,
    REMOVE,
    SOURCE_MS,
    VALUE,
    VARIABLE_DECIMAL,
    MessageFormat,
    event_schema,
)
from rowrelay.operators.changes import (
    DeleteRule,
    apply_delete_rule,
    envelopes_to_changes,
    ignore_unless,
    keyed_only,
    target_schema,
)
from rowrelay.operators.inference import (
    SAMPLE_SIZE,
    infer_row,
    infer_schema,
    load_schema,
    save_schema,
    shape_of,
    struct_at,
)
from rowrelay.operators.keys import with_key_if_present
from rowrelay.operators.parsing import ROW_PATHS, parse_envelopes, parse_events
from rowrelay.operators.schema_guard import require_same_columns
from rowrelay.scratch import Scratch
from rowrelay.sinks.batch_log import BatchLog
from rowrelay.sinks.external import CatalogTarget, ConnectorTarget
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sinks.target import Layout, Target
from rowrelay.sources.feeds import EARLIEST, LATEST, Feed, FolderFeed, KafkaFeed
from rowrelay.sources.tables import empty_dataframe
from rowrelay.streaming.console import show_batch
from rowrelay.streaming.replication import FailurePolicy, Replicator
from rowrelay.streaming.stream import Stream, subscribe

# Each spec is a (required, optional) pair of dicts that map setting names to expected types.
_TOP_LEVEL_SPEC = (
    dict(
        source=dict,
        shape=str,
        schema=str | dict,
        keys=list,
        deletes=str,
        target=dict,
        checkpoint=str,
    ),
    dict(columns=dict, start=str | dict, order=str, on_keyless=str, on_error=str),
)
_INSPECT_SPEC = (dict(source=dict), dict(shape=str, start=str | dict))
_SOURCE_SPECS = {
    "kafka": (dict(servers=str, topic=str), dict(options=dict, follow=str)),
    "folder": (dict(path=str), dict(options=dict, follow=str)),
}
_TARGET_SPECS = {
    "parquet": (
        dict(path=str),
        dict(buckets=int, hash_columns=list, keep_versions=int),
    ),
    "connector": (
        dict(format=str),
        dict(options=dict, create_options=dict, direct=bool),
    ),
    "catalog": (dict(table=str), {}),
}
_INFERRED_SCHEMA_SPEC = (dict(infer_from=int), {})
_COLUMN_SPEC = (dict(field=str), dict(decode=str))
_ALLOWED_VALUES = {
    "shape": [*MessageFormat],
    "deletes": [*DeleteRule],
    "order": ["arrival", "position", "source_time"],
    "on_keyless": [*FailurePolicy],
    "on_error": [*FailurePolicy],
}
_METADATA_COLUMNS = [field.name for field in METADATA_FIELDS]
_ENCODED_DECIMAL_TYPE = VARIABLE_DECIMAL.simpleString()
_DECIMAL_PATTERN = re.compile(r"decimal\((\d+), *(\d+)\)")


class SettingsError(ValueError):
    """Raised for incomplete or inconsistent settings, before anything is written."""

    def __init__(self, problems: list[str]):
        super().__init__("invalid settings: " + "; ".join(problems))
        self.problems = problems


class ReplicationJob:
    """A replication job built from settings. Raises `SettingsError` if validation fails."""

    def __init__(self, spark: SparkSession, settings: Mapping):
        self.spark = spark
        self.settings = settings
        _raise_on_errors(_iter_structure_errors(settings, _TOP_LEVEL_SPEC))
        self.shape = MessageFormat(settings["shape"])
        self._schema_file = Location(spark, settings["checkpoint"]) / "schema.json"
        self.row = self._row_schema()
        self.event = (
            self.row if self.shape == MessageFormat.ENVELOPE else event_schema(self.row)
        )
        columns = settings.get("columns") or {name: name for name in self.event.names}
        self.columns = {
            n: c if isinstance(c, dict) else {"field": c} for n, c in columns.items()
        }
        is_parquet_target = settings["target"]["type"] == "parquet"
        self.order = settings.get(
            "order", "position" if is_parquet_target else "arrival"
        )
        _raise_on_errors([*self._column_problems(), *self._rule_problems()])
        try:
            self.layout = self._layout()
        except ValueError as error:
            raise SettingsError([str(error)]) from error

    def changes(self, messages: DataFrame) -> DataFrame:
        """Convert messages to change records for the target. Tombstones are only counted."""
        if self.shape == MessageFormat.ENVELOPE:
            return envelopes_to_changes(
                parse_envelopes(messages, self.row),
                lambda image: F.struct(*self._target_columns(image.getField)),
                self.settings["keys"],
            )
        events = parse_events(messages, self.event, self.shape)
        flagged_df = apply_delete_rule(events, self.settings["deletes"])
        flagged_df = ignore_unless(flagged_df, F.col(VALUE).isNotNull())
        control_columns = [
            name
            for name in (*POSITION_COLUMNS, REMOVE, IGNORE)
            if name in flagged_df.columns
        ]
        return flagged_df.select(
            *self._target_columns(lambda name: F.col(quoted(name))), *control_columns
        )

    def open_feed(self) -> Feed:
        return _open_feed(self.spark, self.settings["source"])

    def open_target(self) -> Target:
        target = self.settings["target"]
        keys = self.settings["keys"]
        if target["type"] == "connector":
            return ConnectorTarget(
                self.spark, target["format"], target.get("options", {}), keys
            )
        if target["type"] == "catalog":
            return CatalogTarget(self.spark, target["table"], keys)
        return KeyedTable(self.spark, target["path"], target.get("keep_versions"))

    def create_target(self, replace: bool = False) -> None:
        """Create or reset the empty target. Overwriting a connector table requires `replace`."""
        if self._schema_file.exists():
            raise SettingsError(
                ["a new target needs a new checkpoint, or it would miss changes"]
            )
        match target := self.open_target():
            case KeyedTable():
                target.reset(self.layout)
            case ConnectorTarget():
                options = self.settings["target"].get("create_options", {})
                try:
                    target.create(self.layout, options, replace)
                except ValueError as error:
                    raise SettingsError([str(error)]) from error
            case _:
                raise SettingsError(
                    ["a catalog table is created with the catalog's own DDL"]
                )

    def watch(self, preview: int | None = None) -> None:
        """Print each batch of changes without modifying the target or the checkpoint."""
        with Scratch(self.spark) as scratch:
            changes = self._subscribe(scratch.new_folder().path)
            changes.for_each_batch(lambda batch: show_batch(batch, preview))

    def run(self) -> Target:
        """Replicate until caught up (continuously if the source sets `follow`); return the target."""
        settings = self.settings
        target = self.open_target()
        if isinstance(target, KeyedTable) and not target.exists():
            self.create_target()
        _raise_on_errors(self._target_problems(target.layout()))
        if not self._schema_file.exists():
            save_schema(self._schema_file, self.row)
        changes = self._subscribe(settings["checkpoint"])
        if settings["target"].get("direct"):
            changes.transform(self._rows_to_store).write_to(
                target.format, target.options
            )
            return target
        replicator = Replicator(
            target,
            BatchLog(self.spark, f"{settings['checkpoint']}/batch_log"),
            FailurePolicy(settings.get("on_keyless", FailurePolicy.SKIP)),
            FailurePolicy(settings.get("on_error", FailurePolicy.STOP)),
        )
        replicator.run(changes)
        return target

    def _rows_to_store(self, changes: DataFrame) -> DataFrame:
        valid_df = keyed_only(changes, self.layout.keys).filter(~F.col(IGNORE))
        return valid_df.select(*map(quoted, self.layout.schema.names))

    def _row_schema(self) -> StructType:
        """Return the declared schema, else the one saved by the first run, else infer one."""
        schema = self.settings["schema"]
        if isinstance(schema, str):
            return _parse_schema(schema)
        if self._schema_file.exists():
            return load_schema(self._schema_file)
        sample_size = schema["infer_from"]
        return infer_row(self.open_feed().opening(sample_size), self.shape, sample_size)

    def _subscribe(self, checkpoint: str) -> Stream:
        start = self.settings.get("start", EARLIEST)
        return subscribe(self.open_feed(), checkpoint, start).transform(self.changes)

    def _target_columns(self, get_field: Callable[[str], Column]) -> Iterator[Column]:
        for name, column in self.columns.items():
            value = get_field(column["field"])
            decode_as = column.get("decode")
            if decode_as == "key":
                value = unsigned_long(value["value"])
            elif decode_as:
                value = decode_variable_decimal(value, _parse_decimal_type(decode_as))
            yield value.alias(name)

    def _stored_as(self, source_field: str) -> list[str]:
        return [
            name
            for name, column in self.columns.items()
            if column.get("field") == source_field
        ]

    def _layout(self) -> Layout:
        schema = target_schema(
            self.changes(empty_dataframe(self.spark, MESSAGE_SCHEMA))
        )
        time_order = [*self._stored_as(SOURCE_MS), *POSITION_COLUMNS]
        order_by = {
            "arrival": [],
            "position": [*POSITION_COLUMNS],
            "source_time": time_order,
        }[self.order]
        target = self.settings["target"]
        buckets = target.get("buckets")
        hash_columns = target.get("hash_columns", ())
        return Layout(schema, self.settings["keys"], order_by, buckets, hash_columns)

    def _column_problems(self) -> Iterator[str]:
        if reserved := set(self.row.names) & {
            *_METADATA_COLUMNS,
            *MESSAGE_SCHEMA.names,
        }:
            yield f"schema lists only the source table's columns, not {sorted(reserved)}"
        for name, column in self.columns.items():
            if errors := list(
                _iter_section_errors(f"columns.{name}.", column, *_COLUMN_SPEC)
            ):
                yield from errors
            elif column["field"] not in self.event.names:
                yield f"column {name} reads {column['field']}, which the schema does not have"
            elif "decode" in column:
                if column["decode"] != "key" and not _parse_decimal_type(
                    column["decode"]
                ):
                    yield f'column {name} must decode as "key" or "decimal(p,s)"'
                if (
                    self.event[column["field"]].dataType.simpleString()
                    != _ENCODED_DECIMAL_TYPE
                ):
                    yield f"column {name} decodes a field that is no {_ENCODED_DECIMAL_TYPE}"

    def _rule_problems(self) -> Iterator[str]:
        delete_rule = self.settings["deletes"]
        target = self.settings["target"]
        if self.shape == MessageFormat.ENVELOPE and delete_rule != DeleteRule.REMOVE:
            yield 'envelopes carry no delete flag, so deletes must be "remove"'
        elif delete_rule == DeleteRule.FLAG and not self._stored_as(DELETED):
            yield f'deletes "flag" needs a column that stores {DELETED}'
        if delete_rule == DeleteRule.REMOVE and target["type"] == "connector":
            yield "a connector target cannot remove rows"
        if target.get("direct") and {"on_keyless", "on_error"} & self.settings.keys():
            yield "a direct target has no batches to apply on_keyless or on_error to"
        if self.order == "source_time" and not self._stored_as(SOURCE_MS):
            yield f'order "source_time" needs a column that stores {SOURCE_MS}'
        if self.order != "arrival" and target["type"] != "parquet":
            yield 'only a parquet target can keep an order other than "arrival"'
        source = self.settings["source"]
        checkpoint = self.settings["checkpoint"]
        paths = [source.get("path"), target.get("path"), checkpoint]
        folders = sorted(path.rstrip("/") + "/" for path in paths if path)
        if any(inner.startswith(outer) for outer, inner in zip(folders, folders[1:])):
            yield "the source, target and checkpoint folders must lie apart"

    def _target_problems(self, existing_layout: Layout) -> Iterator[str]:
        if set(existing_layout.keys) != set(self.layout.keys):
            yield f"the target is keyed by {list(existing_layout.keys)}"
        if list(existing_layout.order_by) != self.layout.order_by:
            yield f"the target is ordered by {list(existing_layout.order_by)}, not by {self.order}"
        try:
            require_same_columns(self.layout.schema, existing_layout.schema)
        except ValueError as error:
            yield str(error)


def watch(spark: SparkSession, settings: Mapping, preview: int | None = None) -> None:
    """Print a topic to the console, optionally limited to `preview` rows per batch.

    Given full job settings, prints the changes that the job would apply. To explore an unfamiliar
    topic, only `source` is required; `shape` and `start` are optional. The schema is then inferred
    and printed, and an encoded numeric field named ID is decoded as `ID_numeric`.
    """
    if isinstance(settings, Mapping) and "target" in settings:
        ReplicationJob(spark, settings).watch(preview)
        return
    _raise_on_errors(_iter_structure_errors(settings, _INSPECT_SPEC))
    feed = _open_feed(spark, settings["source"])
    schema = infer_schema(feed.opening(SAMPLE_SIZE))
    print(schema.treeString(), flush=True)
    message_format = MessageFormat(settings.get("shape") or shape_of(schema))

    def decode_messages(messages: DataFrame) -> DataFrame:
        row_schema = struct_at(schema, *ROW_PATHS[message_format])
        events = parse_events(
            messages.select(*POSITION_COLUMNS, VALUE), row_schema, message_format
        ).drop(VALUE)
        return with_key_if_present(events, "ID", "ID_numeric")

    with Scratch(spark) as scratch:
        stream = subscribe(
            feed, scratch.new_folder().path, settings.get("start", EARLIEST)
        )
        stream.transform(decode_messages).for_each_batch(
            lambda batch: show_batch(batch, preview)
        )


def _open_feed(spark: SparkSession, source: Mapping) -> Feed:
    options = source.get("options")
    follow = source.get("follow")
    if source["type"] == "kafka":
        return KafkaFeed(spark, source["servers"], [source["topic"]], options, follow)
    return FolderFeed(spark, source["path"], options, follow)


def _raise_on_errors(errors: Iterable[str]) -> None:
    if error_list := list(errors):
        raise SettingsError(error_list)


def _iter_structure_errors(
    settings: Mapping, top_level_spec: tuple[dict, dict]
) -> Iterator[str]:
    if not isinstance(settings, Mapping):
        yield "the settings must be an object"
        return
    yield from _iter_section_errors("", settings, *top_level_spec)
    for name, specs_by_type in (("source", _SOURCE_SPECS), ("target", _TARGET_SPECS)):
        if isinstance(section := settings.get(name), dict):
            if section.get("type") in list(specs_by_type):
                required, optional = specs_by_type[section["type"]]
                required_with_type = required | {"type": str}
                yield from _iter_section_errors(
                    f"{name}.", section, required_with_type, optional
                )
            else:
                yield f"{name}.type must be one of {', '.join(specs_by_type)}"
    if isinstance(settings.get("schema"), dict):
        yield from _iter_section_errors(
            "schema.", settings["schema"], *_INFERRED_SCHEMA_SPEC
        )
    for name, choices in _ALLOWED_VALUES.items():
        if name in settings and settings[name] not in choices:
            yield f"{name} must be one of {', '.join(choices)}"
    start = settings.get("start", EARLIEST)
    if isinstance(start, dict):
        if not all(
            str(key).isdecimal() and isinstance(value, int)
            for key, value in start.items()
        ):
            yield "start must map partition numbers to offsets"
    elif start not in (EARLIEST, LATEST):
        yield f"start must be {EARLIEST}, {LATEST} or offsets by partition"


def _iter_section_errors(
    prefix: str, section: Mapping, required: dict, optional: dict
) -> Iterator[str]:
    yield from (
        f"{prefix}{name} is missing" for name in required if not section.get(name)
    )
    for name, value in section.items():
        expected_type = (required | optional).get(name)
        if expected_type is None:
            yield f"{prefix}{name} is not a setting"
        elif not isinstance(value, expected_type):
            yield f"{prefix}{name} has a value of the wrong type"
        elif expected_type is int and value < 1:
            yield f"{prefix}{name} must be at least 1"


def _parse_schema(ddl: str) -> StructType:
    try:
        schema = StructType.fromDDL(ddl)
    except PySparkException as error:
        raise SettingsError([f"schema is not valid DDL: {ddl}"]) from error
    if not isinstance(schema, StructType):
        raise SettingsError(["schema must list columns"])
    return schema


def _parse_decimal_type(text: str) -> DecimalType | None:
    if match := _DECIMAL_PATTERN.fullmatch(text):
        precision, scale = map(int, match.groups())
        if max(scale, 1) <= precision <= 38:
            return DecimalType(precision, scale)
    return None
