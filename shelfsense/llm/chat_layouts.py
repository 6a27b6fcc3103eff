"""Normalize chat records with mixed JSON layouts into canonical turns using schema fingerprinting.

A record's fingerprint is a hash of all its nested field paths, such as `messages[].content`.
The first record with a new fingerprint is matched against the declared layouts, and later
records reuse the cached match. Layouts are declarative, so supporting a new source only
requires a new layout definition.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType, VariantType

from shelfsense.llm.frames import with_udf_columns, column, text_of

RESULT_FIELDS = "schema_fingerprint string, layout string, turns array<struct<role: string, text: string>>"
TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
RESULT = pa.struct(
    {"schema_fingerprint": pa.string(), "layout": pa.string(), "turns": TURNS}
)

MAX_CACHED_FINGERPRINTS = 100_000


@dataclass(frozen=True)
class Turn:
    """Rule that extracts one turn with a fixed role, joining the non-empty texts at `paths` with blank lines.

    The first path is required unless the turn is `optional`. An optional turn is skipped if its text is empty.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    @property
    def required(self) -> set[str]:
        return set() if self.optional else {self.paths[0]}

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        text = "\n\n".join(
            filter(None, (_text_at(record, path) for path in self.paths))
        )
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class Messages:
    """Rule that extracts a role and text from each element of a list. `roles` maps source roles to canonical ones."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> set[str]:
        return {
            f"{self.path}[]",
            f"{self.path}[].{self.role}",
            f"{self.path}[].{self.text}",
        }

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        for message in _values_at(record, f"{self.path}[]"):
            role = _text_at(message, self.role)
            yield self.roles.get(role, role), _text_at(message, self.text)


@dataclass(frozen=True)
class Exchanges:
    """Rule that extracts the same turns, such as a question and its answer, from each element of a list."""

    path: str
    turns: tuple[Turn, ...]

    @property
    def required(self) -> set[str]:
        return {
            f"{self.path}[]",
            *(f"{self.path}[].{path}" for turn in self.turns for path in turn.required),
        }

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        for exchange in _values_at(record, f"{self.path}[]"):
            for turn in self.turns:
                yield from turn.read(exchange)


Layout = Sequence[Turn | Messages | Exchanges]

_SYSTEM = Turn("system", ("system",), optional=True)

# Common layouts in public instruction and chat datasets.
LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM, Messages("messages", "role", "content")),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "authored_parts": (Messages("thread.messages", "author.role", "content.parts[]"),),
    "exchanges": (
        _SYSTEM,
        Exchanges(
            "history", (Turn("user", ("user",)), Turn("assistant", ("assistant",)))
        ),
    ),
    "instruction": (
        _SYSTEM,
        Turn("user", ("instruction", "input")),
        Turn("assistant", ("output",)),
    ),
    "context_response": (
        _SYSTEM,
        Turn("user", ("instruction", "context")),
        Turn("assistant", ("response",)),
    ),
    "prompt_completion": (
        _SYSTEM,
        Turn("user", ("prompt",)),
        Turn("assistant", ("completion",)),
    ),
    "question_answer": (
        _SYSTEM,
        Turn("user", ("question",)),
        Turn("assistant", ("answer",)),
    ),
}


def normalize_turns(
    records: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    *,
    record_column: str = "record",
) -> DataFrame:
    """Add `schema_fingerprint`, `layout` and `turns` for records stored as JSON strings or nested values.

    A layout matches if the record has all its required paths, regardless of extra fields or field order.
    The match with the most required paths is used, with ties broken by declaration order. If none matches,
    `layout` and `turns` are null; count those rows by fingerprint to see which layouts to add next.
    Null records and invalid JSON also get a null fingerprint. A null or missing role or text becomes an
    empty string, lists of parts are concatenated, and other values are serialized as JSON. Requires no shuffle.
    """
    record = column(record_column)
    is_nested = isinstance(
        records.select(record).schema[0].dataType, StructType | MapType | VariantType
    )
    json_text = F.to_json(record) if is_nested else text_of(record_column)
    return with_udf_columns(
        records, json_text, _Converter(dict(layouts)).convert_all, RESULT_FIELDS
    )


def field_paths(value: object, path: str = "") -> set[str]:
    """Return all nested field paths in a JSON value. `[]` denotes list elements."""
    if isinstance(value, dict):
        escaped = (
            (key.replace(".", "\\.").replace("[", "\\["), child)
            for key, child in value.items()
        )
        children = [(f"{path}.{key}" if path else key, child) for key, child in escaped]
    else:
        children = (
            [(f"{path}[]", child) for child in value] if isinstance(value, list) else []
        )
    return {
        subpath
        for child_path, child in children
        for subpath in (child_path, *field_paths(child, child_path))
    }


class _Converter:
    """Converts records within a task, caching the matched layout for each fingerprint."""

    def __init__(self, layouts: dict[str, Layout]):
        self.layouts = layouts
        self.required = {
            name: set().union(*(rule.required for rule in rules))
            for name, rules in layouts.items()
        }
        self.by_fingerprint: dict[str, str | None] = {}

    def convert_all(self, records: pa.Array) -> pa.StructArray:
        if len(self.by_fingerprint) > MAX_CACHED_FINGERPRINTS:
            self.by_fingerprint.clear()
        return pa.array(
            [self.convert(text or "") for text in records.to_pylist()], RESULT
        )

    def convert(
        self, text: str
    ) -> tuple[str | None, str | None, list[tuple[str, str]] | None]:
        try:
            record = json.loads(text)
            paths = field_paths(record)
        except (ValueError, RecursionError):
            return None, None, None
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in self.by_fingerprint:
            matches = [
                name for name, required in self.required.items() if required <= paths
            ]
            self.by_fingerprint[fingerprint] = max(
                matches, key=lambda name: len(self.required[name]), default=None
            )
        name = self.by_fingerprint[fingerprint]
        if name is None:
            return fingerprint, None, None
        return (
            fingerprint,
            name,
            [turn for rule in self.layouts[name] for turn in rule.read(record)],
        )


def _values_at(record: object, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        key = segment.removesuffix("[]")
        values = [
            value[key] for value in values if isinstance(value, dict) and key in value
        ]
        if key != segment:
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return values


def _text_at(record: object, path: str) -> str:
    """Return the text at `path`. Unpaired surrogates, which JSON allows but UTF-8 does not, become `?`."""
    return _as_text(_values_at(record, path)).encode(errors="replace").decode()


def _as_text(value: object) -> str:
    match value:
        case None:
            return ""
        case str():
            return value
        case list():
            return "".join(map(_as_text, value))
        case {"text": content}:
            return _as_text(content)
    return json.dumps(value, ensure_ascii=False)
