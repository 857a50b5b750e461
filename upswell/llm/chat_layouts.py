"""Normalize chat records with different layouts into canonical turns, using only built-in Spark functions.

A record's fingerprint is a hash of its nested field paths, such as ``$.messages[].role``. Each ``Layout`` declares its
paths and how they map to turns, so the fingerprint selects the mapping without inspecting any values. Paths that no
layout declares, such as ids and ratings, are excluded from the fingerprint.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.llm.columns import evaluate_once, or_empty
from upswell.llm.frames import with_struct_fields


@dataclass(frozen=True)
class FixedTurn:
    """A fixed-role turn whose text is ``fields`` joined by blank lines. Omitted if all fields are missing or null."""

    role: str
    fields: tuple[str, ...]

    def paths(self) -> set[str]:
        return {f"$.{name}" for name in self.fields}

    def turns(self, record: Column) -> Column:
        texts = F.array_compact(
            F.array(*[_get_text(record, name) for name in self.fields])
        )
        turn = _turn_struct(
            F.lit(self.role), F.array_join(F.array_remove(texts, ""), "\n\n")
        )
        return F.when(F.size(texts) > 0, F.array(turn)).otherwise(F.array())


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at ``path``, or one for the record itself if ``path`` is None.

    A ``text`` path such as ``content[].text`` concatenates an array of parts. ``roles`` maps roles to canonical names.
    """

    path: str | None
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        prefix = f"$.{self.path}[]" if self.path else "$"
        return {f"{prefix}.{self.role}", f"{prefix}.{self.text}"}

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_text(message, self.role)
            role_cases = [F.when(role == old, new) for old, new in self.roles.items()]
            return _turn_struct(
                F.coalesce(*role_cases, role), _get_text(message, self.text)
            )

        return F.transform(
            _get_list(record, self.path) if self.path else F.array(record), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A chat record schema, defined by its ordered ``parts`` and its optional fields."""

    name: str
    parts: tuple[FixedTurn | Messages, ...]
    optional: tuple[str, ...] = ("system",)

    def paths(self) -> set[str]:
        return set().union(*(part.paths() for part in self.parts))

    def fingerprints(self) -> set[str]:
        """Return one fingerprint for each combination of optional fields."""
        optional = [f"$.{name}" for name in self.optional]
        subsets = (
            missing
            for count in range(len(optional) + 1)
            for missing in combinations(optional, count)
        )
        signatures = (
            "\n".join(sorted(self.paths() - {*missing})) for missing in subsets
        )
        return {
            hashlib.sha256(signature.encode()).hexdigest() for signature in signatures
        }


_SYSTEM = FixedTurn("system", ("system",))


def _exchange_layout(prompt: str, response: str) -> Layout:
    return Layout(
        f"{prompt}_{response}",
        (_SYSTEM, FixedTurn("user", (prompt,)), FixedTurn("assistant", (response,))),
    )


LAYOUTS = (
    _exchange_layout("prompt", "completion"),
    _exchange_layout("prompt", "response"),
    _exchange_layout("question", "answer"),
    Layout(
        "instruction",
        (
            _SYSTEM,
            FixedTurn("user", ("instruction", "input")),
            FixedTurn("assistant", ("output",)),
        ),
        optional=("system", "input"),
    ),
    Layout("messages", (_SYSTEM, Messages("messages", "role", "content"))),
    Layout("message_parts", (_SYSTEM, Messages("messages", "role", "content[].text"))),
    Layout(
        "speakers",
        (
            _SYSTEM,
            Messages(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout("single_turn", (Messages(None, "role", "text"),), optional=()),
)


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON column ``record`` and add its ``fingerprint``, ``layout`` and array of ``turns``.

    For typed columns, pass ``to_json(struct(...))``. Records that are null, are invalid JSON or match no layout are
    kept, with null layout and turns. A null role or text in a message becomes an empty string.
    """
    layout_names = _names_by_fingerprint(layouts)
    known_paths = sorted(set().union(*(layout.paths() for layout in layouts)))
    # Traverse one level past the deepest known path to check that it is a leaf.
    max_depth = max(path.count(".") + path.count("[]") for path in known_paths) + 1
    layout_lookup = F.create_map(
        *[F.lit(text) for pair in layout_names.items() for text in pair]
    )

    def parse_record(record: Column) -> Column:
        def apply_layout(fingerprint: Column) -> Column:
            name = F.try_element_at(layout_lookup, fingerprint)
            turns = [
                F.when(
                    name == spec.name, F.concat(*[p.turns(record) for p in spec.parts])
                )
                for spec in layouts
            ]
            return F.struct(
                fingerprint.alias("fingerprint"),
                name.alias("layout"),
                F.coalesce(*turns).alias("turns"),
            )

        paths = F.array_intersect(F.lit(known_paths), field_paths(record, max_depth))
        return evaluate_once(F.sha2(F.array_join(paths, "\n"), 256), apply_layout)

    return with_struct_fields(
        records, evaluate_once(F.try_parse_json("record"), parse_record)
    )


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per turn, with ``conv_id``, the sort key ``turn``, ``role``, ``text`` and ``layout``.

    ``records`` must have ``conv_id``, ``record`` and ``part``, which orders records within a conversation (nulls last).
    A record that ``detect_layouts`` cannot parse yields one row with null layout, role and text, so that it can be
    counted or filtered out. If kept, it is formatted as an empty turn.
    """
    parsed = detect_layouts(records.select("conv_id", "part", "record"), layouts)
    exploded = parsed.select(
        "conv_id", "part", "layout", F.posexplode_outer("turns").alias("index", "one")
    )
    sort_key = F.struct(F.isnull("part").alias("unplaced"), "part", "index")
    return exploded.select(
        "conv_id", sort_key.alias("turn"), "one.role", "one.text", "layout"
    )


def field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's distinct leaf paths, truncated at ``max_depth`` levels. Array indices are written ``[]``."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = F.map_entries(parent.value.try_cast("map<string,variant>"))
        items = parent.value.try_cast("array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda entry: make_node(
                    F.concat(parent.path, F.lit("."), entry.key), entry.value
                ),
            ),
            F.transform(
                items, lambda item: make_node(F.concat(parent.path, F.lit("[]")), item)
            ),
            F.array(parent),
        )

    root = F.array(make_node(F.lit("$"), record))
    levels = F.sequence(F.lit(1), F.lit(max_depth))
    return F.array_distinct(
        F.aggregate(
            levels, root, lambda acc, _: F.flatten(F.transform(acc, expand_node))
        ).path
    )


def _names_by_fingerprint(layouts: Sequence[Layout]) -> dict[str, str]:
    names: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in sorted(layout.fingerprints()):
            if names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"the layouts {names[fingerprint]} and {layout.name} have the same fields"
                )
    return names


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(or_empty(role).alias("role"), or_empty(text).alias("text"))


def _get_list(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")


def _get_text(value: Column, path: str) -> Column:
    array_path, _, subpath = path.partition("[].")
    if subpath:
        return F.array_join(
            F.transform(
                _get_list(value, array_path), lambda part: _get_text(part, subpath)
            ),
            "",
        )
    return F.try_variant_get(value, f"$.{path}", "string")
