"""Schemas of the audio feature sets, derived from the attribute catalogue.

The catalogue has one row per column of each feature set. Its size is independent of the number of
tracks, and it is the only input collected to the driver.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tastelab.frames import collect_with_limit
from tastelab.sources.schemas import CATALOGUE_TYPES, NUMERIC_TYPE_NAMES

MAX_ATTRIBUTES = 1_000_000


class CatalogueError(ValueError):
    """Raised when a feature set's catalogue definition is missing, incomplete or invalid."""


@dataclass(frozen=True)
class Attribute:
    """A field in a feature set record; ``position`` is 1-based."""

    position: int
    name: str
    type_name: str

    @property
    def is_numeric(self) -> bool:
        return self.type_name in NUMERIC_TYPE_NAMES


@dataclass(frozen=True)
class FeatureSet:
    """A feature set's record layout: attributes ordered by position, with the track ID last."""

    name: str
    attributes: tuple[Attribute, ...]

    @property
    def numeric(self) -> list[Attribute]:
        return [attribute for attribute in self.attributes if attribute.is_numeric]

    @property
    def textual(self) -> list[Attribute]:
        return [attribute for attribute in self.attributes if not attribute.is_numeric]

    @property
    def numeric_positions(self) -> list[int]:
        return [attribute.position for attribute in self.numeric]

    @property
    def id_position(self) -> int:
        return self.attributes[-1].position

    @property
    def problem(self) -> str | None:
        """The validation error message, or None if a schema can be derived."""
        unknown = sorted(
            {a.type_name for a in self.attributes} - CATALOGUE_TYPES.keys()
        )
        return f"unknown attribute types {unknown}" if unknown else None

    def check(self) -> None:
        """Raise ``CatalogueError`` if any attribute has an unknown type."""
        if self.problem:
            raise CatalogueError(f"feature set {self.name!r} has {self.problem}")

    def schema(self, reserved: Iterable[str] = ()) -> StructType:
        """Build the Spark schema from the catalogue's attribute names and types.

        Empty, duplicate or ``reserved`` names are suffixed with their position. Names are compared
        case-insensitively to match Spark's column resolution.
        """
        self.check()
        used_names = {name.lower() for name in reserved}
        schema = StructType()
        for attribute in self.attributes:
            name = attribute.name
            while not name or name.lower() in used_names:
                name = f"{name}_{attribute.position}"
            used_names.add(name.lower())
            schema.add(name, CATALOGUE_TYPES[attribute.type_name])
        return schema

    def positions_of(self, names: Iterable[str]) -> list[int]:
        """Return the first position of each name; raise ``CatalogueError`` if any is missing."""
        names = list(names)
        positions = {
            attribute.name: attribute.position
            for attribute in reversed(self.attributes)
        }
        if missing := [name for name in names if name not in positions]:
            raise CatalogueError(
                f"feature set {self.name!r} lacks the attributes {missing}"
            )
        return [positions[name] for name in names]


def list_feature_sets(catalogue: DataFrame) -> list[FeatureSet]:
    """Return all feature sets in the catalogue, sorted by name in code-point order."""
    attributes_df = catalogue.select(
        "feature_set", "attr_position", "attr_name", "attr_type"
    )
    rows = sorted(
        collect_with_limit(attributes_df, MAX_ATTRIBUTES, "attributes in the catalogue")
    )
    return [
        FeatureSet(name, tuple(Attribute(*row[1:]) for row in set_rows))
        for name, set_rows in groupby(rows, key=lambda row: row.feature_set)
    ]


def get_validated_feature_set(catalogue: DataFrame, name: str) -> FeatureSet:
    """Return a feature set; raise ``CatalogueError`` if it is missing or has an unknown type."""
    matches = list_feature_sets(catalogue.filter(catalogue.feature_set == name))
    if not matches:
        raise CatalogueError(f"feature set {name!r} is not in the catalogue")
    matches[0].check()
    return matches[0]
