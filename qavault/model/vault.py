"""Domain-independent Data Vault table definitions.

Hubs, links and satellites all expose ``name``, ``columns``, ``primary_key`` and ``foreign_keys``,
the only interface that storage and audits depend on.
"""

import enum
from dataclasses import dataclass, replace

from qavault.model.exports import NUMBER, TEXT, TIMESTAMP, Export, Field

_LOAD_DATE = Field("load_date", TIMESTAMP, nullable=False)
_SOURCE = Field("source", TEXT, 255, nullable=False)


def _hash_columns(*names: str) -> list[Field]:
    return [Field(name, "binary", nullable=False) for name in names]


@dataclass(frozen=True)
class Hub:
    """A hub table, with one row per business key of an entity."""

    entity: str

    @property
    def name(self) -> str:
        return f"hub_{self.entity}"

    @property
    def hash_key(self) -> str:
        return f"{self.entity}_hk"

    @property
    def business_key(self) -> str:
        return f"{self.entity}_business_key"

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.hash_key,)

    @property
    def foreign_keys(self) -> dict[str, "Hub"]:
        return {}

    @property
    def columns(self) -> tuple[Field, ...]:
        business_key = Field(self.business_key, NUMBER, nullable=False)
        return (*_hash_columns(self.hash_key), business_key, _LOAD_DATE, _SOURCE)


@dataclass(frozen=True)
class Satellite:
    """A hub's descriptive attributes. Keeps every source column if ``attributes`` is omitted."""

    hub: Hub
    attributes: tuple[Field, ...] | None = None

    @property
    def name(self) -> str:
        return f"sat_{self.hub.entity}"

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.hub.hash_key, _LOAD_DATE.name)

    @property
    def foreign_keys(self) -> dict[str, Hub]:
        return {self.hub.hash_key: self.hub}

    @property
    def columns(self) -> tuple[Field, ...]:
        return (*_hash_columns(self.hub.hash_key), _LOAD_DATE, *(self.attributes or ()))


class ZeroKeyPolicy(enum.Enum):
    """How to interpret the key 0 in a link's source column."""

    ORDINARY = "ordinary"  # 0 is a regular key. Null produces no link.
    NOBODY = "nobody"  # Neither 0 nor null produces a link, even if key 0 exists.
    FILLS_NULL = (
        "fills_null"  # Null is treated as 0, which produces a link if key 0 exists.
    )


@dataclass(frozen=True)
class LinkEnd:
    """One side of a link: a hub, and the source column that holds its business key."""

    hub: Hub
    column: str
    zero: ZeroKeyPolicy = ZeroKeyPolicy.ORDINARY
    stored_as: str | None = None

    @property
    def hash_key(self) -> str:
        return self.stored_as or self.hub.hash_key


@dataclass(frozen=True)
class Link:
    """A link table, with one row per directed pair of hub rows. Has its own key if ``keyed``."""

    first: LinkEnd
    second: LinkEnd
    keyed: bool = True

    @property
    def name(self) -> str:
        return f"link_{self.first.hub.entity}_{self.second.hub.entity}"

    @property
    def ends(self) -> tuple[LinkEnd, LinkEnd]:
        return (self.first, self.second)

    @property
    def hash_key(self) -> str:
        return f"{self.name.removeprefix('link_')}_hk"

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.hash_key,) if self.keyed else ()

    @property
    def foreign_keys(self) -> dict[str, Hub]:
        return {end.hash_key: end.hub for end in self.ends}

    @property
    def columns(self) -> tuple[Field, ...]:
        return (
            *_hash_columns(*self.primary_key, *self.foreign_keys),
            _LOAD_DATE,
            _SOURCE,
        )


VaultTable = Hub | Satellite | Link


def schema_of(table: VaultTable) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"`{column.name}` {column.type}" for column in table.columns)


@dataclass(frozen=True)
class Feed:
    """The vault tables loaded from one source table.

    ``key`` is the source column with the hub's business key, and ``source`` is the record source
    stored in hubs and links. ``export`` defines the source schema and how to handle missing text;
    without it, the source must already be typed and missing text is never filled.
    """

    source: str
    hub: Hub | None = None
    satellite: Satellite | None = None
    links: tuple[Link, ...] = ()
    key: str = "id"
    export: Export | None = None

    @property
    def dependents(self) -> tuple[Satellite | Link, ...]:
        """The tables that reference hubs and are therefore written after them."""
        return (self.satellite, *self.links) if self.satellite else self.links

    @property
    def tables(self) -> tuple[VaultTable, ...]:
        return (self.hub, *self.dependents) if self.hub else self.dependents

    @property
    def key_columns(self) -> list[str]:
        """The source columns that hold business keys."""
        hub_keys = [self.key] if self.hub else []
        return list(
            dict.fromkeys(
                hub_keys + [end.column for link in self.links for end in link.ends]
            )
        )

    def foreign_ends(self, link: Link) -> list[LinkEnd]:
        """Return the ends of ``link`` that are foreign keys in the source and may be orphaned."""
        return [
            end for end in link.ends if (end.hub, end.column) != (self.hub, self.key)
        ]

    def hub_only(self) -> "Feed":
        """Return a copy that loads only the hub, which is all that other feeds' links need."""
        return replace(self, satellite=None, links=())

    def with_links(self, *links: Link) -> "Feed":
        """Return a copy of this feed with its links replaced by ``links``."""
        return replace(self, links=links)
