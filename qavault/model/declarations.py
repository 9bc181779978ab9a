"""Feeds for additional tables, declared as plain data such as the contents of a JSON file::

    {
        "entity": "order",
        "source": "orders",
        "key": "o_orderkey",
        "attributes": {"o_totalprice": "bigint", "o_orderstatus": "string(1)"},
        "links": [{"name": "link_order_customer", "keys": ["o_orderkey", "o_custkey"]}]
    }

Without ``attributes`` the satellite includes all remaining columns; ``"satellite": false`` omits
the satellite. A link may set its zero-key policy: ``"zero": "nobody"`` or ``"fills_null"``.
"""

import re
from collections.abc import Mapping
from typing import Any

from qavault.errors import DeclarationError
from qavault.model.exports import NUMBER, TEXT, TIMESTAMP, Field
from qavault.model.vault import LinkEnd, Feed, Hub, Link, Satellite, ZeroKeyPolicy

_ENTITY = "[a-z][a-z0-9]*"


def declare_feed(declaration: Mapping[str, Any]) -> Feed:
    """Build a feed from ``declaration``. Raises :class:`DeclarationError` if it is invalid."""
    missing_keys = [
        key for key in ("entity", "source", "key") if not declaration.get(key)
    ]
    if missing_keys:
        raise DeclarationError(f"a declaration lacks {', '.join(missing_keys)}")
    if not re.fullmatch(_ENTITY, declaration["entity"]):
        raise DeclarationError(
            f"entity {declaration['entity']!r} is not one lower-case word"
        )
    hub = Hub(declaration["entity"])
    attributes = declaration.get("attributes")
    if attributes is not None:
        attributes = tuple(
            _parse_field(name, data_type) for name, data_type in attributes.items()
        )
    return Feed(
        declaration["source"],
        hub,
        Satellite(hub, attributes) if declaration.get("satellite", True) else None,
        tuple(_parse_link(link) for link in declaration.get("links", ())),
        declaration["key"],
    )


def _parse_field(name: str, data_type: str) -> Field:
    if length_match := re.fullmatch(rf"{TEXT}\((\d+)\)", data_type):
        return Field(name, TEXT, int(length_match[1]))
    if data_type not in (NUMBER, TEXT, TIMESTAMP):
        raise DeclarationError(f"attribute {name} has the unknown type {data_type!r}")
    return Field(name, data_type)


def _parse_link(declaration: Mapping[str, Any]) -> Link:
    name = declaration.get("name", "")
    keys = list(declaration.get("keys", ()))
    name_match = re.fullmatch(f"link_({_ENTITY})_({_ENTITY})", name)
    if not name_match:
        raise DeclarationError(
            f"link {name!r} must name two entities, as in link_order_customer"
        )
    if len(keys) != 2 or len(set(filter(None, keys))) != 2:
        raise DeclarationError(
            f"{name} needs a key column of its own for each of its two entities"
        )
    try:
        zero_policy = ZeroKeyPolicy(declaration.get("zero", ZeroKeyPolicy.ORDINARY))
    except ValueError as error:
        raise DeclarationError(f"{name}: {error}") from error
    first, second = map(Hub, name_match.groups())
    roles = (
        (f"source_{first.hash_key}", f"target_{second.hash_key}")
        if first == second
        else ()
    )
    return Link(
        LinkEnd(first, keys[0], zero_policy, *roles[:1]),
        LinkEnd(second, keys[1], zero_policy, *roles[1:]),
    )
