"""Typed content parts of a chat message, and visitors that map them to column expressions."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import ceil, greatest, lit, struct, when

from qavault.functions.columns import ColumnOrName, as_column

ATTACHMENT_TYPES = ("image", "audio", "document")
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>"
)


def content_part(part_type: str, **fields: ColumnOrName) -> Column:
    """Build a part struct, e.g. ``content_part("image", uri="url", width="w", height="h")``."""
    if unknown_fields := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a part has no {', '.join(sorted(unknown_fields))}")
    cols = {name: as_column(value) for name, value in fields.items()} | {
        "type": lit(part_type)
    }
    return struct(*(cols.get(name, lit(None)) for name in PART_FIELDS)).cast(PART_TYPE)


class PartVisitor(ABC):
    """Builds a column expression that dispatches on a content part's type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null parts and null or unknown types are treated as text."""
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class TokenCountVisitor(PartVisitor):
    """Counts the tokens that a model's encoders substitute for a part's placeholder.

    Every attachment uses at least one token. A null, negative or non-finite size defaults to the
    minimum: one patch along that dimension, one frame or one page.
    """

    patch_pixels: int = 28
    frames_per_second: float = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return lit(0).cast("bigint")

    def image(self, part: Column) -> Column:
        grid_w, grid_h = (
            _ceil_units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return grid_w * grid_h

    def audio(self, part: Column) -> Column:
        return _ceil_units(part["seconds"] * self.frames_per_second)

    def document(self, part: Column) -> Column:
        return _ceil_units(part["pages"]) * self.tokens_per_page


def _ceil_units(amount: Column) -> Column:
    return greatest(ceil(when(amount < 2**31, amount)), lit(1))
