"""Schema definitions for the review table and its two entity types, users and products."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

REVIEW_TYPES = {
    "product_id": "string",
    "title": "string",
    "price": "double",
    "user_id": "string",
    "user_name": "string",
    "helpfulness": "string",
    "rating": "double",
    "review_time": "bigint",
    "review_summary": "string",
    "review_text": "string",
}
REVIEW_COLUMNS = tuple(REVIEW_TYPES)

# Placeholder user id shared by all reviewers without an account.
ANONYMOUS_USER = "unknown"

STARS = (1, 2, 3, 4, 5)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Render a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


RAW_REVIEW_SCHEMA = to_ddl(REVIEW_TYPES)
CLEAN_REVIEW_SCHEMA = to_ddl({**REVIEW_TYPES, "rating": "float"})


@dataclass(frozen=True)
class Side:
    """Column names for one side of the rating matrix (users or products)."""

    name: str
    id_column: str
    name_column: str
    index_column: str

    @property
    def key(self) -> list[str]:
        """Key columns for an entity, including ``category`` because each category is a separate dataset."""
        return ["category", self.id_column]


USER = Side("user", "user_id", "user_name", "user_index")
PRODUCT = Side("product", "product_id", "title", "product_index")
SIDES = (USER, PRODUCT)

# Composite key for tables that contain both users and products.
ENTITY_KEY = ["category", "side", "entity_id"]
