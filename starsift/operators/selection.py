"""Filter reviews by user or product id, and convert between per-side and combined entity tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.joins import join_lookup
from starsift.schema import PRODUCT, SIDES, USER, Side

# A single id, a collection of ids, or a DataFrame with the id column and optionally ``category``.
# Ids without a category apply to every category.
Ids = str | Collection[str] | DataFrame


def build_key_table(
    spark: SparkSession,
    values: Iterable[object],
    column_name: str,
    data_type: str = "string",
) -> DataFrame:
    """Build a single-column DataFrame of the distinct ``values``, inlined into the query plan as literals."""
    literals = F.lit(list(dict.fromkeys(values))).cast(f"array<{data_type}>")
    return spark.range(1).select(F.explode(literals).alias(column_name))


def select_interactions(reviews: DataFrame) -> DataFrame:
    """Select the user-product interactions used for model training, without deduplicating repeat ratings."""
    return reviews.select("category", "user_id", "product_id", "rating")


def filter_by_ids(df: DataFrame, side: Side, ids: Ids | None) -> DataFrame:
    """Filter to the given users or products by exact id match, or return all rows if ``ids`` is ``None``."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return _join_ids(df, side, ids, "semi")
    return df.filter(F.col(side.id_column).isin(_as_list(ids)))


def filter_reviews_by_user(reviews: DataFrame, ids: Ids | None) -> DataFrame:
    """Return the reviews written by the given users."""
    return filter_by_ids(reviews, USER, ids)


def filter_reviews_by_product(reviews: DataFrame, ids: Ids | None) -> DataFrame:
    """Return the reviews of the given products."""
    return filter_by_ids(reviews, PRODUCT, ids)


def exclude_products(reviews: DataFrame, ids: Ids) -> DataFrame:
    """Filter out the reviews of the given products."""
    if isinstance(ids, DataFrame):
        return _join_ids(reviews, PRODUCT, ids, "anti")
    return reviews.filter(~F.col("product_id").isin(_as_list(ids)))


def get_requested_keys(df: DataFrame, side: Side, ids: Ids) -> DataFrame:
    """Expand ``ids`` into distinct ``(category, id)`` pairs, whether or not they appear in ``df``."""
    if isinstance(ids, DataFrame) and "category" in ids.columns:
        return ids.select(side.key).distinct()
    if not isinstance(ids, DataFrame):
        ids = build_key_table(df.sparkSession, _as_list(ids), side.id_column)
    categories = df.agg(F.collect_set("category")).scalar()
    return (
        ids.select(side.id_column)
        .distinct()
        .withColumn("all", categories)
        .select(F.explode("all").alias("category"), side.id_column)
    )


def explode_by_side(
    reviews: DataFrame, *columns: str, names: bool = False
) -> DataFrame:
    """Unpivot each review into two ``category, side, entity_id`` rows, for its user and its product, in one scan.

    ``columns`` are passed through; ``names`` adds the user's name or the product's title as ``name``.
    """
    stack_args = ", ".join(
        f"'{side.name}', {side.id_column}" + (f", {side.name_column}" if names else "")
        for side in SIDES
    )
    aliases = "side, entity_id, name" if names else "side, entity_id"
    return reviews.selectExpr(
        "category", f"stack({len(SIDES)}, {stack_args}) AS ({aliases})", *columns
    )


def select_side(entities: DataFrame, side: Side, *expressions: str) -> DataFrame:
    """Select the users or products from a combined entity table, renaming ``entity_id`` to the side's id column."""
    side_df = entities.filter(f"side = '{side.name}'")
    return side_df.selectExpr(
        "category", f"entity_id AS {side.id_column}", *expressions
    )


def to_entity_rows(df: DataFrame, side: Side, *expressions: str) -> DataFrame:
    """Convert user or product rows to the ``category, side, entity_id`` schema; the inverse of ``select_side``."""
    return df.selectExpr(
        "category",
        f"'{side.name}' AS side",
        f"{side.id_column} AS entity_id",
        *expressions,
    )


def _as_list(ids: str | Collection[str]) -> list[str]:
    return (
        [ids] if isinstance(ids, str) else [value for value in ids if value is not None]
    )


def _join_ids(df: DataFrame, side: Side, ids: DataFrame, how: str) -> DataFrame:
    join_keys = side.key if "category" in ids.columns else [side.id_column]
    return join_lookup(df, ids.select(join_keys).distinct(), join_keys, how).select(
        df.columns
    )
