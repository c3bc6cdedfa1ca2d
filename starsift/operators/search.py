"""Search for users and products by their ``name (id)`` labels.

A term is a Java regular expression that may match anywhere in a label. Matching is case-insensitive across all
Unicode scripts, but accent-sensitive. An entity without a name has no label and never matches.
"""

from __future__ import annotations

from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import entity_label
from starsift.operators.ordering import top_per_group
from starsift.operators.rankings import LIST_LENGTH
from starsift.operators.stats import aggregate_review_totals, user_stats
from starsift.schema import PRODUCT, SIDES, USER, Side

# Maximum number of saved searches evaluated in one pass over the entities.
TERMS_PER_PASS = 256

# Java regex flags: CASE_INSENSITIVE, UNIX_LINES (only a line feed ends a line) and UNICODE_CHARACTER_CLASS.
_REGEX_FLAGS = "(?idU)"


def get_distinct_entities(reviews: DataFrame, side: Side) -> DataFrame:
    """Return the distinct id and name pairs per category; a renamed user or retitled product has several."""
    return reviews.select(*side.key, side.name_column).distinct()


def get_distinct_users(reviews: DataFrame) -> DataFrame:
    """Return the distinct user id and name pairs; see ``get_distinct_entities``."""
    return get_distinct_entities(reviews, USER)


def get_distinct_products(reviews: DataFrame) -> DataFrame:
    """Return the distinct product id and title pairs; see ``get_distinct_entities``."""
    return get_distinct_entities(reviews, PRODUCT)


def search_users(reviews: DataFrame, term: str, regex: bool = True) -> DataFrame:
    """Return the users whose label matches ``term``, or contains it as a literal with ``regex=False``."""
    return _search_entities(reviews, USER, term, regex)


def search_products(reviews: DataFrame, term: str, regex: bool = True) -> DataFrame:
    """Return the products whose label matches ``term``, or contains it as a literal with ``regex=False``."""
    return _search_entities(reviews, PRODUCT, term, regex)


def run_saved_searches(
    reviews: DataFrame, terms: DataFrame, side: Side, regex: bool = True
) -> DataFrame:
    """Return all hits for the saved searches in ``terms`` (``term_id, target, term``) that target ``side``.

    A null or invalid term matches nothing. Terms are inlined into the query plan as literals, in bounded batches,
    so Spark compiles each pattern once per task. A join would recompile it for every pair of term and label.
    """
    pattern = _build_search_pattern(F.col("term"), regex)
    searches = terms.filter(
        (F.col("target") == side.name) & _is_valid_regex(pattern)
    ).select("term_id", pattern)
    entities = _get_labelled_entities(reviews, side)
    label = F.col("label")
    hits = entities.limit(0).selectExpr("bigint(NULL) AS term_id", "*")
    for batch in batched(searches.toLocalIterator(), TERMS_PER_PASS):
        term_ids, patterns = zip(*batch)
        match_results = entities.select(
            "*",
            F.posexplode(F.array(*map(label.rlike, patterns))).alias("place", "is_hit"),
        )
        hits = hits.union(
            match_results.filter("is_hit").select(
                F.get(F.lit(list(term_ids)), "place"), *entities.columns
            )
        )
    return hits


def get_product_search_stats(
    reviews: DataFrame, terms: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return statistics for the ``k`` most-reviewed hits of each product search in each category."""
    hits = (
        run_saved_searches(reviews, terms, PRODUCT)
        .select("term_id", *PRODUCT.key)
        .distinct()
    )
    hit_stats = hits.join(aggregate_review_totals(reviews, PRODUCT), PRODUCT.key)
    ranked_df = top_per_group(
        hit_stats, ["term_id", "category"], [F.desc("total_reviews"), "product_id"], k
    )
    return ranked_df.select(
        "term_id", "category", "rank", "product_id", "total_reviews", "avg_rating"
    )


def get_user_search_stats(reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """Return statistics for every user matched by each user search, including reviews under their other names."""
    hits = (
        run_saved_searches(reviews, terms, USER).select("term_id", *USER.key).distinct()
    )
    stat_cols = ["total_reviews", "avg_rating", "rating_text", "last_review_date"]
    return hits.join(user_stats(reviews), USER.key).select(*hits.columns, *stat_cols)


def count_hits(reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """Count each saved search's hits as a regex and as a literal, and flag whether it is a valid regex."""
    hit_dfs = (
        run_saved_searches(reviews, terms, side, regex).select(
            "term_id", F.lit(regex).alias("as_pattern")
        )
        for side in SIDES
        for regex in (True, False)
    )
    hit_counts = (
        reduce(DataFrame.union, hit_dfs)
        .groupBy("term_id")
        .agg(
            F.expr("count_if(as_pattern) AS pattern_hits"),
            F.expr("count_if(NOT as_pattern) AS literal_hits"),
        )
    )
    term_validity = terms.select(
        "term_id",
        "target",
        _is_valid_regex(_build_search_pattern(F.col("term"))).alias("is_valid"),
    )
    return term_validity.join(hit_counts, "term_id", "left").fillna(0)


def _is_valid_regex(pattern: Column) -> Column:
    """Check whether ``pattern`` compiles as a regex on the JVM that will run it; false for null."""
    match_result = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("matches"), pattern, F.lit("")
    )
    return pattern.isNotNull() & match_result.isNotNull()


def _build_search_pattern(term: Column, regex: bool = True) -> Column:
    return F.concat(
        F.lit(_REGEX_FLAGS),
        term if regex else F.regexp_replace(term, r"\p{Punct}", r"\\$0"),
    )


def _get_labelled_entities(reviews: DataFrame, side: Side) -> DataFrame:
    named_entities = get_distinct_entities(
        reviews.filter(f"{side.name_column} IS NOT NULL"), side
    )
    return named_entities.withColumn(
        "label", entity_label(F.col(side.name_column), F.col(side.id_column))
    )


def _search_entities(
    reviews: DataFrame, side: Side, term: str, regex: bool
) -> DataFrame:
    return _get_labelled_entities(reviews, side).filter(
        F.rlike("label", _build_search_pattern(F.lit(term), regex))
    )
