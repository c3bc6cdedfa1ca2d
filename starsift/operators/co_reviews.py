"""Item-to-item similarity based on the number of shared reviewers.

Generating all product pairs per user is quadratic for the most active users, so it is done only for ordinary
users. Those pairs are generated, counted and pruned within one task, and only the few that can still reach the
top k are shuffled or materialized. Pairs from *prolific* (high-degree) users are found in two ways, both exact.

A *narrow* product has few prolific users. Among the narrow products that share a given set of them, only the
smallest few ids can reach the top k through that set alone. Each product is therefore paired with just those few,
for every subset of its prolific users. This is linear in the number of products, however long the users' lists are.

Pairs involving a *wide* product, which has too many subsets, come from the users' product lists. Each edge from a
user to an *anchor* product is first paired with the list's *head*, its few smallest ids. That gives each anchor a
threshold (``bar``): the count of its k-th best candidate so far. A product that shares fewer users than the
threshold cannot reach the top k, so each anchor can prune the longest *tails* (the MaxScore rule of Turtle and
Flood, 1995). Pruned tails are probed only for the remaining candidates.

Pairs dominate the row count, so they use integer surrogate keys, assigned to products in id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.graph import links
from starsift.operators.joins import join_lookup
from starsift.operators.ordering import top_per_group
from starsift.operators.rankings import LIST_LENGTH
from starsift.schema import ANONYMOUS_USER, PRODUCT, USER
from starsift.sources.scratch import materialize, materialize_with_metrics

# A user with more products than this is prolific.
MAX_PRODUCTS_PER_ORDINARY_USER = 1_000
HEAD_LENGTH = 50

# Maximum number of tails pruned per anchor. The rest are expanded in full, so results stay exact.
_MAX_PRUNED_TAILS = 1_000

# Maximum number of prolific users that a narrow product can have.
_MAX_NARROW_USERS = 16

# Target number of pairs generated per task.
_PAIRS_PER_TASK = 5_000_000

# Target number of pairs per task when the task also has to count and rank them in memory.
_COUNTED_PAIRS = 1_000_000

_PAIR_KEY = ["anchor", "product"]


def co_reviewed_products(
    reviews: DataFrame,
    k: int = LIST_LENGTH,
    max_ordinary_products: int = MAX_PRODUCTS_PER_ORDINARY_USER,
    head_length: int = HEAD_LENGTH,
) -> DataFrame:
    """Return each product's top ``k`` co-reviewed products by ``shared_users``, breaking ties by id.

    ``overlap`` is the Jaccard similarity of the two products' user sets. The anonymous user represents many
    people and is the only user excluded.
    """
    known_user_edges = materialize(
        links(reviews.filter(F.col("user_id") != ANONYMOUS_USER))
    )
    is_ordinary = f"degree <= {max_ordinary_products}"
    degrees = known_user_edges.groupBy(USER.key).agg(F.count("*").alias("degree"))
    users, (n_prolific, n_pairs) = materialize_with_metrics(
        degrees.withColumn("user", F.monotonically_increasing_id()),
        F.expr(f"count_if(NOT {is_ordinary})"),
        F.expr(f"coalesce(sum(IF({is_ordinary}, degree * degree, 0)), 0)"),
    )
    indexed_edges = materialize(
        join_lookup(known_user_edges, users, USER.key).select(
            *PRODUCT.key, "user", "degree"
        )
    )
    product_stats = indexed_edges.groupBy(PRODUCT.key).agg(
        F.count("*").alias("n_users"),
        F.expr(f"count_if(NOT {is_ordinary}) AS n_prolific"),
        F.expr(
            f"ceil(sum(IF({is_ordinary}, degree, 0)) / {_COUNTED_PAIRS}) AS n_slices"
        ),
    )
    sorted_products = product_stats.repartitionByRange(
        *PRODUCT.key
    ).sortWithinPartitions(*PRODUCT.key)
    products = materialize(
        sorted_products.withColumn("product", F.monotonically_increasing_id())
    )
    edges = join_lookup(indexed_edges, products, PRODUCT.key)

    pairs = _prune_candidates(
        _count_ordinary_pairs(edges.filter(f"degree > 1 AND {is_ordinary}"), n_pairs),
        max(k, 1),
    )
    if n_prolific:
        prolific_edges = materialize(
            edges.filter(f"NOT {is_ordinary}").select("user", "degree", "product")
        )
        narrow, (n_subsets,) = materialize_with_metrics(
            _narrow_products(prolific_edges, k), F.sum("n_subsets")
        )
        pairs = _count_narrow_pairs(pairs, narrow, n_subsets or 0, k)
        counts = _count_wide_pairs(
            pairs,
            *_wide_lists(prolific_edges, narrow),
            k,
            head_length,
            max_ordinary_products,
        )
    else:
        counts = pairs

    anchors = products.selectExpr(
        "product AS anchor", "product_id AS anchor_id", "n_users AS anchor_users"
    )
    return (
        _top_k_partners(counts, k)
        .join(anchors, "anchor")
        .join(products, "product")
        .selectExpr(
            "category",
            "anchor_id",
            "rank",
            "product_id",
            "shared_users",
            "shared_users / (anchor_users + n_users - shared_users) AS overlap",
        )
    )


def _repartition_by_pair_count(
    df: DataFrame, n_pairs: int, *key: str, task_pairs: int = _PAIRS_PER_TASK
) -> DataFrame:
    """Repartition by the expected number of output pairs; Spark would size partitions by the far smaller input."""
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, n_pairs // task_pairs),
        *key,
    )


def _collect_products(edges: DataFrame, *key: str) -> DataFrame:
    """Collect each group's ``products`` into an array. The caller must keep the groups small."""
    return edges.groupBy(*key).agg(F.collect_list("product").alias("products"))


def _pairs(anchored: DataFrame) -> DataFrame:
    pairs = anchored.selectExpr(
        "anchor", "explode(products) AS product", "1L AS shared_users"
    )
    return pairs.filter("product != anchor")


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR_KEY).agg(F.sum("shared_users").alias("shared_users"))


def _top_k_partners(counts: DataFrame, k: int) -> DataFrame:
    return top_per_group(counts, ["anchor"], [F.desc("shared_users"), "product"], k)


def _count_ordinary_pairs(edges: DataFrame, n_pairs: int) -> DataFrame:
    """Count the ordinary users that each pair shares, by shuffling their product lists to each anchor's partition.

    An anchor with too many pairs for one task has its candidates hashed into slices.
    """
    baskets = edges.groupBy("user").agg(
        F.expr("collect_list(struct(product AS anchor, n_prolific, n_slices)) AS own")
    )
    anchored = baskets.selectExpr(
        "own", "sort_array(own.anchor) AS products"
    ).selectExpr("products", "inline(own)")
    slice_id = "pmod(xxhash64(product), n_slices)"
    slice_ids = f"IF(n_slices = 1, array(0L), array_distinct(transform(products, product -> {slice_id})))"
    slice_products = (
        f"IF(n_slices = 1, products, filter(products, product -> {slice_id} = slice))"
    )
    key = ["anchor", "slice", "n_prolific"]
    sliced = anchored.selectExpr("*", f"explode({slice_ids}) AS slice").selectExpr(
        *key, f"{slice_products} AS products"
    )
    repartitioned = _repartition_by_pair_count(
        sliced, n_pairs, "anchor", "slice", task_pairs=_COUNTED_PAIRS
    )
    pairs = repartitioned.selectExpr(*key, "explode(products) AS product").filter(
        "product != anchor"
    )
    return pairs.groupBy(*key, "product").agg(F.count("*").alias("shared_users"))


def _prune_candidates(counts: DataFrame, k: int) -> DataFrame:
    """Drop candidates that could not reach the top ``k`` even if they shared all of the anchor's prolific users."""
    rank_window = Window.partitionBy("anchor", "slice").orderBy(
        F.desc("shared_users"), "product"
    )
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_threshold = counts.withColumns(
        {
            "bar": F.nth_value("shared_users", k).over(running_window),
            "bar_product": F.nth_value("product", k).over(running_window),
        }
    )
    upper_bound = "shared_users + n_prolific"
    is_candidate = f"bar IS NULL OR {upper_bound} > bar OR ({upper_bound} = bar AND product <= bar_product)"
    return with_threshold.filter(is_candidate).select(*_PAIR_KEY, "shared_users")


def _narrow_products(prolific_edges: DataFrame, k: int) -> DataFrame:
    """Return the products whose subsets of prolific ``users`` generate fewer pairs than those users' lists would."""
    product_stats = prolific_edges.groupBy("product").agg(
        F.count("*").alias("n"), F.sum("degree").alias("reach")
    )
    narrow = product_stats.filter(
        f"n <= {_MAX_NARROW_USERS} AND (pow(2, n) - 1) * {k + 1} <= reach"
    )
    by_product = join_lookup(prolific_edges, narrow, ["product"], "semi").groupBy(
        "product"
    )
    return by_product.agg(
        F.expr("sort_array(collect_list(user)) AS users"),
        F.expr("(1 << count(*)) - 1 AS n_subsets"),
    )


def _count_narrow_pairs(
    pairs: DataFrame, narrow: DataFrame, n_subsets: int, k: int
) -> DataFrame:
    """Sum ordinary users' pair counts, and add shared prolific users for narrow pairs that can reach the top ``k``."""
    masks = _repartition_by_pair_count(narrow, n_subsets, "product").selectExpr(
        "*", "explode(sequence(1, n_subsets)) AS mask"
    )
    subsets = masks.selectExpr(
        "product", "filter(users, (user, i) -> bit_get(mask, i) = 1) AS subset"
    )
    subset_heads = _collect_products(
        top_per_group(subsets, ["subset"], ["product"], k + 1), "subset"
    ).filter("size(products) > 1")
    subset_pairs = _pairs(
        join_lookup(
            subsets.withColumnRenamed("product", "anchor"), subset_heads, ["subset"]
        )
    )
    counts = _sum_pair_counts(
        pairs.union(subset_pairs.withColumn("shared_users", F.lit(0)))
    )
    for column in _PAIR_KEY:
        counts = join_lookup(
            counts,
            narrow.selectExpr(f"product AS {column}", f"users AS {column}_users"),
            [column],
            "left",
        )
    shared_prolific_sql = (
        "coalesce(array_size(array_intersect(anchor_users, product_users)), 0)"
    )
    return counts.selectExpr(
        *_PAIR_KEY, f"shared_users + {shared_prolific_sql} AS shared_users"
    )


def _wide_lists(
    prolific_edges: DataFrame, narrow: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the anchors and members of the lists that generate the remaining pairs, keyed by a synthetic ``user``.

    Each prolific user has two lists: all their products, for wide anchors, and only the wide ones, for narrow anchors.
    """
    flagged = materialize(
        join_lookup(
            prolific_edges,
            narrow.selectExpr("product", "1 AS is_narrow"),
            ["product"],
            "left",
        )
    )
    anchors = flagged.selectExpr(
        "2 * user + coalesce(is_narrow, 0) AS user", "product AS anchor"
    )
    wide_members = flagged.filter("is_narrow IS NULL").selectExpr(
        "2 * user + 1 AS user", "product"
    )
    return anchors, flagged.selectExpr("2 * user AS user", "product").union(
        wide_members
    )


def _count_wide_pairs(
    pairs: DataFrame,
    anchors: DataFrame,
    members: DataFrame,
    k: int,
    head_length: int,
    chunk_length: int,
) -> DataFrame:
    """Combine partial counts with prolific users' lists into exact counts for pairs that can reach the top ``k``."""
    heads = _collect_products(
        top_per_group(members, ["user"], ["product"], head_length), "user"
    )
    degrees = members.groupBy("user").agg(F.count("*").alias("degree"))
    heads = materialize(
        heads.join(degrees, "user").withColumn("head_end", F.array_max("products"))
    )
    anchored = anchors.join(heads, "user")
    tails = (
        members.join(heads, "user")
        .filter("product > head_end")
        .select("user", "degree", "product")
    )
    counts = materialize(_sum_pair_counts(pairs.union(_pairs(anchored))))

    kth_best = _top_k_partners(counts, k).filter(f"rank = {k}")
    thresholds = kth_best.selectExpr(
        "anchor", "shared_users AS bar", "product AS bar_product"
    )
    thresholds = materialize(
        thresholds.join(
            counts.groupBy("anchor").agg(F.count("*").alias("n_partners")), "anchor"
        )
    )
    pruned = materialize(_select_pruned_tails(anchored.drop("products"), thresholds))
    unpruned = anchored.select("anchor", "user", "degree").join(
        pruned, ["anchor", "user"], "anti"
    )
    unpruned, (n_pairs,) = materialize_with_metrics(unpruned, F.sum("degree"))
    if n_pairs:
        counts = materialize(
            _sum_pair_counts(
                counts.union(
                    _pair_with_chunked_tails(unpruned, tails, chunk_length, n_pairs)
                )
            )
        )

    min_counts = thresholds.join(
        pruned.groupBy("anchor").count(), "anchor", "left"
    ).selectExpr("anchor", "bar - coalesce(count, 0) AS needed", "bar_product")
    is_candidate = "needed IS NULL OR shared_users > needed OR (shared_users = needed AND product <= bar_product)"
    candidates = (
        join_lookup(counts, min_counts, ["anchor"], "left")
        .filter(is_candidate)
        .select(*_PAIR_KEY, "shared_users")
    )
    tail_matches = candidates.join(pruned, "anchor").join(
        tails, ["user", "product"], "semi"
    )
    return _sum_pair_counts(
        candidates.union(tail_matches.selectExpr(*_PAIR_KEY, "1L AS shared_users"))
    )


def _select_pruned_tails(anchored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Select the users whose tails each anchor prunes, longest first, where pruning is safe and worthwhile.

    Pruning fewer tails than the threshold is always safe. Pruning exactly that many is safe if a product in all
    of them would lose the tie-break by id. Probing is worthwhile if the tail has more products than there are
    candidates, or if the threshold still eliminates most candidates.
    """
    longest = top_per_group(
        anchored, ["anchor"], [F.desc("degree"), "user"], _MAX_PRUNED_TAILS
    ).withColumn(
        "tails_start",
        F.max("head_end").over(Window.partitionBy("anchor").orderBy("rank")),
    )
    is_safe = "rank < bar OR (rank = bar AND bar_product <= tails_start)"
    is_worthwhile = "degree > n_partners OR 2 * rank <= bar"
    return (
        longest.join(thresholds, "anchor")
        .filter(is_safe)
        .filter(is_worthwhile)
        .select("anchor", "user")
    )


def _pair_with_chunked_tails(
    opened: DataFrame, tails: DataFrame, chunk_length: int, n_pairs: int
) -> DataFrame:
    """Pair anchors with their unpruned (``opened``) tails, chunked to spread one user's work across tasks."""
    n_chunks = f"ceil(degree / {chunk_length})"
    chunks = _collect_products(
        tails.withColumn("chunk", F.expr(f"pmod(xxhash64(product), {n_chunks})")),
        "user",
        "chunk",
    )
    replicated = opened.withColumn(
        "chunk", F.expr(f"explode(sequence(0L, {n_chunks} - 1))")
    )
    return _pairs(
        _repartition_by_pair_count(replicated, n_pairs, "user", "chunk").join(
            chunks.hint("merge"), ["user", "chunk"]
        )
    )
