"""Fixed-size samples of reviews per category, for data exploration."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.joins import broadcast_if_small
from starsift.operators.ordering import top_per_group
from starsift.sources.scratch import materialize

SAMPLE_ROWS = 10_000


def sample_reviews(
    reviews: DataFrame, n: int = SAMPLE_ROWS, ordered: bool = False, seed: int = 0
) -> DataFrame:
    """Sample exactly ``n`` reviews from each category, or all of them if it has fewer.

    Rows are sampled at random from the fewest files that contain enough, and only those files are read in full.
    Each category is downsampled to about ``2n`` rows during that scan, so only those are shuffled; the probability
    of keeping fewer than ``n`` is under 1e-40. With ``ordered``, the result is instead the first ``n`` rows sorted
    by all columns, which is deterministic but requires a full sort.
    """
    if ordered:
        return top_per_group(reviews, ["category"], reviews.columns, n).drop("rank")
    reviews, category_counts = _select_files_for_sample(reviews, n)
    category_counts = broadcast_if_small(category_counts)
    sampled_df = (
        reviews.withColumn("draw", F.rand(seed))
        .join(category_counts, "category")
        .filter(f"draw * count < {2 * n + 100}")
    )
    row_number = F.row_number().over(Window.partitionBy("category").orderBy("draw"))
    return (
        sampled_df.withColumn("place", row_number)
        .filter(f"place <= {n}")
        .select(reviews.columns)
    )


def _select_files_for_sample(reviews: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Filter to the files with the most rows for each category, taking just enough files to reach ``n`` rows.

    Input that is not file-based is left unfiltered. Also returns the ``count`` of selected reviews per category,
    computed in the same pass that selects the files.
    """
    try:
        file_path = reviews.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return reviews, reviews.groupBy("category").count()
    file_counts = materialize(
        reviews.groupBy("category", file_path.alias("file")).count()
    )
    running_total = F.sum("count").over(
        Window.partitionBy("category").orderBy(F.desc("count"), "file")
    )
    selected_files = file_counts.withColumn(
        "before", running_total - F.col("count")
    ).filter(f"before < {n}")
    selected_paths = sorted({row.file for row in selected_files.collect()})
    category_counts = (
        file_counts.filter(F.col("file").isin(selected_paths))
        .groupBy("category")
        .agg(F.sum("count").alias("count"))
    )
    return reviews.filter(file_path.isin(selected_paths)), category_counts
