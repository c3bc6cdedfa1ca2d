"""Export one CSV file for each download offered on a viewed user or product page."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame

from starsift.model.scoring import top_products, build_catalogue, decode_recommendations
from starsift.operators.histories import product_reviews, user_history
from starsift.operators.rankings import similar_products
from starsift.operators.selection import filter_by_ids
from starsift.parallel import run_concurrently
from starsift.plans.pages import get_viewed_entities
from starsift.schema import PRODUCT, USER
from starsift.sources.exports import export_per_owner
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.tables import write_table


@scratch_scope()
def export_downloads(
    page_views: DataFrame, reviews: DataFrame, model: DataFrame, out: str
) -> DataFrame:
    """Overwrite the files under ``<out>/files`` and return the manifest, which is written last to ``<out>/manifest``.

    For each viewed user with reviews, exports their history and, if they are in the model, their recommendations.
    For each viewed product, exports its reviews and the top-rated alternatives. Empty reports produce no file. The
    manifest lists each file's ``path`` and user-facing ``download_name``, along with its ``header``, ``n_rows`` and
    ``value_sum`` (the sum of its ratings or scores), computed by reading the file back.
    """
    users, products = (
        get_viewed_entities(page_views, side) for side in (USER, PRODUCT)
    )

    def build_recommendations() -> DataFrame:
        users_with_reviews = materialize(filter_by_ids(users, USER, reviews))
        return decode_recommendations(
            top_products(model, users_with_reviews), build_catalogue(reviews)
        )

    # Each spec is (report name used by the dashboard, function that builds its rows, column to sum).
    report_specs = [
        ("historique", partial(user_history, reviews, users), "rating"),
        ("recommandations", build_recommendations, "score"),
        ("produit", partial(product_reviews, reviews, products), "rating"),
        ("similaires", partial(similar_products, reviews, products), "avg_rating"),
    ]
    manifests = run_concurrently(
        reviews.sparkSession,
        (partial(_export_report, f"{out}/files", *spec) for spec in report_specs),
    )
    return write_table(reduce(DataFrame.union, manifests), f"{out}/manifest")


def _export_report(
    folder: str, report: str, make_rows: Callable[[], DataFrame], value: str
) -> DataFrame:
    """Write one report's files and return their manifest rows.

    The first three columns returned by ``make_rows`` must be the category, entity ID and row position.
    """
    return export_per_owner(make_rows(), f"{folder}/{report}", value).selectExpr(
        "category",
        f"'{report}' AS report",
        "entity_id",
        f"'{report}_' || entity_id || '_' || category || '.csv' AS download_name",
        "header",
        "n_rows",
        "value_sum",
        "path",
    )
