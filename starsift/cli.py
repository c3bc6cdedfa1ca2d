"""Product-review analytics and recommendations on Apache Spark."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift import queries
from starsift.model.serving import recommend_with_fallback
from starsift.model.store import load_model
from starsift.model.training import ModelSettings
from starsift.operators import histories, rankings, search, stats
from starsift.operators.cleaning import clean_reviews
from starsift.plans import end_to_end, ingest, models, pages, reports
from starsift.sources.exports import export_csv
from starsift.sources.layout import RawFiles

MAX_DISPLAY_ROWS = 50


def validate_dumps(
    spark: SparkSession, dumps: str, out: str, category: str | None = None
) -> None:
    """Show a validation report for each dump and write its malformed lines under OUT."""
    _show(ingest.validate_dumps(spark, RawFiles(dumps, category), out))


def convert_dumps(
    spark: SparkSession, dumps: str, out: str, category: str | None = None
) -> None:
    """Convert each well-formed dump to CSV under OUT."""
    _, report = ingest.convert_dumps(spark, RawFiles(dumps, category), out)
    _show(report)


def ingest_dumps(
    spark: SparkSession, dumps: str, table: str, category: str | None = None
) -> None:
    """Parse dumps into the review TABLE, overwriting the categories they contain."""
    print(
        f"{ingest.ingest_reviews(spark, RawFiles(dumps, category), table)} records written"
    )


def ingest_csv(
    spark: SparkSession, files: str, table: str, category: str | None = None
) -> None:
    """Load review CSV files into the review TABLE, overwriting the categories they contain."""
    print(
        f"{ingest.ingest_csv_files(spark, RawFiles(files, category), table)} records written"
    )


def rank_dumps(
    spark: SparkSession, dumps: str, out: str, category: str | None = None
) -> None:
    """Compute each category's top-rated products from raw dumps; rerun to resume."""
    _show(end_to_end.top_products_from_dumps(spark, RawFiles(dumps, category), out))


def recommend_dumps(
    spark: SparkSession, dumps: str, out: str, category: str | None = None
) -> None:
    """Compute recommendations for every user from raw dumps; rerun to resume."""
    _show(end_to_end.recommendations_from_dumps(spark, RawFiles(dumps, category), out))


def search_users(
    spark: SparkSession,
    table: str,
    term: str,
    category: str | None = None,
    out: str | None = None,
) -> None:
    """Find users by a regular expression on their name or id; all matches are written as CSV under OUT."""
    _show_and_write_results(
        out, users=search.search_users(_load_reviews(spark, table, category), term)
    )


def search_products(
    spark: SparkSession,
    table: str,
    term: str,
    category: str | None = None,
    out: str | None = None,
) -> None:
    """Find products by a regular expression on their title or id; all matches are written as CSV under OUT."""
    _show_and_write_results(
        out,
        products=search.search_products(_load_reviews(spark, table, category), term),
    )


def user(
    spark: SparkSession,
    table: str,
    user_id: str,
    model: str | None = None,
    category: str | None = None,
    out: str | None = None,
) -> None:
    """Show a user's statistics, history and recommendations, falling back to popular products without a model.

    All three are written in full as CSV under OUT.
    """
    reviews = _load_reviews(spark, table, category)
    recommendations = recommend_with_fallback(
        load_model(spark, model) if model else None, reviews, user_id
    )
    _show_and_write_results(
        out,
        stats=stats.user_stats(reviews, user_id),
        history=histories.user_history(reviews, user_id),
        recommendations=recommendations.orderBy("category", "rank"),
    )


def product(
    spark: SparkSession,
    table: str,
    product_id: str,
    category: str | None = None,
    out: str | None = None,
) -> None:
    """Show a product's statistics, reviews and top-rated alternatives; they are written in full as CSV under OUT."""
    reviews = _load_reviews(spark, table, category)
    product_stats = stats.product_stats(reviews, product_id).filter("total_reviews > 0")
    alternatives = rankings.similar_products(reviews, product_stats).orderBy(
        "category", "rank"
    )
    _show_and_write_results(
        out,
        stats=product_stats,
        reviews=histories.product_reviews(reviews, product_id),
        alternatives=alternatives,
    )


def overview(
    spark: SparkSession, table: str, out: str, category: str | None = None
) -> None:
    """Show each category's summary statistics and write its histogram, top products and sample under OUT."""
    _show(pages.overview_pages(_load_reviews(spark, table, category), out))


def publish(spark: SparkSession, table: str, out: str) -> None:
    """Write all seven reports under OUT; rerun to resume."""
    _show(
        reports.publish_reports(_load_reviews(spark, table), out).orderBy(
            "category", "report"
        )
    )


def train(
    spark: SparkSession,
    table: str,
    model: str,
    blocks: str | None = None,
    slot: str | None = None,
) -> None:
    """Fit the rating model in BLOCKS tasks and save it at MODEL; ids with over SLOT ratings are split to limit skew."""
    settings = ModelSettings(
        blocks=int(blocks or ModelSettings.blocks),
        max_slot_ratings=int(slot) if slot else None,
    )
    _show(
        models.train_and_save(_load_reviews(spark, table), model, settings)
        .groupBy("category", "side")
        .count()
    )


def tune(spark: SparkSession, table: str, model: str) -> None:
    """Evaluate hyperparameters on recent reviews and save the best model at MODEL."""
    _show(models.tune(_load_reviews(spark, table), model))


def serve(spark: SparkSession, table: str, model: str, requests: str, out: str) -> None:
    """Serve a Parquet table of REQUESTS and write the responses under OUT, with popular products as the fallback."""
    result = models.serve_requests(
        spark.read.parquet(requests), _load_reviews(spark, table), model, out
    )
    _show(result.answers.groupBy("source").count())


def query(
    spark: SparkSession, name: str, data_dir: str, out: str | None = None
) -> None:
    """Run a built-in query on a data directory, and show its result or write it as Parquet to the new directory OUT."""
    available = get_builtin_queries()
    if name not in available:
        raise SystemExit(
            f"there is no query {name!r}; choose from: {', '.join(sorted(available))}"
        )
    result = available[name](spark, data_dir)
    if out:
        result.write.parquet(out)
    else:
        _show(result)


COMMANDS = (
    validate_dumps,
    convert_dumps,
    ingest_dumps,
    ingest_csv,
    rank_dumps,
    recommend_dumps,
    search_users,
    search_products,
    user,
    product,
    overview,
    publish,
    train,
    tune,
    serve,
    query,
)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in ``starsift.queries`` with the signature ``(spark, data_dir)``, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name != "inputs"
    )
    modules = (
        importlib.import_module(f"{queries.__name__}.{module_name}")
        for module_name in module_names
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Its required parameters become positional arguments; those with defaults become options."""
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.description = command.__doc__
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            subparser.add_argument(
                name if parameter.default is parameter.empty else f"--{name}",
                metavar=name.upper(),
            )
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    args.pop("command")(SparkSession.builder.appName("starsift").getOrCreate(), **args)


def _load_reviews(
    spark: SparkSession, table: str, category: str | None = None
) -> DataFrame:
    if category is None:
        return clean_reviews(ingest.read_review_table(spark, table))
    return ingest.load_category(spark, table, category, on_offer=[category])


def _show_and_write_results(out: str | None, **results: DataFrame) -> None:
    """Show the first rows of each result and, if ``out`` is set, export it in full as CSV to ``out/<name>``."""
    for name, df in results.items():
        if out:
            export_csv(df, f"{out}/{name}")
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)
