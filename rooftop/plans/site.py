"""Restartable job that publishes all datasets used by the site."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rooftop.models.recommender import fit_recommender, with_match_score
from rooftop.operators import cleaning, features, market, report, segments
from rooftop.session import run_concurrently
from rooftop.sources import datasets
from rooftop.sources.releases import TYPED_LISTINGS, get_release_folder
from rooftop.sources.tables import read_table
from rooftop.sources.workspace import resolve_output_dir

DatasetBuilders = Mapping[str, Callable[[DataFrame], DataFrame]]

RAW_DATASET_BUILDERS: DatasetBuilders = {
    TYPED_LISTINGS: lambda raw: features.with_category_codes(
        cleaning.clean_listings(raw)
    ),
    "rejected_listings": cleaning.rejected_listings,
}
# These builders read the published typed listings to avoid reparsing the raw text.
CLEAN_DATASET_BUILDERS: DatasetBuilders = {
    "market_kpis": market.market_kpis,
    "dashboard_facets": market.facets,
    "analysis_report": report.analysis_report,
    "segment_profiles": segments.segment_profiles,
    "top_types_per_city": lambda df: with_match_score(
        fit_recommender(df).ranking("city")
    ),
}


def refresh_site_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the site's seven datasets as one release and return their row counts.

    A release is stored in `site/releases/<input fingerprint>`. A rerun on the same input builds
    only the missing datasets. Changed input starts a new release, so datasets from different
    inputs are never mixed. `site/manifest` is written last and records each dataset's path.

    If `output_dir` is `data_dir`, subsequent jobs read the release's typed listings.
    """
    output_root = resolve_output_dir(spark, output_dir)
    raw = read_table(spark, data_dir, "listings_raw")
    release_dir = get_release_folder(raw, output_root)
    dataset_paths = _publish_missing(raw, RAW_DATASET_BUILDERS, release_dir)
    listings = spark.read.parquet(dataset_paths[TYPED_LISTINGS])
    dataset_paths |= _publish_missing(listings, CLEAN_DATASET_BUILDERS, release_dir)
    entries = (
        spark.read.parquet(path).agg(
            lit(name).alias("dataset"),
            count("*").alias("n_rows"),
            lit(path).alias("folder"),
        )
        for name, path in dataset_paths.items()
    )
    manifest = datasets.publish(
        reduce(DataFrame.unionByName, entries), f"{output_root}/site/manifest"
    )
    return manifest.select("dataset", "n_rows")


def _publish_missing(
    source: DataFrame, builders: DatasetBuilders, release_dir: str
) -> dict[str, str]:
    """Publish missing datasets concurrently and return the path of every dataset in `builders`."""
    spark = source.sparkSession

    def ensure_published(name: str) -> str:
        location = f"{release_dir}/{name}"
        if not datasets.is_published(spark, location):
            datasets.publish(builders[name](source), location)
        return datasets.get_current_version(spark, location)

    steps = (partial(ensure_published, name) for name in builders)
    return dict(zip(builders, run_concurrently(spark, *steps)))
