import pytest

from rooftop.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import Market, sample_folder, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The JVM's optimising compiler is not worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            # Make joins without a join key fail instead of producing a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark):
    """About 15,000 scraped listings."""
    return Market(spark, sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def large(spark):
    """About 150,000 scraped listings, enough to test model accuracy."""
    return Market(spark, sample_folder("sf0.1"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """A few hundred edge-case rows with many nulls, duplicates, ties and extreme values."""
    return Market(
        spark,
        write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def no_listings(spark, tmp_path_factory):
    """A dataset with requests but no listings."""
    requests = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if not name.startswith("listing")
    }
    return Market(
        spark, write_tables(tmp_path_factory.mktemp("no_listings"), **requests)
    )


@pytest.fixture
def market(request):
    """One of the market fixtures above, selected by indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Disable partition coalescing and broadcasts so small inputs use large-input code paths."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.rooftop.broadcastLimitBytes": "-1",
        }
    )
