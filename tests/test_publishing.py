"""Tests for jobs that write output: reruns replace it and interrupted runs resume."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rooftop import catalog
from rooftop.plans.loading import upsert_listing_feed
from rooftop.plans.site import refresh_site_data
from rooftop.sources import datasets
from rooftop.sources.upsert_table import UpsertTable
from rooftop.sources.workspace import resolve_output_dir, ensure_checkpoint_dir
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    collect_rows,
    make_raw_listing,
    write_tables,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    location = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileNotFoundError):
        datasets.read_published(spark, location)
    datasets.publish(spark.range(1), location)
    with pytest.raises(SimulatedJobFailure), datasets.new_version(
        spark, location
    ) as version_dir:
        spark.range(2).write.parquet(version_dir)
        raise SimulatedJobFailure
    assert datasets.read_published(spark, location).count() == 1
    datasets.publish(spark.range(3), location)
    assert datasets.read_published(spark, location).count() == 3
    assert (tmp_path / "notes.txt").exists()
    assert datasets.list_superseded_versions(spark, location) == []
    superseded = datasets.list_superseded_versions(spark, location, keep=1)
    assert [Path(version_dir).name for version_dir in superseded] == [
        "v000001",
        "v000002",
    ]


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    first = resolve_output_dir(spark, None)
    second = resolve_output_dir(spark, None)
    assert first != second
    assert first.startswith(ensure_checkpoint_dir(spark))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    "job",
    [
        "ingest_listing_files",
        "export_listing_records",
        "analysis_report",
        "distinct_cities",
    ],
)
def test_rerun_replaces_output(spark, odd, no_listings, tmp_path, job):
    for market in (odd, odd, no_listings):
        result = catalog.get_jobs()[job](spark, market.folder, tmp_path)
        assert_same_rows(collect_rows(result), market.run(job))
    (location,) = tmp_path.iterdir()
    assert datasets.get_current_version(spark, str(location)).endswith("v000003")


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "key string, version int, text string")

    table = UpsertTable(spark, str(tmp_path), ["key"], ["version"], max_changes=2)
    table.store(make_df(*((key, None, "old") for key in "aabb")))
    table.upsert(make_df(("a", 2, "newer"), ("a", 1, "new")))
    table.upsert(make_df(("c", 1, "new")))
    table.upsert(make_df(("a", 1, "late"), ("c", 2, "newer")))
    assert datasets.get_current_version(spark, str(tmp_path)).endswith("v000002")
    expected = [
        ("a", 2, "newer"),
        ("b", None, "old"),
        ("b", None, "old"),
        ("c", 2, "newer"),
    ]
    assert sorted(table.read().collect()) == expected


def test_small_batches_are_merged_without_rewriting_snapshot(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], ["version"], max_changes=2)
    table.store(spark.range(100).selectExpr("id", "0 AS version"))
    for version in range(1, 5):
        table.upsert(spark.range(version, 5).selectExpr("id", f"{version} AS version"))
    assert datasets.get_current_version(spark, str(tmp_path)).endswith("v000001")
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert sorted(table.read().collect()) == [
        (key, key if key < 5 else 0) for key in range(100)
    ]


def test_feed_upsert_handles_out_of_order_and_duplicate_rows(spark, odd, tmp_path):
    tables = generate_edge_case_tables()
    newest_first = sorted(
        tables["listing_feed"], key=lambda row: row["scraped_at"], reverse=True
    )
    for batch_id, batch in enumerate(
        [newest_first[:90], newest_first[90:], newest_first[50:150]]
    ):
        input_dir = write_tables(
            tmp_path / str(batch_id), **{**tables, "listing_feed": batch}
        )
        result = upsert_listing_feed(spark, input_dir, tmp_path / "out")
    assert_same_rows(collect_rows(result), odd.expected("upsert_listing_feed"))


def test_interrupted_refresh_resumes_without_republishing(
    spark, odd, tmp_path, monkeypatch
):
    original_publish = datasets.publish

    def fail_on_report(df, location):
        if location.endswith("analysis_report"):
            raise SimulatedJobFailure
        return original_publish(df, location)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(datasets, "publish", fail_on_report)
        refresh_site_data(spark, odd.folder, tmp_path)
    assert not datasets.is_published(spark, f"{tmp_path}/site/manifest")

    counts = dict(refresh_site_data(spark, odd.folder, tmp_path).collect())
    assert len(counts) == 7
    assert dict(refresh_site_data(spark, odd.folder, tmp_path).collect()) == counts
    for entry in datasets.read_published(spark, f"{tmp_path}/site/manifest").collect():
        assert Path(entry.folder).name == "v000001"
        assert entry.n_rows == counts[entry.dataset] == len(odd.run(entry.dataset))
        assert_same_rows(
            collect_rows(spark.read.parquet(entry.folder)), odd.run(entry.dataset)
        )


def test_changed_input_starts_new_release(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    counts = dict(refresh_site_data(spark, input_dir, tmp_path / "out").collect())
    assert sorted(counts.values()) == [0, 0, 0, 0, 0, 1, 12]
    add_file(
        input_dir,
        "listings_raw",
        [make_raw_listing(1), make_raw_listing(2), make_raw_listing(3, price=None)],
    )
    counts = dict(refresh_site_data(spark, input_dir, tmp_path / "out").collect())
    assert (counts["load_indexed_listings"], counts["rejected_listings"]) == (2, 1)


def test_missing_required_column_raises(spark, odd, tmp_path):
    raw_df = spark.read.parquet(f"{odd.folder}/listings_raw.parquet")
    raw_df.drop("district").write.parquet(f"{tmp_path}/listings_raw.parquet")
    with pytest.raises(ValueError, match="district"):
        refresh_site_data(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()
