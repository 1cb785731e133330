"""Test the command-line interface."""

from rooftop import catalog, cli
from rooftop.sources.datasets import read_published


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(job_name in help_text for job_name in catalog.get_jobs())


def test_passes_options_to_job_and_saves_result(spark, odd, tmp_path):
    options = [
        "--by",
        "area",
        "--no-ascending",
        "--save-to",
        str(tmp_path),
        "--format",
        "json",
    ]
    cli.main(["sort_listings", odd.folder, *options])
    first_row = (
        read_published(spark, str(tmp_path), "json").filter("row_no = 1").first()
    )
    assert first_row.area == odd.value("SELECT max(area) FROM clean")


def test_prints_result_without_output_path(odd, capsys):
    cli.main(["avg_price_by_city", odd.folder])
    assert "Casablanca" in capsys.readouterr().out
