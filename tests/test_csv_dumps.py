"""Test chunked CSV dump imports against Python's CSV reader. The edge-case files are synthetic."""

import csv
import io
import logging
import random
from collections import defaultdict

from rooftop import cli
from rooftop.plans import loading
from rooftop.schema import EXTERNAL_NAMES, LISTING_FIELDS
from rooftop.sources.datasets import read_published
from tests.support import (
    add_file,
    assert_same_rows,
    make_listings_df,
    parametrize_markets,
    select_columns,
    collect_rows,
)

HEADER = ",".join(EXTERNAL_NAMES.values())
FIELDS_AFTER_TITLE = (
    "900 DH,Rabat,Port,hier,2,1,80 m²,https://adverts.example/1,louer,villa & riad"
)
TITLES = [
    "plain",
    '"a,""b""\r\n\nc"',
    f'"looks like\nx,{FIELDS_AFTER_TITLE}"',
    '"ends in \\"',
    '""',
    '""""',
]
RECORDS = [f"{title},{FIELDS_AFTER_TITLE}" for title in TITLES]


def read_with_csv_module(text):
    lines = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    header, *records = [line for line in lines if ",".join(line).strip(" \t")] or [[]]
    if any(header.count(name) != 1 for name in EXTERNAL_NAMES.values()):
        return []
    raw_rows = (dict(zip(header, record)) for record in records)
    return [
        {name: row.get(key) or None for name, key in EXTERNAL_NAMES.items()}
        for row in raw_rows
    ]


@parametrize_markets("sample", "no_listings")
def test_imports_dumps_with_one_listing_id_per_url(spark, market):
    dumps = market.sql("""
        SELECT string_agg(content, '' ORDER BY piece_id) AS text
        FROM listing_dumps GROUP BY dump_id""")
    expected = [row for dump in dumps for row in read_with_csv_module(dump["text"])]
    imported_rows = market.run("import_listings_csv")
    assert_same_rows(select_columns(imported_rows, *LISTING_FIELDS), expected)
    urls_by_id = defaultdict(set)
    ids_by_url = defaultdict(set)
    for row in imported_rows:
        urls_by_id[row["listing_id"]].add(row["url"])
        ids_by_url[row["url"]].add(row["listing_id"])
    assert None not in urls_by_id and all(
        len(urls) == 1 for urls in urls_by_id.values()
    )
    assert all(len(ids) == 1 for url, ids in ids_by_url.items() if url)
    cleaned_rows = select_columns(
        collect_rows(make_listings_df(spark, imported_rows)), *LISTING_FIELDS
    )
    assert_same_rows(market.run("read_listings_csv"), cleaned_rows)


def test_handles_arbitrary_chunk_boundaries_and_reports_invalid_headers(
    spark, tmp_path, caplog, as_if_huge
):
    dumps = [
        "\N{BYTE ORDER MARK}\r\n \t\r\n"
        + "\r\n".join([HEADER, *RECORDS, "", "short", HEADER]),
        f'\N{BYTE ORDER MARK}"nom"{HEADER[3:]},page\r'
        + "\r".join(RECORDS * 3)
        + ",7,surplus\r",
        "\n".join([HEADER.replace("prix", "ville"), *RECORDS]),
        HEADER,
        "\n",
    ]
    rng, chunks = random.Random(1), []
    for dump_id, text in enumerate(dumps * 3):
        while text:
            chunk_size = rng.choice([[1], [2, 7, 150], [10_000]][dump_id // len(dumps)])
            chunks.append((len(chunks), dump_id, text[:chunk_size]))
            text = text[chunk_size:]
    add_file(tmp_path, "listing_dumps", rng.sample(chunks, len(chunks)))
    with caplog.at_level(logging.WARNING, "rooftop"):
        imported_rows = collect_rows(
            loading.import_listings_csv(spark, tmp_path, tmp_path / "out")
        )
    expected = [row for text in dumps * 3 for row in read_with_csv_module(text)]
    assert_same_rows(select_columns(imported_rows, *LISTING_FIELDS), expected)
    rejected_dumps = read_published(
        spark, f"{tmp_path}/out/refused_dumps", "json"
    ).collect()
    assert sorted(rejected_dumps) == [
        (dump_id, ["prix"], ["ville"]) for dump_id in (2, 7, 12)
    ]
    assert "prix" in caplog.text and "ville" in caplog.text


def test_cli_imports_csv_and_builds_report(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    csv_path, data_dir, report_dir = (
        str(tmp_path / name) for name in ("adverts.csv", "site", "report")
    )
    (tmp_path / "adverts.csv").write_bytes("\n".join([HEADER, *RECORDS * 4]).encode())
    for _ in range(2):
        cli.main(
            [
                "import_listings_csv",
                data_dir,
                "--csv-path",
                csv_path,
                "--output-dir",
                data_dir,
            ]
        )
    cli.main(["avg_price_by_city", data_dir, "--save-to", report_dir])
    assert read_published(spark, report_dir).collect() == [("Rabat", 20, 900.0)]
