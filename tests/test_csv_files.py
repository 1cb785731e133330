"""Test ingestion of the scraper's CSV files. The files below, including corrupt ones, are synthetic."""

import csv
import re

import pytest

from rooftop.operators.cleaning import audit_deliveries
from rooftop.schema import EXTERNAL_NAMES, LISTING_FIELDS
from rooftop.sources.csv_files import (
    parse_deliveries,
    read_deliveries,
    read_listings_csv,
)
from tests.support import (
    assert_same_rows,
    make_df,
    make_listings_df,
    parametrize_markets,
    collect_rows,
)

HEADER = ",".join(EXTERNAL_NAMES.values())
FIELDS_AFTER_TITLE = (
    "900 DH,Rabat,Port,hier,2,1,80 m²,https://adverts.example/1,louer,studios"
)


def make_files_df(spark, *contents):
    return make_df(
        spark,
        "listing_files",
        [(i, f"{i}.csv", text) for i, text in enumerate(contents)],
    )


def read_with_csv_module(file):
    """Return the file's raw records (empty if the header is invalid) and its total record count."""
    text = (file["content"] or "").removeprefix("\N{BYTE ORDER MARK}")
    lines = [
        next(csv.reader([line]))
        for line in re.split("[\r\n]", text)
        if line.strip(" \t")
    ]
    header, *records = lines or [[]]
    if any(header.count(name) != 1 for name in EXTERNAL_NAMES.values()):
        return [], len(records)
    raw_rows = [dict(zip(header, record)) for record in records]
    rows = [
        {name: row.get(key) or None for name, key in EXTERNAL_NAMES.items()}
        for row in raw_rows
    ]
    return [{"listing_id": file["file_id"], **row} for row in rows], len(records)


@parametrize_markets("sample", "no_listings")
def test_ingestion_matches_python_csv_reader(spark, market):
    files = market.sql("FROM listing_files")
    parsed_by_file_id = {file["file_id"]: read_with_csv_module(file) for file in files}
    listings_df = make_listings_df(
        spark, [row for rows, _ in parsed_by_file_id.values() for row in rows]
    )
    expected = collect_rows(listings_df.withColumnRenamed("listing_id", "file_id"))
    assert_same_rows(market.run("ingest_listing_files"), expected)
    audits = market.run("audit_listing_files")
    assert sorted(audit["file_id"] for audit in audits) == sorted(parsed_by_file_id)
    for audit in audits:
        assert audit["n_clean"] == sum(
            row["file_id"] == audit["file_id"] for row in expected
        )
        assert audit["n_records"] == parsed_by_file_id[audit["file_id"]][1]
        assert audit["n_records"] == audit["n_clean"] + audit["n_dropped"]


@pytest.mark.parametrize("large_file_bytes", [10**6, 100])
def test_audit_reports_status_and_counts_per_file(spark, large_file_bytes):
    expected_by_content = {
        None: ("empty", 11, 0, 0),
        "": ("empty", 11, 0, 0),
        "\N{BYTE ORDER MARK} \t\r\n\n": ("empty", 11, 0, 0),
        HEADER: ("ok", 0, 0, 0),
        f"\N{BYTE ORDER MARK}\n \n{HEADER}\rA,{FIELDS_AFTER_TITLE}\r\n\t\nB,{FIELDS_AFTER_TITLE}": (
            "ok",
            0,
            2,
            2,
        ),
        f"{HEADER}\n{HEADER}\nshort\nA,{FIELDS_AFTER_TITLE},surplus\n,{FIELDS_AFTER_TITLE}": (
            "ok",
            0,
            4,
            1,
        ),
        f'x,x,"nom"{HEADER[3:]}\n1,2,A,{FIELDS_AFTER_TITLE}': ("ok", 0, 1, 1),
        f"{HEADER},nom\nA,{FIELDS_AFTER_TITLE},B": ("bad_header", 0, 1, 0),
        f" {HEADER}\nA,{FIELDS_AFTER_TITLE}": ("bad_header", 1, 1, 0),
        f"A,{FIELDS_AFTER_TITLE}": ("bad_header", 11, 0, 0),
    }
    records_df = parse_deliveries(
        make_files_df(spark, *expected_by_content), large_file_bytes
    )
    audits = sorted(audit_deliveries(records_df).collect())
    assert [row[2:6] for row in audits] == list(expected_by_content.values())


def test_unquotes_fields_and_isolates_record_with_unclosed_quote(spark):
    expected_titles = {
        '"a, ""b"""': 'a, "b"',
        '"c\\"': "c\\",
        " d ": " d ",
        'e"f': 'e"f',
        '""""': '"',
        '""': None,
        '"' + 'g""' * 20_000 + '"': 'g"' * 20_000,
    }
    content = "\n".join(
        [
            HEADER,
            '"never closed',
            *(f"{title},{FIELDS_AFTER_TITLE}" for title in expected_titles),
        ]
    )
    records_df = parse_deliveries(make_files_df(spark, content)).filter(
        "city = 'Rabat'"
    )
    assert [row.title for row in records_df.collect()] == list(expected_titles.values())


def test_file_readers_map_columns_by_header_name(spark, tmp_path):
    header, record = (
        ",".join(reversed(line.split(","))) for line in (HEADER, FIELDS_AFTER_TITLE)
    )
    content = f'{header},page\n{record}," a\\""b"" ",7\n'
    (tmp_path / "dump.csv").write_text(content, encoding="utf-8")
    expected = [(' a\\"b" ', *FIELDS_AFTER_TITLE.split(","))]
    dump_df = read_listings_csv(spark, tmp_path)
    deliveries_df = parse_deliveries(read_deliveries(spark, tmp_path))
    for records_df in (dump_df, deliveries_df):
        assert records_df.select(*LISTING_FIELDS).collect() == expected
    assert dump_df.first().listing_id is not None
    assert deliveries_df.first().file_name == "dump.csv"


def test_rejects_dump_missing_required_column(spark, tmp_path):
    (tmp_path / "dump.csv").write_text(
        HEADER.replace("prix", "tarif"), encoding="utf-8"
    )
    with pytest.raises(ValueError, match="prix"):
        read_listings_csv(spark, tmp_path)
