"""Tests for landed API pages and CSV files. The malformed inputs are synthetic."""

import json

import duckdb
import pytest

from shelfsense.errors import MissingInputError
from shelfsense.operators import catalog
from shelfsense.plans import export
from shelfsense.sources import api_pages, csv_files, schemas
from tests.samples import make_activity_page, make_product_page, record, table, tuples


def test_reads_only_successful_pages_with_valid_json(spark):
    valid_page = make_activity_page(1, [record(1, "u", {"id": 3})])
    pages = [
        valid_page,
        make_activity_page(2, valid_page[-1][:-3]),
        make_activity_page(3, valid_page[-1], status=500),
        make_activity_page(4, None),
        make_activity_page(5, "<html>Bad gateway</html>", status=502),
        make_activity_page(6, '{"data": null}'),
        make_activity_page(7, '{"data": []}'),
        make_activity_page(8, '{"data": {"activities": {"id": 1, "created": 1}}}'),
        make_activity_page(9, valid_page[-1] + "}]<html>"),
        make_activity_page(10, valid_page[-1] + "," + valid_page[-1]),
    ]
    pages = table(spark, pages, schemas.ACTIVITY_PAGES)
    assert tuples(api_pages.extract_activity_records(pages), "page_id", "id") == [
        (1, 1)
    ]
    assert tuples(api_pages.find_unreadable_pages(pages), "page_id", "reason") == [
        (2, "invalid_json"),
        (3, "failed_request"),
        (4, "invalid_json"),
        (5, "failed_request"),
        (9, "invalid_json"),
        (10, "invalid_json"),
    ]


def test_activity_records_keep_position_when_invalid_records_are_dropped(spark):
    info = {"id": 5000012717.0, "nested": [{"é": None}]}
    records = [
        record("6000000001", None, info, created="17"),
        record(2, "u", {}, created=None),
        record(3.0, "u", {}),
        record("-4", "u", {}),
        7,
        None,
        record(5, " u ", '{"id": 1}', created=-1),
        record(6, "", [1], created=0),
    ]
    rows = tuples(
        api_pages.extract_activity_records(
            table(spark, [make_activity_page(9, records)], schemas.ACTIVITY_PAGES)
        )
    )
    typed_fields = [(row[1], row[2], row[4], row[6]) for row in rows]
    assert typed_fields == [(0, 6000000001, None, 17), (6, 5, " u ", -1), (7, 6, "", 0)]
    assert [row[5] and json.loads(row[5]) for row in rows] == [info, None, None]


def test_duplicate_json_key_does_not_invalidate_page(spark):
    body = '{"data": {"activities": [{"id": 1, "created": 5, "info": {"id": 7, "id": 8}}, {"id": 2, "created": 6}]}}'
    pages_df = table(spark, [make_activity_page(1, body)], schemas.ACTIVITY_PAGES)
    assert tuples(api_pages.extract_activity_records(pages_df), "id", "info") == [
        (1, '{"id":8}'),
        (2, None),
    ]
    assert api_pages.find_unreadable_pages(pages_df).isEmpty()


def test_latest_product_record_overwrites_all_fields(spark):
    stocks = [12, 12.0, "12", "-3.0", "n/a", 12.5, " 12", 2**31, True]
    pages = [
        make_product_page(
            2,
            [
                {"id": 1, "stock": 5, "title": "first"},
                {"id": "1.0", "status": "Draft "},
                {"id": None},
            ],
        ),
        make_product_page(
            1,
            [
                {"id": 1, "stock": 9},
                *({"id": 10 + n, "stock": stock} for n, stock in enumerate(stocks)),
            ],
        ),
    ]
    rows = tuples(
        catalog.latest_products(
            api_pages.extract_product_records(
                table(spark, pages, schemas.PRODUCT_PAGES)
            )
        )
    )
    assert rows[0] == (1, None, "Draft ", None)
    assert [row[1] for row in rows[1:]] == [
        12,
        12,
        12,
        -3,
        None,
        None,
        None,
        None,
        None,
    ]


def test_json_numbers_are_validated_by_value_and_strings_by_format(spark):
    stocks = {
        "12.00": 12,
        "1e2": 100,
        "1E8": 10**8,
        "-0": 0,
        "1.25e1": None,
        "1e99": None,
        '"12.00"': None,
    }
    products_json = ", ".join(
        f'{{"id": {product_id}.000, "stock": {stock}}}'
        for product_id, stock in enumerate(stocks)
    )
    pages_df = table(
        spark,
        [make_product_page(1, f'{{"data": {{"products": [{products_json}]}}}}')],
        schemas.PRODUCT_PAGES,
    )
    assert tuples(api_pages.extract_product_records(pages_df), "id", "stock") == list(
        enumerate(stocks.values())
    )


def test_every_csv_line_is_either_accepted_or_rejected(spark):
    accepted = {
        "1,purchase,u,17,5000012717.0": (1, "purchase", "u", 17, 5000012717),
        '"2","a,b"," ""u"" ","017",""': (2, "a,b", ' "u" ', 17, None),
        "3,view ,\\u\\,17,": (3, "view ", "\\u\\", 17, None),
        "4, ,#,17,0": (4, " ", "#", 17, 0),
        '5,a"b,"' + '""' * 50_000 + '",17,"1"': (5, 'a"b', '"' * 50_000, 17, 1),
    }
    rejected = {
        "": "field_count",
        "id,action,user_uid,created,product_id": "bad_id",
        "1,a,u,17": "field_count",
        "1,a,u,17,5,": "field_count",
        " 1,a,u,17,5": "bad_id",
        '1,"",u,17,5': "bad_action",
        "1,a,,17,5": "bad_user_uid",
        "1,a,u,1706745600000,5": "bad_created",
        "1,a,u,17,nan": "bad_product_id",
        "1,a,u,17,12.5": "bad_product_id",
        "1,a,u,17,5 ": "bad_product_id",
        '"1" ,a,u,17,5': "bad_quoting",
        '1,a,u,17,"5" ': "bad_quoting",
        '1,a,u,17,"5': "bad_quoting",
        '1,"a"b,u,17,5': "bad_quoting",
        '1,"a,u",17,5': "field_count",
    }
    lines_df = table(
        spark, enumerate([*accepted, *rejected]), schemas.INTERACTION_LINES
    )
    assert [
        row[1:] for row in tuples(csv_files.select_valid_interactions(lines_df))
    ] == list(accepted.values())
    assert (
        dict(tuples(csv_files.rejected_lines(lines_df), "line", "reason")) == rejected
    )


def test_multiline_text_round_trips_through_export(spark, tmp_path):
    texts = [
        "a\nb\r\nc\rd",
        "\r\n",
        "\n",
        ' "quoted", ',
        "back\\slash\\",
        '\\"',
        '""',
        '"',
        "\ttab ",
        " ",
        "#note",
        "žuč 😀",
        "null",
        "﻿mark",
        "nul\x00",
        "id,text,price",
        "x" * 300_000,
        "",
        None,
    ]
    prices = [0.1 + 0.2, 1e-320, None, -0.0]
    rows = [
        (2**40 + n, "t", "d", text, "c", None, prices[n % 4])
        for n, text in enumerate(texts)
    ]
    exported_df = export.export_product_text(
        table(spark, rows, schemas.PRODUCT_DETAILS), str(tmp_path)
    )
    assert tuples(exported_df) == [(row[0], row[3] or None, row[6]) for row in rows]


def test_external_readers_see_only_latest_export(spark, tmp_path):
    for weight in (1.0, 2.0):
        export.export_pair_weights(
            table(spark, [(1, 2, weight)], schemas.PRODUCT_PAIRS), str(tmp_path)
        )
    assert duckdb.sql(
        f"FROM '{tmp_path}/*/*.csv' WHERE interaction_weight IS NOT NULL"
    ).shape == (1, 3)
    assert tuples(
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True)
    ) == [("1", "2", "2.0")]


def test_reads_csv_exports_from_external_systems(spark, tmp_path):
    (tmp_path / "lines.csv").write_bytes(
        b"id,action,user_uid,created,product_id\r\n1,purchase,u,17,5.0\r\n"
    )
    (tmp_path / "pairs.csv").write_bytes(b"a,b,weight\r\n1,5000000000,0.25\r\n")
    lines_df = csv_files.read_lines(spark, str(tmp_path / "lines.csv"))
    assert tuples(csv_files.select_valid_interactions(lines_df).drop("line_id")) == [
        (1, "purchase", "u", 17, 5)
    ]
    pairs_df = csv_files.read_export(
        spark, str(tmp_path / "pairs.csv"), schemas.PRODUCT_PAIRS
    )
    assert tuples(pairs_df) == [(1, 5000000000, 0.25)]
    with pytest.raises(MissingInputError):
        csv_files.read_lines(spark, str(tmp_path / "absent.csv"))
