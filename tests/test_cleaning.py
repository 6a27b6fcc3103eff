"""Record-level tests for the cleaning rules."""

import logging

import pytest

from shelfsense.operators import cleaning
from shelfsense.plans import ingest
from shelfsense.sources import schemas
from shelfsense.sources.versioned import VersionedTable
from tests.samples import NOW, table, tuples

# Synthetic payloads, many deliberately malformed: action, user, info, expected outcome, expected products.
CASES = [
    ("purchase", "u", '{"content_ids": ",1,,2,"}', "kept", [1, 2]),
    (
        "purchase",
        "u",
        '{"content_ids": "nan, 7 ,gift,7,8.0,9.5,-3"}',
        "kept",
        [7, 7, 8],
    ),
    ("initiate_checkout", "u", '{"content_ids": 5000012717.0}', "kept", [5000012717]),
    ("add_to_wishlist", "", '{\n "content_ids": 4\n}', "kept", [4]),
    ("purchase", "u", '{"content_ids": "[1,2,3]"}', "kept", [2]),
    ("purchase", "u", '{"content_ids": [1, 2, 3]}', "no_product", []),
    (
        "purchase",
        "u",
        '{"content_ids": "1234567890123456,5\\n,\\u0661"}',
        "no_product",
        [],
    ),
    ("purchase", "u", '{"id": 3}', "no_product", []),
    ("add_to_cart", "u", '{"id": " 12.0", "item": {"id": 9}}', "kept", [12]),
    ("add_to_cart", "u", '{"id": 1, "id": 2}', "kept", [2]),
    ("add_to_cart", "u", '{"item": {"id": 9}}', "no_product", []),
    ("add_to_cart", "u", '{"id": "1,2"}', "no_product", []),
    ("add_to_cart", "u", '{"ID": 1}', "no_product", []),
    ("add_to_cart", "u", '{"id": null}', "no_product", []),
    ("content_view", "u", '{"id": 1, "referrer": ""}', "kept", [1]),
    ("content_view", "u", '{"id": 1, "referrer": null}', "no_referrer", []),
    ("content_view", "u", '{"id": 1}', "no_referrer", []),
    ("Purchase", "u", '{"content_ids": "1"}', "other_action", []),
    ("search", None, '{"id": 1}', "no_user", []),
    *[
        ("add_to_cart", None, info, "bad_info", [])
        for info in (
            None,
            "",
            "{}",
            "[]",
            '[{"id": 1}]',
            '"{\\"id\\": 1}"',
            '{"id": 1',
            '{"id": 1} x',
            "{'id': 1}",
        )
    ],
    *[
        ("add_to_cart", "u", '{"id": 1}' + suffix, "bad_info", [])
        for suffix in (
            "}",
            ',"x":2',
            "}] junk",
            ',"value":{"id":2}',
            "]",
            ",2",
            ',"x"] junk',
        )
    ],
    *[
        ("add_to_cart", "u", f'{{"id": {raw_id}}}', "kept", [product])
        for raw_id, product in (("1e2", 100), ("1e8", 10**8), ("-0", 0), ("2.000", 2))
    ],
]


@pytest.fixture
def activities(spark):
    rows = [
        (event_id, action, user, info, NOW)
        for event_id, (action, user, info, _, _) in enumerate(CASES)
    ]
    return table(spark, rows, schemas.ACTIVITIES)


def test_each_record_yields_its_valid_tokens_in_order(activities):
    expected = [
        (event_id, position, product)
        for event_id, case in enumerate(CASES)
        for position, product in enumerate(case[4])
    ]
    assert (
        tuples(cleaning.clean(activities), "id", "product_position", "product_id")
        == expected
    )


def test_outcome_reports_first_failed_validation_rule(activities):
    expected = {}
    for action, _, _, outcome, products in CASES:
        record_count, row_count = expected.get((action, outcome), (0, 0))
        expected[action, outcome] = (record_count + 1, row_count + len(products))
    assert tuples(
        cleaning.summarize_outcomes(cleaning.validate_activities(activities))
    ) == sorted(k + v for k, v in expected.items())


def test_malformed_tokens_are_reported_but_placeholders_are_not(
    spark, activities, tmp_path, caplog
):
    rejects = VersionedTable(spark, str(tmp_path))
    malformed_df = table(
        spark,
        [(0, "purchase", "u", '{"content_ids": "gift,a,b,c"}', NOW)],
        schemas.ACTIVITIES,
    )
    with caplog.at_level(logging.WARNING):
        ingest.clean_activities(activities.union(malformed_df), rejects)
    tokens_seen_once = [
        "9.5",
        "-3",
        "[1",
        "3]",
        "1234567890123456",
        "5\n",
        "١",
        "1,2",
        "a",
        "b",
        "c",
    ]
    assert dict(tuples(rejects.read())) == {"gift": 2} | dict.fromkeys(
        tokens_seen_once, 1
    )
    assert "13 malformed product tokens, mostly 'gift'" in caplog.text
    assert (
        ingest.clean_activities(malformed_df.limit(0), rejects).isEmpty()
        and rejects.read().isEmpty()
    )


def test_payload_is_parsed_once(spark, data_dir, capsys):
    cleaning.clean(spark.read.parquet(f"{data_dir}/activities.parquet")).explain()
    assert capsys.readouterr().out.count("parseJson") == 1
