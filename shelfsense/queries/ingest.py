"""Queries for parsing raw API pages and CSV exports and cleaning raw records."""

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators import cleaning, fetches
from shelfsense.plans import ingest
from shelfsense.queries.common import KNOWN_ACTIONS, create_temp_table
from shelfsense.sources import api_pages
from shelfsense.sources.tables import read_table


def page_elements_sql(pages_table: str, json_path: str) -> str:
    """Build SQL that explodes the array at `json_path` for pages with status 200 and valid JSON."""
    return f"""
    SELECT page_id, unnest(elements) AS element,
        (generate_subscripts(elements, 1) - 1)::INT AS record_position
    FROM (SELECT page_id, json_extract(CASE WHEN json_valid(body) THEN body END, '{json_path}[*]') AS elements
          FROM {pages_table} WHERE status_code = 200)"""


def tokenise_records_sql(records_sql: str) -> str:
    """Build SQL that adds the parsed payload (`doc`), product `tokens` and valid product `ids` to raw records."""
    return rf"""
    SELECT *, [split_part(trim(token, ' '), '.', 1)::BIGINT FOR token IN tokens
               IF regexp_full_match(token, ' *[0-9]{{1,15}}(\.0)? *')] AS ids
    FROM (
        SELECT *, CASE
            WHEN user_uid IS NULL THEN []
            WHEN action IN ('purchase', 'initiate_checkout', 'add_to_wishlist')
                AND json_type(doc, '$.content_ids') NOT IN ('ARRAY', 'OBJECT')
                THEN string_split(doc ->> '$.content_ids', ',')
            WHEN action = 'add_to_cart' OR action = 'content_view' AND json_type(doc, '$.referrer') <> 'NULL'
                THEN [doc ->> '$.id']
            ELSE [] END AS tokens
        FROM (SELECT *, CASE WHEN json_valid(info) THEN info END::JSON AS doc FROM ({records_sql})))"""


def clean_records_sql(records_sql: str) -> str:
    """Build SQL that explodes raw records into one interaction per valid product ID."""
    return f"""
    SELECT * EXCLUDE (info, doc, tokens, ids), unnest(ids) AS product_id,
        (generate_subscripts(ids, 1) - 1)::INT AS product_position
    FROM ({tokenise_records_sql(records_sql)})"""


def _json_integer_sql(field: str) -> str:
    return f"""CASE WHEN json_type(element, '$.{field}') IN ('BIGINT', 'UBIGINT')
        OR json_type(element, '$.{field}') = 'VARCHAR' AND regexp_full_match(element ->> '$.{field}', '[0-9]+')
        THEN try_cast(element ->> '$.{field}' AS BIGINT) END"""


def read_activity_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from raw event API pages, quarantining unreadable pages."""
    pages_df = read_table(spark, data_dir, "activity_pages")
    return api_pages.extract_activity_records(
        ingest.ingest_pages(
            pages_df, create_temp_table(spark, "rejected_activity_pages")
        ).parsed
    )


READ_ACTIVITY_PAGES_SQL = f"""
    SELECT * FROM (
        SELECT page_id, record_position, {_json_integer_sql("id")} AS id, element ->> '$.action' AS action,
            element ->> '$.user_uid' AS user_uid,
            CASE WHEN json_type(element, '$.info') = 'OBJECT' THEN element ->> '$.info' END AS info,
            {_json_integer_sql("created")} AS created
        FROM ({page_elements_sql("activity_pages", "$.data.activities")}))
    WHERE id IS NOT NULL AND created IS NOT NULL"""


def fetch_completeness_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report whether each paginated event or product fetch completed with no missing pages."""
    page_dfs = (
        read_table(spark, data_dir, name)
        for name in ("activity_pages", "product_pages")
    )
    return fetches.audit_fetches(*page_dfs, strict)


FETCH_COMPLETENESS_AUDIT_SQL = """
    WITH landed AS (
        SELECT *, coalesce(status_code = 200 AND json_valid(body), false) AS is_good,
            coalesce(json_array_length(CASE WHEN is_good THEN body END, '$.data.' || source), 0) AS records,
            is_good AND records = 0 AS closes
        FROM (SELECT 'activities' AS source, * FROM activity_pages
              UNION ALL BY NAME SELECT 'products' AS source, * FROM product_pages)),
    numbered AS (
        SELECT *, sum(closes::INT) OVER (PARTITION BY source, event_type ORDER BY page_id) - closes::INT AS number
        FROM landed)
    SELECT source, event_type, min(page_id) AS first_page_id, max(page_id) AS last_page_id, count(*) AS pages,
        count(*) FILTER (NOT is_good) AS failed_pages, sum(records)::BIGINT AS records,
        count(DISTINCT page_offset) - count(DISTINCT page_offset) FILTER (is_good) AS lost_offsets,
        bool_or(closes) AS closed, closed AND lost_offsets = 0 AS complete
    FROM numbered GROUP BY source, event_type, number"""


def read_interactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the interaction CSV export into typed rows, quarantining malformed lines."""
    lines_df = read_table(spark, data_dir, "interaction_lines")
    return ingest.read_interaction_export(
        lines_df, create_temp_table(spark, "rejected_lines")
    )


_CSV_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
READ_INTERACTIONS_CSV_SQL = rf"""
    SELECT line_id, f[1]::BIGINT AS id, f[2] AS action, f[3] AS user_uid, f[4]::BIGINT AS created,
        try_cast(split_part(f[5], '.', 1) AS BIGINT) AS product_id
    FROM (
        SELECT line_id, [CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN [parts.a, parts.b, parts.c, parts.d, parts.e]] AS f
        FROM (SELECT line_id, regexp_extract(line, '^{",".join([_CSV_FIELD] * 5)}$',
                ['a', 'b', 'c', 'd', 'e']) AS parts FROM interaction_lines))
    WHERE regexp_full_match(f[1], '[0-9]{{1,18}}') AND f[2] <> '' AND f[3] <> ''
        AND regexp_full_match(f[4], '[0-9]{{1,10}}') AND regexp_full_match(f[5], '([0-9]{{1,15}}(\.0)?)?')"""


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per product in each raw tracker record, quarantining malformed tokens."""
    return ingest.clean_activities(
        read_table(spark, data_dir, "activities"),
        create_temp_table(spark, "malformed_tokens"),
    )


CLEAN_INTERACTIONS_SQL = clean_records_sql("FROM activities")


def cleaning_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by action and cleaning outcome (kept, or the rejection reason)."""
    return cleaning.summarize_outcomes(
        cleaning.validate_activities(read_table(spark, data_dir, "activities"))
    )


CLEANING_OUTCOMES_SQL = f"""
    SELECT action,
        CASE WHEN coalesce(len(json_keys(doc)), 0) = 0 THEN 'bad_info'
            WHEN user_uid IS NULL THEN 'no_user'
            WHEN action NOT IN {KNOWN_ACTIONS} THEN 'other_action'
            WHEN action = 'content_view' AND coalesce(json_type(doc, '$.referrer'), 'NULL') = 'NULL'
                THEN 'no_referrer'
            WHEN coalesce(len(ids), 0) = 0 THEN 'no_product' ELSE 'kept' END AS outcome,
        count(*) AS records, coalesce(sum(len(ids)), 0)::BIGINT AS interactions
    FROM ({tokenise_records_sql("FROM activities")}) GROUP BY ALL"""


def malformed_product_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each malformed product ID token in the tracker records."""
    return cleaning.malformed_tokens(
        cleaning.validate_activities(read_table(spark, data_dir, "activities"))
    )


MALFORMED_PRODUCT_TOKENS_SQL = rf"""
    SELECT trim(raw, ' ') AS token, count(*) AS occurrences
    FROM (SELECT unnest(tokens) AS raw FROM ({tokenise_records_sql("FROM activities")}))
    WHERE NOT regexp_full_match(raw, ' *([0-9]{{1,15}}(\.0)?|nan|) *') GROUP BY ALL"""
