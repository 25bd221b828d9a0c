"""DuckDB SQL stating what some reports return, used to test the Spark plans.

Each statement runs over the survey tables registered as DuckDB views under
their table names. The statements restate the rules on their own (no code is
shared with the Spark jobs); `tests/test_oracles.py` compares the two.
"""

from __future__ import annotations

WS = "' ' || chr(9) || chr(13) || chr(10)"

# Month names to numbers, longest names first, for the date-text reader below.
MONTH_PATTERNS = (
    ("january|jan", 1), ("february|feb", 2), ("march|mar", 3), ("april|apr", 4), ("may", 5),
    ("june|jun", 6), ("july|jul", 7), ("august|aug", 8), ("september|sept|sep", 9),
    ("october|oct", 10), ("november|nov", 11), ("december|dec", 12),
)

LOG_COLUMNS = (
    "submission_id", "submission_group_id", "submitted_at", "transaction_date", "name", "email",
    "age_group", "sex", "region", "client_type", "seq_office", "office_code", "office_name",
    "office_display_name", "service_type", "seq_services", "service_name", "selected_services_all",
    "cc1", "cc2", "cc3", "sqd_0", "sqd_1", "sqd_2", "sqd_3", "sqd_4", "sqd_5", "sqd_6", "sqd_7",
    "sqd_8", "remarks",
)
LEGACY = {"office_code": "office", "service_type": "type", "service_name": "services"}


def _blank_null(c: str) -> str:
    return f"CASE WHEN trim({c}, {WS}) = '' OR {c} = 'NA' THEN NULL ELSE {c} END"


def _year_part(x: str) -> str:
    return (
        f"CASE length({x}) WHEN 4 THEN try_cast({x} AS INTEGER) "
        f"WHEN 2 THEN CASE WHEN try_cast({x} AS INTEGER) <= 68 THEN 2000 + try_cast({x} AS INTEGER) "
        f"ELSE 1900 + try_cast({x} AS INTEGER) END END"
    )


def _date_year(y: str, m: str, d: str) -> str:
    """Year when (y, m, d) texts form a real date, via DuckDB's own date cast."""
    yy = _year_part(y)
    ok = f"length({m}) BETWEEN 1 AND 2 AND length({d}) BETWEEN 1 AND 2"
    date = f"try_cast(printf('%04d-%02d-%02d', {yy}, try_cast({m} AS INTEGER), try_cast({d} AS INTEGER)) AS DATE)"
    return f"CASE WHEN {ok} AND {yy} IS NOT NULL AND {date} IS NOT NULL THEN {yy} END"


def _numeric(t: str) -> str:
    out = t
    for names, number in MONTH_PATTERNS:
        out = f"regexp_replace({out}, '\\b({names})\\b', '{number}', 'gi')"
    return out


YEAR_CTE = f"""
dated AS (
  SELECT *, regexp_extract_all({_numeric('_t')}, '[0-9]+') AS _f FROM (
    SELECT *, nullif(trim(transaction_date, {WS}), '') AS _t FROM logs
  )
),
years AS (
  SELECT *, CASE WHEN _y BETWEEN 1900 AND 2100 THEN _y END AS dashboard_year FROM (
    SELECT *, coalesce(
      CASE WHEN len(_f) = 3 THEN coalesce(
        {_date_year('_f[3]', '_f[1]', '_f[2]')}, {_date_year('_f[1]', '_f[2]', '_f[3]')}, {_date_year('_f[3]', '_f[2]', '_f[1]')}) END,
      CASE WHEN len(_f) = 1 AND length(_f[1]) = 8 THEN coalesce(
        {_date_year('substr(_f[1], 5, 4)', 'substr(_f[1], 1, 2)', 'substr(_f[1], 3, 2)')},
        {_date_year('substr(_f[1], 1, 4)', 'substr(_f[1], 5, 2)', 'substr(_f[1], 7, 2)')},
        {_date_year('substr(_f[1], 5, 4)', 'substr(_f[1], 3, 2)', 'substr(_f[1], 1, 2)')}) END,
      CASE WHEN len(_f) = 1 AND length(_f[1]) = 6 THEN coalesce(
        {_date_year('substr(_f[1], 5, 2)', 'substr(_f[1], 1, 2)', 'substr(_f[1], 3, 2)')},
        {_date_year('substr(_f[1], 1, 2)', 'substr(_f[1], 3, 2)', 'substr(_f[1], 5, 2)')},
        {_date_year('substr(_f[1], 5, 2)', 'substr(_f[1], 3, 2)', 'substr(_f[1], 1, 2)')}) END,
      try_cast(nullif(regexp_extract(_t, '(^|[^0-9])((19|20)[0-9]{{2}})($|[^0-9])', 2), '') AS INTEGER),
      {_year_part("nullif(regexp_extract(_t, '(^|[/.\\-])([0-9]{2})$', 2), '')")}
    ) AS _y FROM dated
  )
)"""


def _log_select(table: str, legacy: bool) -> str:
    cols = [f"{LEGACY[c] if legacy and c in LEGACY else c} AS {c}" for c in LOG_COLUMNS]
    return f"SELECT row_seq, {', '.join(cols)} FROM {table}"


CONFORMED = f"""
WITH raw AS ({_log_select('survey_responses', False)} UNION ALL {_log_select('legacy_responses', True)}),
logs AS (
  SELECT row_seq, {', '.join(f'{_blank_null(c)} AS {c}' for c in LOG_COLUMNS)} FROM raw
),
{YEAR_CTE.strip()},
conformed AS (
  SELECT *, office_code AS office,
    coalesce(submission_group_id, submission_id, submitted_at, CAST(row_seq AS VARCHAR)) AS dashboard_response_id
  FROM (SELECT * EXCLUDE (office_name, office_display_name, _t, _f, _y),
          coalesce(office_name, office_code) AS office_name,
          coalesce(office_display_name, office_name, office_code) AS office_display_name FROM years)
),
keys AS (
  SELECT DISTINCT office_code AS k_office, trim(services, {WS}) AS k_service
  FROM service_catalog WHERE type IS NOT NULL AND office_code IS NOT NULL
),
flagged AS (
  SELECT c.*, EXISTS (SELECT 1 FROM keys WHERE k_office = c.office AND k_service = trim(c.service_name, {WS})) AS listed
  FROM conformed c
),
listed AS (SELECT * FROM flagged WHERE listed AND dashboard_year IS NOT NULL)
"""


def _pct(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN 0.0 ELSE round_even(100.0 * ({n}) / ({d}), 2) END"


def _cells(kind: str) -> str:
    items = [f"sqd_{j}" for j in range(9)]
    if kind == "fav":
        return " + ".join(f"CAST(coalesce({c} IN ('Strongly Agree', 'Agree'), false) AS INTEGER)" for c in items)
    return " + ".join(
        f"CAST(coalesce({c} IS NOT NULL AND trim({c}, {WS}) <> '' AND {c} <> 'Not applicable', false) AS INTEGER)"
        for c in items
    )


AWARE = "('1. I know what a CC is and I saw this office''s CC.', '2. I know what a CC is but I did not see this office''s CC.', '3. I learned of the CC only when I saw this office''s CC.')"

RESPONSE_COUNTS_SQL = CONFORMED + """
SELECT dashboard_year, office_display_name, service_type, service_name, count(*) AS response_count
FROM listed GROUP BY ALL
"""

COUNT_SUBMISSIONS_SQL = CONFORMED + """
SELECT dashboard_year, office, count(DISTINCT dashboard_response_id) AS submissions FROM listed GROUP BY ALL
"""

CHARTER_AWARENESS_SQL = CONFORMED + f"""
SELECT dashboard_year, office,
  {_pct(f"count(*) FILTER (WHERE cc1 IN {AWARE})", "count(DISTINCT dashboard_response_id)")} AS awareness
FROM listed GROUP BY ALL
"""

CHARTER_VISIBILITY_SQL = CONFORMED + f"""
SELECT dashboard_year, office,
  {_pct("count(*) FILTER (WHERE cc2 = '1. Easy to see')", f"count(*) FILTER (WHERE trim(cc2, {WS}) <> '')")} AS visibility
FROM listed GROUP BY ALL
"""

CHARTER_HELPFULNESS_SQL = CONFORMED + f"""
SELECT dashboard_year, office,
  {_pct("count(*) FILTER (WHERE cc3 = '1. Helped very much')", f"count(*) FILTER (WHERE trim(cc3, {WS}) <> '')")} AS helpfulness
FROM listed GROUP BY ALL
"""

OVERALL_SCORE_SQL = CONFORMED + f"""
SELECT dashboard_year, office, CAST(sum({_cells('fav')}) AS BIGINT) AS favourable,
  CAST(sum({_cells('scor')}) AS BIGINT) AS scorable,
  {_pct(f"sum({_cells('fav')})", f"sum({_cells('scor')})")} AS score
FROM listed GROUP BY ALL
"""

SERVICE_SCORES_SQL = CONFORMED + f"""
SELECT dashboard_year, office, office_display_name, service_type, service_name,
  CAST(sum({_cells('fav')}) AS BIGINT) AS favourable, CAST(sum({_cells('scor')}) AS BIGINT) AS scorable,
  CASE WHEN sum({_cells('scor')}) > 0 THEN {_pct(f"sum({_cells('fav')})", f"sum({_cells('scor')})")} END AS score
FROM listed GROUP BY ALL
"""

COUNT_OUTSTANDING_SQL = SERVICE_SCORES_SQL.replace(
    "SELECT dashboard_year, office, office_display_name, service_type, service_name,\n  CAST(sum(",
    "SELECT dashboard_year, office, count(*) FILTER (WHERE score >= 95) AS outstanding FROM (\n"
    "SELECT dashboard_year, office, office_display_name, service_type, service_name,\n  CAST(sum(",
    1,
) + ") GROUP BY ALL"

UNLISTED_SERVICES_SQL = CONFORMED + """
SELECT DISTINCT dashboard_year, office, office_display_name, service_name, service_type
FROM flagged WHERE NOT listed AND dashboard_year IS NOT NULL
"""

REPORTING_YEAR_SQL = CONFORMED.replace(
    "logs AS (\n  SELECT row_seq, ", "logs AS (\n  SELECT row_seq, transaction_date AS _raw_date, ", 1
).replace("SELECT DISTINCT", "SELECT DISTINCT", 1) + """
SELECT row_seq, _raw_date AS transaction_date, dashboard_year FROM years
"""

RESPONSE_IDS_SQL = CONFORMED + "SELECT row_seq, dashboard_response_id FROM conformed"

CLEAN_GRANTS_SQL = f"""
SELECT DISTINCT trim(username, {WS}) AS username, trim(office_code, {WS}) AS office_code FROM office_grants
WHERE trim(username, {WS}) <> '' AND trim(office_code, {WS}) <> ''
"""

LATEST_SETTINGS_SQL = f"""
WITH s AS (
  SELECT coalesce(office_name, '') AS office_name,
    CAST(trunc(try_cast(trim(dashboard_year, {WS}) AS DOUBLE)) AS INTEGER) AS dashboard_year,
    coalesce(service_type, '') AS service_type, coalesce(service_name, '') AS service_name,
    coalesce(csm_coverage, '') AS csm_coverage, try_cast(trim(total_transaction, {WS}) AS DOUBLE) AS total_transaction,
    coalesce(remarks, '') AS remarks, coalesce(saved_at, '') AS saved_at, row_number() OVER () AS pos
  FROM coverage_settings
)
SELECT office_name, dashboard_year, service_type, service_name, csm_coverage, total_transaction, remarks, saved_at
FROM s QUALIFY row_number() OVER (
  PARTITION BY office_name, dashboard_year, service_type, service_name
  ORDER BY try_strptime(saved_at, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, saved_at DESC, pos DESC) = 1
"""

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT row_seq, first_row_seq, '{t}' AS source FROM (
  SELECT row_seq, min(row_seq) OVER (PARTITION BY {', '.join(f'{c}' for c in cols)}) AS first_row_seq FROM {t}
) WHERE row_seq <> first_row_seq"""
    for t, cols in (
        ("survey_responses", LOG_COLUMNS),
        ("legacy_responses", tuple(LEGACY.get(c, c) for c in LOG_COLUMNS)),
    )
)

OFFICE_DIRECTORY_SQL = f"""
WITH c AS (SELECT *, row_number() OVER () AS pos FROM service_catalog WHERE trim(office_code, {WS}) <> ''),
f AS (SELECT office_code AS office, arg_min(
        coalesce(nullif(trim(office_display_name, {WS}), ''), nullif(trim(office_name, {WS}), ''), office_code), pos) AS raw_label
      FROM c GROUP BY office_code)
SELECT office, raw_label AS label, CAST(row_number() OVER (ORDER BY raw_label, office) AS INTEGER) AS ordinal FROM f
"""

RESPONDED_SERVICES_SQL = CONFORMED + f"""
SELECT dashboard_year, service_name,
  CAST(row_number() OVER (PARTITION BY dashboard_year ORDER BY service_name) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT dashboard_year, service_name FROM listed WHERE trim(service_name, {WS}) <> '')
"""

RATING_BANDS_SQL = f"""
SELECT dashboard_year, office, office_display_name, service_type, service_name, score,
  CASE WHEN score IS NULL THEN 'NA' WHEN score < 60 THEN 'Poor' WHEN score < 80 THEN 'Fair'
       WHEN score < 90 THEN 'Satisfactory' WHEN score < 95 THEN 'Very Satisfactory' ELSE 'Outstanding' END AS rating,
  CAST(CASE WHEN score IS NULL THEN 6 WHEN score < 60 THEN 5 WHEN score < 80 THEN 4
       WHEN score < 90 THEN 3 WHEN score < 95 THEN 2 ELSE 1 END AS INTEGER) AS rating_ordinal
FROM ({SERVICE_SCORES_SQL})
"""

READ_SETTINGS_SQL = f"""
SELECT coalesce(office_name, '') AS office_name,
  CAST(trunc(try_cast(trim(dashboard_year, {WS}) AS DOUBLE)) AS INTEGER) AS dashboard_year,
  coalesce(service_type, '') AS service_type, coalesce(service_name, '') AS service_name,
  coalesce(csm_coverage, '') AS csm_coverage, try_cast(trim(total_transaction, {WS}) AS DOUBLE) AS total_transaction,
  coalesce(remarks, '') AS remarks, coalesce(saved_at, '') AS saved_at
FROM coverage_settings
"""

MATCH_KEYS_SQL = f"""
WITH c AS (SELECT *, row_number() OVER () AS catalog_pos FROM service_catalog),
d AS (SELECT *, CASE WHEN trim(office_display_name, {WS}) = '' OR office_display_name IS NULL
                       OR length(trim(office_display_name, {WS})) < length(trim(office_name, {WS}))
                     THEN office_name ELSE office_display_name END AS display FROM c)
SELECT CAST(catalog_pos AS BIGINT) AS catalog_pos,
  regexp_replace(lower(trim(office_code, {WS})), '[^a-z0-9]+', '_', 'g') AS office_key,
  regexp_replace(lower(trim(office_name, {WS})), '[^a-z0-9]+', '_', 'g') AS name_key,
  regexp_replace(lower(trim(display, {WS})), '[^a-z0-9]+', '_', 'g') AS display_key
FROM d
"""

REJECT_INVALID_FORMS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (submission_key) * FROM survey_forms),
g AS (
  SELECT *,
    coalesce(list_contains(services, 'Other/s'), false) AS has_other,
    CASE WHEN coalesce(list_contains(services, 'Other/s'), false)
      THEN len(list_filter(services, lambda x: x <> 'Other/s'))
           + len(list_filter(list_transform(string_split_regex(coalesce(service_other, ''), '[;,]'),
                                            lambda x: trim(x, {WS})), lambda x: x <> ''))
      ELSE coalesce(len(services), 0) END AS n_final,
    coalesce(list_bool_or(list_transform(ratings, lambda r: coalesce(list_contains(r, ''), false))), false) AS empty_item,
    coalesce(starts_with(cc1, '4.'), false) AS unaware
  FROM f
)
SELECT submission_key, reason AS reject_reason FROM (
  SELECT submission_key, CASE
    WHEN cc1 IS NULL OR trim(cc1, {WS}) = '' THEN 'cc1'
    WHEN (cc2 IS NULL OR trim(cc2, {WS}) = '') AND NOT unaware THEN 'cc2'
    WHEN (cc3 IS NULL OR trim(cc3, {WS}) = '') AND NOT unaware THEN 'cc3'
    WHEN transaction_date IS NULL THEN 'transaction_date'
    WHEN office IS NULL OR trim(office, {WS}) = '' THEN 'office'
    WHEN service_type IS NULL OR trim(service_type, {WS}) = '' THEN 'service_type'
    WHEN services IS NULL OR len(services) = 0 THEN 'services'
    WHEN has_other AND (service_other IS NULL OR trim(service_other, {WS}) = '') THEN 'service_other'
    WHEN n_final = 0 THEN 'no_service'
    WHEN empty_item THEN 'ratings'
  END AS reason FROM g
) WHERE reason IS NOT NULL
"""

ORACLE_SQL: dict[str, str] = {
    "response_counts": RESPONSE_COUNTS_SQL,
    "count_submissions": COUNT_SUBMISSIONS_SQL,
    "charter_awareness": CHARTER_AWARENESS_SQL,
    "charter_visibility": CHARTER_VISIBILITY_SQL,
    "charter_helpfulness": CHARTER_HELPFULNESS_SQL,
    "overall_score": OVERALL_SCORE_SQL,
    "service_scores": SERVICE_SCORES_SQL,
    "count_outstanding": COUNT_OUTSTANDING_SQL,
    "unlisted_services": UNLISTED_SERVICES_SQL,
    "reporting_year": REPORTING_YEAR_SQL,
    "response_ids": RESPONSE_IDS_SQL,
    "clean_grants": CLEAN_GRANTS_SQL,
    "latest_settings": LATEST_SETTINGS_SQL,
    "duplicate_response_rows": DUPLICATE_ROWS_SQL,
    "office_directory": OFFICE_DIRECTORY_SQL,
    "responded_services": RESPONDED_SERVICES_SQL,
    "rating_bands": RATING_BANDS_SQL,
    "read_settings": READ_SETTINGS_SQL,
    "match_keys": MATCH_KEYS_SQL,
    "reject_invalid_forms": REJECT_INVALID_FORMS_SQL,
}
