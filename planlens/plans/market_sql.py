"""SQL statements of the market, data-quality, design and storage results (DuckDB dialect).

Written independently of the DataFrame code so the two check each other in
the tests.  Each constant is named for what it computes.
"""

from .ranking_sql import CURATED_TABLES_CTE

_WITH = "WITH " + CURATED_TABLES_CTE
_SEG = "contract_id || chr(1) || plan_id || chr(1) || segment_id"

PLAN_ROW_RULES = """contract_id IS DISTINCT FROM 'contract_id'
    AND contract_id <> '' AND plan_id <> '' AND segment_id <> ''
    AND plan_name <> '' AND county_fips_code <> ''"""

GEOGRAPHY_ROW_RULES = """state_code IS DISTINCT FROM 'StateCode' AND county_name <> ''
    AND fips_code <> ''"""

CURATED_ROW_COUNTS_SQL = _WITH + """
SELECT 'plan_county' AS dataset, count(*) AS row_count FROM plans
UNION ALL SELECT 'plan_service', count(*) FROM services
UNION ALL SELECT 'county_name', count(*) FROM county_names
UNION ALL SELECT 'star_rating', count(*) FROM ratings
"""

REGISTERED_TABLE_COUNTS_SQL = _WITH + """
SELECT 'plan_county' AS table_name, count(*) AS row_count FROM plans
UNION ALL SELECT 'plan_service', count(*) FROM services
UNION ALL SELECT 'county_name', count(*) FROM county_names
UNION ALL SELECT 'star_rating', count(*) FROM ratings
"""

COUNTY_PLAN_COUNTS_SQL = _WITH + f"""
SELECT p.county_fips, n.county_name, p.plans, p.orgs
FROM (SELECT county_fips, count(DISTINCT {_SEG}) AS plans, count(DISTINCT org_name) AS orgs
      FROM plans GROUP BY county_fips) p
LEFT JOIN (SELECT county_fips, min(county_name) AS county_name FROM county_names
           GROUP BY county_fips) n USING (county_fips)
"""

ORG_MARKET_FOOTPRINT_SQL = _WITH + f"""
SELECT org_name, count(DISTINCT county_fips) AS counties, count(DISTINCT contract_id) AS contracts,
       count(DISTINCT {_SEG}) AS plans, count(*) AS rows
FROM plans GROUP BY org_name
"""

COUNTY_COMPETITION_INDEX_SQL = _WITH + """,
per_org AS (
  SELECT county_fips, org_name, count(*) AS n
  FROM (SELECT DISTINCT county_fips, org_name, contract_id, plan_id, segment_id FROM plans)
  GROUP BY ALL
)
SELECT county_fips, CAST(sum(n) AS BIGINT) AS plans, count(*) AS orgs,
       CAST(sum(n * n) AS DOUBLE) / (sum(n) * sum(n)) AS hhi,
       first(org_name ORDER BY n DESC, org_name ASC NULLS LAST) AS top_org
FROM per_org GROUP BY county_fips
"""

PLAN_TYPE_MIX_SQL = _WITH + f"""
SELECT county_fips, plan_type, count(DISTINCT {_SEG}) AS plans FROM plans GROUP BY ALL
"""

SPECIAL_NEEDS_PLANS_BY_COUNTY_SQL = f"""
SELECT DISTINCT county_fips_code AS county_fips, contract_id, plan_id, segment_id, plan_name,
       snp_desc
FROM raw_plan_county
WHERE {PLAN_ROW_RULES} AND snp_id = '1'
"""

STATE_PLAN_SUMMARY_SQL = _WITH + f""",
states AS (SELECT DISTINCT state_code, fips_code AS county_fips FROM raw_geography
           WHERE {GEOGRAPHY_ROW_RULES})
SELECT s.state_code, count(DISTINCT p.county_fips) AS counties,
       count(DISTINCT p.{_SEG.replace(' || chr(1) || ', ' || chr(1) || p.')}) AS plans,
       count(DISTINCT p.org_name) AS orgs
FROM plans p JOIN states s USING (county_fips)
GROUP BY s.state_code
"""

PLANS_PER_STATE_SQL = _WITH + f""",
states AS (SELECT DISTINCT state_code, fips_code AS county_fips FROM raw_geography
           WHERE {GEOGRAPHY_ROW_RULES})
SELECT s.state_code,
       count(DISTINCT p.{_SEG.replace(' || chr(1) || ', ' || chr(1) || p.')}) AS plans
FROM plans p JOIN states s USING (county_fips)
GROUP BY s.state_code
"""

COUNTY_NAME_LOOKUP_SQL = _WITH + """
SELECT county_fips, first(county_name ORDER BY n DESC, county_name ASC) AS county_name,
       CAST(sum(n) AS BIGINT) AS zips
FROM (SELECT county_fips, county_name, count(*) AS n FROM county_names GROUP BY ALL)
GROUP BY county_fips
"""

COUNTIES_WITHOUT_PLANS_SQL = _WITH + """
SELECT county_fips, min(county_name) AS county_name FROM county_names
WHERE county_fips NOT IN (SELECT county_fips FROM plans)
GROUP BY county_fips
"""

ORPHAN_BENEFIT_ROWS_SQL = _WITH + """
SELECT s.* FROM services s
WHERE NOT EXISTS (SELECT 1 FROM plans p
                  WHERE p.contract_id = s.contract_id AND p.plan_id = s.plan_id)
"""

PLANS_MISSING_CATEGORY_SQL = _WITH + """
SELECT contract_id, plan_id, segment_id, count(DISTINCT county_fips) AS counties
FROM plans p
WHERE NOT EXISTS (SELECT 1 FROM services s
                  WHERE s.contract_id = p.contract_id AND s.plan_id = p.plan_id
                    AND s.segment_id = p.segment_id AND s.category_code = '5')
GROUP BY ALL
"""

PRICE_PARSE_PROFILE_SQL = _WITH + """
SELECT category_code, count(*) AS rows,
       count(*) FILTER (WHERE copay = 0) AS zero_copay,
       count(*) FILTER (WHERE copay > 0) AS positive_copay,
       count(*) FILTER (WHERE copay IS NULL) AS null_copay,
       max(copay) AS max_copay
FROM priced GROUP BY category_code
"""

PLAN_BENEFIT_MATRIX_SQL = _WITH + """
SELECT contract_id, plan_id, segment_id,
       max(copay) FILTER (WHERE category_code = '1') AS copay_1,
       max(copay) FILTER (WHERE category_code = '5') AS copay_5,
       max(copay) FILTER (WHERE category_code = '8') AS copay_8,
       max(copay) FILTER (WHERE category_code = '10') AS copay_10,
       max(copay) FILTER (WHERE category_code = '16') AS copay_16
FROM priced GROUP BY ALL
"""

STAR_RATING_CHANGES_SQL = _WITH + """,
values_ AS (
  SELECT contract_id,
    max(CASE WHEN regexp_full_match(star_rating_current, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
             THEN CAST(star_rating_current AS DOUBLE) END) AS current,
    max(CASE WHEN regexp_full_match(star_rating_previous, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
             THEN CAST(star_rating_previous AS DOUBLE) END) AS previous
  FROM ratings GROUP BY contract_id
)
SELECT contract_id, current, previous, current - previous AS change
FROM values_ WHERE current <> previous
"""

ZIP_PLAN_LOOKUP_SQL = _WITH + f""",
geo AS (SELECT * FROM raw_geography WHERE {GEOGRAPHY_ROW_RULES}),
chosen AS (SELECT min(zip_code) AS z FROM geo WHERE zip_code IS NOT NULL),
counties AS (SELECT DISTINCT fips_code AS county_fips FROM geo, chosen WHERE geo.zip_code = chosen.z),
prem AS (SELECT contract_id, plan_id, max(prem) AS prem FROM premium_rows GROUP BY ALL)
SELECT p.county_fips, p.org_name, p.plan_name, max(r.prem) AS prem
FROM plans p LEFT JOIN prem r USING (contract_id, plan_id)
WHERE p.county_fips IN (SELECT county_fips FROM counties)
GROUP BY ALL
"""

_PLAN_REASON = """CASE
    WHEN contract_id IS NOT DISTINCT FROM 'contract_id' THEN 'header'
    WHEN coalesce(contract_id, '') = '' THEN 'empty:contract_id'
    WHEN coalesce(plan_id, '') = '' THEN 'empty:plan_id'
    WHEN coalesce(segment_id, '') = '' THEN 'empty:segment_id'
    WHEN coalesce(plan_name, '') = '' THEN 'empty:plan_name'
    WHEN coalesce(county_fips_code, '') = '' THEN 'empty:county_fips_code' END"""

_BENEFIT_REASON = """CASE
    WHEN language IS DISTINCT FROM 'English' THEN 'language'
    WHEN contract_id IS NOT DISTINCT FROM 'Contract_ID' THEN 'header'
    WHEN coalesce(contract_id, '') = '' THEN 'empty:contract_id'
    WHEN coalesce(plan_id, '') = '' THEN 'empty:plan_id'
    WHEN coalesce(segment_id, '') = '' THEN 'empty:segment_id' END"""

_GEOGRAPHY_REASON = """CASE
    WHEN state_code IS NOT DISTINCT FROM 'StateCode' THEN 'header'
    WHEN coalesce(county_name, '') = '' THEN 'empty:county_name'
    WHEN coalesce(fips_code, '') = '' THEN 'empty:fips_code' END"""

_STAR_REASON = """CASE
    WHEN lang_dscrptn IS DISTINCT FROM 'English' THEN 'language'
    WHEN contract_id IS NOT DISTINCT FROM 'Contract_ID' THEN 'header'
    WHEN coalesce(contract_id, '') = '' THEN 'empty:contract_id' END"""


def _rejected(feed: str, reason: str) -> str:
    return (f"SELECT * FROM (SELECT '{feed}' AS feed, {reason} AS reason, "
            f"json_merge_patch('{{}}', to_json(r)) AS row_json FROM {feed} r) "
            f"WHERE reason IS NOT NULL")


QUARANTINE_REASON_SQL = " UNION ALL ".join([
    _rejected("raw_plan_county", _PLAN_REASON),
    _rejected("raw_benefit", _BENEFIT_REASON),
    _rejected("raw_geography", _GEOGRAPHY_REASON),
    _rejected("raw_star_summary", _STAR_REASON),
])


def _duplicates(table: str) -> str:
    return (f"SELECT '{table}' AS feed, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, "
            f"CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, max(n) AS most_copies "
            f"FROM (SELECT t.*, count(*) AS n FROM {table} t GROUP BY ALL)")


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    _duplicates(t) for t in
    ["raw_plan_county", "raw_benefit", "raw_geography", "raw_star_summary", "tweets"])

INSURER_FAMILY_COMPONENTS_SQL = f"""
WITH RECURSIVE valid AS (
  SELECT contract_id, org_name, legal_entity_name FROM raw_plan_county WHERE {PLAN_ROW_RULES}
),
links AS (
  SELECT DISTINCT contract_id, 'org:' || org_name AS via FROM valid WHERE org_name <> ''
  UNION
  SELECT DISTINCT contract_id, 'entity:' || legal_entity_name FROM valid
  WHERE legal_entity_name <> ''
),
adjacent AS (
  SELECT DISTINCT a.contract_id AS src, b.contract_id AS dst FROM links a JOIN links b USING (via)
),
reach(src, dst) AS (
  SELECT DISTINCT contract_id, contract_id FROM valid
  UNION
  SELECT r.src, a.dst FROM reach r JOIN adjacent a ON r.dst = a.src
)
SELECT src AS contract_id, min(dst) AS family_id, count(*) AS family_size
FROM reach GROUP BY src
"""

IDENTICAL_BENEFIT_DESIGNS_SQL = _WITH + """,
elements AS (
  SELECT DISTINCT contract_id, plan_id, segment_id,
         to_json({'category_code': category_code, 'benefit': benefit}) AS e
  FROM services
),
designs AS (
  SELECT contract_id, plan_id, segment_id, list(e ORDER BY e) AS d FROM elements GROUP BY ALL
),
groups AS (
  SELECT d, min(contract_id || '|' || plan_id || '|' || segment_id) AS design_id,
         count(*) AS group_size
  FROM designs GROUP BY d HAVING count(*) > 1
)
SELECT contract_id, plan_id, segment_id, design_id, group_size FROM designs JOIN groups USING (d)
"""

JOIN_KEY_SKEW_SQL = _WITH + """,
pairs AS (
  SELECT p.contract_id, p.plan_id, p.plan_rows, s.benefit_rows,
         p.plan_rows * s.benefit_rows AS pairs
  FROM (SELECT contract_id, plan_id, count(*) AS plan_rows FROM plans GROUP BY ALL) p
  JOIN (SELECT contract_id, plan_id, count(*) AS benefit_rows FROM services GROUP BY ALL) s
    USING (contract_id, plan_id)
)
SELECT contract_id, plan_id, plan_rows, benefit_rows, pairs,
       pairs / (SELECT sum(pairs) FROM pairs) AS share
FROM pairs
ORDER BY pairs DESC, contract_id ASC, plan_id ASC
LIMIT 20
"""
