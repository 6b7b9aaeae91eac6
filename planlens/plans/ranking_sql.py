"""SQL statements of the curation, price and plan-ranking results.

Plain SQL over the raw tables, written independently of the DataFrame code
(it runs on DuckDB in the tests), so the two implementations check each other.
Each constant is named for what it computes.
"""

# Curated tables and benefit prices, shared by the statements below.
CURATED_TABLES_CTE = """
plans AS (
  SELECT contract_id, plan_id, segment_id, org_name, plan_name, plan_type,
         county_fips_code AS county_fips
  FROM raw_plan_county
  WHERE contract_id IS DISTINCT FROM 'contract_id'
    AND contract_id <> '' AND plan_id <> '' AND segment_id <> ''
    AND plan_name <> '' AND county_fips_code <> ''
),
services AS (
  SELECT contract_id, plan_id, segment_id, category_description AS category,
         category_code, benefit
  FROM raw_benefit
  WHERE language = 'English' AND contract_id IS DISTINCT FROM 'Contract_ID'
    AND contract_id <> '' AND plan_id <> '' AND segment_id <> ''
),
county_names AS (
  SELECT fips_code AS county_fips, county_name
  FROM raw_geography
  WHERE state_code IS DISTINCT FROM 'StateCode' AND county_name <> '' AND fips_code <> ''
),
ratings AS (
  SELECT contract_id, summary_score, star_rating_current, star_rating_previous
  FROM raw_star_summary
  WHERE lang_dscrptn = 'English' AND contract_id IS DISTINCT FROM 'Contract_ID'
    AND contract_id <> ''
),
tokens AS (
  SELECT s.*,
    strpos(benefit, '<b>$') AS d_pos,
    CASE WHEN d_pos > 0 AND strpos(substr(benefit, d_pos + 4), '</b>') > 0
         THEN split_part(substr(benefit, d_pos + 4), '</b>', 1) END AS d_tok,
    strpos(benefit, '<b>%') AS p_pos,
    CASE WHEN p_pos > 0 AND strpos(substr(benefit, p_pos + 4), '</b>') > 0
         THEN split_part(substr(benefit, p_pos + 4), '</b>', 1) END AS p_tok,
    CASE WHEN strpos(benefit, '</b>') > 0
         THEN substr(benefit, strpos(benefit, '</b>') + 4) ELSE '' END AS first_tail
  FROM services s
),
priced AS (
  SELECT t.*,
    CASE WHEN benefit IS NULL OR benefit = '' OR strpos(lower(benefit), '<b>$') = 0 THEN 0.0
         WHEN d_pos = 0 OR d_tok IS NULL THEN NULL
         WHEN strpos(d_tok, ' ') > 0 OR strpos(d_tok, '-') > 0 THEN 0.0
         WHEN regexp_full_match(d_tok, '([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(d_tok AS DOUBLE)
         ELSE NULL END AS copay,
    CASE WHEN benefit IS NULL OR benefit = '' OR strpos(lower(benefit), '<b>%') = 0 THEN 0.0
         WHEN p_pos = 0 OR p_tok IS NULL THEN NULL
         WHEN strpos(p_tok, ' ') > 0 OR strpos(p_tok, '-') > 0 THEN 0.0
         WHEN regexp_full_match(p_tok, '([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(p_tok AS DOUBLE)
         ELSE NULL END AS coinsurance,
    strpos(lower(first_tail), 'part b') > 0 AS has_part_b,
    CASE WHEN has_part_b
         THEN CASE WHEN strpos(first_tail, 'Part B') > 0
                   THEN substr(first_tail, strpos(first_tail, 'Part B') + 6) ELSE '' END
         ELSE first_tail END AS tail,
    CASE WHEN has_part_b THEN CAST(104.90 AS DOUBLE) ELSE 0.0 END AS surcharge,
    CASE WHEN strpos(lower(tail), '<b>$') > 0
         THEN CASE WHEN strpos(d_tok, ' ') > 0 OR strpos(d_tok, '-') > 0 THEN NULL
                   ELSE copay + copay END
         ELSE copay END AS base,
    CASE WHEN benefit IS NULL OR benefit = '' OR strpos(lower(benefit), '<b>$') = 0 THEN 0.0
         WHEN strpos(lower(tail), 'year') > 0 THEN base / 12 + surcharge
         ELSE base + surcharge END AS prem
  FROM tokens t
),
premium_rows AS (
  SELECT * FROM priced
  WHERE category_code = '1'
    AND (strpos(benefit, 'monthly premium') > 0 OR strpos(benefit, 'per month') > 0
         OR strpos(benefit, 'per year') > 0)
)
"""

CLEAN_PLAN_COUNTY_SQL = "WITH " + CURATED_TABLES_CTE + "SELECT * FROM plans"
CLEAN_PLAN_BENEFITS_SQL = "WITH " + CURATED_TABLES_CTE + "SELECT * FROM services"
CLEAN_COUNTY_NAMES_SQL = "WITH " + CURATED_TABLES_CTE + "SELECT * FROM county_names"
CLEAN_STAR_RATINGS_SQL = "WITH " + CURATED_TABLES_CTE + "SELECT * FROM ratings"

BENEFIT_COLUMNS = "contract_id, plan_id, segment_id, category, category_code, benefit"

BENEFIT_PREMIUM_SQL = "WITH " + CURATED_TABLES_CTE + f"SELECT {BENEFIT_COLUMNS}, prem FROM priced"
BENEFIT_COPAY_SQL = "WITH " + CURATED_TABLES_CTE + f"SELECT {BENEFIT_COLUMNS}, copay FROM priced"
BENEFIT_COINSURANCE_SQL = ("WITH " + CURATED_TABLES_CTE
                           + f"SELECT {BENEFIT_COLUMNS}, coinsurance FROM priced")
BENEFIT_COINSURANCE_EITHER_FORM_SQL = "WITH " + CURATED_TABLES_CTE + f"""
SELECT {BENEFIT_COLUMNS},
  CASE WHEN benefit IS NOT NULL AND strpos(lower(benefit), '<b>%') > 0 THEN coinsurance
       WHEN regexp_matches(benefit, '<b>([0-9]+[.]?[0-9]*|[.][0-9]+)%</b>')
       THEN CAST(regexp_extract(benefit, '<b>([0-9]+[.]?[0-9]*|[.][0-9]+)%</b>', 1) AS DOUBLE)
       ELSE 0.0 END AS coinsurance
FROM priced
"""
BENEFIT_PRICES_SQL = ("WITH " + CURATED_TABLES_CTE
                      + f"SELECT {BENEFIT_COLUMNS}, prem, copay, coinsurance FROM priced")
UNPARSEABLE_BENEFIT_AMOUNTS_SQL = "WITH " + CURATED_TABLES_CTE + f"""
SELECT {BENEFIT_COLUMNS}, prem IS NULL AS prem_null, copay IS NULL AS copay_null,
       coinsurance IS NULL AS coinsurance_null
FROM priced WHERE prem IS NULL OR copay IS NULL OR coinsurance IS NULL
"""

PLAN_KEY_PREMIUMS_CTE = """,
key_premiums AS (
  SELECT p.county_fips, p.org_name, p.plan_name, max(b.prem) AS prem
  FROM plans p JOIN premium_rows b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
  GROUP BY ALL
)
"""

LOWEST_PREMIUM_PLANS_SQL = "WITH " + CURATED_TABLES_CTE + """
SELECT p.county_fips, p.org_name, p.plan_name, max(b.prem) AS prem
FROM plans p JOIN premium_rows b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
WHERE p.county_fips = '97701'
GROUP BY ALL
ORDER BY prem ASC NULLS LAST, county_fips ASC NULLS LAST, org_name ASC NULLS LAST,
         plan_name ASC NULLS LAST
LIMIT 5
"""

LOWEST_PREMIUM_PLANS_BY_SEGMENT_SQL = "WITH " + CURATED_TABLES_CTE + """
SELECT p.county_fips, p.org_name, p.plan_name, max(b.prem) AS prem
FROM plans p JOIN premium_rows b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
  AND p.segment_id = b.segment_id
WHERE p.county_fips = '97701'
GROUP BY ALL
ORDER BY prem ASC NULLS LAST, county_fips ASC NULLS LAST, org_name ASC NULLS LAST,
         plan_name ASC NULLS LAST
LIMIT 5
"""

DOCTOR_COPAY_PLANS_SQL = "WITH " + CURATED_TABLES_CTE + """
SELECT p.county_fips, p.org_name, p.plan_name, max(b.copay) AS copay
FROM plans p JOIN priced b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
WHERE p.county_fips = '97701' AND b.category_code = '10'
GROUP BY ALL
ORDER BY copay ASC NULLS LAST, county_fips ASC NULLS LAST, org_name ASC NULLS LAST,
         plan_name ASC NULLS LAST
LIMIT 5
"""

HIGHEST_DOCTOR_COPAY_PLANS_SQL = "WITH " + CURATED_TABLES_CTE + """
SELECT p.county_fips, p.org_name, p.plan_name, max(b.copay) AS copay
FROM plans p JOIN priced b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
WHERE p.county_fips = '97701' AND b.category_code = '10'
GROUP BY ALL
ORDER BY copay DESC NULLS LAST, county_fips ASC NULLS LAST, org_name ASC NULLS LAST,
         plan_name ASC NULLS LAST
LIMIT 5
"""

_KEY_ORDER = "ORDER BY county_fips ASC NULLS LAST, org_name ASC NULLS LAST, plan_name ASC NULLS LAST"

FREE_AMBULANCE_PLANS_SQL = "WITH " + CURATED_TABLES_CTE + f"""
SELECT DISTINCT p.county_fips, p.org_name, p.plan_name
FROM plans p JOIN priced b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
WHERE b.category_code = '5' AND b.copay = 0
{_KEY_ORDER}
LIMIT 5
"""

EXPLICITLY_FREE_AMBULANCE_PLANS_SQL = "WITH " + CURATED_TABLES_CTE + f"""
SELECT DISTINCT p.county_fips, p.org_name, p.plan_name
FROM plans p JOIN priced b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
WHERE b.category_code = '5' AND b.copay = 0
  AND (strpos(b.benefit, '<b>You pay nothing</b>') > 0
       OR regexp_matches(b.benefit, '<b>[$](0+[.]?0*|[.]0+)</b>'))
{_KEY_ORDER}
LIMIT 5
"""

DIABETES_PLANS_SQL = "WITH " + CURATED_TABLES_CTE + f"""
SELECT DISTINCT p.county_fips, p.org_name, p.plan_name
FROM plans p JOIN services b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
WHERE p.county_fips = '25003' AND (b.category_code = '8' OR strpos(b.benefit, 'diabetes') > 0)
{_KEY_ORDER}
LIMIT 5
"""

DIABETES_OR_MENTAL_PLANS_SQL = "WITH " + CURATED_TABLES_CTE + f"""
SELECT DISTINCT p.county_fips, p.org_name, p.plan_name
FROM plans p JOIN services b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
WHERE p.county_fips = '25003'
  AND (b.category_code = '8' OR b.category_code = '16'
       OR strpos(b.benefit, 'diabetes') > 0 OR strpos(b.benefit, 'mental') > 0)
{_KEY_ORDER}
LIMIT 5
"""

DISTINCT_PLAN_KEYS_SQL = "WITH " + CURATED_TABLES_CTE + """
SELECT DISTINCT p.county_fips, p.org_name, p.plan_name
FROM plans p JOIN services b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
"""

MAX_PREMIUM_PER_PLAN_SQL = ("WITH " + CURATED_TABLES_CTE + PLAN_KEY_PREMIUMS_CTE
                            + "SELECT * FROM key_premiums")

PLANS_IN_COUNTY_SQL = "WITH " + CURATED_TABLES_CTE + "SELECT * FROM plans WHERE county_fips = '97701'"

CHEAPEST_PLANS_PER_COUNTY_SQL = "WITH " + CURATED_TABLES_CTE + PLAN_KEY_PREMIUMS_CTE + """
SELECT * FROM (
  SELECT county_fips, org_name, plan_name, prem,
         CAST(row_number() OVER (PARTITION BY county_fips ORDER BY prem ASC NULLS LAST,
              org_name ASC NULLS LAST, plan_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM key_premiums)
WHERE rank <= 5
"""

COUNTY_PREMIUM_SUMMARY_SQL = "WITH " + CURATED_TABLES_CTE + PLAN_KEY_PREMIUMS_CTE + """
SELECT county_fips, count(*) AS plans, min(prem) AS min_prem, max(prem) AS max_prem,
       avg(prem) AS avg_prem, median(prem) AS median_prem
FROM key_premiums WHERE prem IS NOT NULL
GROUP BY county_fips
"""

PREMIUM_HISTOGRAM_SQL = "WITH " + CURATED_TABLES_CTE + PLAN_KEY_PREMIUMS_CTE + """
SELECT CAST(floor(prem / 10) * 10 AS DOUBLE) AS bin_low, count(*) AS plan_keys
FROM key_premiums WHERE prem IS NOT NULL
GROUP BY 1
"""

PLAN_SEARCH_BY_COST_COVERAGE_SQL = "WITH " + CURATED_TABLES_CTE + """,
pairs AS (
  SELECT p.county_fips, p.org_name, p.plan_name, b.*
  FROM plans p JOIN priced b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
  WHERE p.county_fips = '97701'
),
keyed AS (
  SELECT county_fips, org_name, plan_name,
    max(CASE WHEN category_code = '1' AND (strpos(benefit, 'monthly premium') > 0
             OR strpos(benefit, 'per month') > 0 OR strpos(benefit, 'per year') > 0)
             THEN prem END) AS prem,
    max(CASE WHEN category_code = '10' THEN copay END) AS doctor_copay,
    bool_or(category_code = '5') AS has_5,
    bool_or(category_code = '16') AS has_16
  FROM pairs GROUP BY ALL
)
SELECT county_fips, org_name, plan_name, prem, doctor_copay FROM keyed
WHERE prem <= 50 AND doctor_copay <= 40 AND has_5 AND has_16
"""

STAR_RATED_PLANS_SQL = "WITH " + CURATED_TABLES_CTE + """,
stars AS (
  SELECT contract_id, max(CASE WHEN regexp_full_match(star_rating_current,
                                 '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                               THEN CAST(star_rating_current AS DOUBLE) END) AS stars
  FROM ratings GROUP BY contract_id
),
keys AS (
  SELECT DISTINCT county_fips, org_name, plan_name, contract_id FROM plans
  WHERE county_fips = '97701'
)
SELECT k.county_fips, k.org_name, k.plan_name, k.contract_id, s.stars
FROM keys k LEFT JOIN stars s ON k.contract_id = s.contract_id
ORDER BY s.stars DESC NULLS LAST, k.org_name ASC NULLS LAST, k.plan_name ASC NULLS LAST,
         k.contract_id ASC NULLS LAST
"""

PLAN_BENEFIT_JOIN_SQL = "WITH " + CURATED_TABLES_CTE + """
SELECT p.*, b.segment_id AS service_segment_id, b.category, b.category_code, b.benefit
FROM plans p JOIN services b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
"""

PLAN_BENEFIT_JOIN_BY_SEGMENT_SQL = "WITH " + CURATED_TABLES_CTE + """
SELECT p.*, b.category, b.category_code, b.benefit
FROM plans p JOIN services b ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
  AND p.segment_id = b.segment_id
"""

BENEFITS_BY_CATEGORY_OR_KEYWORD_SQL = "WITH " + CURATED_TABLES_CTE + """
SELECT * FROM services
WHERE category_code IN ('8', '16') OR strpos(benefit, 'diabetes') > 0
   OR strpos(benefit, 'mental') > 0
"""

PLAN_VALUE_RANKING_SQL = "WITH " + CURATED_TABLES_CTE + """,
local AS (SELECT * FROM plans WHERE county_fips = '97701'),
per_key AS (
  SELECT contract_id, plan_id,
    max(CASE WHEN category_code = '1' AND (strpos(benefit, 'monthly premium') > 0
             OR strpos(benefit, 'per month') > 0 OR strpos(benefit, 'per year') > 0)
             THEN prem END) AS prem,
    max(CASE WHEN category_code = '10' THEN copay END) AS doctor_copay
  FROM priced GROUP BY ALL
),
stars AS (
  SELECT contract_id, max(CASE WHEN regexp_full_match(star_rating_current,
                                 '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                               THEN CAST(star_rating_current AS DOUBLE) END) AS stars
  FROM ratings GROUP BY contract_id
),
keyed AS (
  SELECT l.county_fips, l.org_name, l.plan_name, max(k.prem) AS prem,
         max(k.doctor_copay) AS doctor_copay, max(s.stars) AS stars
  FROM local l LEFT JOIN per_key k USING (contract_id, plan_id)
  LEFT JOIN stars s USING (contract_id)
  GROUP BY ALL
),
scored AS (
  SELECT *, (percent_rank() OVER (PARTITION BY county_fips ORDER BY prem ASC NULLS LAST)
             + percent_rank() OVER (PARTITION BY county_fips ORDER BY doctor_copay ASC NULLS LAST)
             + percent_rank() OVER (PARTITION BY county_fips ORDER BY stars DESC NULLS LAST)) / 3
            AS value_score
  FROM keyed
)
SELECT county_fips, org_name, plan_name, prem, doctor_copay, stars, value_score,
       CAST(row_number() OVER (PARTITION BY county_fips ORDER BY value_score ASC,
            org_name ASC NULLS LAST, plan_name ASC NULLS LAST) AS INTEGER) AS value_rank
FROM scored
"""

COUNTY_BENEFIT_COVERAGE_SQL = "WITH " + CURATED_TABLES_CTE + """,
keyed AS (
  SELECT p.county_fips, p.org_name, p.plan_name,
         coalesce(bool_or(s.category_code = '5'), false) AS ambulance,
         coalesce(bool_or(s.category_code = '8'), false) AS diabetes,
         coalesce(bool_or(s.category_code = '16'), false) AS mental,
         coalesce(bool_or(s.category_code = '10'), false) AS doctor
  FROM plans p LEFT JOIN services s ON p.contract_id = s.contract_id AND p.plan_id = s.plan_id
  GROUP BY ALL
)
SELECT county_fips, count(*) AS plan_keys,
       avg(CAST(ambulance AS DOUBLE)) AS share_ambulance,
       avg(CAST(diabetes AS DOUBLE)) AS share_diabetes,
       avg(CAST(mental AS DOUBLE)) AS share_mental,
       avg(CAST(doctor AS DOUBLE)) AS share_doctor
FROM keyed GROUP BY county_fips
"""

PREMIUM_OUTLIERS_BY_COUNTY_SQL = "WITH " + CURATED_TABLES_CTE + PLAN_KEY_PREMIUMS_CTE + """,
priced_keys AS (SELECT * FROM key_premiums WHERE prem IS NOT NULL),
centre AS (SELECT county_fips, median(prem) AS county_median FROM priced_keys GROUP BY county_fips),
spread AS (
  SELECT k.*, c.county_median, abs(k.prem - c.county_median) AS dev
  FROM priced_keys k JOIN centre c USING (county_fips)
),
mad AS (SELECT county_fips, median(dev) AS mad FROM spread GROUP BY county_fips),
scored AS (
  SELECT s.county_fips, s.org_name, s.plan_name, s.prem, s.county_median, m.mad,
         (s.prem - s.county_median) / (1.4826 * m.mad) AS robust_z
  FROM spread s JOIN mad m USING (county_fips)
  WHERE m.mad > 0
)
SELECT * FROM scored WHERE robust_z > 3.5
"""
