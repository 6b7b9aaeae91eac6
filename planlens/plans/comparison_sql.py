"""SQL statements of the plan and insurer comparisons and of the year-to-year reports.

Plain SQL over the raw tables, written independently of the DataFrame code (it
runs on DuckDB in the tests).  Each constant is named for what it computes.
"""

from .mentions_sql import INSURER_SENTIMENT_SHARE_SQL
from .market_sql import COUNTY_NAME_LOOKUP_SQL
from .ranking_sql import CURATED_TABLES_CTE, MAX_PREMIUM_PER_PLAN_SQL

# The same curated tables with last year's benefit feed.
PRIOR_TABLES_CTE = CURATED_TABLES_CTE.replace("FROM raw_benefit", "FROM raw_benefit_prior")

STARS_CTE = """
stars AS (
  SELECT contract_id, max(TRY_CAST(star_rating_current AS DOUBLE)) AS stars
  FROM ratings WHERE regexp_full_match(star_rating_current, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
  GROUP BY contract_id
)"""

PLAN_KEY_MEASURES_CTE = CURATED_TABLES_CTE + "," + STARS_CTE + """,
plan_keys AS (
  SELECT county_fips, org_name, plan_name, max(s.stars) AS stars
  FROM plans p LEFT JOIN stars s USING (contract_id) GROUP BY ALL
),
pairs AS (
  SELECT p.county_fips, p.org_name, p.plan_name, b.*
  FROM (SELECT DISTINCT contract_id, plan_id, county_fips, org_name, plan_name FROM plans) p
  JOIN (SELECT DISTINCT contract_id, plan_id, category_code, benefit, copay, prem FROM priced) b
    ON p.contract_id = b.contract_id AND p.plan_id = b.plan_id
),
measured AS (
  SELECT county_fips, org_name, plan_name,
         max(prem) FILTER (WHERE category_code = '1' AND (strpos(benefit, 'monthly premium') > 0
             OR strpos(benefit, 'per month') > 0 OR strpos(benefit, 'per year') > 0)) AS prem,
         max(copay) FILTER (WHERE category_code = '10') AS doctor_copay,
         max(copay) FILTER (WHERE category_code = '5') AS ambulance_copay,
         coalesce(bool_or(category_code = '8' OR strpos(benefit, 'diabetes') > 0), false) AS diabetes,
         coalesce(bool_or(category_code = '16' OR strpos(benefit, 'mental') > 0), false) AS mental_health
  FROM pairs GROUP BY ALL
),
compared AS (
  SELECT k.*, m.prem, m.doctor_copay, m.ambulance_copay,
         coalesce(m.diabetes, false) AS diabetes, coalesce(m.mental_health, false) AS mental_health
  FROM plan_keys k LEFT JOIN measured m
    ON k.county_fips = m.county_fips AND k.org_name IS NOT DISTINCT FROM m.org_name
   AND k.plan_name = m.plan_name
)"""

BEST_TRADEOFF_PLANS_BY_COUNTY_SQL = "WITH " + PLAN_KEY_MEASURES_CTE + """,
rated AS (
  SELECT *, coalesce(stars, -1e300) AS rating FROM compared
  WHERE prem IS NOT NULL AND doctor_copay IS NOT NULL
)
SELECT county_fips, org_name, plan_name, prem, doctor_copay, stars FROM rated b
WHERE NOT EXISTS (
  SELECT 1 FROM rated a
  WHERE a.county_fips = b.county_fips
    AND a.prem <= b.prem AND a.doctor_copay <= b.doctor_copay AND a.rating >= b.rating
    AND (a.prem < b.prem OR a.doctor_copay < b.doctor_copay OR a.rating > b.rating))
"""

PLAN_COMPARISON_SQL = "WITH " + PLAN_KEY_MEASURES_CTE + f""",
names AS ({COUNTY_NAME_LOOKUP_SQL})
SELECT c.county_fips, org_name, plan_name, county_name, prem, doctor_copay, ambulance_copay,
       diabetes, mental_health, stars
FROM compared c LEFT JOIN names n ON c.county_fips = n.county_fips
"""

REGIONAL_BENEFIT_BENCHMARKS_SQL = "WITH " + CURATED_TABLES_CTE + """,
states AS (
  SELECT DISTINCT state_code, fips_code FROM raw_geography
  WHERE state_code <> 'StateCode' AND county_name <> '' AND fips_code <> ''
),
offered AS (
  SELECT DISTINCT contract_id, plan_id, state_code FROM plans JOIN states ON county_fips = fips_code
),
copays AS (
  SELECT contract_id, plan_id, category_code, max(copay) AS copay FROM priced
  WHERE category_code IS NOT NULL AND copay IS NOT NULL GROUP BY ALL
)
SELECT state_code, category_code, count(*) AS plans, avg(CASE WHEN copay = 0 THEN 1.0 ELSE 0.0 END) AS free_share,
       quantile_cont(copay, 0.25) AS p25, quantile_cont(copay, 0.5) AS median, quantile_cont(copay, 0.75) AS p75
FROM offered JOIN copays USING (contract_id, plan_id)
GROUP BY state_code, category_code
"""

RENEWAL_PREMIUM_CHANGES_SQL = f"""
WITH this_year AS ({MAX_PREMIUM_PER_PLAN_SQL}),
last_year AS ({MAX_PREMIUM_PER_PLAN_SQL.replace(CURATED_TABLES_CTE, PRIOR_TABLES_CTE)})
SELECT t.county_fips, t.org_name, t.plan_name, l.prem AS prior_prem, t.prem, t.prem - l.prem AS change
FROM this_year t JOIN last_year l
  ON t.county_fips = l.county_fips AND t.org_name IS NOT DISTINCT FROM l.org_name AND t.plan_name = l.plan_name
WHERE t.prem IS NOT NULL AND l.prem IS NOT NULL
"""

INSURER_SCORECARD_SQL = f"""
WITH {CURATED_TABLES_CTE},{STARS_CTE},
premiums AS ({MAX_PREMIUM_PER_PLAN_SQL}),
mood AS ({INSURER_SENTIMENT_SHARE_SQL})
SELECT k.word,
  (SELECT count(*) FROM (SELECT DISTINCT contract_id, plan_id, segment_id FROM plans WHERE strpos(org_name, k.word) > 0)) AS plans,
  (SELECT count(DISTINCT county_fips) FROM plans WHERE strpos(org_name, k.word) > 0) AS counties,
  (SELECT median(prem) FROM premiums WHERE strpos(org_name, k.word) > 0) AS median_prem,
  (SELECT avg(stars) FROM stars WHERE contract_id IN
     (SELECT contract_id FROM plans WHERE strpos(org_name, k.word) > 0)) AS avg_stars,
  (SELECT count(DISTINCT id) FROM tweets WHERE strpos(text, k.word) > 0) AS posts,
  m.share_negative
FROM insurer_keywords k LEFT JOIN mood m ON m.word = k.word
"""

_SENTENCES = """
  SELECT DISTINCT contract_id, plan_id, segment_id, category_code, benefit FROM {feed}
  WHERE language = 'English' AND contract_id <> 'Contract_ID'
    AND contract_id <> '' AND plan_id <> '' AND segment_id <> ''"""

BENEFIT_CHANGES_BETWEEN_YEARS_SQL = f"""
WITH now AS ({_SENTENCES.format(feed="raw_benefit")}),
before AS ({_SENTENCES.format(feed="raw_benefit_prior")}),
sides AS (
  SELECT *, 'added' AS side FROM (SELECT * FROM now EXCEPT SELECT * FROM before)
  UNION ALL SELECT *, 'removed' FROM (SELECT * FROM before EXCEPT SELECT * FROM now)
  UNION ALL SELECT *, 'kept' FROM (SELECT * FROM now INTERSECT SELECT * FROM before)
)
SELECT contract_id, plan_id, segment_id,
  CASE WHEN count(*) FILTER (WHERE side <> 'added') = 0 THEN 'new'
       WHEN count(*) FILTER (WHERE side <> 'removed') = 0 THEN 'ended' ELSE 'changed' END AS change,
  count(*) FILTER (WHERE side = 'added') AS added,
  count(*) FILTER (WHERE side = 'removed') AS removed,
  count(*) FILTER (WHERE side = 'kept') AS kept,
  coalesce(list_sort(list(DISTINCT category_code) FILTER (WHERE side <> 'kept' AND category_code IS NOT NULL)), []) AS categories
FROM sides GROUP BY contract_id, plan_id, segment_id
HAVING count(*) FILTER (WHERE side <> 'kept') > 0
"""

_YEARLY_ROWS = """
  SELECT nullif(contract_year, '') AS contract_year, contract_id, plan_id, segment_id,
         category_description AS category, category_code, benefit FROM {feed}
  WHERE language = 'English' AND contract_id <> 'Contract_ID'
    AND contract_id <> '' AND plan_id <> '' AND segment_id <> ''"""

BENEFIT_YEARS_SQL = f"""
WITH prior AS ({_YEARLY_ROWS.format(feed="raw_benefit_prior")}),
latest AS ({_YEARLY_ROWS.format(feed="raw_benefit")})
SELECT * FROM prior
UNION ALL
SELECT l.* FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM prior p WHERE p.contract_year IS NOT DISTINCT FROM l.contract_year)
"""

PLAN_CROSSWALK_BETWEEN_YEARS_SQL = f"""
WITH now AS ({_SENTENCES.format(feed="raw_benefit")}),
before AS ({_SENTENCES.format(feed="raw_benefit_prior")}),
new_sizes AS (SELECT contract_id, plan_id, segment_id, count(*) AS n FROM now GROUP BY ALL),
old_sizes AS (SELECT contract_id, plan_id, segment_id, count(*) AS n FROM before GROUP BY ALL),
shared AS (
  SELECT b.contract_id, b.plan_id, b.segment_id, a.contract_id AS new_contract_id,
         a.plan_id AS new_plan_id, a.segment_id AS new_segment_id, count(*) AS both_years
  FROM before b JOIN now a ON a.category_code IS NOT DISTINCT FROM b.category_code
                          AND a.benefit IS NOT DISTINCT FROM b.benefit
  GROUP BY ALL
),
compared AS (
  SELECT s.*, both_years / (o.n + n.n - both_years) AS similarity
  FROM shared s JOIN old_sizes o USING (contract_id, plan_id, segment_id)
  JOIN new_sizes n ON (n.contract_id, n.plan_id, n.segment_id) = (new_contract_id, new_plan_id, new_segment_id)
),
best AS (
  SELECT * FROM compared WHERE similarity >= 0.5
  QUALIFY row_number() OVER (PARTITION BY contract_id, plan_id, segment_id
    ORDER BY similarity DESC, new_contract_id, new_plan_id, new_segment_id) = 1
)
SELECT contract_id, plan_id, segment_id,
  CASE WHEN n.n IS NOT NULL THEN 'renewed' WHEN b.similarity IS NOT NULL THEN 'renumbered' ELSE 'ended' END AS outcome,
  CASE WHEN n.n IS NOT NULL THEN contract_id ELSE b.new_contract_id END AS new_contract_id,
  CASE WHEN n.n IS NOT NULL THEN plan_id ELSE b.new_plan_id END AS new_plan_id,
  CASE WHEN n.n IS NOT NULL THEN segment_id ELSE b.new_segment_id END AS new_segment_id,
  CASE WHEN n.n IS NOT NULL THEN coalesce((SELECT max(c.similarity) FROM compared c
         WHERE (c.contract_id, c.plan_id, c.segment_id) = (o.contract_id, o.plan_id, o.segment_id)
           AND (c.new_contract_id, c.new_plan_id, c.new_segment_id) = (o.contract_id, o.plan_id, o.segment_id)), 0.0)
       ELSE b.similarity END AS similarity
FROM old_sizes o LEFT JOIN new_sizes n USING (contract_id, plan_id, segment_id)
LEFT JOIN best b USING (contract_id, plan_id, segment_id)
"""
