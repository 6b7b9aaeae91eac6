"""Schemas, names and defaults shared by every job.

Every column of the four plan feeds is a nullable string: codes such as
``01001`` or ``001`` keep their leading zeros only because they are never
typed.  The readers therefore always apply these schemas explicitly and never
infer them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the plan-by-county feed: positional, 75 columns.
RAW_PLAN_COLUMNS = [
    "contract_id", "plan_id", "segment_id", "contract_year", "org_name", "plan_name",
    "sp_plan_name", "geo_name", "tax_stus_cd", "tax_status_desc", "sp_tax_status_desc",
    "plan_type", "plan_type_desc", "web_address", "partd_wb_adr", "frmlry_wbst_adr",
    "phrmcy_wbst_adr", "fed_approval_status", "sp_fed_approval_status", "pos_available_flag",
    "mail_ordr_avlblty", "cvrg_gap_ofrd", "cvrg_gap_ind", "cvrg_gap_desc",
    "contract_important_note", "sp_contract_important_note", "plan_important_note",
    "sp_plan_important_note", "segment_important_note", "sp_segment_important_note",
    "legal_entity_name", "trade_name", "network_english", "network_spanish", "contact_person",
    "street_address", "city", "state_code", "zip_code",
    "email_prospective", "local_phone_prospective", "tollfree_phone_prospective",
    "local_tty_prospective", "tollfree_tty_prospective",
    "email_current", "local_phone_current", "tollfree_phone_current",
    "local_tty_current", "tollfree_tty_current",
    "contact_person_pd", "street_address_pd", "city_pd", "state_code_pd", "zip_code_pd",
    "email_prospective_pd", "local_phone_prospective_pd", "tollfree_phone_prospective_pd",
    "local_tty_prospective_pd", "tollfree_tty_prospective_pd",
    "email_current_pd", "local_phone_current_pd", "tollfree_phone_current_pd",
    "local_tty_current_pd", "tollfree_tty_current_pd",
    "ma_pd_indicator", "ppo_pd_indicator", "snp_id", "snp_desc", "sp_snp_desc",
    "lis_100", "lis_75", "lis_50", "lis_25", "regional_indicator", "county_fips_code",
]

RAW_BENEFIT_COLUMNS = [
    "language", "contract_year", "contract_id", "plan_id", "segment_id",
    "category_description", "category_code", "benefit",
]

RAW_GEOGRAPHY_COLUMNS = ["state_code", "state_name", "county_name", "fips_code", "zip_code"]

RAW_STAR_COLUMNS = [
    "contract_id", "summary_score", "star_rating_current", "star_rating_previous", "lang_dscrptn",
]


def string_schema(columns: list[str]) -> T.StructType:
    """A positional schema of nullable strings."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_PLAN_SCHEMA = string_schema(RAW_PLAN_COLUMNS)
RAW_BENEFIT_SCHEMA = string_schema(RAW_BENEFIT_COLUMNS)
RAW_GEOGRAPHY_SCHEMA = string_schema(RAW_GEOGRAPHY_COLUMNS)
RAW_STAR_SCHEMA = string_schema(RAW_STAR_COLUMNS)

RAW_SCHEMAS = {
    "raw_plan_county": RAW_PLAN_SCHEMA,
    "raw_benefit": RAW_BENEFIT_SCHEMA,
    "raw_geography": RAW_GEOGRAPHY_SCHEMA,
    "raw_star_summary": RAW_STAR_SCHEMA,
}

# Curated datasets: their column names, all strings.
PLAN_COUNTY_COLUMNS = [
    "contract_id", "plan_id", "segment_id", "org_name", "plan_name", "plan_type", "county_fips",
]
PLAN_SERVICE_COLUMNS = [
    "contract_id", "plan_id", "segment_id", "category", "category_code", "benefit",
]
BENEFIT_YEAR_COLUMNS = ["contract_year", *PLAN_SERVICE_COLUMNS]
COUNTY_NAME_COLUMNS = ["county_fips", "county_name"]
STAR_RATING_COLUMNS = ["contract_id", "summary_score", "star_rating_current", "star_rating_previous"]

CURATED_COLUMNS = {
    "plan_county": PLAN_COUNTY_COLUMNS,
    "plan_service": PLAN_SERVICE_COLUMNS,
    "county_name": COUNTY_NAME_COLUMNS,
    "star_rating": STAR_RATING_COLUMNS,
}

# The plan key used by the ranking reports.  It is made of names, so two
# plans of one organisation that share a name in a county are one key.
PLAN_KEY = ["county_fips", "org_name", "plan_name"]
# A plan segment as the feeds identify it.
SEGMENT_KEY = ["contract_id", "plan_id", "segment_id"]
# Plans and benefit sentences pair on these two columns; segment is left out.
JOIN_KEY = ["contract_id", "plan_id"]

# Nested schema of the collected social posts, as the collector declares it.
TWEET_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("favorited", T.BooleanType()),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("user", T.StructType([
            T.StructField("screen_name", T.StringType()),
            T.StructField("name", T.StringType()),
        ])),
        T.StructField("retweet_count", T.IntegerType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("urls", T.ArrayType(T.StructType([
            T.StructField("expanded_url", T.StringType()),
        ]))),
        T.StructField("user_mentions", T.ArrayType(T.StructType([
            T.StructField("screen_name", T.StringType()),
            T.StructField("name", T.StringType()),
        ]))),
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType()),
        ]))),
    ])),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("friends_count", T.IntegerType()),
        T.StructField("followers_count", T.IntegerType()),
        T.StructField("statuses_count", T.IntegerType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("utc_offset", T.IntegerType()),
        T.StructField("time_zone", T.StringType()),
    ])),
    T.StructField("in_reply_to_screen_name", T.StringType()),
])

SENTIMENT_LABEL_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

# Insurer brand names searched for in posts when no keyword table is given.
# The spelling and case are kept exactly as the brands are listed
# (including 'lliniCare' and the all-capital 'HUMANA' and 'GLOBALHEALTH').
DEFAULT_KEYWORDS = [
    "Westmoreland", "WellCare", "VillageCareMAX", "SummaCare", "StayWell", "SelectCare",
    "PrimeWest", "PacificSource", "OneCare", "MedStar", "KelseyCare", "InovaCares",
    "lliniCare", "IEHP", "HUMANA", "HealthSun", "HealthSpring", "HealthPlus", "Healthfirst",
    "GLOBALHEALTH", "CDPHP", "CareSource", "CarePlus", "CarePartners", "CareOregon",
    "CareMore", "Care1st", "BlueCross", "BlueChoice", "BlueCare", "ArchCare", "AmeriHealth",
    "Amerigroup Healthcare", "AltaMed", "AlphaCare", "AllCare", "Aetna", "Advicare",
]

# Benefit category codes of the benefit feed.
CATEGORY_PREMIUM = "1"
CATEGORY_AMBULANCE = "5"
CATEGORY_DIABETES = "8"
CATEGORY_DOCTOR = "10"
CATEGORY_MENTAL = "16"

# Phrases that mark a category-1 sentence as a statement of the premium.
PREMIUM_PHRASES = ["monthly premium", "per month", "per year"]

# Standard monthly Part B premium of 2015, added when a premium sentence says
# the plan premium comes on top of Part B.
PART_B_PREMIUM = 104.90

# Default counties of the county reports.
DEFAULT_COUNTY = "97701"
DEFAULT_DIABETES_COUNTY = "25003"
