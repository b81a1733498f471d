"""Fixed vocabulary of the postings data: column names, states, size classes, benefits.

The constants are plain data so that callers analysing another market can pass their own
lists to the operators that take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 German states, exact spelling, in alphabetical order.
STATES: tuple[str, ...] = (
    "Baden-Württemberg",
    "Bayern",
    "Berlin",
    "Brandenburg",
    "Bremen",
    "Hamburg",
    "Hessen",
    "Mecklenburg-Vorpommern",
    "Niedersachsen",
    "Nordrhein-Westfalen",
    "Rheinland-Pfalz",
    "Saarland",
    "Sachsen",
    "Sachsen-Anhalt",
    "Schleswig-Holstein",
    "Thüringen",
)

# State value of a posting advertised in the whole country.
NATIONWIDE = "bundesweit"

# Country whose states the state dropdown offers.
HOME_COUNTRY = "Deutschland"

# Company size classes in display order (the last one means "not stated").
SIZES: tuple[str, ...] = (
    "0-10",
    "11-50",
    "51-250",
    "251-500",
    "501-1000",
    "1001-2500",
    "2501-10000",
    "10000+",
    "Keine Angaben",
)

# Contract filter aliases and the stored contract_type values each one keeps.
CONTRACT_ALIASES: dict[str, tuple[str, ...]] = {
    "befristet": ("befristet",),
    "unbefristet": ("Feste Anstellung",),
}

# German month names, January to December, for month labels such as "März 2025".
GERMAN_MONTHS: tuple[str, ...] = (
    "Januar",
    "Februar",
    "März",
    "April",
    "Mai",
    "Juni",
    "Juli",
    "August",
    "September",
    "Oktober",
    "November",
    "Dezember",
)

# The 20 benefit flag columns, in catalogue order.
BENEFITS: tuple[str, ...] = (
    "pay_scale",
    "overtime_pay",
    "salary_raises",
    "stock_profit_share",
    "bonus",
    "special_payments",
    "thirteenth_salary",
    "company_pension",
    "flexible_work",
    "home_office",
    "workplace_equipment",
    "training",
    "health_wellbeing",
    "discounts",
    "mobility",
    "meals",
    "extra_vacation",
    "family_support",
    "onboarding_mentoring",
    "team_events",
)

# Text columns describing a posting row, in raw-table order after posted_date.
DIMENSIONS: tuple[str, ...] = (
    "country",
    "state",
    "contract_type",
    "work_time",
    "experience_required",
    "job_position",
    "company",
    "company_size",
    "industry",
    "job_title",
)

# Declared schema of the raw postings table. Every column but row_seq may be null.
RAW_DIMENSION_FIELDS: tuple[T.StructField, ...] = (
    T.StructField("row_seq", T.LongType(), False),
    T.StructField("posting_id", T.StringType()),
    T.StructField("portal", T.StringType()),
    T.StructField("posted_date", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("work_time", T.StringType()),
    T.StructField("experience_required", T.IntegerType()),
    T.StructField("job_position", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("company_size", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("job_title", T.StringType()),
)

RAW_SCHEMA = T.StructType(
    list(RAW_DIMENSION_FIELDS) + [T.StructField(b, T.IntegerType()) for b in BENEFITS]
)

# Canonical postings: posted_date replaced by the parsed day and its month.
CANONICAL_COLUMNS: tuple[str, ...] = (
    ("row_seq", "posting_id", "portal", "posted_on", "month") + DIMENSIONS + BENEFITS
)
