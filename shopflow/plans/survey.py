"""Survey reports over ``survey_responses``.

Countries and other answers are grouped exactly as stored (case, white space and accents
matter); repeated forms count each time.  ``NA`` is ordinary text unless a report says
otherwise.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopflow.functions.gender import gender_label, parse_gender
from shopflow.functions.udfs import apply_udf, register_udf
from shopflow.operators.aggregates import completeness, count_by, summarize
from shopflow.operators.joins import maybe_broadcast
from shopflow.sources.catalog import ensure_database, ensure_table, insert_into, save_table
from shopflow.sources.readers import read_csv, read_table
from shopflow.sources.writers import write_report
from shopflow.workspace import database_location, fresh_dir, fresh_name, load

# ---------------------------------------------------------------- under-40 counts

SURVEY_UNDER40_BY_COUNTRY_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS count FROM survey_responses WHERE age < 40 GROUP BY country"""


def under40_by_country(survey: DataFrame) -> DataFrame:
    """Responses with age below 40 (null ages dropped) per country."""
    return count_by(survey.select("age", "country"), ["country"], where=F.col("age") < 40)


def survey_under40_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Under-40 responses per country from the survey table in ``sf_dir``."""
    return under40_by_country(load(spark, sf_dir, "survey_responses"))


UNDER40_VIEW_SQL = "SELECT country, count(1) AS count FROM {view} WHERE age < 40 GROUP BY country"


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a session view under its keyword name, then run SQL text over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def survey_under40_by_country_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The under-40 count per country, as SQL text over the survey registered as a view."""
    survey = load(spark, sf_dir, "survey_responses")
    view = fresh_name("survey_tbl")  # never replaces a view of the caller's
    return run_sql(spark, UNDER40_VIEW_SQL.format(view=view), **{view: survey})


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m shopflow.plans.survey <survey-parquet-or-folder>``; prints the counts."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        print("usage: survey <survey data location>", file=sys.stderr)
        raise SystemExit(2)
    spark = SparkSession.builder.appName("survey_under40_by_country").getOrCreate()
    path = args[0]
    survey = spark.read.parquet(path) if path.endswith(".parquet") else load(spark, path, "survey_responses")
    under40_by_country(survey).show(truncate=False)
    return 0


# ---------------------------------------------------------------- gender labels

SURVEY_GENDER_NORMALIZE_SQL = """
SELECT response_id, gender,
  CASE WHEN regexp_matches(lower(gender), '^f$|f[^\\n\\r\\x85\\x{2028}\\x{2029}]m|w[^\\n\\r\\x85\\x{2028}\\x{2029}]m') THEN 'Female'
       WHEN regexp_matches(lower(gender), '^m$|ma|m[^\\n\\r\\x85\\x{2028}\\x{2029}]l') THEN 'Male'
       ELSE 'Unknown' END AS gender_label
FROM survey_responses"""


def survey_gender_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Female / Male / Unknown labels of free-text gender answers, as built-in expressions."""
    survey = load(spark, sf_dir, "survey_responses")
    return survey.select("response_id", "gender", gender_label(F.col("gender")).alias("gender_label"))


def survey_gender_udf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The gender labels through a user-supplied row function (Arrow-batched, no catalog entry)."""
    survey = load(spark, sf_dir, "survey_responses").select("response_id", "gender")
    return apply_udf(survey, "gender", parse_gender, StringType(), "gender_label")


GENDER_UDF_NAME = "parse_gender_udf"


def survey_gender_sql_udf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The gender labels through ``parse_gender_udf``, registered in the catalog and called from SQL text."""
    if not register_udf(spark, GENDER_UDF_NAME, parse_gender, StringType()):
        raise RuntimeError(f"{GENDER_UDF_NAME} is not listed in the session catalog")
    survey = load(spark, sf_dir, "survey_responses")
    return survey.selectExpr("response_id", "gender", f"{GENDER_UDF_NAME}(gender) AS gender_label")


# ---------------------------------------------------------------- report export

SURVEY_REPORT_EXPORT_SQL = """
SELECT country, CAST(count(name) AS BIGINT) AS name_count, min(age) AS age_min, max(age) AS age_max
FROM survey_responses WHERE age < 40 GROUP BY country"""

REPORT_SCHEMA = "country string, name_count bigint, age_min bigint, age_max bigint"


def under40_report(survey: DataFrame) -> DataFrame:
    """Per country, for ages below 40: named-respondent count and age range."""
    kept = survey.where(F.col("age") < 40)
    return summarize(kept, ["country"], {
        "name_count": F.count("name"), "age_min": F.min("age"), "age_max": F.max("age"),
    })


def survey_report_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The under-40 report written as a time-stamped headed CSV and read back with its types."""
    report = under40_report(load(spark, sf_dir, "survey_responses"))
    target = write_report(report, fresh_dir(spark, "survey_reports"), "survey_report")
    return read_csv(spark, target, schema=REPORT_SCHEMA, header=True, multiline=True)


# ---------------------------------------------------------------- completeness and concatenation

_NON_TEXT = ["response_id", "submitted_at", "age", "min_income"]
_COMPLETENESS_ORDER = [
    "response_id", "submitted_at", "age", "gender", "state", "self_employed", "family_history", "treatment",
    "work_interfere", "no_employees", "remote_work", "tech_company", "name", "min_income", "comments",
]

SURVEY_GROUP_COMPLETENESS_SQL = "SELECT country, " + ", ".join(
    f"CAST(count({c}) AS BIGINT) AS {c}_count" if c in _NON_TEXT
    else f"CAST(count(CASE WHEN {c} NOT IN ('NA', '') THEN 1 END) AS BIGINT) AS {c}_count"
    for c in _COMPLETENESS_ORDER
) + " FROM survey_responses GROUP BY country"


def survey_group_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per country, the number of present values of every column (null, 'NA' and '' are missing)."""
    survey = load(spark, sf_dir, "survey_responses")
    return completeness(survey, ["country"], tokens=("NA", ""))


SURVEY_STATE_CONCAT_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS responses,
       coalesce(string_agg(DISTINCT CASE WHEN state <> 'NA' THEN state END, ',' ORDER BY CASE WHEN state <> 'NA' THEN state END), '') AS states
FROM survey_responses WHERE age < 40 GROUP BY country"""


def survey_state_concat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per country, under-40 responses and their distinct states (null and 'NA' left out) joined by ','."""
    kept = load(spark, sf_dir, "survey_responses").select("country", "state", "age").where(F.col("age") < 40)
    return states_by_group(kept, ["country"], "state", exclude=("NA",))


def states_by_group(df: DataFrame, keys: list[str], col: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Per group: row count ``responses`` and the sorted distinct values of ``col`` joined by ','.

    One aggregation: the distinct-value sets are combined map-side, so each holds at most the
    number of distinct values (US state codes here), however many rows a group has.
    """
    value = F.col(col)
    keep = value.isNotNull()
    for token in exclude:
        keep = keep & (value != F.lit(token))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("responses"),
        F.array_join(F.array_sort(F.collect_set(F.when(keep, value))), ",").alias("states"),
    )


# ---------------------------------------------------------------- membership filter

ALLOWED_COUNTRIES = ["United States", "Canada", "United Kingdom"]

SURVEY_MEMBERSHIP_FILTER_SQL = """
SELECT response_id, country FROM survey_responses
WHERE country IN ('United States', 'Canada', 'United Kingdom')
  AND (coalesce(age < 40, false) OR coalesce(treatment = 'Yes', false) OR coalesce(family_history = 'Yes', false))"""


def keep_matching(df: DataFrame, conditions: list, how: str = "any") -> DataFrame:
    """Rows meeting ``all``, ``any`` or ``none`` of the conditions; a condition on null is not true."""
    truth = [F.coalesce(c, F.lit(False)) for c in conditions]
    combined = truth[0]
    for c in truth[1:]:
        combined = (combined & c) if how == "all" else (combined | c)
    return df.where(~combined if how == "none" else combined)


def survey_membership_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow-listed countries with age below 40, treatment 'Yes' or family history 'Yes'."""
    survey = load(spark, sf_dir, "survey_responses")
    allowed = survey.where(F.col("country").isin(ALLOWED_COUNTRIES))
    kept = keep_matching(
        allowed,
        [F.col("age") < 40, F.col("treatment") == "Yes", F.col("family_history") == "Yes"],
        how="any",
    )
    return kept.select("response_id", "country")


# ---------------------------------------------------------------- income tables

INCOME_SUM_BY_GENDER_SQL = "SELECT gender, sum(min_income) AS sum_min_income FROM survey_responses GROUP BY gender"


def income_sum_by_gender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of stated minimum income per gender answer (null is its own group)."""
    survey = load(spark, sf_dir, "survey_responses")
    return summarize(survey, ["gender"], {"sum_min_income": F.sum("min_income")})


INCOME_QUERY_APPEND_SQL = "SELECT gender, sum(min_income) AS t_min_income FROM survey_responses GROUP BY gender"


def income_query_append(spark: SparkSession, sf_dir: str, database: str | None = None) -> DataFrame:
    """Per-gender income totals appended to ``survey_income_agg`` (created when missing); returns the table.

    Without a ``database`` the run uses a new one, so the result is the table after exactly one run.
    """
    database = database or _new_database(spark, "survey_income")
    table = f"{database}.survey_income_agg"
    totals = summarize(load(spark, sf_dir, "survey_responses"), ["gender"], {"t_min_income": F.sum("min_income")})
    save_table(totals, table, mode="append")
    return read_table(spark, table)


INCOME_BY_COUNTRY_INSERT_SQL = "SELECT country, sum(min_income) AS min_income FROM survey_responses GROUP BY country"


def income_by_country_insert(spark: SparkSession, sf_dir: str, database: str | None = None) -> DataFrame:
    """Total minimum income per country inserted by position into ``survey_country_income``; returns the table."""
    database = database or _new_database(spark, "survey_income")
    table = f"{database}.survey_country_income"
    ensure_table(spark, table, "country string, min_income double")
    totals = summarize(load(spark, sf_dir, "survey_responses"), ["country"], {"total": F.sum("min_income")})
    insert_into(totals, table)
    return read_table(spark, table)


SENIOR_COUNTRY_OVERWRITE_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS count FROM survey_responses WHERE age >= 35 GROUP BY country"""


def senior_country_overwrite(spark: SparkSession, sf_dir: str, database: str = "survey_db") -> DataFrame:
    """Replaces ``survey_country_cnt`` with per-country counts of respondents aged 35 or more."""
    ensure_database(spark, database, database_location(spark, database))
    table = f"{database}.survey_country_cnt"
    counts = count_by(load(spark, sf_dir, "survey_responses").select("age", "country"), ["country"],
                      where=F.col("age") >= 35)
    save_table(counts, table, mode="overwrite")
    return read_table(spark, table)


# ---------------------------------------------------------------- clean forms

# Company sizes that a spreadsheet turned into dates, and what they were.
MANGLED_SIZES = {"25-Jun": "6-25", "5-Jan": "1-5"}
OLDEST_AGE = 120

_CLEAN_TEXT = [
    "state", "self_employed", "family_history", "treatment", "work_interfere", "no_employees", "remote_work", "tech_company", "name", "comments",
]


def _sql_clean_text(column: str) -> str:
    value = f"nullif(nullif({column}, 'NA'), '')"
    if column == "no_employees":
        value = f"CASE {column} WHEN '25-Jun' THEN '6-25' WHEN '5-Jan' THEN '1-5' ELSE {value} END"
    return f"{value} AS {column}"


SURVEY_RESPONSES_CLEANSE_SQL = f"""
WITH forms AS (SELECT DISTINCT ON (response_id) *, regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS spelling FROM survey_responses),
labels AS (SELECT response_id, any_value(gender_label) AS gender_label FROM ({SURVEY_GENDER_NORMALIZE_SQL}) GROUP BY 1),
names AS (
  SELECT lower(spelling) AS k, spelling AS named FROM forms WHERE country NOT IN ('NA', '') GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) = 1
)
SELECT response_id, submitted_at, CASE WHEN age BETWEEN 0 AND 120 THEN age END AS age, gender_label,
       CASE WHEN country NOT IN ('NA', '') THEN named END AS country, {", ".join(map(_sql_clean_text, _CLEAN_TEXT[:-1]))},
       min_income, {_sql_clean_text("comments")}
FROM forms JOIN labels USING (response_id) LEFT JOIN names ON lower(spelling) = k"""


def clean_forms(survey: DataFrame) -> DataFrame:
    """One row per form, with missing values as nulls, one name per country, gender labels and true company sizes.

    A country is named by the spelling that most forms use, apart from white space around it.
    """
    forms = survey.dropDuplicates(["response_id"])
    present = {c: F.when(~F.col(c).isin("NA", ""), F.col(c)) for c in ["country", *_CLEAN_TEXT]}
    spelling = F.regexp_replace(present["country"], r"(?U)^\s+|\s+\z", "")
    counts = survey.select("response_id", spelling.alias("spelling")).where("spelling IS NOT NULL").dropDuplicates(["response_id"])
    counts = counts.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    names = counts.groupBy(F.lower("spelling").alias("_country")).agg(F.min(F.struct(-F.col("n"), "spelling")).alias("_best"))
    named = forms.withColumn("_country", F.lower(spelling)).join(maybe_broadcast(names), "_country", "left")
    size = present["no_employees"]
    for mangled, true_size in MANGLED_SIZES.items():
        size = F.when(F.col("no_employees") == mangled, true_size).otherwise(size)
    text = {c: value.alias(c) for c, value in (present | {"no_employees": size}).items()}
    return named.select(
        "response_id", "submitted_at", F.when(F.col("age").between(0, OLDEST_AGE), F.col("age")).alias("age"),
        gender_label(F.col("gender")).alias("gender_label"), F.col("_best.spelling").alias("country"),
        *[text[c] for c in _CLEAN_TEXT[:-1]], "min_income", text["comments"],
    )


def survey_responses_cleanse(spark: SparkSession, sf_dir: str, database: str = "survey_db") -> DataFrame:
    """Replaces ``survey_clean`` with the clean forms that all survey reports can start from; returns the table."""
    ensure_database(spark, database, database_location(spark, database))
    table = f"{database}.survey_clean"
    save_table(clean_forms(load(spark, sf_dir, "survey_responses")), table, mode="overwrite")
    return read_table(spark, table)


# ---------------------------------------------------------------- treatment factors

FACTORS = ["gender_label", "country", "state", "self_employed", "family_history", "work_interfere", "no_employees", "remote_work", "tech_company"]

SURVEY_TREATMENT_FACTORS_SQL = f"""
WITH a AS (UNPIVOT (SELECT treatment, {", ".join(FACTORS)} FROM ({SURVEY_RESPONSES_CLEANSE_SQL}) WHERE treatment IS NOT NULL)
           ON {", ".join(FACTORS)} INTO NAME question VALUE answer)
SELECT question, answer, count(*) AS forms, count(*) FILTER (treatment = 'Yes') AS treated, count(*) FILTER (treatment = 'Yes') / count(*) AS treatment_rate
FROM a GROUP BY 1, 2"""


def survey_treatment_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every question and answer of the clean forms: how many gave it, and how many of those sought treatment."""
    forms = clean_forms(load(spark, sf_dir, "survey_responses")).where("treatment IS NOT NULL").select("treatment", *FACTORS)
    answers = forms.unpivot("treatment", FACTORS, "question", "answer").where("answer IS NOT NULL")
    counted = answers.groupBy("question", "answer").agg(F.count(F.lit(1)).alias("forms"), F.count_if(F.col("treatment") == "Yes").alias("treated"))
    return counted.withColumn("treatment_rate", F.col("treated") / F.col("forms"))


def _new_database(spark: SparkSession, prefix: str) -> str:
    name = fresh_name(prefix)
    ensure_database(spark, name, fresh_dir(spark, name))
    return name


if __name__ == "__main__":
    raise SystemExit(main())
