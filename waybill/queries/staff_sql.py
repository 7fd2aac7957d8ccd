"""DuckDB reference SQL for the staff reports."""


def _flatten_sql(table: str) -> str:
    return f"""(
    SELECT id, nullif(trim(first_name, ' '), '') AS first_name,
           nullif(trim(string_split(team, ',')[1], ' '), '') AS club,
           nullif(trim(string_split(team, ',')[2], ' '), '') AS country, salary,
           nullif(trim(gender_and_age['gender'], ' '), '') AS gender,
           nullif(trim(gender_and_age['age'], ' '), '') AS age, dep_id
    FROM {table})"""


FLAT_STAFF = _flatten_sql("staff")
_AGE_EXPR = (
    "CASE WHEN regexp_full_match(age, '[0-9]{1,9}') THEN try_cast(age AS INTEGER) END"
)

STAFF_INTAKE_UNION = f"""
SELECT 'staff' AS batch, *, NULL::BOOLEAN AS is_high_age FROM {FLAT_STAFF}
UNION ALL
SELECT 'intake', *, coalesce({_AGE_EXPR} > 30, false) FROM {_flatten_sql("staff_intake")}
"""

GENDER_F = f"SELECT * EXCLUDE (gender) FROM {FLAT_STAFF} WHERE gender = 'F'"

OVER_30_OR_CLUB_WITH_A = (
    f"SELECT * FROM {FLAT_STAFF} WHERE {_AGE_EXPR} > 30 OR contains(club, 'a')"
)

DEDUPLICATED_BY_ID = f"""
SELECT *, count(*) OVER (PARTITION BY id) AS row_cnt FROM {FLAT_STAFF}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    salary DESC NULLS LAST, first_name DESC NULLS LAST, club DESC NULLS LAST,
    country DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST,
    dep_id DESC NULLS LAST) = 1
"""

RANKED = f"""
SELECT rank() OVER (ORDER BY gender NULLS FIRST, first_name DESC NULLS LAST) AS sort_rank,
       gender, first_name, id
FROM {FLAT_STAFF} ORDER BY sort_rank
"""

STAFF_INTAKE_DISTINCT = f"SELECT DISTINCT * EXCLUDE (batch) FROM ({STAFF_INTAKE_UNION})"

GENDER_STATS = f"""
SELECT gender, count(country) AS country_cnt, min({_AGE_EXPR}) AS min_age, min(age) AS min_age_text
FROM {FLAT_STAFF} GROUP BY gender
"""

WITHOUT_DEPARTMENT = f"""
SELECT * FROM {FLAT_STAFF} s WHERE NOT EXISTS (SELECT * FROM depts d WHERE d.id = s.dep_id)
"""

NAMES_BY_COUNTRY = f"""
SELECT country, count(*) FILTER (first_name = 'Anvel') AS anvel,
       count(*) FILTER (first_name = 'Mirsa') AS mirsa,
       count(*) FILTER (first_name = 'Torik') AS torik
FROM {FLAT_STAFF} GROUP BY country
"""

NAME_CELLS = f"""
SELECT country, unnest(['Anvel', 'Mirsa', 'Torik']) AS first_name,
       unnest([anvel, mirsa, torik]) AS cnt
FROM ({NAMES_BY_COUNTRY})
"""

SAMPLE_BY_ID = """
SELECT batch, id, first_name, salary, dep_id
FROM (SELECT 'staff' AS batch, * FROM staff UNION ALL SELECT 'intake', * FROM staff_intake)
WHERE ((id::HUGEINT * 2654435761) % 1000 + 1000) % 1000 < 500
"""

ROW_SUMS = f"""
SELECT id, salary::BIGINT + {_AGE_EXPR} AS salary_plus_age,
       try_cast(id::HUGEINT + salary AS BIGINT) AS id_plus_salary
FROM {FLAT_STAFF}
"""

SALARY_PLUS_AGE = f"""
SELECT id, salary::BIGINT + {_AGE_EXPR} AS salary_plus_age, strip_accents(first_name) AS plain_name
FROM {FLAT_STAFF}
"""

TEAM_AGGREGATES = """
SELECT dep_id, team, coalesce(sum(salary), 0)::BIGINT AS salary, count(id) AS id,
       min(first_name) AS first_name, max(second_name) AS second_name
FROM staff WHERE dep_id IS NOT NULL AND team IS NOT NULL GROUP BY dep_id, team
"""
