"""DuckDB SQL with the expected results of the activity tables."""

ACTIVE_USERS_SQL = """
WITH seen AS (SELECT DISTINCT user_id, CAST(floor(ts / 86400.0) AS INTEGER) AS d FROM ratings WHERE ts BETWEEN 0 AND 253402300799),
     days AS (SELECT DISTINCT d FROM seen),
     firsts AS (SELECT d, count(*) AS n FROM (SELECT min(d) AS d FROM seen GROUP BY user_id) GROUP BY d)
SELECT DATE '1970-01-01' + days.d AS day, count(DISTINCT user_id) FILTER (WHERE seen.d = days.d) AS users_1,
       count(DISTINCT user_id) FILTER (WHERE seen.d > days.d - 7) AS users_7, count(DISTINCT user_id) AS users_30,
       coalesce(any_value(firsts.n), 0) AS new_users
FROM days JOIN seen ON seen.d BETWEEN days.d - 29 AND days.d LEFT JOIN firsts ON firsts.d = days.d GROUP BY days.d
"""

ORACLES = {"active_users": ACTIVE_USERS_SQL}
