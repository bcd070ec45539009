"""Expected results of the recommendation queries as DuckDB SQL, for tests."""

from reelstat.plans import model_sql

# lists of similar movies (ranked), from the rated rows r
RANKED = """
mean AS (SELECT avg(rating) AS mu FROM r),
items AS (SELECT movie_id, count(*) AS n, sum(rating - mu) / (count(*) + 4.775) AS b_i FROM r, mean GROUP BY movie_id),
users AS (SELECT user_id, sum(rating - mu - b_i) / (count(*) + 4.775) AS b_u FROM r JOIN items USING (movie_id), mean GROUP BY user_id),
v AS (SELECT user_id, movie_id, round(avg(rating - mu - b_i - b_u), 9) AS e
      FROM r JOIN items USING (movie_id) JOIN users USING (user_id), mean
      WHERE n >= 20 AND movie_id IN (SELECT movie_id FROM movies) GROUP BY user_id, movie_id),
norms AS (SELECT movie_id, sum(e * e) AS s FROM v GROUP BY movie_id HAVING sum(e * e) > 0),
dots AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.e * b.e) AS dot, count(*) AS n_common
         FROM v a JOIN v b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
sims AS (SELECT d.movie_id, similar_id, dot / sqrt(x.s * y.s) AS similarity, n_common
         FROM dots d JOIN norms x ON x.movie_id = d.movie_id JOIN norms y ON y.movie_id = similar_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS INT) AS rank
           FROM sims WHERE round(similarity, 9) > 0)
"""

SIMILAR_MOVIES = f"""
WITH r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
{RANKED}
SELECT movie_id, rank, m.title, similar_id, o.title AS similar_title, similarity, n_common
FROM ranked JOIN movies m USING (movie_id) JOIN movies o ON o.movie_id = similar_id WHERE rank <= 10
"""

EVALUATE_RECOMMENDATIONS = f"""
WITH split AS ({model_sql.ORACLES["split_train_validation"]}),
r AS (SELECT user_id, movie_id, rating FROM split WHERE NOT is_validation),
{RANKED},
pairs AS (SELECT DISTINCT user_id, movie_id FROM r),
candidates AS (SELECT u.user_id, i.movie_id, i.n, round(i.b_i, 9) AS b_i
               FROM users u, items i WHERE i.movie_id IN (SELECT movie_id FROM movies)
               AND (u.user_id, i.movie_id) NOT IN (SELECT (user_id, movie_id) FROM pairs)),
liked AS (SELECT DISTINCT user_id, movie_id FROM split JOIN candidates USING (user_id, movie_id) WHERE is_validation AND rating >= 4),
scores AS (SELECT l.user_id, s.similar_id AS movie_id, round(sum(similarity), 9) AS score
           FROM (SELECT DISTINCT user_id, movie_id FROM r WHERE rating >= 4) l JOIN ranked s ON s.movie_id = l.movie_id AND s.rank <= 10
           GROUP BY ALL),
options AS (SELECT 'predicted' AS kind, user_id, movie_id, b_i AS score FROM candidates
            UNION ALL SELECT 'popular', user_id, movie_id, n FROM candidates
            UNION ALL SELECT 'similar', user_id, movie_id, score FROM scores JOIN candidates USING (user_id, movie_id)),
lists AS (SELECT * FROM options WHERE user_id IN (SELECT user_id FROM liked)
          QUALIFY row_number() OVER (PARTITION BY kind, user_id ORDER BY score DESC, movie_id) <= 10),
per_user AS (SELECT kind, user_id, count(l.movie_id) AS hits, (SELECT count(*) FROM liked k WHERE k.user_id = o.user_id) AS n_liked
             FROM lists o LEFT JOIN liked l USING (user_id, movie_id) GROUP BY kind, user_id),
total AS (SELECT count(DISTINCT user_id) AS n FROM liked)
SELECT kind, n AS n_users, sum(CAST(hits > 0 AS INT)) / n AS hit_rate, sum(hits / n_liked) / n AS recall,
       (SELECT count(DISTINCT movie_id) FROM lists x WHERE x.kind = p.kind) AS n_listed
FROM per_user p, total GROUP BY kind, n
"""

ORACLES = {}
