"""The ratings reports stated in plain SQL over the users, ratings and movies tables.

Each constant computes the same rows as the function of the same name in
``cinewire.plans.ratings`` and is written for DuckDB, so the Spark plans can
be checked against an independent engine.
"""

from cinewire.functions.genres import REPORTED_GENRES

AGE_GROUP_CASE = """CASE WHEN age IS NULL OR age <= 19 THEN NULL
     WHEN age <= 25 THEN '20-25' WHEN age <= 35 THEN '26-35'
     WHEN age <= 45 THEN '36-45' ELSE '46+' END"""

MOVIE_GENRES_SQL = "SELECT movie_id, title, genre FROM (\n" + "\nUNION ALL\n".join(
    f"  SELECT movie_id, title, '{label}' AS genre, {flag} AS flag FROM movies"
    for flag, label in REPORTED_GENRES) + "\n) WHERE flag = 1"

MEAN_AGE_BY_OCCUPATION_SQL = """
SELECT occupation, round_even(avg(age) * 100, 0) / 100 AS mean_age
FROM users WHERE occupation IS NOT NULL GROUP BY occupation
"""

AGE_GROUPS_SQL = f"SELECT user_id, age, {AGE_GROUP_CASE} AS age_group FROM users"

TITLE_RATING_STATS_SQL = """
SELECT m.title, avg(r.rating) AS mean_rating, count(r.rating) AS rating_count
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id GROUP BY m.title
"""

TOP_RATED_MOVIES_SQL = f"""
SELECT * FROM ({TITLE_RATING_STATS_SQL}) WHERE rating_count >= 35
ORDER BY mean_rating DESC, title LIMIT 20
"""

TOP_RATED_BY_GENRE_SQL = f"""
WITH s AS (
  SELECT g.genre, g.title, avg(r.rating) AS mean_rating, count(r.rating) AS rating_count
  FROM ratings r JOIN ({MOVIE_GENRES_SQL}) g ON r.movie_id = g.movie_id
  GROUP BY g.genre, g.title HAVING count(r.rating) >= 35)
SELECT * FROM (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, title) AS INTEGER) AS rank,
         title, mean_rating, rating_count FROM s) WHERE rank <= 20
"""

GROUPED_USERS_SQL = f"""
SELECT user_id, occupation, age_group FROM (
  SELECT user_id, occupation, {AGE_GROUP_CASE} AS age_group FROM users)
WHERE occupation IS NOT NULL AND age_group IS NOT NULL
"""

TOP_RATED_BY_GROUP_SQL = f"""
WITH s AS (
  SELECT u.occupation, u.age_group, m.title, avg(r.rating) AS mean_rating, count(r.rating) AS rating_count
  FROM ratings r JOIN ({GROUPED_USERS_SQL}) u ON r.user_id = u.user_id
  JOIN movies m ON r.movie_id = m.movie_id
  GROUP BY 1, 2, 3 HAVING count(r.rating) >= 35)
SELECT * FROM (
  SELECT occupation, age_group,
         CAST(row_number() OVER (PARTITION BY occupation, age_group ORDER BY mean_rating DESC, title) AS INTEGER) AS rank,
         title, mean_rating, rating_count FROM s) WHERE rank <= 20
"""

GENRE_COUNTS_BY_GROUP_SQL = f"""
SELECT u.occupation, u.age_group, g.genre, count(*) AS count
FROM ratings r JOIN ({GROUPED_USERS_SQL}) u ON r.user_id = u.user_id
JOIN ({MOVIE_GENRES_SQL}) g ON r.movie_id = g.movie_id
GROUP BY 1, 2, 3
"""

TOP_GENRE_BY_GROUP_SQL = f"""
SELECT occupation, age_group, genre, count FROM (
  SELECT *, row_number() OVER (PARTITION BY occupation, age_group ORDER BY count DESC, genre) AS rn
  FROM ({GENRE_COUNTS_BY_GROUP_SQL})) WHERE rn = 1
"""

TOP_GENRE_BY_GROUP_WITH_EMPTY_SQL = f"""
WITH c AS ({GENRE_COUNTS_BY_GROUP_SQL}),
t AS ({TOP_GENRE_BY_GROUP_SQL}),
grid AS (SELECT DISTINCT c.occupation, l.age_group FROM c,
         (VALUES ('20-25'), ('26-35'), ('36-45'), ('46+')) l(age_group))
SELECT * FROM t
UNION ALL
SELECT g.occupation, g.age_group, (SELECT min(genre) FROM c) AS genre, CAST(0 AS BIGINT) AS count
FROM grid g WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.occupation = g.occupation AND t.age_group = g.age_group)
"""

USER_TITLE_RATINGS_SQL = """
SELECT r.user_id, m.title, avg(r.rating) AS rating, count(*) AS n
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL GROUP BY r.user_id, m.title
"""

CO_RATERS_WITH_TARGET_SQL = """
WITH rt AS (SELECT DISTINCT r.user_id, m.title FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
            WHERE r.rating IS NOT NULL)
SELECT o.title, count(*) AS co_occurrence
FROM rt o JOIN (SELECT user_id FROM rt WHERE title = 'Quiet Harbor, The (1996)') t ON o.user_id = t.user_id
WHERE o.title <> 'Quiet Harbor, The (1996)'
GROUP BY o.title
"""

_PEARSON = """count(*) AS co_occurrence,
  CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
       THEN round(covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)), 6) END AS score"""

TARGET_CORRELATIONS_SQL = f"""
WITH cells AS ({USER_TITLE_RATINGS_SQL}),
t AS (SELECT user_id, rating AS x FROM cells WHERE title = 'Quiet Harbor, The (1996)'),
p AS (SELECT c.title, t.x, c.rating AS y FROM cells c JOIN t ON c.user_id = t.user_id
      WHERE c.title <> 'Quiet Harbor, The (1996)'),
s AS (SELECT title, {_PEARSON} FROM p GROUP BY title)
SELECT title, score, co_occurrence FROM s WHERE score IS NOT NULL
"""

SIMILAR_MOVIES_SQL = f"""
SELECT * FROM ({TARGET_CORRELATIONS_SQL}) WHERE co_occurrence >= 50
ORDER BY score DESC, title LIMIT 10
"""

SIMILAR_MOVIES_WITH_STRENGTH_SQL = f"""
SELECT s.title, s.score, s.co_occurrence, st.rating_count AS strength
FROM ({SIMILAR_MOVIES_SQL}) s LEFT JOIN ({TITLE_RATING_STATS_SQL}) st ON s.title = st.title
"""

MOVIE_PAIR_SIMILARITY_SQL = f"""
WITH cells AS ({USER_TITLE_RATINGS_SQL}),
p AS (SELECT a.title AS title_a, b.title AS title_b, a.rating AS x, b.rating AS y
      FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.title < b.title),
s AS (SELECT title_a, title_b, {_PEARSON} FROM p GROUP BY title_a, title_b)
SELECT title_a, title_b, score, co_occurrence FROM s
WHERE score IS NOT NULL AND co_occurrence >= 50
"""

SIMILAR_MOVIES_ALL_SQL = f"""
WITH p AS ({MOVIE_PAIR_SIMILARITY_SQL}),
b AS (SELECT title_a AS title, title_b AS similar_title, score, co_occurrence FROM p
      UNION ALL SELECT title_b, title_a, score, co_occurrence FROM p)
SELECT * FROM (
  SELECT title, CAST(row_number() OVER (PARTITION BY title ORDER BY score DESC, similar_title) AS INTEGER) AS rank,
         similar_title, score, co_occurrence FROM b) WHERE rank <= 10
"""

ORPHAN_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.unix_timestamp,
  CASE WHEN m.movie_id IS NULL AND u.user_id IS NULL THEN 'both'
       WHEN m.movie_id IS NULL THEN 'movie' ELSE 'user' END AS missing
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
LEFT JOIN users u ON r.user_id = u.user_id
WHERE m.movie_id IS NULL OR u.user_id IS NULL
"""

SHARED_MOVIE_TITLES_SQL = """
SELECT title, list_sort(list(movie_id)) AS movie_ids, count(*) AS n_ids
FROM movies GROUP BY title HAVING count(*) >= 2
"""
