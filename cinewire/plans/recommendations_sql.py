"""Recommendations and the wide table of ratings in plain SQL, to check the Spark plans with another engine."""

from cinewire.plans.ratings_sql import SIMILAR_MOVIES_ALL_SQL, TITLE_RATING_STATS_SQL, USER_TITLE_RATINGS_SQL

PREDICTED_RATINGS_SQL = f"""
WITH cells AS ({USER_TITLE_RATINGS_SQL}), alike AS ({SIMILAR_MOVIES_ALL_SQL})
SELECT c.user_id, s.similar_title AS title, round(sum(s.score * c.rating) / sum(s.score), 6) AS predicted_rating,
       round(sum(s.score), 6) AS evidence
FROM cells c JOIN alike s ON s.title = c.title AND s.score > 0
WHERE NOT EXISTS (SELECT 1 FROM cells r WHERE r.user_id = c.user_id AND r.title = s.similar_title)
GROUP BY c.user_id, s.similar_title
"""

RECOMMEND_TITLES_SQL = f"""
SELECT user_id, CAST(row_number() OVER (
         PARTITION BY user_id ORDER BY predicted_rating DESC, evidence DESC, title) AS INTEGER) AS rank,
       title, predicted_rating, evidence
FROM ({PREDICTED_RATINGS_SQL}) QUALIFY rank <= 10
"""

BACKTEST_RECOMMENDATIONS_SQL = f"""
WITH later AS (
  SELECT r.user_id, m.title, avg(r.rating) AS rating FROM panel_ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating IS NOT NULL AND r.unix_timestamp >= epoch(TIMESTAMP '2025-01-01') GROUP BY r.user_id, m.title),
ratings AS (SELECT * FROM panel_ratings WHERE unix_timestamp < epoch(TIMESTAMP '2025-01-01')),
known AS ({USER_TITLE_RATINGS_SQL}), predicted AS ({PREDICTED_RATINGS_SQL}), recommended AS ({RECOMMEND_TITLES_SQL}),
stats AS ({TITLE_RATING_STATS_SQL})
SELECT l.user_id, l.title, l.rating, p.predicted_rating, r.rank, s.mean_rating AS title_mean
FROM later l LEFT JOIN predicted p ON p.user_id = l.user_id AND p.title = l.title
LEFT JOIN recommended r ON r.user_id = l.user_id AND r.title = l.title LEFT JOIN stats s ON s.title = l.title
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = l.user_id AND k.title = l.title)
"""

TITLE_RATING_MATRIX_SQL = f"""
WITH top AS (SELECT title, row_number() OVER (ORDER BY rating_count DESC, title) AS place
             FROM ({TITLE_RATING_STATS_SQL}) QUALIFY place <= 5)
SELECT c.user_id, {', '.join(f'max(c.rating) FILTER (t.place = {i}) AS rating_{i}' for i in range(1, 6))}
FROM ({USER_TITLE_RATINGS_SQL}) c JOIN top t ON t.title = c.title GROUP BY c.user_id
"""
