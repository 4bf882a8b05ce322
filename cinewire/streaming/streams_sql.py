"""Final results of the streams stated in plain SQL (DuckDB) over the whole input.

A stream's final result must not depend on how its input was batched, so
each equals a query over all rows; where order matters it is arrival order
(arrived_at, ticker_pos, source_pos, link_pos).
"""

from cinewire.plans.feed_sql import CLEANED_FEED_SQL, FINGERPRINT, PLACEHOLDER_SCORE, TICKER_MENTIONS_SQL
from cinewire.plans.ratings_sql import TITLE_RATING_STATS_SQL, TOP_RATED_MOVIES_SQL

STREAM_TITLE_STATS_SQL = TITLE_RATING_STATS_SQL
STREAM_TOP_RATED_SQL = TOP_RATED_MOVIES_SQL
STREAM_TICKER_MENTIONS_SQL = TICKER_MENTIONS_SQL

STREAM_ARTICLE_YIELD_SQL = """
SELECT ticker_pos, source_pos, count(*) AS articles FROM (
  SELECT DISTINCT ticker_pos, source_pos, link_pos FROM article_feed) GROUP BY ticker_pos, source_pos
"""

_ARRIVED = CLEANED_FEED_SQL.replace("SELECT DISTINCT ticker,", "SELECT DISTINCT arrived_at, ticker,")

STREAM_CLEAN_DEDUP_SQL = f"""
SELECT ticker, ticker_pos, source_pos, link_pos, title, text, url FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, {FINGERPRINT}
                               ORDER BY arrived_at, ticker_pos, source_pos, link_pos) AS rn
  FROM ({_ARRIVED})) WHERE rn = 1
"""

INGEST_FEED_STREAM_SQL = f"""
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, {FINGERPRINT}
                                 ORDER BY arrived_at, ticker_pos, source_pos, link_pos) AS rn
    FROM ({_ARRIVED})) WHERE rn = 1 AND ticker IS NOT NULL AND title IS NOT NULL),
f AS (SELECT * FROM (SELECT * EXCLUDE (rn), row_number() OVER (
        PARTITION BY title ORDER BY arrived_at, ticker_pos, source_pos, link_pos) AS rn FROM d) WHERE rn = 1),
new AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM sentiment_scores s WHERE s.title = f.title))
SELECT CAST((SELECT coalesce(max(id), 0) FROM sentiment_scores)
            + row_number() OVER (ORDER BY arrived_at, ticker_pos, source_pos, link_pos) AS BIGINT) AS id,
       ticker, title, text AS article_text, url AS source_url, {PLACEHOLDER_SCORE} AS sentiment_score,
       (SELECT max(arrived_at) FROM article_feed) AS processed_date
FROM new
"""
