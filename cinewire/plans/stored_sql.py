"""The stored-table reports stated in plain SQL (DuckDB) over sentiment_scores."""

from cinewire.functions.text import WHITE_SPACE_CLASS, WHITE_SPACE_RUN
from cinewire.plans.feed_sql import CLEANED_FEED_SQL

SENTIMENT_TABLE_CHECK_SQL = f"""
WITH s AS (SELECT *, count(*) OVER (PARTITION BY title) AS tn, count(*) OVER (PARTITION BY id) AS idn
           FROM sentiment_scores)
SELECT id, 'null_ticker' AS rule FROM s WHERE ticker IS NULL
UNION ALL SELECT id, 'null_title' FROM s WHERE title IS NULL
UNION ALL SELECT id, 'repeated_title' FROM s WHERE title IS NOT NULL AND tn > 1
UNION ALL SELECT id, 'repeated_id' FROM s WHERE id IS NOT NULL AND idn > 1
UNION ALL SELECT id, 'score_range' FROM s WHERE sentiment_score < 0 OR sentiment_score > 1
UNION ALL SELECT id, 'untrimmed_title' FROM s
  WHERE regexp_matches(title, '^{WHITE_SPACE_CLASS}') OR regexp_matches(title, '{WHITE_SPACE_CLASS}$')
"""

TICKER_SENTIMENT_SUMMARY_SQL = """
SELECT ticker, count(*) AS articles, count(sentiment_score) AS scored, avg(sentiment_score) AS mean_score,
       min(sentiment_score) AS min_score, max(sentiment_score) AS max_score, max(processed_date) AS last_processed
FROM sentiment_scores WHERE ticker IS NOT NULL GROUP BY ticker
"""

TICKER_SENTIMENT_DAILY_SQL = """
SELECT ticker, CAST(timezone('UTC', processed_date) AS DATE) AS day, count(*) AS articles,
       avg(sentiment_score) AS mean_score
FROM sentiment_scores WHERE ticker IS NOT NULL GROUP BY 1, 2
"""

LATEST_STORED_PER_TICKER_SQL = """
SELECT * FROM (
  SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY processed_date DESC, id DESC) AS INTEGER) AS rank,
         id, title, processed_date FROM sentiment_scores WHERE ticker IS NOT NULL) WHERE rank <= 5
"""

RESCORE_STORED_ARTICLES_SQL = f"""
WITH found AS (
  SELECT url, title, arg_min(text, (ticker_pos, source_pos, link_pos)) AS text FROM ({CLEANED_FEED_SQL})
  WHERE text <> '' GROUP BY url, title),
filled AS (
  SELECT s.id, coalesce(s.article_text, f.text) AS text, s.sentiment_score AS previous_score
  FROM sentiment_scores s LEFT JOIN found f ON f.url = s.source_url AND f.title = s.title)
SELECT id, text AS article_text, CASE WHEN text IS NULL OR regexp_full_match(text, '({WHITE_SPACE_RUN})?') THEN 0.5
       ELSE CAST(('0x' || substr(sha256(text), 1, 8)) AS UBIGINT) / 4294967296.0 END AS sentiment_score, previous_score
FROM filled
"""
