"""The feed jobs stated in plain SQL (DuckDB) over article_feed, tickers and sentiment_scores.

Each constant computes the same rows as the function of the same name in
``cinewire.plans.feed``; the white-space class is the one Spark uses.
"""

from cinewire.functions.text import EDGE_WHITE_SPACE, WHITE_SPACE_RUN

CLEAN_TITLE = f"regexp_replace(title, '{EDGE_WHITE_SPACE}', '', 'g')"
CLEAN_TEXT = f"trim(regexp_replace(text, '{WHITE_SPACE_RUN}', ' ', 'g'), ' ')"
FINGERPRINT = "sha256(coalesce(title, '') || substr(coalesce(text, ''), 1, 200))"
PLACEHOLDER_SCORE = """CASE WHEN text IS NULL OR text = '' THEN 0.5
     ELSE CAST(('0x' || substr(sha256(text), 1, 8)) AS UBIGINT) / 4294967296.0 END"""

CLEANED_FEED_SQL = f"""
SELECT DISTINCT ticker, ticker_pos, source_pos, link_pos, {CLEAN_TITLE} AS title, {CLEAN_TEXT} AS text, url
FROM article_feed
"""

CLEAN_ARTICLE_TEXT_SQL = f"""
SELECT ticker_pos, source_pos, link_pos, title, text FROM ({CLEANED_FEED_SQL})
"""

CONTENT_FINGERPRINTS_SQL = f"""
SELECT ticker_pos, source_pos, link_pos, {FINGERPRINT} AS fingerprint FROM ({CLEANED_FEED_SQL})
"""

CLEAN_ARTICLES_SQL = f"""
SELECT ticker, ticker_pos, source_pos, link_pos, title, text, url FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, {FINGERPRINT}
                               ORDER BY ticker_pos, source_pos, link_pos) AS rn
  FROM ({CLEANED_FEED_SQL})) WHERE rn = 1
"""

SCORE_ARTICLES_SQL = f"""
SELECT ticker_pos, source_pos, link_pos, {PLACEHOLDER_SCORE} AS sentiment_score FROM ({CLEAN_ARTICLES_SQL})
"""

_APPENDED = f"""
WITH k AS (SELECT * FROM ({CLEAN_ARTICLES_SQL}) WHERE ticker IS NOT NULL AND title IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY ticker_pos, source_pos, link_pos) AS rn
                     FROM k) WHERE rn = 1),
new AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM sentiment_scores s WHERE s.title = f.title))
"""

LOAD_ARTICLE_FEED_SQL = _APPENDED + f"""
SELECT CAST((SELECT coalesce(max(id), 0) FROM sentiment_scores)
            + row_number() OVER (ORDER BY ticker_pos, source_pos, link_pos) AS BIGINT) AS id,
       ticker, title, text AS article_text, url AS source_url, {PLACEHOLDER_SCORE} AS sentiment_score,
       (SELECT max(arrived_at) FROM article_feed) AS processed_date
FROM new
"""

INSERT_REJECTS_SQL = f"""
WITH d AS (SELECT DISTINCT ticker_pos, source_pos, link_pos FROM article_feed),
ca AS ({CLEAN_ARTICLES_SQL}),
{_APPENDED.strip()[len('WITH '):]}
SELECT ticker_pos, source_pos, link_pos,
  CASE WHEN NOT EXISTS (SELECT 1 FROM ca WHERE ca.ticker_pos = d.ticker_pos AND ca.source_pos = d.source_pos
                        AND ca.link_pos = d.link_pos) THEN 'duplicate'
       WHEN EXISTS (SELECT 1 FROM ca WHERE ca.ticker_pos = d.ticker_pos AND ca.source_pos = d.source_pos
                    AND ca.link_pos = d.link_pos AND (ca.ticker IS NULL OR ca.title IS NULL)) THEN 'null_key'
       ELSE 'title_taken' END AS reason
FROM d
WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.ticker_pos = d.ticker_pos AND new.source_pos = d.source_pos
                  AND new.link_pos = d.link_pos)
"""

SHARED_TITLE_ARTICLES_SQL = f"""
WITH r AS (SELECT ticker, ticker_pos, source_pos, link_pos, {CLEAN_TITLE} AS title FROM article_feed
           WHERE ticker IS NOT NULL AND title IS NOT NULL)
SELECT title, list_sort(list(DISTINCT ticker)) AS tickers,
       arg_min(ticker, (ticker_pos, source_pos, link_pos)) AS first_ticker
FROM r GROUP BY title HAVING count(DISTINCT ticker) >= 2
"""

TICKER_MENTIONS_SQL = """
WITH r AS (SELECT DISTINCT ticker_pos, source_pos, link_pos, title FROM article_feed WHERE title IS NOT NULL),
h AS (SELECT t.ticker_pos AS tpos, r.ticker_pos AS rpos FROM tickers t JOIN r
      ON contains(lower(r.title), lower(t.ticker)))
SELECT t.ticker, t.ticker_pos,
       CAST(count(h.tpos) AS BIGINT) AS mentions,
       CAST(count(CASE WHEN h.rpos <> h.tpos THEN 1 END) AS BIGINT) AS filed_elsewhere
FROM tickers t LEFT JOIN h ON h.tpos = t.ticker_pos
GROUP BY t.ticker, t.ticker_pos
"""
