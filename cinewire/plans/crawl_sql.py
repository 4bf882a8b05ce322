"""The crawl jobs that plain SQL can state (DuckDB): URL building and page resolution.

The jobs that read HTML have no SQL statement; they are checked against
hand-built pages instead.
"""

SEARCH_URLS_SQL = """
SELECT t.ticker, t.ticker_pos, s.source, s.source_pos,
       replace(s.url_template, '{}', replace(t.ticker, ' ', '+')) AS url
FROM tickers t CROSS JOIN news_sources s WHERE s.kind = 'search'
"""

RESOLVE_PAGES_SQL = """
SELECT url, status, html, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn
  FROM web_pages WHERE status < 400 AND html IS NOT NULL) WHERE rn = 1
"""

CRAWL_HEALTH_SQL = r"""
WITH f AS (
  SELECT regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1) AS host, url, fetched_at,
         coalesce(status < 400 AND html IS NOT NULL, false) AS ok
  FROM web_pages),
u AS (
  SELECT host, url, count(*) AS n, count(*) FILTER (WHERE NOT ok) AS failed, bool_or(ok) AS any_ok,
         max(fetched_at) AS last, max(fetched_at) FILTER (WHERE ok) AS last_ok
  FROM f GROUP BY host, url)
SELECT host, CAST(sum(n) AS BIGINT) AS fetches, CAST(sum(failed) AS BIGINT) AS failed_fetches,
       count(*) AS urls, count(*) FILTER (WHERE NOT any_ok) AS unusable_urls,
       max(last) AS last_fetch, max(last_ok) AS last_good_fetch
FROM u GROUP BY host
"""
