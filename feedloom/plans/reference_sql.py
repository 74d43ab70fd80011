"""Independent SQL statements of what some jobs return, for testing them.

Written for DuckDB over the same tables registered as views under their
names. Each constant restates one job's definition without using the Spark
code; the tests run both and compare.
"""

# Python's str.isspace() characters as an RE2 class.
_WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

URL_LINES_SQL = f"""
SELECT universe, line_no, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS url
FROM universe_lines
WHERE regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') <> ''
  AND NOT starts_with(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g'), '#')
"""

URL_VALIDITY_SQL = f"""
WITH u AS ({URL_LINES_SQL}),
a AS (SELECT *, regexp_extract(url, '^(?i)https?://([^/?#]*)', 1) AS auth FROM u)
SELECT universe, line_no, url,
       regexp_matches(url, '^(?i)https?://[^/?#]')
       AND (contains(auth, '[') = contains(auth, ']')) AS valid
FROM a
"""

FETCH_LIST_SQL = f"""
SELECT universe, url, CAST(min(line_no) AS INTEGER) AS feed_pos, count(*) AS copies
FROM ({URL_VALIDITY_SQL}) WHERE valid GROUP BY universe, url
"""

URL_LIST_COUNTS_SQL = f"""
WITH v AS ({URL_VALIDITY_SQL}), d AS ({FETCH_LIST_SQL}),
names AS (SELECT DISTINCT universe FROM universe_lines)
SELECT n.universe,
       (SELECT count(*) FROM v WHERE v.universe = n.universe) AS url_lines,
       (SELECT count(*) FROM v WHERE v.universe = n.universe AND NOT v.valid) AS urls_invalid,
       (SELECT coalesce(sum(copies - 1), 0) FROM d WHERE d.universe = n.universe)::BIGINT
           AS urls_duplicate,
       (SELECT count(*) FROM d WHERE d.universe = n.universe) AS feeds_total
FROM names n
"""

SHARED_FEEDS_SQL = f"""
SELECT url, count(*) AS n_universes, list_sort(list(universe)) AS universes
FROM ({FETCH_LIST_SQL}) GROUP BY url HAVING count(*) >= 2
"""

_HOST = ("regexp_replace(regexp_replace(lower(regexp_extract(url, "
         "'^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)), '^.*@', ''), ':[^:]*$', '')")

HOST_DAILY_ERRORS_SQL = f"""
SELECT {_HOST} AS host, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       count(*) AS fetches,
       count(*) FILTER (WHERE status IS NULL) AS raised,
       count(*) FILTER (WHERE status >= 400) AS http_errors,
       (count(*) FILTER (WHERE status IS NULL) + count(*) FILTER (WHERE status >= 400))
           / count(*) AS error_share
FROM fetch_log GROUP BY ALL
"""

SNAPSHOT_RULE_FAILURES_SQL = """
SELECT fetch_id,
       CASE WHEN error IS NOT NULL AND status IS NOT NULL THEN 'raised_with_status'
            WHEN error IS NULL AND status IS NULL THEN 'no_outcome'
            WHEN status NOT BETWEEN 100 AND 599 THEN 'bad_status'
            WHEN status = 200 AND body IS NULL THEN 'missing_body' END AS reason
FROM fetch_log
WHERE (error IS NOT NULL AND status IS NOT NULL) OR (error IS NULL AND status IS NULL)
   OR status NOT BETWEEN 100 AND 599 OR (status = 200 AND body IS NULL)
"""

ENTRY_LABELS_SQL = """
SELECT item_id, CASE WHEN feed_title IS NOT NULL AND feed_title <> '' THEN feed_title
                     ELSE url END AS feed_source
FROM feed_items
"""

ENTRY_LINKS_SQL = """
SELECT item_id, coalesce(nullif(link, ''), nullif(guid, ''), '') AS link FROM feed_items
"""

_NAMES = ("list_filter(list_transform(authors, lambda a: a.name), "
          "lambda n: n IS NOT NULL AND n <> '')")

ENTRY_AUTHORS_SQL = f"""
SELECT item_id,
       CASE WHEN len(coalesce({_NAMES}, [])) > 0 THEN array_to_string({_NAMES}, ', ')
            WHEN author IS NOT NULL AND author <> '' THEN author ELSE '' END AS authors
FROM feed_items
"""

FIELD_COVERAGE_SQL = f"""
SELECT universe, url, count(*) AS entries,
       count(*) FILTER (WHERE coalesce(title, '') <> '') AS with_title,
       count(*) FILTER (WHERE coalesce(link, '') <> '') AS with_link,
       count(*) FILTER (WHERE coalesce(guid, '') <> '') AS with_guid,
       count(*) FILTER (WHERE coalesce(published, '') <> '' OR coalesce(updated, '') <> ''
                        OR coalesce(pubdate, '') <> '') AS with_date,
       count(*) FILTER (WHERE len(coalesce({_NAMES}, [])) > 0
                        OR coalesce(author, '') <> '') AS with_author,
       count(*) FILTER (WHERE coalesce(content[1].value, '') <> '') AS with_content
FROM feed_items GROUP BY universe, url
"""

TITLE_COLLISIONS_SQL = f"""
WITH l AS (SELECT DISTINCT universe, url, feed_source
           FROM feed_items JOIN ({ENTRY_LABELS_SQL}) USING (item_id))
SELECT universe, feed_source, count(*) AS n_urls, list_sort(list(url)) AS urls
FROM l GROUP BY universe, feed_source HAVING count(*) >= 2
"""

_KEY = "sha256(trim(lower(title || '|' || feed_source || '|' || date_iso)))"

HISTORY_SQL = f"""
SELECT universe, article_key, run_id, hist_id, title, content, date_iso, authors, feed_source,
       link, published_at, fetched_at
FROM (SELECT *, {_KEY} AS article_key,
             row_number() OVER (PARTITION BY universe, {_KEY} ORDER BY run_id, hist_id) AS rn
      FROM article_history)
WHERE rn = 1
"""

REPEATED_RUNS_SQL = """
SELECT universe, run_id, count(*) AS rows, count(DISTINCT hist_id) AS distinct_ids
FROM article_history GROUP BY universe, run_id
HAVING count(*) > count(DISTINCT hist_id)
"""

LATE_ARTICLES_SQL = f"""
SELECT universe, article_key, published_at, fetched_at,
       (epoch_us(fetched_at) - epoch_us(published_at)) / 86400e6 AS lag_days
FROM ({HISTORY_SQL})
WHERE published_at IS NOT NULL AND (epoch_us(fetched_at) - epoch_us(published_at)) / 86400e6 > 7
"""

DAILY_SOURCE_COUNTS_SQL = f"""
SELECT universe, feed_source,
       CAST(timezone('UTC', coalesce(published_at, fetched_at)) AS DATE) AS day,
       count(*) AS articles
FROM ({HISTORY_SQL}) GROUP BY ALL
"""

RECENT_ARTICLES_SQL = f"""
SELECT universe, CAST(rank AS INTEGER) AS rank, article_key, title, feed_source, event_at
FROM (SELECT *, coalesce(published_at, fetched_at) AS event_at,
             row_number() OVER (PARTITION BY universe
                                ORDER BY coalesce(published_at, fetched_at) DESC, article_key)
                 AS rank
      FROM ({HISTORY_SQL}))
WHERE rank <= 20
"""

RECENT_WINDOW_SQL = f"""
SELECT universe, article_key, hist_id, title, content,
       coalesce(published_at, fetched_at) AS event_at
FROM ({HISTORY_SQL})
WHERE coalesce(published_at, fetched_at) > TIMESTAMPTZ '2026-08-27 00:00:00+00'
  AND coalesce(published_at, fetched_at) <= TIMESTAMPTZ '2026-09-03 00:00:00+00'
"""

SYNDICATED_SQL = f"""
SELECT universe,
       trim(regexp_replace(lower(title), '{_WS}+', ' ', 'g')) AS title_norm, date_iso,
       count(DISTINCT feed_source) AS n_sources, list_sort(list(DISTINCT feed_source)) AS sources
FROM ({HISTORY_SQL}) WHERE title <> ''
GROUP BY ALL HAVING count(DISTINCT feed_source) >= 2
"""

PROLIFIC_AUTHORS_SQL = f"""
WITH names AS (
  SELECT DISTINCT universe, article_key,
         regexp_replace(unnest(string_split(authors, ', ')), '^{_WS}+|{_WS}+$', '', 'g') AS author
  FROM ({HISTORY_SQL})),
counts AS (SELECT universe, author, count(*) AS articles FROM names WHERE author <> ''
           GROUP BY ALL)
SELECT universe, CAST(rank AS INTEGER) AS rank, author, articles
FROM (SELECT *, row_number() OVER (PARTITION BY universe ORDER BY articles DESC, author) AS rank
      FROM counts)
WHERE rank <= 10
"""

RUN_AS_OF_SQL = """
WITH runs AS (
  SELECT universe, max(run_id) AS run_id FROM (SELECT DISTINCT universe, run_id FROM article_history)
  WHERE strptime(run_id, '%Y%m%dT%H%M%SZ') <= TIMESTAMP '2026-08-15 00:00:00'
  GROUP BY universe)
SELECT DISTINCT universe, run_id, hist_id, title, feed_source
FROM article_history JOIN runs USING (universe, run_id)
"""
