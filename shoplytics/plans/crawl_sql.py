"""Reference SQL (DuckDB dialect) for the discovery and crawl-bookkeeping jobs, used in tests.

The storefront brand is the jobs' default brand.
"""

from __future__ import annotations

from shoplytics.plans.crawl import DEFAULT_BRAND

_AUTH = r"'^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)'"


def _authority(x: str) -> str:
    return f"nullif(CASE WHEN regexp_matches({x}, {_AUTH}) THEN regexp_extract({x}, {_AUTH}, 1) END, '')"


_HOST_TYPES = (
    "('view_product_detail', 'select_product_option', 'select_product_option_quality', "
    "'add_to_cart_action', 'product_detail_recommendation_visible')"
)
_PRODUCT_TYPES = (
    "('view_product_detail', 'select_product_option', 'select_product_option_quality', "
    "'add_to_cart_action', 'product_detail_recommendation_visible', 'product_detail_recommendation_noticed', "
    "'product_view_all_recommend_clicked')"
)

URL_AUTHORITIES_SQL = f"""
SELECT _id AS event_id, collection, current_url, {_authority('current_url')} AS authority
FROM shop_events WHERE {_authority('current_url')} IS NOT NULL
"""

FILTER_EVENT_TYPES_SQL = f"""
SELECT _id AS event_id, collection, time_stamp FROM shop_events WHERE collection IN {_PRODUCT_TYPES}
"""

RESOLVE_PRODUCT_ID_SQL = f"""
SELECT _id AS event_id, coalesce(nullif(product_id, ''), nullif(viewing_product_id, '')) AS product_id
FROM shop_events
WHERE collection IN {_PRODUCT_TYPES} AND coalesce(nullif(product_id, ''), nullif(viewing_product_id, '')) IS NOT NULL
"""

_HOSTS = f"""
hosts AS (
  SELECT DISTINCT {_authority('current_url')} AS domain FROM shop_events
  WHERE collection IN {_HOST_TYPES} AND {_authority('current_url')} IS NOT NULL
),
storefront AS (
  SELECT domain FROM hosts WHERE regexp_full_match(domain, '(?i)(www\\.)?{DEFAULT_BRAND}(\\.[a-z]{{2,}}){{1,2}}')
),
ids AS (
  SELECT product_id, CAST((row_number() OVER (ORDER BY product_id) - 1) // 3500 + 1 AS BIGINT) AS shard
  FROM (
    SELECT DISTINCT coalesce(nullif(product_id, ''), nullif(viewing_product_id, '')) AS product_id FROM shop_events
    WHERE collection IN {_PRODUCT_TYPES}
  ) WHERE product_id IS NOT NULL
),
frontier AS (
  SELECT s.domain, i.product_id, i.shard,
         'https://' || s.domain || '/catalog/product/view/id/' || i.product_id AS url,
         s.domain || '_' || i.product_id || '.json' AS file_name
  FROM ids i CROSS JOIN storefront s
),
current_ledger AS (
  SELECT id, domain, product_id, status, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY domain, product_id ORDER BY id DESC) AS rn FROM crawl_ledger
  ) WHERE rn = 1
)
"""

DISCOVER_HOSTS_SQL = f"WITH {_HOSTS} SELECT domain FROM hosts"

STOREFRONT_HOSTS_SQL = f"WITH {_HOSTS} SELECT domain FROM storefront ORDER BY domain"

HARVEST_PRODUCT_IDS_SQL = f"WITH {_HOSTS} SELECT product_id, shard FROM ids"

CRAWL_FRONTIER_SQL = f"WITH {_HOSTS} SELECT * FROM frontier"

UPSERT_LEDGER_SQL = f"WITH {_HOSTS} SELECT * FROM current_ledger"

PENDING_TASKS_SQL = f"""WITH {_HOSTS}
SELECT f.* FROM frontier f
WHERE NOT EXISTS (
  SELECT 1 FROM current_ledger l WHERE l.domain = f.domain AND l.product_id = f.product_id AND l.status = 'success'
)
"""

LEDGER_STATUS_COUNTS_SQL = f"""WITH {_HOSTS}
SELECT status, CAST(count(*) AS BIGINT) AS tasks FROM current_ledger GROUP BY status
UNION ALL SELECT 'total', CAST(count(*) AS BIGINT) FROM current_ledger
"""

CRAWL_PROGRESS_SQL = f"""WITH {_HOSTS},
j AS (SELECT f.*, l.status FROM frontier f LEFT JOIN current_ledger l USING (domain, product_id))
SELECT CAST(count(*) AS BIGINT) AS total_tasks,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status IN ('failed', 'error')) AS BIGINT) AS failed,
       CAST(count(*) - count(*) FILTER (WHERE status = 'success')
            - count(*) FILTER (WHERE status IN ('failed', 'error')) AS BIGINT) AS remaining
FROM j
"""

PENDING_BY_SHARD_SQL = f"""WITH {_HOSTS},
j AS (SELECT f.*, l.status FROM frontier f LEFT JOIN current_ledger l USING (domain, product_id))
SELECT shard, CAST(count(DISTINCT product_id) AS BIGINT) AS product_ids, CAST(count(*) AS BIGINT) AS tasks,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS completed,
       CAST(count(*) - count(*) FILTER (WHERE status = 'success') AS BIGINT) AS pending
FROM j GROUP BY shard
"""

NEW_HOSTS_SQL = f"""
SELECT {_authority('current_url')} AS domain, min(CAST(time_stamp AT TIME ZONE 'UTC' AS DATE)) AS first_day
FROM shop_events
WHERE collection IN {_HOST_TYPES} AND time_stamp IS NOT NULL AND {_authority('current_url')} IS NOT NULL
GROUP BY 1
"""

_OUTCOMES = """
fetches AS (SELECT DISTINCT ON (fetch_id) * FROM page_fetches),
numbered AS (
  SELECT domain, product_id, fetch_id, fetched_at,
         CASE WHEN status_code = 200 THEN 'fetched' WHEN status_code = 404 THEN 'not_found'
              WHEN error = 'exception' THEN 'error' END AS terminal,
         row_number() OVER (PARTITION BY domain, product_id ORDER BY attempt, fetched_at, fetch_id) AS n
  FROM fetches
),
decided AS (
  SELECT domain, product_id, terminal, n, fetch_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY domain, product_id ORDER BY n) AS k FROM numbered WHERE terminal IS NOT NULL
  ) WHERE k = 1
),
last_attempt AS (
  SELECT domain, product_id, n, fetch_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY domain, product_id ORDER BY n DESC) AS k FROM numbered
  ) WHERE k = 1
),
outcomes AS (
  SELECT l.domain, l.product_id,
         coalesce(d.terminal, CASE WHEN l.n >= 5 THEN 'failed_all_attempts' ELSE 'unfinished' END) AS outcome,
         CAST(coalesce(d.n, l.n) AS BIGINT) AS attempts,
         coalesce(d.fetch_id, l.fetch_id) AS decided_fetch_id,
         coalesce(d.fetched_at, l.fetched_at) AS decided_at
  FROM last_attempt l LEFT JOIN decided d USING (domain, product_id)
)
"""

CLASSIFY_FETCH_OUTCOMES_SQL = f"""WITH {_OUTCOMES}
SELECT domain, product_id, outcome,
       CASE WHEN outcome IN ('fetched', 'not_found') THEN 'success' WHEN outcome = 'failed_all_attempts' THEN 'failed'
            WHEN outcome = 'error' THEN 'error' END AS ledger_status,
       attempts, decided_fetch_id, decided_at
FROM outcomes
"""

_UPDATED = f"""{_OUTCOMES},
statuses AS (
  SELECT domain, product_id,
         CASE WHEN outcome IN ('fetched', 'not_found') THEN 'success' WHEN outcome = 'failed_all_attempts' THEN 'failed'
              WHEN outcome = 'error' THEN 'error' END AS status
  FROM outcomes
),
updated AS (
  SELECT domain, product_id, status, from_run FROM (
    SELECT *, row_number() OVER (PARTITION BY domain, product_id ORDER BY from_run DESC, id DESC) AS rn FROM (
      SELECT id, domain, product_id, status, false AS from_run FROM crawl_ledger
      UNION ALL SELECT 0, domain, product_id, status, true FROM statuses WHERE status IS NOT NULL
    )
  ) WHERE rn = 1
)
"""

UPDATE_LEDGER_FROM_FETCHES_SQL = f"WITH {_UPDATED} SELECT * FROM updated"

RESUME_PENDING_TASKS_SQL = f"""WITH {_HOSTS}, {_UPDATED}
SELECT f.* FROM frontier f
WHERE NOT EXISTS (
  SELECT 1 FROM updated u WHERE u.domain = f.domain AND u.product_id = f.product_id AND u.status = 'success'
)
"""

SHARD_PROGRESS_AFTER_RUN_SQL = f"""WITH {_HOSTS}, {_UPDATED},
j AS (SELECT f.*, u.status FROM frontier f LEFT JOIN updated u USING (domain, product_id))
SELECT shard, CAST(count(DISTINCT product_id) AS BIGINT) AS product_ids, CAST(count(*) AS BIGINT) AS tasks,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS completed,
       CAST(count(*) - count(*) FILTER (WHERE status = 'success') AS BIGINT) AS pending
FROM j GROUP BY shard
"""

READ_KEY_LIST_SQL = f"""WITH {_HOSTS}
SELECT 'hosts' AS list, domain AS value FROM storefront
UNION ALL SELECT 'product_ids', product_id FROM ids
"""

FETCH_OUTCOMES_BY_HOST_SQL = f"""WITH {_OUTCOMES}
SELECT domain, CAST(count(*) AS BIGINT) AS tasks,
       CAST(count(*) FILTER (WHERE outcome = 'fetched') AS BIGINT) AS fetched,
       CAST(count(*) FILTER (WHERE outcome = 'not_found') AS BIGINT) AS not_found,
       CAST(count(*) FILTER (WHERE outcome = 'failed_all_attempts') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE outcome = 'error') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE outcome = 'unfinished') AS BIGINT) AS unfinished,
       CAST(sum(attempts) AS BIGINT) AS attempts
FROM outcomes GROUP BY domain
"""
