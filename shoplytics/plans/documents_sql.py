"""Reference SQL (DuckDB dialect) for the dump and export jobs whose output is a round trip of a raw
table, used to test the DataFrame jobs. The tables are registered as views under their own names and
the session time zone is UTC."""

from __future__ import annotations

READ_EXCHANGE_RATES_SQL = """
SELECT country_name, country_code, currency_symbol, currency_name, exchange_rate_to_usd FROM currency_rates
"""

COMPACT_EVENT_DUMP_SQL = """
SELECT line FROM event_lines WHERE starts_with(file_name, 'summary_part')
"""

EXPORT_COLLECTIONS_SQL = """
SELECT 'shop_events' AS dataset, CAST(count(*) AS BIGINT) AS rows_written FROM shop_events
UNION ALL SELECT 'ip_places', CAST(count(*) AS BIGINT) FROM ip_places
UNION ALL SELECT 'product_catalog', CAST(count(*) AS BIGINT) FROM product_catalog
UNION ALL SELECT 'result_files', CAST(count(*) AS BIGINT) FROM result_files
"""

# ISO-8601 in UTC: seconds always, six fraction digits only when the microseconds are not zero.
JSON_SAFE_EVENTS_SQL = """
SELECT CAST(_id AS VARCHAR) AS event_id,
       CASE WHEN time_stamp IS NULL THEN NULL ELSE
         strftime(time_stamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN (epoch_us(time_stamp AT TIME ZONE 'UTC') % 1000000 + 1000000) % 1000000 <> 0
                 THEN '.' || lpad(CAST((epoch_us(time_stamp AT TIME ZONE 'UTC') % 1000000 + 1000000) % 1000000 AS VARCHAR), 6, '0')
                 ELSE '' END
         || '+00:00'
       END AS time_stamp_iso
FROM shop_events
"""
