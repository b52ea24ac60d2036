"""Reference SQL (DuckDB) for jobs on what devices looked at; the tests compare the jobs with it."""

RELATED_PRODUCTS_SQL = """
WITH views AS (
  SELECT DISTINCT device_id, coalesce(nullif(product_id, ''), nullif(viewing_product_id, '')) AS product_id
  FROM shop_events
  WHERE collection = 'view_product_detail' AND device_id <> ''
), viewed AS (
  SELECT * FROM views WHERE product_id IS NOT NULL
), viewers AS (
  SELECT product_id, count(*) AS n FROM viewed GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_devices
  FROM viewed a JOIN viewed b ON a.device_id = b.device_id AND a.product_id <> b.product_id
  GROUP BY ALL
), scored AS (
  SELECT p.*, shared_devices / (a.n + b.n - shared_devices) AS similarity
  FROM pairs p JOIN viewers a USING (product_id) JOIN viewers b ON b.product_id = p.related_product_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_product_id) AS rank FROM scored
)
SELECT product_id, rank, related_product_id, shared_devices, similarity FROM ranked WHERE rank <= 10
"""
