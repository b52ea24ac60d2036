"""Reference SQL (DuckDB dialect) for the warehouse models, used to test the DataFrame jobs.

Each constant computes one model straight from the raw tables, registered as views under their
own names, following the same rules as ``shoplytics.operators.warehouse`` and ``marts``.
"""

from __future__ import annotations

# White space removed by trimming: RE2's \s plus VT, NEL and the Unicode separators.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def _num(x: str) -> str:
    t = _trim(x)
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END, 0.0)"
    )


def _unknown(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN {t} IS NULL OR {t} = '' THEN 'Unknown' ELSE {t} END)"


def _key(*parts: str) -> str:
    joined = ", ".join(f"coalesce({_trim(p)}, '')" for p in parts)
    return f"('0x' || substr(md5(concat_ws(chr(31), {joined})), 1, 15))::BIGINT"


def _valid(*cols: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL AND {_trim(c)} NOT IN ('', '-')" for c in cols)


_DATE_KEY = "CAST(strftime(time_stamp AT TIME ZONE 'UTC', '%Y%m%d') AS BIGINT)"

_BASE = f"""
checkouts AS (
  SELECT * FROM shop_events WHERE collection = 'checkout_success' AND cart_products IS NOT NULL
),
places AS (
  SELECT ip, {_trim('city')} AS city, {_trim('region')} AS region, {_trim('country_short')} AS country_short,
         {_trim('country_long')} AS country_name
  FROM ip_places WHERE {_valid('city', 'region', 'country_short', 'country_long')}
),
items AS (
  SELECT ip, order_id, user_id_db, time_stamp, local_time, item
  FROM (SELECT ip, order_id, user_id_db, time_stamp, local_time, unnest(cart_products) AS item FROM checkouts)
  WHERE item.product_id IS NOT NULL
),
lines AS (
  SELECT {_key('i.ip', 'i.order_id', 'CAST(i.item.product_id AS VARCHAR)')} AS sales_hash_key,
         coalesce({_int('i.user_id_db')}, -1) AS user_key,
         {_key('p.country_name', 'p.city', 'p.region')} AS location_key,
         coalesce({_int('i.order_id')}, -1) AS order_key,
         CAST(strftime(i.time_stamp AT TIME ZONE 'UTC', '%Y%m%d') AS BIGINT) AS date_key,
         i.local_time, i.ip AS ip_address, i.item.product_id AS product_key,
         CAST(sum({_int('i.item.amount')}) AS BIGINT) AS product_quantity,
         avg({_num('i.item.price')}) AS product_price,
         {_unknown('i.item.currency')} AS product_currency
  FROM items i JOIN places p ON i.ip = p.ip
  GROUP BY ALL
),
stg_sales_order AS (
  SELECT l.sales_hash_key, l.product_key, l.user_key, l.location_key, l.date_key, l.order_key, l.local_time,
         l.ip_address, l.product_quantity,
         l.product_price * coalesce(r.exchange_rate_to_usd, 1.0) AS product_price_usd,
         coalesce(r.currency_symbol, 'Unknown') AS product_currency,
         l.product_quantity * l.product_price * coalesce(r.exchange_rate_to_usd, 1.0) AS line_total_usd
  FROM lines l LEFT JOIN currency_rates r ON r.currency_symbol = l.product_currency
),
fact_sales_order AS (SELECT DISTINCT * FROM stg_sales_order),
dim_date AS (
  SELECT DISTINCT {_DATE_KEY} AS date_key,
         CAST(day(time_stamp AT TIME ZONE 'UTC') AS BIGINT) AS date
  FROM shop_events WHERE time_stamp IS NOT NULL
),
dim_products AS (
  SELECT DISTINCT coalesce(product_id, -1) AS product_key, coalesce({_trim('name')}, 'Unknown') AS product_name,
         {_unknown('category_name')} AS category_name, {_unknown('collection')} AS collection_name,
         {_unknown('product_type')} AS product_type, {_unknown('gender')} AS product_gender
  FROM product_catalog
),
dim_ip_location AS (
  SELECT DISTINCT {_key('country_name', 'city', 'region')} AS location_key, city, region, country_short, country_name
  FROM places
)
"""

STG_SALES_ORDER_SQL = f"WITH {_BASE} SELECT * FROM stg_sales_order"

FACT_SALES_ORDER_SQL = f"WITH {_BASE} SELECT * FROM fact_sales_order"

TOTAL_REVENUE_SQL = f"WITH {_BASE} SELECT sum(line_total_usd) AS total_revenue FROM fact_sales_order"

CHECKOUT_LINES_SQL = """
SELECT _id AS event_id, ip, order_id, user_id_db, time_stamp, local_time, CAST(pos AS BIGINT) AS item_index,
       item.product_id AS product_id, item.amount AS amount, item.price AS price, item.currency AS currency
FROM (
  SELECT _id, ip, order_id, user_id_db, time_stamp, local_time,
         unnest(cart_products) AS item, generate_subscripts(cart_products, 1) AS pos
  FROM shop_events WHERE collection = 'checkout_success' AND cart_products IS NOT NULL
) WHERE item.product_id IS NOT NULL
"""

LOCATED_CHECKOUTS_SQL = f"""WITH {_BASE}
SELECT c._id AS event_id, c.ip, c.order_id, c.user_id_db, c.time_stamp, c.local_time, p.city, p.region,
       p.country_name, CAST(len(c.cart_products) AS BIGINT) AS n_items
FROM checkouts c JOIN places p ON c.ip = p.ip
"""

ORDER_LINES_LOCAL_SQL = f"""WITH {_BASE}
SELECT sales_hash_key, user_key, location_key, order_key, date_key, local_time, ip_address, product_key,
       product_quantity, product_price, product_currency, product_quantity * product_price AS line_total
FROM lines
"""

STG_DATE_SQL = f"""
SELECT DISTINCT {_DATE_KEY} AS date_key,
       CAST(day(time_stamp AT TIME ZONE 'UTC') AS BIGINT) AS date,
       CAST(day(time_stamp AT TIME ZONE 'UTC') AS BIGINT) AS day_of_month,
       CAST(dayofweek(time_stamp AT TIME ZONE 'UTC') + 1 AS BIGINT) AS day_of_week,
       CAST(dayofyear(time_stamp AT TIME ZONE 'UTC') AS BIGINT) AS day_of_year,
       CAST(month(time_stamp AT TIME ZONE 'UTC') AS BIGINT) AS month,
       CAST(year(time_stamp AT TIME ZONE 'UTC') AS BIGINT) AS year
FROM shop_events WHERE time_stamp IS NOT NULL
"""

STG_IP_LOCATION_SQL = f"WITH {_BASE} SELECT * FROM dim_ip_location"

STG_PRODUCTS_SQL = f"WITH {_BASE} SELECT * FROM dim_products"

_USER_PAIRS = f"""
pairs AS (
  SELECT DISTINCT coalesce({_int('user_id_db')}, -1) AS user_key, {_unknown('email_address')} AS email_address
  FROM shop_events WHERE user_id_db IS NOT NULL OR email_address IS NOT NULL
)
"""

STG_USER_SQL = f"""WITH {_USER_PAIRS}
SELECT user_key, min(email_address) AS email_address FROM pairs GROUP BY user_key HAVING count(*) = 1
"""

DUPLICATE_USER_KEYS_SQL = f"""WITH {_USER_PAIRS}
SELECT user_key, CAST(count(*) AS BIGINT) AS duplicate_count FROM pairs GROUP BY user_key HAVING count(*) > 1
"""

DAILY_QUANTITY_SQL = f"""WITH {_BASE},
daily AS (
  SELECT d.date, CAST(sum(f.product_quantity) AS BIGINT) AS total_quantity_per_day
  FROM fact_sales_order f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.date
)
SELECT date, total_quantity_per_day, (SELECT avg(total_quantity_per_day) FROM daily) AS average_total_quantity_per_day
FROM daily ORDER BY date
"""

DAILY_QUANTITY_CALENDAR_SQL = f"""WITH {_BASE},
daily AS (
  SELECT d.date_key, CAST(sum(f.product_quantity) AS BIGINT) AS total_quantity_per_day
  FROM fact_sales_order f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.date_key
)
SELECT date_key, total_quantity_per_day,
       (SELECT avg(total_quantity_per_day) FROM daily) AS average_total_quantity_per_day
FROM daily ORDER BY date_key
"""

AVERAGE_DAILY_ORDERS_SQL = f"""WITH {_BASE}
SELECT avg(n) AS avg_total_orders_per_day FROM (
  SELECT d.date, count(DISTINCT f.order_key) AS n
  FROM fact_sales_order f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.date
)
"""

AVERAGE_DAILY_ORDERS_CALENDAR_SQL = f"""WITH {_BASE}
SELECT avg(n) AS avg_total_orders_per_day FROM (
  SELECT d.date_key, count(DISTINCT f.order_key) AS n
  FROM fact_sales_order f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.date_key
)
"""

SALES_BY_GENDER_SQL = f"""WITH {_BASE}
SELECT f.product_key, p.product_gender
FROM fact_sales_order f JOIN dim_products p ON f.product_key = p.product_key
WHERE p.product_gender NOT IN ('Unknown', 'false')
"""

SALES_BY_LOCATION_SQL = f"""WITH {_BASE}
SELECT d.location_key, d.region, d.city, f.ip_address
FROM fact_sales_order f LEFT JOIN dim_ip_location d ON f.location_key = d.location_key
"""

TOP_PRODUCTS_SQL = f"""WITH {_BASE},
pairs AS (
  SELECT f.product_key, p.product_name, f.product_price_usd, p.product_gender, f.line_total_usd,
         row_number() OVER (PARTITION BY f.product_key ORDER BY f.line_total_usd DESC NULLS LAST,
                            f.product_price_usd DESC, p.product_name, p.product_gender) AS rn
  FROM fact_sales_order f JOIN dim_products p ON f.product_key = p.product_key
  WHERE p.product_name <> 'Unknown' AND p.product_gender <> 'false'
)
SELECT product_key, product_name, product_price_usd, product_gender, line_total_usd
FROM pairs WHERE rn = 1 ORDER BY line_total_usd DESC NULLS LAST, product_key LIMIT 10
"""

REPEATED_SALES_KEYS_SQL = f"""WITH {_BASE}
SELECT CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT sales_hash_key, count(*) AS n FROM fact_sales_order WHERE sales_hash_key IS NOT NULL GROUP BY 1)
"""

CHECK_JOINABILITY_SQL = f"""WITH {_BASE}
SELECT DISTINCT {_int('e.product_id')} AS product_key, e.ip, {_key('p.country_name', 'p.city', 'p.region')} AS location_key
FROM (SELECT DISTINCT product_id, ip FROM shop_events) e
JOIN places p ON e.ip = p.ip
WHERE {_int('e.product_id')} IN (SELECT product_key FROM dim_products)
"""

_ONE_RATE = """
rate_counts AS (
  SELECT currency_symbol, exchange_rate_to_usd, count(*) AS n FROM currency_rates GROUP BY 1, 2
),
one_rate AS (
  SELECT currency_symbol, exchange_rate_to_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_symbol ORDER BY n DESC, exchange_rate_to_usd) AS rn
    FROM rate_counts
  ) WHERE rn = 1
)
"""

FACT_SALES_ONE_RATE_SQL = f"""WITH {_BASE}, {_ONE_RATE}
SELECT DISTINCT l.sales_hash_key, l.product_key, l.user_key, l.location_key, l.date_key, l.order_key, l.local_time,
       l.ip_address, l.product_quantity,
       l.product_price * coalesce(r.exchange_rate_to_usd, 1.0) AS product_price_usd,
       coalesce(r.currency_symbol, 'Unknown') AS product_currency,
       l.product_quantity * l.product_price * coalesce(r.exchange_rate_to_usd, 1.0) AS line_total_usd
FROM lines l LEFT JOIN one_rate r ON r.currency_symbol = l.product_currency
"""


def _localized(x: str) -> str:
    t = _trim(x)
    plain = f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"
    both = (
        f"CASE WHEN strpos({t}, ',') > 0 AND strpos({t}, '.') > 0 THEN "
        f"  CASE WHEN length({t}) - strpos(reverse({t}), '.') > length({t}) - strpos(reverse({t}), ',') "
        f"       THEN replace({t}, ',', '') ELSE replace(replace({t}, '.', ''), ',', '.') END "
        f"WHEN strpos({t}, ',') > 0 THEN "
        f"  CASE WHEN regexp_full_match({t}, '[0-9]+,[0-9]{{1,2}}') THEN replace({t}, ',', '.') ELSE replace({t}, ',', '') END "
        f"ELSE {t} END"
    )
    loc = (
        f"CASE WHEN regexp_full_match({t}, '[0-9][0-9.,]*') AND regexp_matches({t}, '[.,]') "
        f"AND regexp_full_match({both}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST({both} AS DOUBLE) END"
    )
    return f"coalesce({plain}, {loc}, 0.0)"


FACT_SALES_LOCALIZED_PRICES_SQL = FACT_SALES_ORDER_SQL.replace(_num("i.item.price"), _localized("i.item.price"))

REVENUE_BY_COUNTRY_SQL = f"""WITH {_BASE}
SELECT d.country_name, sum(f.line_total_usd) AS total_revenue_usd, CAST(count(DISTINCT f.order_key) AS BIGINT) AS orders
FROM fact_sales_order f JOIN (SELECT DISTINCT location_key, country_name FROM dim_ip_location) d
  ON f.location_key = d.location_key
GROUP BY d.country_name
"""

PRODUCT_REVENUE_RANK_SQL = f"""WITH {_BASE}
SELECT product_key, total_revenue_usd, lines,
       CAST(row_number() OVER (ORDER BY total_revenue_usd DESC NULLS LAST, product_key NULLS LAST) AS BIGINT) AS revenue_rank
FROM (
  SELECT product_key, sum(line_total_usd) AS total_revenue_usd, CAST(count(*) AS BIGINT) AS lines
  FROM fact_sales_order GROUP BY product_key
)
"""

ORPHAN_FACT_ROWS_SQL = f"""WITH {_BASE}, {_USER_PAIRS.strip()},
dim_user AS (SELECT user_key FROM pairs GROUP BY user_key HAVING count(*) = 1),
checks AS (
  SELECT 'user_key' AS key_column, 'dim_user' AS dimension, f.user_key AS k,
         f.user_key IN (SELECT user_key FROM dim_user) AS known FROM fact_sales_order f
  UNION ALL
  SELECT 'product_key', 'dim_products', f.product_key,
         f.product_key IN (SELECT product_key FROM dim_products) FROM fact_sales_order f
  UNION ALL
  SELECT 'date_key', 'dim_date', f.date_key, f.date_key IN (SELECT date_key FROM dim_date) FROM fact_sales_order f
  UNION ALL
  SELECT 'location_key', 'dim_ip_location', f.location_key,
         f.location_key IN (SELECT location_key FROM dim_ip_location) FROM fact_sales_order f
),
names AS (
  SELECT * FROM (VALUES ('user_key', 'dim_user'), ('product_key', 'dim_products'), ('date_key', 'dim_date'),
                        ('location_key', 'dim_ip_location')) t(key_column, dimension)
)
SELECT n.key_column, n.dimension,
       CAST(count(c.k IS NULL OR NOT c.known OR NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT CASE WHEN c.k IS NOT NULL AND NOT c.known THEN c.k END) AS BIGINT) AS orphan_keys
FROM names n LEFT JOIN checks c USING (key_column, dimension)
GROUP BY n.key_column, n.dimension
"""

# Row count of every model of the whole build, each model computed by its own statement above.
_BUILD_MODELS = (
    ("stg_date", STG_DATE_SQL),
    ("stg_ip_location", STG_IP_LOCATION_SQL),
    ("stg_products", STG_PRODUCTS_SQL),
    ("stg_user", STG_USER_SQL),
    ("stg_sales_order", STG_SALES_ORDER_SQL),
    ("dim_date", STG_DATE_SQL),
    ("dim_ip_location", STG_IP_LOCATION_SQL),
    ("dim_products", STG_PRODUCTS_SQL),
    ("dim_user", STG_USER_SQL),
    ("fact_sales_order", FACT_SALES_ORDER_SQL),
    ("total_revenue", TOTAL_REVENUE_SQL),
    ("daily_quantity", DAILY_QUANTITY_SQL),
    ("average_daily_orders", AVERAGE_DAILY_ORDERS_SQL),
    ("sales_by_gender", SALES_BY_GENDER_SQL),
    ("sales_by_location", SALES_BY_LOCATION_SQL),
    ("top_products", TOP_PRODUCTS_SQL),
)

BUILD_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS model, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) AS m{i}"
    for i, (name, sql) in enumerate(_BUILD_MODELS)
)

# The quality report's rules: (model, column, check), 68 in all. Keyed models get 'unique' and
# 'not_null' on their first column; the listed columns get 'not_null'.
_MODEL_SQL = dict(_BUILD_MODELS)
_KEYED = (
    ("stg_ip_location", "location_key"), ("stg_user", "user_key"), ("stg_products", "product_key"),
    ("stg_date", "date_key"), ("stg_sales_order", "sales_hash_key"), ("dim_ip_location", "location_key"),
    ("dim_user", "user_key"), ("dim_date", "date_key"), ("fact_sales_order", "sales_hash_key"),
)
_SALES_COLUMNS = (
    "product_key", "user_key", "location_key", "date_key", "order_key", "local_time", "ip_address",
    "product_quantity", "product_price_usd", "product_currency", "line_total_usd",
)
_NOT_NULL = (
    ("stg_ip_location", ("city", "region", "country_short", "country_name")),
    ("stg_user", ("email_address",)),
    ("stg_products", ("product_name", "category_name", "collection_name", "product_type", "product_gender")),
    ("dim_ip_location", ("city", "region", "country_short", "country_name")),
    ("dim_user", ("email_address",)),
    ("stg_sales_order", tuple(c for c in _SALES_COLUMNS if c != "line_total_usd")),
    ("fact_sales_order", tuple(c for c in _SALES_COLUMNS if c != "product_quantity")),
    ("total_revenue", ("total_revenue",)),
    ("daily_quantity", ("total_quantity_per_day", "average_total_quantity_per_day")),
    ("average_daily_orders", ("avg_total_orders_per_day",)),
    ("sales_by_gender", ("product_key", "product_gender")),
    ("sales_by_location", ("location_key", "region", "city", "ip_address")),
    ("top_products", ("product_key", "product_name", "product_price_usd", "product_gender", "line_total_usd")),
)
_WARN = {
    ("stg_products", "product_key"), ("stg_date", "date_key"), ("stg_sales_order", "sales_hash_key"),
    ("dim_user", "user_key"),
} | {("fact_sales_order", c) for c in (
    "sales_hash_key", "product_key", "user_key", "location_key", "date_key", "order_key", "local_time", "ip_address",
)}


def _rule_sql(i: int, model: str, column: str, check: str) -> str:
    severity = "warn" if (model, column) in _WARN else "error"
    source = f"({_MODEL_SQL[model]}) AS r{i}"
    if check == "unique":
        failures = (
            f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT {column} FROM {source} WHERE {column} IS NOT NULL "
            f"GROUP BY {column} HAVING count(*) > 1))"
        )
    else:
        failures = f"(SELECT CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) FROM {source})"
    return (
        f"SELECT '{model}' AS \"table\", '{column}' AS \"column\", '{check}' AS \"check\", '{severity}' AS severity, "
        f"{failures} AS failures"
    )


_RULES = [(m, c, "unique") for m, c in _KEYED] + [(m, c, "not_null") for m, c in _KEYED] + [
    (m, c, "not_null") for m, cols in _NOT_NULL for c in cols
]

RUN_QUALITY_CHECKS_SQL = (
    "SELECT *, failures = 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join(_rule_sql(i, m, c, k) for i, (m, c, k) in enumerate(_RULES))
    + "\n)"
)

REVENUE_BY_CURRENCY_SQL = f"""WITH {_BASE}
SELECT product_currency, CAST(count(*) AS BIGINT) AS lines, CAST(sum(product_quantity) AS BIGINT) AS items,
       sum(line_total_usd) AS total_revenue_usd
FROM fact_sales_order GROUP BY product_currency
"""
