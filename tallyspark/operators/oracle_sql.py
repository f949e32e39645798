"""Independent SQL statements of what the operators compute, for checking.

Each constant is a DuckDB statement over views named after the input tables
(``customers``, ``order_records``, ``refunds``, ``order_files``) that returns
the same rows and columns as the operator it is named after.  The test suite
runs both and compares them; the SQL is written line by line from the rules
(explode every line, then aggregate) rather than the way the Spark operators
are planned, so the two are independent derivations.
"""

CREATED_AT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def parsed_created_at_sql(expr: str) -> str:
    """DuckDB expression reading creation text as a zone-less time, else null."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '{CREATED_AT_REGEX}') "
        f"THEN TRY_CAST(replace({expr}, 'T', ' ') AS TIMESTAMP) END"
    )


ACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, city
FROM (SELECT DISTINCT customer_id, first_name, last_name, email, city, is_active FROM customers)
WHERE lower(trim(is_active)) IN ('true', '1')
"""

FIRST_PAID_RECORDS_SQL = """
SELECT * FROM order_records
WHERE payment_status = 'paid' AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_date, order_id ORDER BY file_name, order_seq) = 1
"""


def flatten_lines_sql(records: str = "order_records") -> str:
    return f"""
SELECT item.sku AS sku, item.qty AS qty, item.unit_price AS unit_price,
       order_id, customer_id, channel, created_at, payment_status,
       batch_date, file_name, order_seq, CAST(item_pos AS INTEGER) AS item_pos
FROM (
  SELECT *, unnest(items) AS item, unnest(range(coalesce(len(items), 0))) AS item_pos
  FROM ({records})
)
"""


def surviving_lines_sql(records: str = "order_records") -> str:
    return f"""
SELECT l.*, a.city
FROM ({flatten_lines_sql(records)}) l
JOIN ({ACTIVE_CUSTOMERS_SQL}) a ON l.customer_id = a.customer_id
WHERE l.payment_status = 'paid' AND l.unit_price >= 0
"""


def _first(col: str) -> str:
    return (
        f"first({col} ORDER BY file_name, order_seq, item_pos, city) "
        f"FILTER (WHERE {col} IS NOT NULL) AS {col}"
    )


def order_lines_agg_sql(records: str = "order_records") -> str:
    """Per (batch_date, order_id): sums and first attributes over surviving lines."""
    return f"""
SELECT batch_date, order_id,
  CAST(COALESCE(SUM(CAST(qty AS DECIMAL(38,0)) * unit_price), 0) AS DECIMAL(38,2)) AS gross_revenue,
  CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS items_sold,
  CAST(COUNT(*) AS BIGINT) AS lines,
  {_first('customer_id')}, {_first('channel')}, {_first('city')}, {_first('created_at')}
FROM ({surviving_lines_sql(records)})
WHERE order_id IS NOT NULL
GROUP BY batch_date, order_id
"""


def order_revenue_sql(records: str = "order_records", with_lines: bool = False) -> str:
    created = parsed_created_at_sql("o.created_at")
    extra = ", o.lines" if with_lines else ""
    return f"""
SELECT o.batch_date, o.order_id, o.gross_revenue, o.customer_id, o.channel, o.city,
  {created} AS created_at,
  CAST(COALESCE(r.amt, 0) AS DECIMAL(38,2)) AS refunds_amount,
  CAST(o.gross_revenue + COALESCE(r.amt, 0) AS DECIMAL(38,2)) AS net_revenue,
  CAST({created} AS DATE) AS date,
  o.items_sold{extra}
FROM ({order_lines_agg_sql(records)}) o
LEFT JOIN (SELECT order_id, SUM(amount) AS amt FROM refunds GROUP BY order_id) r
  ON o.order_id = r.order_id
"""


ORDER_REVENUE_SQL = order_revenue_sql()
ORDER_REVENUE_KEEP_FIRST_SQL = order_revenue_sql(FIRST_PAID_RECORDS_SQL)


def daily_city_sales_sql(order_rev: str = ORDER_REVENUE_SQL) -> str:
    return f"""
SELECT batch_date, date, city, channel,
  CAST(COUNT(*) AS BIGINT) AS orders_count,
  CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_customers,
  CAST(SUM(items_sold) AS BIGINT) AS items_sold,
  CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS gross_revenue_eur,
  CAST(SUM(refunds_amount) AS DECIMAL(38,2)) AS refunds_eur,
  CAST(SUM(net_revenue) AS DECIMAL(38,2)) AS net_revenue_eur
FROM ({order_rev})
WHERE date IS NOT NULL AND city IS NOT NULL AND channel IS NOT NULL
GROUP BY batch_date, date, city, channel
"""


DAILY_CITY_SALES_SQL = daily_city_sales_sql()
DAILY_CITY_SALES_KEEP_FIRST_SQL = daily_city_sales_sql(ORDER_REVENUE_KEEP_FIRST_SQL)

FLATTEN_ORDER_ITEMS_SQL = flatten_lines_sql()

REJECTED_ITEMS_SQL = f"""
SELECT * FROM ({flatten_lines_sql()}) WHERE payment_status = 'paid' AND unit_price < 0
"""

PAID_ORDERS_KEEP_FIRST_SQL = FIRST_PAID_RECORDS_SQL

ENRICHED_ORDER_LINES_SQL = f"""
SELECT sku, qty, unit_price, order_id, customer_id, channel, created_at, payment_status,
  batch_date, file_name, order_seq, item_pos, city,
  CAST(CAST(qty AS DECIMAL(38,0)) * unit_price AS DECIMAL(38,2)) AS line_total
FROM ({surviving_lines_sql()})
"""

ORDER_FIRST_ATTRIBUTES_SQL = f"""
SELECT batch_date, order_id, customer_id, channel, city, created_at
FROM ({order_lines_agg_sql()})
"""

ITEMS_SOLD_PER_ORDER_SQL = f"""
SELECT batch_date, order_id, items_sold, lines FROM ({order_lines_agg_sql()})
"""

REFUNDS_PER_ORDER_SQL = """
SELECT order_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS refunds_amount,
  CAST(COUNT(*) AS BIGINT) AS refund_rows,
  MIN(created_at) AS first_refund_at, MAX(created_at) AS last_refund_at
FROM refunds GROUP BY order_id
"""

READ_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, email, city,
  COALESCE(lower(trim(is_active)) IN ('true', '1'), false) AS is_active
FROM (SELECT DISTINCT customer_id, first_name, last_name, email, city, is_active FROM customers)
"""

# -- shared pieces -------------------------------------------------------------

OR = f"({ORDER_REVENUE_SQL})"
SURVIVING_LINES_SQL = surviving_lines_sql()
_ACTIVE_TEST = "COALESCE(lower(trim(is_active)) IN ('true', '1'), false)"


def _money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38,2))"


def _summary_measures() -> str:
    return f"""
  CAST(COUNT(*) AS BIGINT) AS orders_count,
  CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_customers,
  CAST(COALESCE(SUM(items_sold), 0) AS BIGINT) AS items_sold,
  {_money('COALESCE(SUM(gross_revenue), 0)')} AS gross_revenue_eur,
  {_money('COALESCE(SUM(refunds_amount), 0)')} AS refunds_eur,
  {_money('COALESCE(SUM(net_revenue), 0)')} AS net_revenue_eur"""


# -- customer reports ------------------------------------------------------------

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(COUNT(DISTINCT date) AS BIGINT) AS active_days,
  MIN(date) AS first_date, MAX(date) AS last_date,
  CAST(COALESCE(SUM(items_sold), 0) AS BIGINT) AS items_sold,
  {_money('COALESCE(SUM(gross_revenue), 0)')} AS gross_revenue,
  {_money('COALESCE(SUM(refunds_amount), 0)')} AS refunds_amount,
  {_money('COALESCE(SUM(net_revenue), 0)')} AS net_revenue
FROM {OR} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_CITY_SQL = f"""
SELECT city, CAST(rank AS INTEGER) AS rank, customer_id, net_revenue, orders FROM (
  SELECT city, customer_id, {_money('SUM(net_revenue)')} AS net_revenue,
    CAST(COUNT(*) AS BIGINT) AS orders,
    row_number() OVER (PARTITION BY city ORDER BY SUM(net_revenue) DESC, customer_id) AS rank
  FROM {OR} WHERE city IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY city, customer_id)
WHERE rank <= 10
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH r AS (SELECT customer_id, date, city FROM {OR}
           WHERE customer_id IS NOT NULL AND date IS NOT NULL AND city IS NOT NULL),
     f AS (SELECT customer_id, MIN(date) AS fd FROM r GROUP BY customer_id)
SELECT date, city,
  CAST(COUNT(DISTINCT CASE WHEN date = fd THEN customer_id END) AS BIGINT) AS new_customers,
  CAST(COUNT(DISTINCT CASE WHEN date <> fd THEN customer_id END) AS BIGINT) AS returning_customers,
  CAST(COUNT(*) AS BIGINT) AS orders
FROM r JOIN f USING (customer_id) GROUP BY date, city
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH r AS (SELECT customer_id, date FROM {OR} WHERE customer_id IS NOT NULL AND date IS NOT NULL),
     c AS (SELECT customer_id, CAST(date_trunc('week', MIN(date)) AS DATE) AS cw FROM r GROUP BY customer_id),
     s AS (SELECT cw, COUNT(*) AS n FROM c GROUP BY cw)
SELECT c.cw AS cohort_week,
  CAST(datediff('day', c.cw, CAST(date_trunc('week', r.date) AS DATE)) / 7 AS INTEGER) AS weeks_since,
  CAST(s.n AS BIGINT) AS cohort_size,
  CAST(COUNT(DISTINCT r.customer_id) AS BIGINT) AS active_customers,
  COUNT(DISTINCT r.customer_id) / CAST(s.n AS DOUBLE) AS retention
FROM r JOIN c USING (customer_id) JOIN s ON s.cw = c.cw
GROUP BY c.cw, 2, s.n
"""

RFM_SCORES_SQL = f"""
WITH b AS (SELECT * FROM ({CUSTOMER_LIFETIME_SUMMARY_SQL}) WHERE last_date IS NOT NULL),
     e AS (SELECT MAX(last_date) AS e, COUNT(*) AS n FROM b),
     x AS (SELECT customer_id, CAST(datediff('day', last_date, e) AS INTEGER) AS recency_days,
                  orders AS frequency, net_revenue AS monetary, n FROM b, e)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // n AS INTEGER) AS r_score,
  CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // n AS INTEGER) AS f_score,
  CAST(1 + (5 * (rank() OVER (ORDER BY monetary) - 1)) // n AS INTEGER) AS m_score
FROM x
"""

TOP_CUSTOMER_SHARE_DAILY_SQL = f"""
WITH p AS (SELECT date, customer_id, SUM(gross_revenue) AS g FROM {OR}
           WHERE date IS NOT NULL AND customer_id IS NOT NULL GROUP BY date, customer_id),
     t AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY g DESC, customer_id) AS rn FROM p),
     d AS (SELECT date, SUM(g) AS dg FROM p GROUP BY date)
SELECT t.date, t.customer_id AS top_customer, {_money('t.g')} AS top_gross, {_money('d.dg')} AS day_gross,
  CASE WHEN d.dg <> 0 THEN CAST(t.g AS DOUBLE) / CAST(d.dg AS DOUBLE) END AS top_share
FROM t JOIN d USING (date) WHERE rn = 1
"""

CUSTOMER_ID_CONFLICTS_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, first_name, last_name, email, city, is_active FROM customers)
SELECT customer_id, rows, distinct_rows, active_rows, cities FROM
  (SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS rows FROM customers GROUP BY 1 HAVING COUNT(*) > 1)
JOIN
  (SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
     CAST(COUNT(*) FILTER (WHERE {_ACTIVE_TEST}) AS BIGINT) AS active_rows,
     CAST(COUNT(DISTINCT city) AS BIGINT) AS cities
   FROM d GROUP BY 1)
USING (customer_id)
"""

CITY_SPELLING_VARIANTS_SQL = """
WITH v AS (SELECT city, CAST(COUNT(*) AS BIGINT) AS customers,
                  lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS canonical
           FROM customers WHERE city IS NOT NULL GROUP BY city)
SELECT canonical, city, customers FROM v
WHERE canonical IN (SELECT canonical FROM v GROUP BY canonical HAVING COUNT(*) > 1)
"""

# -- products --------------------------------------------------------------------

_DATED_LINES = f"""
SELECT s.*, o.date, CAST(s.qty AS DECIMAL(38,0)) * s.unit_price AS lt
FROM ({SURVIVING_LINES_SQL}) s
JOIN (SELECT batch_date, order_id, date FROM {OR} WHERE date IS NOT NULL) o
  ON s.batch_date = o.batch_date AND s.order_id = o.order_id
WHERE s.sku IS NOT NULL
"""

TOP_SKUS_BY_MONTH_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sku,
             {_money('SUM(lt)')} AS gross_revenue, CAST(SUM(qty) AS BIGINT) AS units,
             CAST(COUNT(DISTINCT (batch_date, order_id)) AS BIGINT) AS orders
           FROM ({_DATED_LINES}) GROUP BY 1, 2)
SELECT month, CAST(rank AS INTEGER) AS rank, sku, gross_revenue, units, orders FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY gross_revenue DESC NULLS LAST, sku) AS rank FROM m)
WHERE rank <= 20
"""

SKU_DAILY_UNITS_SQL = f"""
SELECT date, sku, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(qty) AS BIGINT) AS units,
  {_money('COALESCE(SUM(lt), 0)')} AS gross_revenue,
  CAST(COUNT(DISTINCT (batch_date, order_id)) AS BIGINT) AS orders
FROM ({_DATED_LINES}) GROUP BY date, sku
"""

SKU_DAILY_UNITS_KEEP_FIRST_SQL = f"""
SELECT date, sku, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS units,
  {_money('COALESCE(SUM(CAST(qty AS DECIMAL(38,0)) * unit_price), 0)')} AS gross_revenue,
  CAST(COUNT(DISTINCT (batch_date, order_id)) AS BIGINT) AS orders
FROM (SELECT *, CAST({parsed_created_at_sql("created_at")} AS DATE) AS date
      FROM ({surviving_lines_sql(FIRST_PAID_RECORDS_SQL)}))
WHERE date IS NOT NULL AND sku IS NOT NULL GROUP BY date, sku
"""

SKU_PRICE_CHANGES_SQL = f"""
SELECT batch_date, sku, CAST(COUNT(DISTINCT unit_price) AS BIGINT) AS prices,
  MIN(unit_price) AS min_price, MAX(unit_price) AS max_price,
  CAST(COUNT(*) FILTER (WHERE unit_price = 0) AS BIGINT) AS zero_price_lines
FROM ({FLATTEN_ORDER_ITEMS_SQL})
WHERE payment_status = 'paid' AND sku IS NOT NULL AND unit_price >= 0
GROUP BY batch_date, sku HAVING COUNT(DISTINCT unit_price) > 1
"""

SKU_PAIR_AFFINITY_SQL = f"""
WITH b AS (SELECT DISTINCT batch_date, order_id, sku FROM ({SURVIVING_LINES_SQL})
           WHERE sku IS NOT NULL AND order_id IS NOT NULL),
     n AS (SELECT COUNT(*) AS n FROM {OR}),
     c AS (SELECT sku, COUNT(*) AS nx FROM b GROUP BY sku),
     p AS (SELECT x.sku AS sku_a, y.sku AS sku_b, COUNT(*) AS together
           FROM b x JOIN b y ON x.batch_date = y.batch_date AND x.order_id = y.order_id AND x.sku < y.sku
           GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT p.sku_a, p.sku_b, CAST(p.together AS BIGINT) AS together,
  p.together / CAST(n.n AS DOUBLE) AS support,
  CAST(p.together AS DOUBLE) * CAST(n.n AS DOUBLE) / (CAST(ca.nx AS DOUBLE) * CAST(cb.nx AS DOUBLE)) AS lift
FROM p CROSS JOIN n JOIN c ca ON ca.sku = p.sku_a JOIN c cb ON cb.sku = p.sku_b
"""

SKU_COPURCHASE_GROUPS_SQL = f"""
WITH RECURSIVE p AS (SELECT sku_a, sku_b FROM ({SKU_PAIR_AFFINITY_SQL})),
  e AS (SELECT sku_a AS src, sku_b AS dst FROM p UNION SELECT sku_b, sku_a FROM p),
  r(sku, reach) AS (SELECT DISTINCT src, src FROM e UNION SELECT r.sku, e.dst FROM r JOIN e ON r.reach = e.src),
  g AS (SELECT sku, MIN(reach) AS group_id FROM r GROUP BY sku)
SELECT sku, group_id, CAST(COUNT(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM g
"""

APPROX_TOP_SKUS_SQL = f"""
WITH u AS (SELECT sku, SUM(qty) AS units FROM ({SURVIVING_LINES_SQL})
           WHERE sku IS NOT NULL AND qty IS NOT NULL GROUP BY sku),
     t AS (SELECT SUM(units) AS total FROM u)
SELECT sku, CAST(units AS BIGINT) AS estimated_units FROM (
  SELECT u.*, row_number() OVER (ORDER BY units DESC, sku) AS rn FROM u, t WHERE units >= total * 0.01)
WHERE rn <= 100
"""

# -- roll-ups and series -------------------------------------------------------------

_KEYED = f"(SELECT * FROM {OR} WHERE date IS NOT NULL AND city IS NOT NULL AND channel IS NOT NULL)"

MONTHLY_CITY_CHANNEL_SALES_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, city, channel, {_summary_measures()}
FROM {_KEYED} GROUP BY 1, 2, 3
"""

SALES_ROLLUP_LEVELS_SQL = f"""
SELECT 3 AS level, date, city, channel, {_summary_measures()} FROM {_KEYED} GROUP BY date, city, channel
UNION ALL
SELECT 2, date, city, NULL, {_summary_measures()} FROM {_KEYED} GROUP BY date, city
UNION ALL
SELECT 1, date, NULL, NULL, {_summary_measures()} FROM {_KEYED} GROUP BY date
UNION ALL
SELECT 0, NULL, NULL, NULL, {_summary_measures()} FROM {_KEYED}
"""

CHANNEL_SHARE_BY_CITY_SQL = f"""
SELECT month, city, channel,
  CASE WHEN SUM(net_revenue_eur) OVER w <> 0
       THEN CAST(net_revenue_eur AS DOUBLE) / CAST(SUM(net_revenue_eur) OVER w AS DOUBLE) END AS net_share,
  CAST(orders_count AS DOUBLE) / CAST(SUM(orders_count) OVER w AS DOUBLE) AS order_share
FROM ({MONTHLY_CITY_CHANNEL_SALES_SQL})
WINDOW w AS (PARTITION BY month, city)
"""

HOURLY_ORDER_PROFILE_SQL = f"""
SELECT channel, CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
  CAST(COUNT(*) AS BIGINT) AS orders, {_money('COALESCE(SUM(gross_revenue), 0)')} AS gross_revenue
FROM {OR} WHERE created_at IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2, 3
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT channel, lines, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(items_sold) AS BIGINT) AS units
FROM ({order_revenue_sql(with_lines=True)}) GROUP BY channel, lines
"""

RECONCILE_HISTORY_SUMMARY_SQL = f"""
WITH o AS (SELECT batch_date, CAST(COUNT(*) AS BIGINT) AS orders_clean_orders,
             {_money('SUM(gross_revenue)')} AS orders_clean_gross, {_money('SUM(net_revenue)')} AS orders_clean_net
           FROM {OR} GROUP BY batch_date),
     s AS (SELECT batch_date, SUM(orders_count) AS so, SUM(gross_revenue_eur) AS sg, SUM(net_revenue_eur) AS sn
           FROM ({DAILY_CITY_SALES_SQL}) GROUP BY batch_date)
SELECT o.batch_date, orders_clean_orders, orders_clean_gross, orders_clean_net,
  CAST(COALESCE(so, 0) AS BIGINT) AS summary_orders, {_money('COALESCE(sg, 0)')} AS summary_gross,
  {_money('COALESCE(sn, 0)')} AS summary_net,
  CAST(orders_clean_orders - COALESCE(so, 0) AS BIGINT) AS dropped_orders
FROM o LEFT JOIN s ON o.batch_date = s.batch_date
"""

REFUND_RATE_BY_CITY_CHANNEL_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, city, channel,
  CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(COUNT(*) FILTER (WHERE refunds_amount <> 0) AS BIGINT) AS refunded_orders,
  {_money('SUM(gross_revenue)')} AS gross, {_money('SUM(refunds_amount)')} AS refunds,
  CASE WHEN SUM(gross_revenue) <> 0
       THEN -CAST(SUM(refunds_amount) AS DOUBLE) / CAST(SUM(gross_revenue) AS DOUBLE) END AS refund_rate
FROM {_KEYED} GROUP BY 1, 2, 3
"""

_DAILY_CITY_CHANNEL_NET = f"""
SELECT date, city, channel, {_money('SUM(net_revenue)')} AS net FROM {_KEYED} GROUP BY 1, 2, 3
"""

_DAILY_CITY_NET = f"""
SELECT date, city, {_money('SUM(net_revenue)')} AS day_net FROM {OR}
WHERE date IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2
"""

DAY_OVER_DAY_CHANGE_SQL = f"""
WITH d AS ({_DAILY_CITY_CHANNEL_NET})
SELECT d.date, d.city, d.channel, d.net, p.net AS previous_net, {_money('d.net - p.net')} AS change
FROM d LEFT JOIN d p ON p.city = d.city AND p.channel = d.channel AND p.date = d.date - 1
"""

RUNNING_NET_BY_CITY_SQL = f"""
SELECT city, date, day_net,
  {_money('SUM(day_net) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')}
    AS cumulative_net
FROM ({_DAILY_CITY_NET})
"""

SEVEN_DAY_MOVING_NET_SQL = f"""
WITH d AS ({_DAILY_CITY_NET}),
     b AS (SELECT city, MIN(date) AS f, MAX(date) AS l FROM d GROUP BY city),
     cal AS (SELECT city, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT cal.city, cal.date, {_money('COALESCE(d.day_net, 0)')} AS day_net,
  CAST(SUM(COALESCE(d.day_net, 0)) OVER (PARTITION BY cal.city ORDER BY cal.date
       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7.0 AS moving_avg
FROM cal LEFT JOIN d ON d.city = cal.city AND d.date = cal.date
"""

NET_REVENUE_ANOMALIES_SQL = f"""
WITH d AS (SELECT date, city, channel, CAST(net AS DOUBLE) AS net FROM ({_DAILY_CITY_CHANNEL_NET})),
     s AS (SELECT d.*,
             COUNT(*) OVER w AS n, AVG(net) OVER w AS mean, stddev_pop(net) OVER w AS stddev
           FROM d
           WINDOW w AS (PARTITION BY city, channel ORDER BY date
                        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT date, city, channel, net, mean, stddev, (net - mean) / stddev AS z
FROM s WHERE n >= 14 AND stddev > 0 AND abs(net - mean) > 3 * stddev
"""

ORDER_VALUE_PERCENTILES_SQL = f"""
WITH r AS (SELECT city, gross_revenue AS g,
             row_number() OVER (PARTITION BY city ORDER BY gross_revenue) AS k,
             COUNT(*) OVER (PARTITION BY city) AS n
           FROM {OR} WHERE city IS NOT NULL)
SELECT city, CAST(MAX(n) AS BIGINT) AS orders,
  {_money('MAX(CASE WHEN k = (50 * n + 99) // 100 THEN g END)')} AS p50,
  {_money('MAX(CASE WHEN k = (90 * n + 99) // 100 THEN g END)')} AS p90,
  {_money('MAX(CASE WHEN k = (99 * n + 99) // 100 THEN g END)')} AS p99,
  {_money('MAX(g)')} AS max
FROM r GROUP BY city
"""

# -- refunds -----------------------------------------------------------------------------

NEGATIVE_NET_ORDERS_SQL = f"""
SELECT o.batch_date, o.order_id, o.customer_id, o.city, o.channel, o.gross_revenue, o.refunds_amount,
  o.net_revenue, CAST(COALESCE(c.n, 0) AS BIGINT) AS refund_rows
FROM {OR} o LEFT JOIN (SELECT order_id, COUNT(*) AS n FROM refunds GROUP BY order_id) c
  ON c.order_id = o.order_id
WHERE o.net_revenue < 0
"""

DUPLICATE_REFUND_LINES_SQL = f"""
WITH a AS (SELECT refund_id, COUNT(*) AS n, COUNT(DISTINCT order_id) AS orders, SUM(amount) AS amt
           FROM refunds GROUP BY refund_id HAVING COUNT(*) > 1),
     d AS (SELECT refund_id, COUNT(*) AS n, SUM(amount) AS amt
           FROM (SELECT DISTINCT * FROM refunds) GROUP BY refund_id)
SELECT a.refund_id, CAST(a.n AS BIGINT) AS rows, CAST(d.n AS BIGINT) AS distinct_rows,
  CAST(a.orders AS BIGINT) AS orders, {_money('a.amt')} AS amount_counted, {_money('a.amt - d.amt')} AS amount_repeated
FROM a JOIN d ON a.refund_id = d.refund_id
"""

REFUND_REASON_BREAKDOWN_SQL = f"""
SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week, reason,
  CAST(COUNT(*) AS BIGINT) AS refunds, {_money('SUM(amount)')} AS amount,
  CAST(COUNT(*) FILTER (WHERE amount > 0) AS BIGINT) AS positive_rows
FROM refunds GROUP BY 1, 2
"""

REFUND_DELAY_DISTRIBUTION_SQL = f"""
SELECT CAST(floor((epoch_us(r.created_at) - epoch_us(o.created_at)) / 86400000000.0) AS INTEGER) AS delay_days,
  CAST(COUNT(*) AS BIGINT) AS refunds, {_money('SUM(r.amount)')} AS amount
FROM {OR} o JOIN refunds r ON r.order_id = o.order_id
WHERE o.created_at IS NOT NULL
GROUP BY 1
"""

REFUNDS_ON_UNPAID_ORDERS_SQL = """
WITH s AS (SELECT order_id,
             COALESCE(list_sort(list(DISTINCT payment_status) FILTER (WHERE payment_status IS NOT NULL)), []) AS statuses,
             bool_or(COALESCE(payment_status = 'paid', false)) AS paid
           FROM order_records WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT r.refund_id, r.order_id, r.amount, r.created_at, s.statuses
FROM refunds r JOIN s ON s.order_id = r.order_id WHERE NOT s.paid
"""

_RUN_TIME = "(CAST(o.batch_date AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 6 HOUR)"

REFUNDS_AFTER_BATCH_RUN_SQL = f"""
SELECT o.batch_date, o.order_id, r.refund_id, r.amount, r.created_at,
  CAST(floor((epoch_us(r.created_at) - epoch_us({_RUN_TIME})) / 86400000000.0) AS INTEGER) AS days_after_run
FROM {OR} o JOIN refunds r ON r.order_id = o.order_id
WHERE r.created_at > {_RUN_TIME}
"""

_AS_OF_RUN = f"""
SELECT o.batch_date, o.order_id, o.gross_revenue,
  {_money(f'COALESCE(SUM(r.amount) FILTER (WHERE r.created_at <= {_RUN_TIME}), 0)')} AS refunds_at_run,
  {_money('SUM(r.amount)')} AS refunds_now,
  MAX(r.created_at) FILTER (WHERE r.created_at > {_RUN_TIME}) AS last_late
FROM {OR} o JOIN refunds r ON r.order_id = o.order_id
GROUP BY o.batch_date, o.order_id, o.gross_revenue
"""

REFUND_RESTATEMENT_SQL = f"""
SELECT batch_date, order_id, gross_revenue, refunds_at_run, refunds_now,
  {_money('gross_revenue + refunds_at_run')} AS net_at_run, {_money('gross_revenue + refunds_now')} AS net_now
FROM ({_AS_OF_RUN}) WHERE refunds_at_run <> refunds_now
"""

BATCHES_NEEDING_RERUN_SQL = f"""
WITH a AS ({_AS_OF_RUN})
SELECT batch_date, CAST(COUNT(*) FILTER (WHERE refunds_at_run <> refunds_now) AS BIGINT) AS orders_restated,
  {_money('COALESCE(SUM(refunds_now - refunds_at_run) FILTER (WHERE refunds_at_run <> refunds_now), 0)')}
    AS refunds_change,
  MAX(last_late) AS last_refund_at
FROM a GROUP BY batch_date HAVING COUNT(*) FILTER (WHERE refunds_at_run <> refunds_now) > 0
"""

# -- data quality ----------------------------------------------------------------------

BATCH_COMPLETENESS_CHECK_SQL = """
WITH cal AS (SELECT CAST(unnest(generate_series(MIN(batch_date), MAX(batch_date), INTERVAL 1 DAY)) AS DATE) AS batch_date
             FROM order_records),
     d AS (SELECT batch_date, COUNT(DISTINCT file_name) AS files, COUNT(*) AS records,
             COUNT(*) FILTER (WHERE payment_status = 'paid') AS paid_records,
             COUNT(*) FILTER (WHERE order_id IS NULL) AS null_order_ids
           FROM order_records GROUP BY batch_date)
SELECT cal.batch_date, CAST(COALESCE(files, 0) AS BIGINT) AS files, CAST(COALESCE(records, 0) AS BIGINT) AS records,
  CAST(COALESCE(paid_records, 0) AS BIGINT) AS paid_records,
  CAST(COALESCE(null_order_ids, 0) AS BIGINT) AS null_order_ids, COALESCE(records, 0) = 0 AS missing
FROM cal LEFT JOIN d ON d.batch_date = cal.batch_date
"""

PAYMENT_STATUS_BREAKDOWN_SQL = f"""
WITH r AS (SELECT batch_date, payment_status, COALESCE(len(items), 0) AS n FROM order_records),
     l AS (SELECT batch_date, payment_status, SUM(CAST(qty AS DECIMAL(38,0)) * unit_price) AS v
           FROM ({FLATTEN_ORDER_ITEMS_SQL}) GROUP BY 1, 2)
SELECT r.batch_date, r.payment_status, CAST(COUNT(*) AS BIGINT) AS records, CAST(SUM(n) AS BIGINT) AS lines,
  {_money('COALESCE(ANY_VALUE(l.v), 0)')} AS basket_value,
  COALESCE(r.payment_status = 'paid', false) AS counted_as_paid
FROM r LEFT JOIN l ON l.batch_date = r.batch_date AND l.payment_status IS NOT DISTINCT FROM r.payment_status
GROUP BY r.batch_date, r.payment_status
"""


def _nn(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS rule, "
        f"CAST(COUNT(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS violations FROM {table}"
    )


def _uq(table: str, column: str) -> str:
    return (
        f"SELECT '{table}', '{column}', 'unique', CAST(COUNT(*) AS BIGINT) FROM "
        f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)"
    )


AUDIT_KEY_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [
        _nn("customers", "customer_id"),
        _uq("customers", "customer_id"),
        _nn("customers", "is_active"),
        _nn("refunds", "refund_id"),
        _uq("refunds", "refund_id"),
        _nn("refunds", "order_id"),
        _nn("refunds", "amount"),
        _nn("refunds", "created_at"),
        _nn("order_records", "order_id"),
    ]
)

DUPLICATE_ORDER_RECORDS_SQL = """
SELECT batch_date, order_id, CAST(COUNT(*) AS BIGINT) AS records,
  CAST(COUNT(*) FILTER (WHERE payment_status = 'paid') AS BIGINT) AS paid_records,
  COUNT(DISTINCT (customer_id, channel, created_at, payment_status, items)) = 1 AS identical,
  first(file_name ORDER BY file_name, order_seq) AS first_file_name,
  first(order_seq ORDER BY file_name, order_seq) AS first_order_seq
FROM order_records WHERE order_id IS NOT NULL
GROUP BY batch_date, order_id HAVING COUNT(*) > 1
"""

ORDER_IDS_IN_SEVERAL_BATCHES_SQL = """
SELECT order_id, CAST(COUNT(DISTINCT batch_date) AS BIGINT) AS batches, MIN(batch_date) AS first_batch,
  MAX(batch_date) AS last_batch, CAST(COUNT(*) AS BIGINT) AS records
FROM order_records WHERE order_id IS NOT NULL
GROUP BY order_id HAVING COUNT(DISTINCT batch_date) > 1
"""

INVALID_CREATED_AT_SQL = f"""
SELECT batch_date, order_id, created_at AS created_at_text FROM ({order_lines_agg_sql()})
WHERE ({parsed_created_at_sql('created_at')}) IS NULL
"""

LATE_ORDER_RECORDS_SQL = f"""
WITH r AS (SELECT batch_date, datediff('day', CAST({parsed_created_at_sql('created_at')} AS DATE), batch_date) AS lag,
             payment_status FROM order_records)
SELECT batch_date, CAST(lag AS INTEGER) AS lag_days, CAST(COUNT(*) AS BIGINT) AS records,
  CAST(COUNT(*) FILTER (WHERE payment_status = 'paid') AS BIGINT) AS paid_records
FROM r WHERE lag IS NOT NULL AND lag <> 0 GROUP BY 1, 2
"""

LINE_VALIDITY_REPORT_SQL = f"""
SELECT batch_date, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(COUNT(*) FILTER (WHERE unit_price >= 0) AS BIGINT) AS kept,
  CAST(COUNT(*) FILTER (WHERE unit_price < 0) AS BIGINT) AS rejected,
  CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_price,
  CAST(COUNT(*) FILTER (WHERE unit_price = 0) AS BIGINT) AS zero_price,
  CAST(COUNT(*) FILTER (WHERE qty IS NULL) AS BIGINT) AS null_qty,
  CAST(COUNT(*) FILTER (WHERE qty <= 0) AS BIGINT) AS nonpositive_qty
FROM ({FLATTEN_ORDER_ITEMS_SQL}) WHERE payment_status = 'paid' GROUP BY batch_date
"""

UNMATCHED_ORDER_LINES_SQL = f"""
WITH l AS (SELECT * FROM ({FLATTEN_ORDER_ITEMS_SQL}) WHERE payment_status = 'paid' AND unit_price >= 0),
     known AS (SELECT DISTINCT customer_id FROM customers),
     act AS (SELECT DISTINCT customer_id FROM ({ACTIVE_CUSTOMERS_SQL}))
SELECT batch_date,
  CASE WHEN l.customer_id IS NULL THEN 'null'
       WHEN l.customer_id NOT IN (SELECT customer_id FROM known WHERE customer_id IS NOT NULL) THEN 'unknown'
       ELSE 'inactive' END AS reason,
  CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(qty) AS BIGINT) AS units,
  {_money('COALESCE(SUM(CAST(qty AS DECIMAL(38,0)) * unit_price), 0)')} AS amount
FROM l WHERE l.customer_id IS NULL OR l.customer_id NOT IN (SELECT customer_id FROM act)
GROUP BY 1, 2
"""

# -- jobs: the rows they return or leave in history -------------------------------------

DAILY_BATCH_RUN_SQL = f"SELECT * FROM ({DAILY_CITY_SALES_SQL}) WHERE batch_date = DATE '2025-09-15'"
SCHEDULED_PREVIOUS_DAY_RUN_SQL = DAILY_BATCH_RUN_SQL
BACKFILL_BATCHES_SQL = DAILY_CITY_SALES_SQL
RERUN_BATCH_REPLACE_SQL = DAILY_CITY_SALES_SQL
RERUN_BATCH_APPEND_SQL = f"""
SELECT *, CAST(CASE WHEN batch_date = DATE '2025-09-20' THEN 3 ELSE 1 END AS BIGINT) AS copies
FROM ({DAILY_CITY_SALES_SQL})
"""
HISTORY_ORDER_COUNT_SQL = f"SELECT CAST(COUNT(*) AS BIGINT) AS orders FROM {OR}"
HISTORY_LATEST_ROWS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, batch_date, date, city, channel, orders_count, unique_customers,
  items_sold, gross_revenue_eur, refunds_eur, net_revenue_eur
FROM (SELECT *, row_number() OVER (ORDER BY date DESC, city, channel, batch_date) AS rank
      FROM ({DAILY_CITY_SALES_SQL}))
WHERE rank <= 5
"""
EXPORT_SUMMARY_CSV_SQL = f"""
WITH s AS ({DAILY_CITY_SALES_SQL})
SELECT DISTINCT batch_date, CAST(0 AS BIGINT) AS line_no,
  'date;city;channel;orders_count;unique_customers;items_sold;gross_revenue_eur;refunds_eur;net_revenue_eur' AS line
FROM s
UNION ALL
SELECT batch_date,
  CAST(row_number() OVER (PARTITION BY batch_date ORDER BY date, city, channel) AS BIGINT),
  strftime(date, '%Y-%m-%d') || ';' || city || ';' || channel || ';' || orders_count || ';' ||
  unique_customers || ';' || items_sold || ';' || CAST(gross_revenue_eur AS VARCHAR) || ';' ||
  CAST(refunds_eur AS VARCHAR) || ';' || CAST(net_revenue_eur AS VARCHAR)
FROM s
"""

# -- raw day files ----------------------------------------------------------------------------

_LATEST_FILES = """
SELECT * FROM order_files
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC) = 1
"""

_CHECKED_FILES = f"""
SELECT *,
  CASE WHEN NOT json_valid(body) THEN 'invalid_json'
       WHEN json_type(body::JSON) <> 'ARRAY'
         OR NOT COALESCE(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
       THEN 'not_an_array' END AS reason
FROM ({_LATEST_FILES})
"""

ORDER_FILES_QUARANTINE_SQL = f"""
SELECT file_name, received_at, CAST(length(body) AS BIGINT) AS body_chars, reason
FROM ({_CHECKED_FILES}) WHERE reason IS NOT NULL
"""

_ORDER_OBJECTS = f"""
SELECT file_name, unnest(json_extract(body, '$[*]')) AS o,
  CAST(unnest(range(CAST(json_array_length(body) AS BIGINT))) AS BIGINT) AS order_seq
FROM ({_CHECKED_FILES}) WHERE reason IS NULL
"""

_QTY_TEXT = "trim(json_extract_string(i, '$.qty'))"

PARSE_ORDER_FILES_SQL = f"""
SELECT json_extract_string(o, '$.order_id') AS order_id,
  json_extract_string(o, '$.customer_id') AS customer_id,
  json_extract_string(o, '$.channel') AS channel,
  json_extract_string(o, '$.created_at') AS created_at,
  json_extract_string(o, '$.payment_status') AS payment_status,
  CASE WHEN json_type(o, '$.items') = 'ARRAY' THEN
    list_transform(json_extract(o, '$.items[*]'), lambda i: {{
      'sku': json_extract_string(i, '$.sku'),
      'qty': CASE WHEN regexp_full_match({_QTY_TEXT}, '-?[0-9]+') THEN TRY_CAST({_QTY_TEXT} AS BIGINT) END,
      'unit_price': TRY_CAST(json_extract_string(i, '$.unit_price') AS DECIMAL(12,2))}})
  END AS items,
  CAST(regexp_extract(file_name, '^orders_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[_.]', 1) AS DATE) AS batch_date,
  file_name, order_seq
FROM ({_ORDER_OBJECTS})
"""

ORDER_FILES_BACKFILL_SQL = daily_city_sales_sql(order_revenue_sql(PARSE_ORDER_FILES_SQL))

DAILY_BATCH_RUN_FROM_FILES_SQL = f"""
SELECT * FROM ({ORDER_FILES_BACKFILL_SQL})
WHERE batch_date = (
  SELECT COALESCE(MIN(day) FILTER (WHERE unreadable = 0), MIN(day)) FROM (
    SELECT TRY_CAST(regexp_extract(file_name, '^orders_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[_.]', 1) AS DATE) AS day, COUNT(reason) AS unreadable
    FROM ({_CHECKED_FILES}) GROUP BY 1))
"""

ORPHAN_REFUNDS_SQL = f"""
SELECT refund_id, order_id, amount, reason, created_at FROM refunds
WHERE order_id NOT IN (SELECT order_id FROM order_records WHERE order_id IS NOT NULL)
  AND order_id NOT IN (SELECT order_id FROM ({PARSE_ORDER_FILES_SQL}) WHERE order_id IS NOT NULL)
"""

FILE_DELIVERY_LATENCY_SQL = """
SELECT file_name, CAST(regexp_extract(file_name, '^orders_([0-9]{4}-[0-9]{2}-[0-9]{2})[_.]', 1) AS DATE) AS file_day,
  CAST(COUNT(*) AS BIGINT) AS deliveries, CAST(COUNT(DISTINCT body) AS BIGINT) AS distinct_bodies,
  MIN(received_at) AS first_received, MAX(received_at) AS last_received,
  CAST(floor((epoch_us(MIN(received_at)) - epoch_us(CAST(CAST(regexp_extract(file_name,
    '^orders_([0-9]{4}-[0-9]{2}-[0-9]{2})[_.]', 1) AS DATE) AS TIMESTAMP) + INTERVAL 30 HOUR)) / 3600000000.0) AS INTEGER)
    AS hours_late
FROM order_files GROUP BY file_name
"""

ORDER_FILES_SCHEMA_DRIFT_SQL = f"""
WITH obj AS (SELECT o, json_keys(o) AS k FROM ({_ORDER_OBJECTS})),
  items AS (SELECT unnest(json_extract(o, '$.items[*]')) AS i FROM obj WHERE json_type(o, '$.items') = 'ARRAY'),
  it AS (SELECT i, json_keys(i) AS k FROM items WHERE json_type(i) = 'OBJECT'),
  issues AS (
    SELECT 'order' AS level, unnest(list_distinct(list_filter(k, lambda x: NOT list_contains(
      ['order_id', 'customer_id', 'channel', 'created_at', 'payment_status', 'items'], x)))) AS key_name,
      'unexpected' AS issue FROM obj
    UNION ALL
    SELECT 'order', unnest(list_filter(['order_id', 'customer_id', 'channel', 'created_at', 'payment_status', 'items'],
      lambda x: NOT list_contains(k, x))), 'missing' FROM obj
    UNION ALL
    SELECT 'item', unnest(list_distinct(list_filter(k, lambda x: NOT list_contains(['sku', 'qty', 'unit_price'], x)))),
      'unexpected' FROM it
    UNION ALL
    SELECT 'item', unnest(list_filter(['sku', 'qty', 'unit_price'], lambda x: NOT list_contains(k, x))), 'missing' FROM it
    UNION ALL
    SELECT 'item', 'qty', 'string_number' FROM it WHERE json_type(i, '$.qty') = 'VARCHAR'
    UNION ALL
    SELECT 'item', 'unit_price', 'string_number' FROM it WHERE json_type(i, '$.unit_price') = 'VARCHAR')
SELECT level, key_name, issue, CAST(COUNT(*) AS BIGINT) AS objects FROM issues GROUP BY 1, 2, 3
"""

_CURRENT = f"""
WITH days AS (SELECT DISTINCT batch_date AS day FROM order_records),
 delivered AS (SELECT DISTINCT batch_date, order_id FROM order_records WHERE order_id IS NOT NULL),
 latest AS (SELECT day, order_id, MAX(batch_date) AS batch_date FROM days JOIN delivered ON batch_date <= day GROUP BY 1, 2),
 s AS (SELECT day, date, city, channel, COUNT(*) AS o, COUNT(DISTINCT customer_id) AS u, SUM(items_sold) AS i,
         SUM(gross_revenue) AS g, SUM(refunds_amount) AS r, SUM(net_revenue) AS n
       FROM latest JOIN ({ORDER_REVENUE_KEEP_FIRST_SQL}) USING (batch_date, order_id)
       WHERE date IS NOT NULL AND city IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2, 3, 4)"""

# The summary of the orders current on each day, minus that of the day before.
INCREMENTAL_CITY_SALES_SQL = f"""{_CURRENT},
 following AS (SELECT day, LEAD(day) OVER (ORDER BY day) AS next_day FROM days),
 d AS (SELECT * FROM s UNION ALL
       SELECT next_day, date, city, channel, -o, -u, -i, -g, -r, -n FROM s JOIN following USING (day) WHERE next_day IS NOT NULL)
SELECT day AS batch_date, date, city, channel, CAST(SUM(o) AS BIGINT) AS orders_count, CAST(SUM(u) AS BIGINT) AS unique_customers,
  CAST(SUM(i) AS BIGINT) AS items_sold, {_money('SUM(g)')} AS gross_revenue_eur, {_money('SUM(r)')} AS refunds_eur,
  {_money('SUM(n)')} AS net_revenue_eur
FROM d GROUP BY 1, 2, 3, 4
HAVING SUM(o) <> 0 OR SUM(u) <> 0 OR SUM(i) <> 0 OR SUM(g) <> 0 OR SUM(r) <> 0 OR SUM(n) <> 0
"""

CUSTOMER_ORDER_SESSIONS_SQL = f"""
WITH o AS (SELECT * FROM {OR} WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
 b AS (SELECT *, CASE WHEN created_at <= LAG(created_at) OVER w + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins
       FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY created_at)),
 s AS (SELECT *, SUM(begins) OVER (PARTITION BY customer_id ORDER BY created_at) AS session FROM b)
SELECT customer_id, MIN(created_at) AS session_start, MAX(created_at) AS session_end, CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(SUM(items_sold) AS BIGINT) AS items_sold, {_money('SUM(gross_revenue)')} AS gross_revenue, {_money('SUM(net_revenue)')} AS net_revenue
FROM s GROUP BY customer_id, session
"""

# Exact counts; the sketches estimate them and are exact themselves for small sets.
WEEKLY_CUSTOMER_TURNOVER_SQL = f"""
WITH v AS (SELECT DISTINCT city, CAST(date_trunc('week', date) AS DATE) AS week, customer_id FROM {OR}
           WHERE customer_id IS NOT NULL AND city IS NOT NULL AND date IS NOT NULL),
 w AS (SELECT city, week, COUNT(*) AS n FROM v GROUP BY 1, 2),
 k AS (SELECT a.city, a.week, COUNT(*) AS kept FROM v a JOIN v b ON a.city = b.city AND a.customer_id = b.customer_id AND b.week = a.week - 7
       GROUP BY 1, 2)
SELECT w.city, w.week, CAST(w.n AS BIGINT) AS customers, CAST(COALESCE(kept, 0) AS BIGINT) AS kept,
  CAST(w.n - COALESCE(kept, 0) AS BIGINT) AS won, CAST(COALESCE(p.n - COALESCE(kept, 0), 0) AS BIGINT) AS lost
FROM w LEFT JOIN k USING (city, week) LEFT JOIN w p ON p.city = w.city AND p.week = w.week - 7
"""

POSSIBLE_DUPLICATE_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT customer_id AS id, nullif(lower(trim(first_name)), '') AS f, nullif(lower(trim(last_name)), '') AS l,
             nullif(lower(trim(email)), '') AS e, nullif(lower(trim(city)), '') AS city FROM customers),
 p AS (SELECT a.id AS id_a, b.id AS id_b, TRUE AS mail, FALSE AS name FROM c a JOIN c b ON a.e = b.e AND a.id < b.id
       UNION ALL SELECT a.id, b.id, FALSE, TRUE FROM c a JOIN c b ON a.f = b.f AND a.id < b.id AND levenshtein(a.l, b.l) <= 1),
 same AS (SELECT DISTINCT a.id AS id_a, b.id AS id_b FROM c a JOIN c b ON a.city = b.city AND a.id < b.id)
SELECT p.id_a, p.id_b, bool_or(mail) AS same_email, bool_or(name) AS similar_name, bool_or(same.id_a IS NOT NULL) AS same_city
FROM p LEFT JOIN same ON p.id_a = same.id_a AND p.id_b = same.id_b GROUP BY 1, 2
"""
