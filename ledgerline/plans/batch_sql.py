"""Reference SQL (DuckDB dialect) for the single-batch stages, used to test the Spark jobs.

Each constant is a complete query over a view `order_lines` and computes the
same rows as the job of the same name in `ledgerline.plans.jobs`. They share
one chain of common table expressions that routes, repairs and types the
lines exactly as the batch run does.
"""

from __future__ import annotations

_CHAIN = r"""
WITH l AS (SELECT * FROM order_lines),
flags AS (
  SELECT l.*,
    (order_id IS NULL OR product IS NULL OR quantity_ordered IS NULL OR price_each IS NULL
     OR order_date IS NULL OR purchase_address IS NULL) AS incomplete,
    (coalesce(lower(order_id) = 'order id', false) OR coalesce(lower(product) = 'product name', false)
     OR coalesce(lower(quantity_ordered) = 'quantity ordered', false) OR coalesce(lower(price_each) = 'price each', false)
     OR coalesce(lower(order_date) = 'order date', false)
     OR coalesce(lower(purchase_address) = 'purchase address', false)) AS header,
    coalesce(regexp_full_match(quantity_ordered, '[1-9][0-9]*')
             AND regexp_full_match(price_each, '[0-9]+\.[0-9]{2}'), false) AS wf
  FROM l),
idc AS (SELECT order_id, count(*) AS n FROM l WHERE order_id IS NOT NULL GROUP BY order_id),
f2 AS (
  SELECT f.*, (NOT f.incomplete AND NOT f.header) AS valid,
    (NOT f.incomplete AND NOT f.header AND f.wf AND coalesce(idc.n = 1, false)) AS clean
  FROM flags f LEFT JOIN idc USING (order_id)),
clean_ids AS (
  SELECT CAST(TRY_CAST(order_id AS INTEGER) AS VARCHAR) AS id_text, min(line_id) AS clean_line_id
  FROM f2 WHERE clean AND regexp_full_match(order_id, '[+-]?[0-9]+') AND TRY_CAST(order_id AS INTEGER) IS NOT NULL
  GROUP BY 1),
routed AS (
  SELECT f2.*, c.clean_line_id,
    CASE WHEN NOT valid THEN 'invalid' WHEN clean THEN 'clean'
         WHEN c.clean_line_id IS NOT NULL THEN 'shadowed' ELSE 'repair' END AS route
  FROM f2 LEFT JOIN clean_ids c ON f2.order_id = c.id_text),
repair AS (
  SELECT line_id, order_id, product, quantity_ordered,
    CASE WHEN regexp_full_match(price_each, '[0-9]+(\.[0-9]{1,2})?')
         THEN CAST(CAST(price_each AS DECIMAL(38, 2)) AS VARCHAR) ELSE price_each END AS price_each,
    order_date, purchase_address
  FROM routed WHERE route = 'repair'),
grp AS (
  SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address,
    count(*) AS copies, min(line_id) AS first_row
  FROM repair GROUP BY ALL),
sized AS (SELECT r.*, g.copies, g.first_row FROM repair r JOIN grp g USING (order_id, product, quantity_ordered, price_each, order_date, purchase_address)),
kept AS (SELECT * FROM sized WHERE copies >= 2 AND line_id = first_row),
second AS (
  SELECT * FROM sized WHERE line_id IN (
    SELECT min(line_id) FROM sized WHERE copies >= 2 AND line_id > first_row GROUP BY first_row)),
working AS (SELECT * FROM sized WHERE copies = 1),
widc AS (SELECT order_id, count(*) AS n FROM working GROUP BY order_id),
uniq AS (SELECT w.* FROM working w JOIN widc USING (order_id) WHERE widc.n = 1),
colliding AS (SELECT w.* FROM working w JOIN widc USING (order_id) WHERE widc.n > 1),
accepted_ids AS (
  SELECT order_id FROM routed WHERE route = 'clean' UNION ALL SELECT order_id FROM kept
  UNION ALL SELECT order_id FROM uniq),
mx AS (
  SELECT coalesce(max(CASE WHEN regexp_full_match(order_id, '[+-]?[0-9]+') THEN TRY_CAST(order_id AS INTEGER) END), 0) AS m
  FROM accepted_ids),
rekeyed AS (
  SELECT c.*, c.order_id AS old_order_id,
    TRY_CAST(CAST(mx.m AS BIGINT) + row_number() OVER (ORDER BY c.line_id) AS INTEGER) AS new_order_id
  FROM colliding c, mx),
cand AS (
  SELECT line_id, order_id, product, quantity_ordered, price_each, order_date, purchase_address, false AS rekeyed, NULL AS old_order_id
  FROM routed WHERE route = 'clean'
  UNION ALL SELECT line_id, order_id, product, quantity_ordered, price_each, order_date, purchase_address, false, NULL FROM kept
  UNION ALL SELECT line_id, order_id, product, quantity_ordered, price_each, order_date, purchase_address, false, NULL FROM uniq
  UNION ALL SELECT line_id, CAST(new_order_id AS VARCHAR), product, quantity_ordered, price_each, order_date, purchase_address, true, old_order_id FROM rekeyed),
dparts AS (
  SELECT cand.*,
    regexp_full_match(order_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?( ([AaPp][Mm]))?') AS dm,
    regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?( ([AaPp][Mm]))?$',
                   ['mo', 'dd', 'yy', 'hh', 'mi', 'x', 'ss', 'y', 'ap']) AS g
  FROM cand),
dvals AS (
  SELECT d.*,
    TRY_CAST(g.mo AS INTEGER) AS mo, TRY_CAST(g.dd AS INTEGER) AS dd,
    CASE WHEN length(g.yy) = 4 THEN TRY_CAST(g.yy AS INTEGER)
         WHEN TRY_CAST(g.yy AS INTEGER) < 70 THEN 2000 + TRY_CAST(g.yy AS INTEGER)
         ELSE 1900 + TRY_CAST(g.yy AS INTEGER) END AS yr,
    TRY_CAST(g.hh AS INTEGER) AS hh, TRY_CAST(g.mi AS INTEGER) AS mi,
    coalesce(TRY_CAST(nullif(g.ss, '') AS INTEGER), 0) AS ss, upper(g.ap) AS ap
  FROM dparts d),
dts AS (
  SELECT v.*,
    CASE WHEN dm AND mo BETWEEN 1 AND 12 AND dd >= 1
              AND dd <= day(last_day(make_date(yr, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
              AND mi <= 59 AND ss <= 59
              AND ((ap = '' AND hh <= 23) OR (ap <> '' AND hh BETWEEN 1 AND 12))
         THEN make_timestamp(yr, mo, dd,
              CASE WHEN ap = '' THEN hh WHEN ap = 'AM' THEN (CASE WHEN hh = 12 THEN 0 ELSE hh END)
                   ELSE (CASE WHEN hh = 12 THEN 12 ELSE hh + 12 END) END, mi, ss) END AS ts
  FROM dvals v),
typed AS (
  SELECT line_id, rekeyed, old_order_id, order_id AS id_text, product AS raw_product, quantity_ordered AS raw_quantity,
    price_each AS raw_price, order_date AS raw_date, purchase_address AS raw_address,
    CASE WHEN regexp_full_match(order_id, '[+-]?[0-9]+') THEN TRY_CAST(order_id AS INTEGER) END AS order_id,
    trim(product, ' ') AS product,
    CASE WHEN regexp_full_match(quantity_ordered, '[+-]?[0-9]+') THEN TRY_CAST(quantity_ordered AS INTEGER) END AS quantity_ordered,
    CASE WHEN regexp_full_match(price_each, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(price_each AS DECIMAL(10, 2)) END AS price_each,
    CAST(ts AS TIMESTAMP) AS order_date,
    trim(purchase_address, ' ') AS purchase_address
  FROM dts),
cleaned AS (
  SELECT line_id, order_id, product, quantity_ordered, price_each, order_date, purchase_address, rekeyed, old_order_id
  FROM typed WHERE order_id IS NOT NULL AND quantity_ordered IS NOT NULL AND price_each IS NOT NULL AND order_date IS NOT NULL)
"""

ROUTE_LINES_SQL = _CHAIN + "SELECT line_id, route FROM routed"

CLEANSED_LINES_SQL = _CHAIN + (
    "SELECT line_id, order_id, product, quantity_ordered, price_each, order_date, purchase_address, rekeyed FROM cleaned"
)

QUARANTINED_LINES_SQL = _CHAIN + r"""
SELECT line_id, CASE WHEN incomplete THEN 'incomplete' ELSE 'header' END AS reason,
  order_id, product, quantity_ordered, price_each, order_date, purchase_address
FROM routed WHERE route = 'invalid'
UNION ALL
SELECT line_id, 'duplicate', order_id, product, quantity_ordered, price_each, order_date, purchase_address FROM second
UNION ALL
SELECT line_id, 'uncastable', CASE WHEN rekeyed THEN old_order_id ELSE id_text END, raw_product, raw_quantity, raw_price,
  raw_date, raw_address
FROM typed WHERE order_id IS NULL OR quantity_ordered IS NULL OR price_each IS NULL OR order_date IS NULL
"""

REKEYED_LINES_SQL = _CHAIN + "SELECT line_id, old_order_id, new_order_id FROM rekeyed"

FIRST_DUPLICATE_COPIES_SQL = _CHAIN + "SELECT line_id, copies FROM kept"

FIRST_PRICE_SIGHTINGS_SQL = _CHAIN + (
    "SELECT product, price_each, min(order_date) AS first_seen FROM cleaned GROUP BY product, price_each"
)

PRODUCT_VERSIONS_SQL = _CHAIN + r"""
, pts AS (SELECT product, price_each, min(order_date) AS first_seen FROM cleaned GROUP BY product, price_each),
v AS (
  SELECT pts.*,
    row_number() OVER (ORDER BY product COLLATE "C", first_seen, price_each) AS vno,
    dense_rank() OVER (ORDER BY product COLLATE "C") AS pno,
    row_number() OVER (PARTITION BY product ORDER BY first_seen, price_each) AS k,
    count(*) OVER (PARTITION BY product) AS kn
  FROM pts)
SELECT 'PK_' || lpad(CAST(vno AS VARCHAR), CAST(greatest(4, length(CAST(vno AS VARCHAR))) AS INTEGER), '0') AS product_key,
  'PID_' || lpad(CAST(pno AS VARCHAR), CAST(greatest(4, length(CAST(pno AS VARCHAR))) AS INTEGER), '0') AS product_id,
  product AS product_name, price_each, first_seen AS last_update_date,
  CASE WHEN k = kn THEN 'Y' ELSE 'N' END AS active_status,
  CASE WHEN k = 1 THEN 'I' ELSE 'U' END AS action_flag
FROM v
"""

_NORMALIZED = r"""
, norm AS (
  SELECT c.*,
    lpad(CAST(year(order_date) AS VARCHAR), 4, '0') AS year,
    CASE WHEN month(order_date) <= 6 THEN '01' ELSE '02' END AS halfyear,
    lpad(CAST(quarter(order_date) AS VARCHAR), 2, '0') AS quarter,
    lpad(CAST(month(order_date) AS VARCHAR), 2, '0') AS month,
    lpad(CAST(day(order_date) AS VARCHAR), 2, '0') AS day,
    split_part(purchase_address, ',', 1) AS street,
    ltrim(split_part(purchase_address, ',', 2), ' ') AS city,
    split_part(split_part(purchase_address, ',', 3), ' ', 2) AS state,
    split_part(split_part(purchase_address, ',', 3), ' ', 3) AS zip_code
  FROM cleaned c),
placed AS (SELECT norm.*, upper(state) AS state_key FROM norm WHERE state <> '' AND zip_code <> ''),
cities AS (
  SELECT state_key, city, row_number() OVER (PARTITION BY state_key ORDER BY city COLLATE "C") AS city_rank
  FROM (SELECT DISTINCT state_key, city FROM placed)),
streets AS (
  SELECT state_key, city, street,
    row_number() OVER (PARTITION BY state_key, city ORDER BY street COLLATE "C") AS street_rank
  FROM (SELECT DISTINCT state_key, city, street FROM placed)),
nodes AS (
  SELECT DISTINCT a.state_key, a.zip_code, a.city, a.street,
    a.state_key || a.zip_code AS zip_id,
    a.state_key || a.zip_code || 'C' || CAST(c.city_rank AS VARCHAR) AS city_id,
    a.state_key || a.zip_code || 'C' || CAST(c.city_rank AS VARCHAR) || 'S' || CAST(s.street_rank AS VARCHAR) AS location_id,
    a.street || ', ' || a.city || ', ' || a.state_key || ' ' || a.zip_code AS location_name
  FROM placed a JOIN cities c USING (state_key, city) JOIN streets s USING (state_key, city, street)),
pts AS (SELECT product, price_each, min(order_date) AS first_seen FROM cleaned GROUP BY product, price_each),
versions AS (
  SELECT pts.*, dense_rank() OVER (ORDER BY product COLLATE "C") AS pno,
    row_number() OVER (ORDER BY product COLLATE "C", first_seen, price_each) AS vno
  FROM pts),
priced AS (
  SELECT p.line_id, p.order_id, p.quantity_ordered, p.product, p.order_date,
    (SELECT v.price_each FROM versions v WHERE v.product = p.product AND v.first_seen <= p.order_date
     ORDER BY v.first_seen DESC, v.vno DESC LIMIT 1) AS unit_price,
    'PID_' || format('{:04d}', (SELECT min(pno) FROM versions v WHERE v.product = p.product)) AS product_id,
    n.location_id,
    'D' || p.year || p.halfyear || p.quarter || p.month || p.day AS time_id
  FROM placed p JOIN nodes n USING (state_key, zip_code, city, street)),
fact AS (
  SELECT order_id, product_id, location_id, time_id, quantity_ordered,
    CAST(quantity_ordered * unit_price AS DECIMAL(21, 2)) AS total_sales
  FROM priced)
"""

ADDRESS_PARTS_SQL = _CHAIN + _NORMALIZED + "SELECT line_id, street, city, state, zip_code FROM norm"

CALENDAR_PARTS_SQL = _CHAIN + _NORMALIZED + "SELECT line_id, year, halfyear, quarter, month, day FROM norm"

CALENDAR_TREE_SQL = _CHAIN + _NORMALIZED + r"""
, d AS (SELECT DISTINCT year AS y, halfyear AS h, quarter AS q, month AS m, day AS dd FROM norm)
SELECT DISTINCT * FROM (
  SELECT 'Y' || y AS node_id, y AS node_label, 4 AS level, NULL AS parent_id FROM d
  UNION ALL SELECT 'HY' || y || h, y || ', half ' || h, 3, 'Y' || y FROM d
  UNION ALL SELECT 'Q' || y || h || q, y || ', half ' || h || ', quarter ' || q, 2, 'HY' || y || h FROM d
  UNION ALL SELECT 'MO' || y || h || q || m, y || ', half ' || h || ', quarter ' || q || ', month ' || m, 1, 'Q' || y || h || q FROM d
  UNION ALL SELECT 'D' || y || h || q || m || dd,
    y || ', half ' || h || ', quarter ' || q || ', month ' || m || ', day ' || dd, 0, 'MO' || y || h || q || m FROM d)
"""

PLACE_TREE_SQL = _CHAIN + _NORMALIZED + r"""
SELECT DISTINCT * FROM (
  SELECT state_key AS node_id, state_key AS node_label, 3 AS level, NULL AS parent_id FROM nodes
  UNION ALL SELECT zip_id, state_key || ' ' || zip_code, 2, state_key FROM nodes
  UNION ALL SELECT city_id, city || ', ' || state_key || ' ' || zip_code, 1, zip_id FROM nodes
  UNION ALL SELECT location_id, location_name, 0, city_id FROM nodes)
"""

CORRECTED_FACT_SQL = _CHAIN + _NORMALIZED + (
    "SELECT order_id, product_id, location_id, time_id, quantity_ordered, total_sales FROM fact"
)

CORRECTED_CUBE_SQL = _CHAIN + _NORMALIZED + r"""
SELECT product_id, time_id, location_id, CAST(sum(total_sales) AS DECIMAL(31, 2)) AS total_sales_sum
FROM fact GROUP BY CUBE (product_id, time_id, location_id)
HAVING NOT (GROUPING(product_id) = 1 AND GROUPING(time_id) = 1 AND GROUPING(location_id) = 1)
UNION ALL
SELECT NULL, NULL, NULL, CAST(sum(total_sales) AS DECIMAL(31, 2)) FROM fact
"""

_HISTORICAL = r"""
, dimv AS (
  SELECT product, price_each, first_seen, 'PID_' || format('{:04d}', pno) AS product_id, vno FROM versions),
lp AS (SELECT DISTINCT c.line_id, v.product_id FROM cleaned c JOIN dimv v ON lower(v.product) = lower(c.product)),
kv AS (SELECT product_id, count(*) AS k FROM dimv GROUP BY product_id),
priced_as_of AS (
  SELECT lp.line_id, lp.product_id,
    (SELECT v.price_each FROM dimv v WHERE v.product_id = lp.product_id AND v.first_seen <= c.order_date
     ORDER BY v.first_seen DESC, v.vno DESC LIMIT 1) AS unit_price
  FROM lp JOIN cleaned c USING (line_id)),
streets_lv AS (SELECT location_id, location_name FROM nodes),
ll AS (
  SELECT n.line_id, s.location_id FROM norm n JOIN streets_lv s
    ON lower(s.location_name) = lower(n.street || ', ' || n.city || ', ' || n.state || ' ' || n.zip_code)
  WHERE n.state <> '' AND n.zip_code <> ''),
hist AS (
  SELECT n.order_id, a.product_id, ll.location_id,
    'D' || n.year || n.halfyear || n.quarter || n.month || n.day AS time_id, n.quantity_ordered,
    CAST(n.quantity_ordered * a.unit_price AS DECIMAL(21, 2)) AS total_sales, kv.k
  FROM priced_as_of a JOIN norm n USING (line_id) JOIN ll USING (line_id) JOIN kv USING (product_id))
"""

HISTORICAL_CUBE_SQL = _CHAIN + _NORMALIZED + _HISTORICAL + r"""
SELECT product_id, time_id, location_id, CAST(sum(total_sales * k) AS DECIMAL(31, 2)) AS total_sales_sum
FROM hist GROUP BY CUBE (product_id, time_id, location_id)
HAVING NOT (GROUPING(product_id) = 1 AND GROUPING(time_id) = 1 AND GROUPING(location_id) = 1)
UNION ALL
SELECT NULL, NULL, NULL, CAST(sum(total_sales * k) AS DECIMAL(31, 2)) FROM hist
"""

DISTINCT_HISTORICAL_SALES_SQL = _CHAIN + _NORMALIZED + _HISTORICAL + r"""
SELECT order_id, product_id, location_id, time_id,
  arg_min(quantity_ordered, (quantity_ordered, total_sales IS NULL, total_sales)) AS quantity_ordered,
  arg_min(total_sales, (quantity_ordered, total_sales IS NULL, total_sales)) AS total_sales
FROM hist GROUP BY order_id, product_id, location_id, time_id
"""
