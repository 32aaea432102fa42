WITH records AS (
  SELECT * FROM visit_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), visits AS (
  SELECT row_number() OVER () AS visit, * FROM (
    SELECT visitor AS rep, target_id AS store, visit_time AS seen_at FROM records
    UNION ALL
    SELECT principal_id, obj_id, link_time FROM followups WHERE link_type = 'OFFLINE'
  ) WHERE seen_at IS NOT NULL
), latest AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), hits AS (
  SELECT v.visit, v.rep, date_trunc('month', v.seen_at)::DATE AS month, o.id, o.money
  FROM visits v JOIN latest o ON o.store_id = v.store AND o.created_at >= v.seen_at AND o.created_at < v.seen_at + INTERVAL 168 HOUR
  WHERE o.settlement_time IS NOT NULL
), won AS (
  SELECT rep, month, count(*) AS orders, sum(money) AS money FROM (SELECT DISTINCT rep, month, id, money FROM hits) GROUP BY ALL
), seen AS (
  SELECT rep, date_trunc('month', seen_at)::DATE AS month, count(*) AS visits,
         count(*) FILTER (WHERE visit IN (SELECT visit FROM hits)) AS followed
  FROM visits GROUP BY ALL
)
SELECT s.rep AS serviceman_id, s.month, visits, followed, round(followed / visits + 1e-12, 4)::DECIMAL(5,4) AS rate,
       coalesce(orders, 0) AS orders, coalesce(money, 0)::DECIMAL(18,2) AS money
FROM seen s LEFT JOIN won w ON s.rep IS NOT DISTINCT FROM w.rep AND s.month = w.month
