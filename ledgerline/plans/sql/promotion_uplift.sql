-- Net and units of each valid promotion's product inside its window and in the equally long window before it.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
p AS (
  SELECT *, date_diff('day', start_date, end_date) + 1 AS window_days
  FROM product_promotions WHERE end_date >= start_date
),
s AS (
  SELECT p.promotion_id,
         SUM(CASE WHEN o.order_date >= p.start_date THEN l.quantity END) AS promo_units,
         SUM(CASE WHEN o.order_date < p.start_date THEN l.quantity END) AS prior_units,
         SUM(CASE WHEN o.order_date >= p.start_date THEN l.quantity * l.unit_price * (1 - l.discount) END) AS promo_net,
         SUM(CASE WHEN o.order_date < p.start_date THEN l.quantity * l.unit_price * (1 - l.discount) END) AS prior_net
  FROM p JOIN lines l ON l.product_id = p.product_id
  JOIN fact_sales_orders o ON o.order_id = l.order_id
   AND o.order_date BETWEEN p.start_date - CAST(p.window_days AS INTEGER) AND p.end_date
  GROUP BY 1
)
SELECT CAST(p.promotion_id AS BIGINT) AS promotion_id, CAST(p.product_id AS BIGINT) AS product_id, p.promotion_name,
       p.discount_rate, p.start_date, p.end_date, CAST(p.window_days AS INTEGER) AS window_days,
       CAST(COALESCE(s.promo_units, 0) AS BIGINT) AS promo_units, CAST(COALESCE(s.prior_units, 0) AS BIGINT) AS prior_units,
       CAST(COALESCE(s.promo_net, 0) AS DECIMAL(38,4)) AS promo_net, CAST(COALESCE(s.prior_net, 0) AS DECIMAL(38,4)) AS prior_net,
       100.0 * CAST(COALESCE(s.promo_net, 0) - COALESCE(s.prior_net, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(s.prior_net, 0) AS DOUBLE), 0) AS uplift_pct
FROM p LEFT JOIN s ON s.promotion_id = p.promotion_id
