-- Category hierarchy with level, root, own net and net of the whole subtree.
WITH RECURSIVE closure(node, ancestor, depth) AS (
  SELECT category_id, category_id, 0 FROM dim_categories
  UNION ALL
  SELECT c.node, p.parent_category_id, c.depth + 1
  FROM closure c JOIN dim_categories p ON p.category_id = c.ancestor
  WHERE p.parent_category_id IN (SELECT category_id FROM dim_categories)
),
direct AS (
  SELECT k.category_id, COALESCE(SUM(l.quantity * l.unit_price * (1 - l.discount)), 0) AS direct_revenue
  FROM dim_categories k
  LEFT JOIN dim_products p ON p.category_id = k.category_id
  LEFT JOIN (SELECT DISTINCT * FROM fact_order_line_items) l ON l.product_id = p.product_id
  GROUP BY 1
),
shape AS (SELECT node, MAX(depth) + 1 AS level, arg_max(ancestor, depth) AS root FROM closure GROUP BY 1),
rollup AS (SELECT c.ancestor, SUM(d.direct_revenue) AS rollup_revenue FROM closure c JOIN direct d ON d.category_id = c.node GROUP BY 1)
SELECT CAST(k.category_id AS BIGINT) AS category_id, k.category_name, CAST(s.level AS INTEGER) AS level,
       CAST(s.root AS BIGINT) AS root_category_id, CAST(d.direct_revenue AS DECIMAL(38,4)) AS direct_revenue,
       CAST(r.rollup_revenue AS DECIMAL(38,4)) AS rollup_revenue
FROM dim_categories k JOIN shape s ON s.node = k.category_id JOIN direct d ON d.category_id = k.category_id
JOIN rollup r ON r.ancestor = k.category_id
