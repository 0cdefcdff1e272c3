SELECT CAST(count(*) AS BIGINT) AS orders, CAST(sum(units) AS BIGINT) AS units,
       sum(units)::DOUBLE / count(*) AS avg_units_per_order, CAST(max(units) AS BIGINT) AS max_units
FROM order_rollup
