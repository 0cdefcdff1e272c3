WITH v AS (
  SELECT 'year' AS facet, trim(CAST(year AS VARCHAR)) AS value FROM revenue_by_state_month
  UNION SELECT 'state', trim(state) FROM revenue_by_state_month
  UNION SELECT 'month', trim(month_name) FROM revenue_by_state_month
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position
FROM v WHERE value IS NOT NULL AND value <> ''
