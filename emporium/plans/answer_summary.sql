SELECT CAST(min(year) AS VARCHAR) AS min_year, CAST(max(year) AS VARCHAR) AS max_year, CAST(count(*) AS BIGINT) AS total_records,
       coalesce(round(sum(total_revenue), 2)::DOUBLE, 0.0) AS total_revenue,
       CAST(count(DISTINCT year) AS BIGINT) AS unique_years_count, CAST(count(DISTINCT state) AS BIGINT) AS unique_states_count
FROM revenue_by_state_month
