-- uses: import_rows
WITH paused AS (
    SELECT *, datediff('month', lag(month_start) OVER (PARTITION BY cty_code, commodity ORDER BY month_start),
                       month_start) - 1 AS idle
    FROM (SELECT cty_code, commodity, month_start, sum(value_mo) AS value FROM import_rows GROUP BY ALL)
), numbered AS (
    SELECT *, count(nullif(idle, 0)) OVER (PARTITION BY cty_code, commodity ORDER BY month_start) AS spell FROM paused
)
SELECT cty_code, commodity, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS months,
       sum(value) AS total_value, max(nullif(idle, 0))::INT AS months_idle_before,
       last_month = (SELECT max(month_start) FROM import_rows) AS ongoing
FROM numbered GROUP BY cty_code, commodity, spell
