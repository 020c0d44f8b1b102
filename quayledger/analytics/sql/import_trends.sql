-- uses: monthly_import_totals
WITH calendar AS (
    SELECT commodity, unnest(generate_series(
        min(month_start), (SELECT max(month_start) FROM monthly_import_totals), INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly_import_totals GROUP BY commodity
), filled AS (
    SELECT commodity, month_start, coalesce(total_value, 0) AS total_value
    FROM calendar LEFT JOIN monthly_import_totals USING (commodity, month_start)
)
SELECT *, if(count(*) OVER twelve = 12, sum(total_value) OVER twelve, NULL) AS value_12m,
       total_value / nullif(lag(total_value, 12) OVER series, 0) - 1 AS yoy_growth
FROM filled
WINDOW series AS (PARTITION BY commodity ORDER BY month_start),
       twelve AS (PARTITION BY commodity ORDER BY month_start ROWS 11 PRECEDING)
