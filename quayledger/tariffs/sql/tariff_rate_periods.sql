-- uses: known_rates
WITH starts AS (
    SELECT hts6, month_start, rate, max(month_start) OVER (PARTITION BY hts6) AS last_month FROM known_rates
    QUALIFY coalesce(abs(rate - lag(rate) OVER (PARTITION BY hts6 ORDER BY month_start)) > 1e-9, true)
)
SELECT hts6, month_start AS valid_from, coalesce(lead(month_start) OVER series - 1, last_day(last_month)) AS valid_to,
       (datediff('month', valid_from, valid_to) + 1)::INT AS months, rate, lag(rate) OVER series AS previous_rate
FROM starts WINDOW series AS (PARTITION BY hts6 ORDER BY month_start)
