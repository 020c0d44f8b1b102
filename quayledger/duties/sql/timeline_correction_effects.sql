-- uses: estimated_duty, commodity_tariff_series
SELECT commodity, year(month_start)::INT AS year,
       CASE WHEN percent_ad_val_rate IS NULL THEN 'rate_recovered' WHEN effective_rate IS NULL THEN 'rate_withdrawn'
            ELSE 'rate_changed' END AS effect,
       count(*) AS months, sum(import_value) AS import_value,
       sum(import_value * percent_ad_val_rate / 100) AS published_duty, sum(total_duty) AS corrected_duty
FROM estimated_duty LEFT JOIN commodity_tariff_series USING (commodity, month_start)
WHERE (percent_ad_val_rate IS NULL) <> (effective_rate IS NULL)
   OR abs(percent_ad_val_rate / 100 - effective_rate) > 1e-9
GROUP BY ALL
