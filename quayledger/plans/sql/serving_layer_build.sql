-- uses: country_volume_map, trade_vs_tariff, estimated_duty, import_export_comparison
SELECT panel, year::INT AS year, month::INT AS month, count(*) AS row_count,
       count(*) FILTER (unmatched) AS unmatched_rows, sum(measure) AS measure_sum
FROM (
    SELECT flow || '_map' AS panel, year, month, total_value AS measure, iso3 IS NULL AS unmatched
    FROM country_volume_map
    UNION ALL
    SELECT 'series', year(month_start), month(month_start), total_val_mo, percent_ad_val_rate IS NULL
    FROM trade_vs_tariff
    UNION ALL
    SELECT 'duty', year(month_start), month(month_start), total_duty, effective_rate IS NULL FROM estimated_duty
    UNION ALL
    SELECT 'products', year, 0, trade_value, false FROM import_export_comparison
)
GROUP BY ALL
