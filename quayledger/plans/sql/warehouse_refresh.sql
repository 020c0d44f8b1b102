-- uses: typed_rows, annual_values, tariff_timeline_build
SELECT 'staged_' || name AS view_name, year, count(*) AS row_count,
       count(*) FILTER (measure IS NULL) AS null_measures, sum(measure) AS measure_sum
FROM (
    SELECT table_name, year, value_mo FROM typed_rows
    UNION ALL SELECT 'annual_' || dataset, year, obs_value FROM annual_values WHERE dataset IN ('trade', 'tariff')
    UNION ALL SELECT 'tariff_timeline', year(month)::INT, effective_ad_val_rate FROM tariff_timeline_build
) AS staged(name, year, measure)
GROUP BY ALL
