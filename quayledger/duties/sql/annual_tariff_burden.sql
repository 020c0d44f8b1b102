-- uses: annual_values
WITH means AS (
    SELECT dataset, indicator, reporter, partner, productcode, year, avg(obs_value) AS mean
    FROM annual_values WHERE obs_value IS NOT NULL AND regexp_matches(productcode, '^\d\d-\d\d_') GROUP BY ALL
)
SELECT reporter, partner, year, sum(imports.mean) AS import_value,
       sum(if(rates.mean IS NULL, 0, imports.mean)) AS rated_value,
       sum(imports.mean * coalesce(rates.mean, 0) / 100) AS implied_duty,
       100 * implied_duty / nullif(rated_value, 0) AS weighted_rate_pct
FROM (FROM means WHERE dataset = 'trade' AND indicator = 'MPRT-TRD-VL') AS imports
LEFT JOIN (FROM means WHERE dataset = 'tariff' AND indicator = 'TRF-WGT-AVG') AS rates
USING (reporter, partner, productcode, year)
GROUP BY reporter, partner, year
