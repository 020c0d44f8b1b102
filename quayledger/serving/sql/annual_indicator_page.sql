-- uses: annual_values
SELECT request, row_number() OVER (PARTITION BY request ORDER BY
           freq, reporter, partner, productcode, indicator, year, datasource, obs_value) AS row_no,
       freq, reporter, partner AS partner_cty, productcode, indicator, year AS time_period, datasource, obs_value
FROM (
    SELECT 1 AS request, 10 AS size, 0 AS skip, * FROM annual_values WHERE dataset = 'trade'
    UNION ALL SELECT 2, 10, 10, * FROM annual_values WHERE dataset = 'tariff' AND partner = 'WLD' AND year = 2022
    UNION ALL SELECT 3, 200, 50, * FROM annual_values WHERE dataset = 'trade' AND year = 2021
)
QUALIFY row_no BETWEEN skip + 1 AND skip + size
