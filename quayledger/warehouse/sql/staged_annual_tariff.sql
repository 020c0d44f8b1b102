-- uses: annual_values
SELECT freq, reporter, partner AS partner_cty, productcode, indicator AS tariff_indicator, year AS time_period,
       datasource, obs_value
FROM annual_values WHERE dataset = 'tariff'
