-- uses: district_detail
SELECT * EXCLUDE (value),
       sum(value) OVER (PARTITION BY flow, cty_code, district, commodity, year ORDER BY month) AS computed_ytd
FROM (
    SELECT flow, cty_code, district, commodity, year, month,
           coalesce(max(value_mo), 0) AS value, max(value_yr) AS reported_ytd
    FROM district_detail WHERE district IS NOT NULL GROUP BY ALL
)
QUALIFY abs(reported_ytd - computed_ytd) > 0.5
