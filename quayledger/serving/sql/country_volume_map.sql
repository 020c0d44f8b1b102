-- uses: district_detail
SELECT *, (SELECT min(iso3) FROM country_iso3 WHERE lower(name) = lower(cty_name)) AS iso3,
       log10(if(total_value > 0, total_value, NULL)) AS log_total_value
FROM (SELECT flow, year, month, cty_name, sum(value_mo) AS total_value FROM district_detail GROUP BY ALL)
