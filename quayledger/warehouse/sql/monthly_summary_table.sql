-- uses: district_detail
SELECT flow, cty_code, commodity, year, month, count(*) AS row_count,
       sum(value_mo) AS total_value, sum(air_val_mo) AS air_value, sum(ves_val_mo) AS vessel_value
FROM district_detail GROUP BY ALL
