-- uses: priced_imports
SELECT commodity, cty_code, district, month_start, unit_qy1, value_mo / quantity_mo AS unit_value,
       median(value_mo / quantity_mo) OVER peers AS median_unit_value
FROM priced_imports
WINDOW peers AS (PARTITION BY commodity, unit_qy1, year)
QUALIFY count(*) OVER peers >= 5 AND (unit_value > 10 * median_unit_value OR unit_value < median_unit_value / 10)
