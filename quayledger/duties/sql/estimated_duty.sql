-- uses: import_rows, known_rates
SELECT commodity, month_start, import_value, rate AS effective_rate,
       import_value * base_mfn_rate AS base_duty, import_value * surcharge_rate AS surcharge_duty,
       import_value * blanket_rate AS blanket_duty, import_value * rate AS total_duty
FROM (
    SELECT commodity, hts6, month_start, sum(value_mo) AS import_value
    FROM import_rows WHERE cty_name = 'CHINA' GROUP BY ALL
) LEFT JOIN known_rates USING (hts6, month_start)
