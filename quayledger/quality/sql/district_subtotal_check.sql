-- uses: typed_rows
SELECT flow, cty_code, commodity, month_start,
       sum(value_mo) FILTER (dist_name = 'TOTAL FOR ALL DISTRICTS') AS subtotal_value,
       sum(value_mo) FILTER (dist_name <> 'TOTAL FOR ALL DISTRICTS') AS detail_value,
       CASE WHEN subtotal_value IS NULL THEN 'no_subtotal' WHEN detail_value IS NULL THEN 'no_detail'
            WHEN abs(subtotal_value - detail_value) > 0.5 THEN 'differs' END AS status
FROM typed_rows
WHERE summary_lvl = 'DET' AND cty_code IS NOT NULL AND dist_name IS NOT NULL AND value_mo IS NOT NULL
GROUP BY flow, cty_code, commodity, month_start HAVING status IS NOT NULL
