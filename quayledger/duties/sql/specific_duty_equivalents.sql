-- uses: priced_imports, schedule_versions
SELECT commodity, unit_qy1, year, specific_rate, sum(value_mo) AS import_value, sum(quantity_mo) AS quantity,
       specific_rate * quantity / import_value AS ad_valorem_equivalent
FROM priced_imports JOIN (
    SELECT left(padded, 6) AS hts6, quantity_1_code AS unit_qy1, avg(mfn_specific_rate) AS specific_rate
    FROM schedule_versions WHERE corrected AND mfn_specific_rate > 0 AND mfn_specific_rate < 9999 GROUP BY ALL
) USING (hts6, unit_qy1)
GROUP BY commodity, unit_qy1, year, specific_rate
