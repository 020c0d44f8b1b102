-- uses: district_detail
SELECT cty_code, commodity, year, month,
       count(*) FILTER (is_old) AS rows_before, count(*) AS rows_after,
       sum(value_mo) FILTER (is_old) AS value_before, sum(value_mo) AS value_after
FROM (SELECT *, coalesce(released <= '2024-12-31', true) AS is_old FROM district_detail WHERE flow = 'import')
GROUP BY ALL HAVING rows_after > rows_before
