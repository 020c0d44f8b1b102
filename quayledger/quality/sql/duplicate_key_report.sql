-- uses: typed_rows
SELECT table_name, cty_code, place, commodity, month_start, count(*) AS row_count,
       count(DISTINCT whole_row) AS versions, sum(value_mo) - max(value_mo) AS excess_value
FROM typed_rows WHERE is_detail GROUP BY ALL HAVING count(*) > 1
