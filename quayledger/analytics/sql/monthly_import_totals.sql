-- uses: import_rows
SELECT commodity, month_start, sum(value_mo) AS total_value FROM import_rows GROUP BY ALL
