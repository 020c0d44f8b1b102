-- uses: monthly_cells
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (text = '-') AS dash_count, count(DISTINCT text) AS distinct_count,
       min(length(text))::INT AS min_length, max(length(text))::INT AS max_length
FROM monthly_cells GROUP BY ALL
