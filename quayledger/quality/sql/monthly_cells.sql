-- uses: monthly_text
SELECT table_name, make_date(year::INT, month::INT, 1) AS month_start,
       unnest(json_keys(whole_row)) AS column_name, unnest(whole_row ->> '$.*') AS text
FROM monthly_text
