-- uses: monthly_cells
SELECT table_name, column_name, text AS bad_text, count(*) AS cells,
       min(month_start) AS first_month, max(month_start) AS last_month
FROM monthly_cells
WHERE CASE
    WHEN column_name IN ('cty_code', 'district', 'port')
    THEN text <> '-' AND try_cast(regexp_extract(text, '^ *([+-]?\d+) *$', 1) AS INT) IS NULL
    WHEN if(table_name = 'import_hs', column_name SIMILAR TO 'gen_val_..|air_.*|ves_..._mo',
            column_name SIMILAR TO '..._(val|wgt)_..|qty_._..')
    THEN NOT regexp_matches(text, '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$')
END
GROUP BY ALL
