-- uses: typed_rows
SELECT request, row_number() OVER (PARTITION BY request ORDER BY commodity, asked.description) AS row_no,
       commodity, coalesce(description, '-') AS description, sum(value_mo) AS total_value
FROM (
    SELECT 1 AS request, 10 AS size, 0 AS skip, * FROM typed_rows WHERE table_name = 'import_hs'
    UNION ALL SELECT 2, 500, 5, * FROM typed_rows WHERE table_name = 'export_hs' AND year = 2024
    UNION ALL SELECT 3, 100, 0, * FROM typed_rows
    WHERE table_name = 'import_hs' AND cty_name = 'CHINA' AND year = 2025 AND month = 1
) AS asked
GROUP BY request, size, skip, commodity, asked.description
QUALIFY row_no BETWEEN skip + 1 AND skip + size
