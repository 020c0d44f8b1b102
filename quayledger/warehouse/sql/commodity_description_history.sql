-- uses: typed_rows
WITH counted AS (
    SELECT commodity, month_start, description, count(*) AS n
    FROM typed_rows WHERE geo_level = 'hs' AND description IS NOT NULL GROUP BY ALL
), monthly AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY commodity, month_start ORDER BY n DESC, description) = 1
), starts AS (
    SELECT * FROM monthly
    QUALIFY description IS DISTINCT FROM lag(description) OVER (PARTITION BY commodity ORDER BY month_start)
)
SELECT commodity, month_start AS valid_from, lead(month_start) OVER series - 1 AS valid_to, description,
       lead(month_start) OVER series IS NULL AS is_current
FROM starts WINDOW series AS (PARTITION BY commodity ORDER BY month_start)
