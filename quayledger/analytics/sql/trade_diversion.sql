-- uses: import_rows
WITH compared AS (SELECT * FROM import_rows WHERE year IN (2024, 2025) AND month >= 2)
SELECT *, value_before / sum(value_before) OVER market AS share_before,
       value_after / sum(value_after) OVER market AS share_after,
       share_before * sum(value_after) OVER market AS expected_after
FROM (
    SELECT commodity, cty_code, sum(if(year = 2024, value_mo, 0)) AS value_before,
           sum(if(year = 2025, value_mo, 0)) AS value_after
    FROM compared
    WHERE commodity IN (SELECT commodity FROM compared WHERE year = 2024 AND cty_name = 'CHINA')
      AND commodity IN (SELECT commodity FROM compared WHERE year = 2025)
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY commodity)
