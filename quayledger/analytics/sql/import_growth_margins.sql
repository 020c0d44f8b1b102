-- uses: import_rows
WITH yearly AS (SELECT cty_code, commodity, year, sum(value_mo) AS value FROM import_rows GROUP BY ALL)
SELECT cty_code, year, coalesce(sum(earlier), 0) AS previous_value, coalesce(sum(value), 0) AS total_value,
       coalesce(sum(value) FILTER (earlier IS NULL), 0) AS from_new,
       coalesce(-sum(earlier) FILTER (value IS NULL), 0) AS from_discontinued,
       coalesce(sum(value - earlier), 0) AS from_continuing
FROM yearly
FULL JOIN (SELECT cty_code, commodity, year + 1 AS year, value AS earlier FROM yearly) USING (cty_code, commodity, year)
WHERE year IN (SELECT year FROM yearly) AND year - 1 IN (SELECT year FROM yearly)
GROUP BY cty_code, year
