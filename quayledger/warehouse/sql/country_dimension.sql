-- uses: typed_rows
WITH names AS (
    SELECT cty_code, upper(trim(cty_name, ' ')) AS name, count(*) AS n,
           min(month_start) AS earliest, max(month_start) AS latest
    FROM typed_rows
    WHERE geo_level = 'hs' AND summary_lvl = 'DET' AND cty_code IS NOT NULL AND trim(cty_name, ' ') <> ''
    GROUP BY ALL
)
SELECT cty_code, first(name ORDER BY latest DESC, n DESC, name) AS cty_name, count(*) AS name_count,
       min(earliest) AS first_month, max(latest) AS last_month,
       min((SELECT min(c.iso3) FROM country_iso3 c WHERE upper(trim(c.name, ' ')) = names.name)) AS iso3
FROM names GROUP BY cty_code
