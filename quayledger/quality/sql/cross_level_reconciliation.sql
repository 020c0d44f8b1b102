-- uses: typed_rows
WITH sums AS (
    SELECT flow, cty_code, commodity, year,
           sum(value_mo) FILTER (geo_level = 'hs') AS district_value,
           sum(value_mo) FILTER (geo_level = 'port') AS port_value,
           sum(value_mo) FILTER (geo_level = 'state') AS state_value,
           [coalesce(district_value, 0), coalesce(port_value, 0), coalesce(state_value, 0)] AS filled,
           count(DISTINCT geo_level) AS levels
    FROM typed_rows WHERE is_detail AND value_mo IS NOT NULL GROUP BY flow, cty_code, commodity, year
)
SELECT * EXCLUDE (filled, levels), list_max(filled) - list_min(filled) AS gap,
       levels = 3 AND 100 * gap <= list_max(filled) AS agrees
FROM sums
