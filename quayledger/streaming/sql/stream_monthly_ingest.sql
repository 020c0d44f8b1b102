-- uses: response_rows
SELECT pull_id, commodity_prefix, row_no, flow, geo_level, year, month, place, cty_code, commodity, value_mo
FROM response_rows JOIN (
    SELECT min(response_id) AS response_id, pull_id, commodity_prefix
    FROM judged_responses WHERE good GROUP BY pull_id, flow, geo_level, commodity_prefix, body
) USING (response_id)
