-- uses: judged_responses
SELECT response_id, (position - 1)::INT AS row_no, flow, geo_level,
       cells[list_position(header, 'YEAR')] AS year,
       cells[list_position(header, 'MONTH')] AS month,
       cells[list_position(header, 'SUMMARY_LVL')] AS summary_lvl,
       cells[list_position(header, CASE geo_level WHEN 'hs' THEN 'DISTRICT' ELSE upper(geo_level) END)] AS place,
       cells[list_position(header, 'CTY_CODE')] AS cty_code,
       cells[list_position(header, 'CTY_NAME')] AS cty_name,
       cells[list_position(header, if(flow = 'export', 'E_COMMODITY', 'I_COMMODITY'))] AS commodity,
       cells[list_position(header, if(flow = 'export', 'E_COMMODITY_SDESC', 'I_COMMODITY_SDESC'))] AS description,
       cells[list_position(header, if(flow = 'export', 'ALL_VAL_MO', 'GEN_VAL_MO'))] AS value_mo,
       cells[list_position(header, 'AIR_WGT_MO')] AS air_wgt_mo
FROM (
    SELECT response_id, flow, geo_level, array_pop_back(arrays[1]) AS header,
           unnest(arrays) AS cells, generate_subscripts(arrays, 1) AS position
    FROM judged_responses WHERE good
)
WHERE position > 1
