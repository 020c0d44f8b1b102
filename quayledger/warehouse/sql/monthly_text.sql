-- The six monthly tables as one, still as text, with common names for what the two flows call differently.
SELECT *, split_part(table_name, '_', 1) AS flow, split_part(table_name, '_', 2) AS geo_level,
       coalesce(i_commodity, e_commodity) AS hts6,
       coalesce(i_commodity_sdesc, e_commodity_sdesc) AS description,
       coalesce(district, port, state) AS place,
       coalesce(gen_val_mo, all_val_mo) AS value_mo,
       coalesce(gen_val_yr, all_val_yr) AS value_yr,
       coalesce(gen_qy1_mo, qty_1_mo) AS quantity_mo
FROM (
    SELECT 'import_hs' AS table_name, *, to_json(t)::VARCHAR AS whole_row FROM import_hs t
    UNION ALL BY NAME SELECT 'export_hs' AS table_name, *, to_json(t)::VARCHAR AS whole_row FROM export_hs t
    UNION ALL BY NAME SELECT 'import_port' AS table_name, *, to_json(t)::VARCHAR AS whole_row FROM import_port t
    UNION ALL BY NAME SELECT 'export_port' AS table_name, *, to_json(t)::VARCHAR AS whole_row FROM export_port t
    UNION ALL BY NAME SELECT 'import_state' AS table_name, *, to_json(t)::VARCHAR AS whole_row FROM import_state t
    UNION ALL BY NAME SELECT 'export_state' AS table_name, *, to_json(t)::VARCHAR AS whole_row FROM export_state t
)
