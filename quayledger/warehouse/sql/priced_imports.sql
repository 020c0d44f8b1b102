-- uses: import_rows
SELECT * FROM import_rows WHERE quantity_mo > 0 AND gen_qy1_mo_flag IS DISTINCT FROM 'M' AND unit_qy1 <> '-'
