-- uses: import_revision_upsert
SELECT cty_code, make_date(year, month, 1) AS month_start, count(*) AS row_count,
       coalesce(sum(gen_val_mo), 0) AS total_value
FROM import_revision_upsert GROUP BY ALL
