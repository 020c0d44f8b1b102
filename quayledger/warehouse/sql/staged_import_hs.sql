SELECT try_cast(regexp_extract(COLUMNS('^(cty_code|district|i_commodity)$'), '^ *([+-]?\d+) *$', 1) AS INT) AS '\1',
       try_cast(regexp_extract(COLUMNS('^(gen_val_..|air_.*|ves_..._mo)$'),
                               '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS '\1',
       year::INT AS import_year, month::INT AS import_month,
       cty_name, dist_name, i_commodity_sdesc, summary_lvl, comm_lvl, last_update,
       COLUMNS('^(cc_|cnt_|gen_qy|unit_|ves_..._yr)')
FROM import_hs
