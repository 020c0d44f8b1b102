SELECT try_cast(regexp_extract(COLUMNS('^(cty_code|district|e_commodity)$'), '^ *([+-]?\d+) *$', 1) AS INT) AS '\1',
       try_cast(regexp_extract(COLUMNS('^(..._val_..|..._wgt_..|qty_._..)$'),
                               '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS '\1',
       year::INT AS export_year, month::INT AS export_month,
       cty_name, dist_name, e_commodity_sdesc, summary_lvl, comm_lvl, last_update, COLUMNS('^cc_|^unit_|_flag$')
FROM export_hs
