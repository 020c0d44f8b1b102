SELECT try_cast(regexp_extract(COLUMNS('^(port|cty_code|i_commodity)$'), '^ *([+-]?\d+) *$', 1) AS INT) AS '\1',
       try_cast(regexp_extract(COLUMNS('^(.*_mo)$'), '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS '\1',
       year::INT AS import_year, month::INT AS import_month, cty_name, i_commodity_sdesc, summary_lvl, comm_lvl
FROM import_port
