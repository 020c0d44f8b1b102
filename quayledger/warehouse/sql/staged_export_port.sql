SELECT try_cast(regexp_extract(COLUMNS('^(port|cty_code|e_commodity)$'), '^ *([+-]?\d+) *$', 1) AS INT) AS '\1',
       try_cast(regexp_extract(COLUMNS('^(.*_mo)$'), '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS '\1',
       year::INT AS export_year, month::INT AS export_month, cty_name, e_commodity_sdesc, summary_lvl, comm_lvl
FROM export_port
