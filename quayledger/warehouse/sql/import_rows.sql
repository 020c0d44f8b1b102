-- uses: trade_rows
SELECT * FROM trade_rows WHERE table_name = 'import_hs'
