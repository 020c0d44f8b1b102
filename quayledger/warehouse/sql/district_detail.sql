-- uses: typed_rows
SELECT * FROM typed_rows WHERE is_detail AND geo_level = 'hs'
