-- uses: located_payments
SELECT transaction_id, lat, lon, province, city, city_type, geo_match_method, region_group, dq_geo_unmatched
FROM located_payments
