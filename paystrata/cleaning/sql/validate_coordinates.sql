-- uses: inspected_payments
SELECT transaction_id, geo_location, lat, lon, dq_geo_unparseable, dq_geo_outside_indonesia, outside_either_axis
FROM inspected_payments
