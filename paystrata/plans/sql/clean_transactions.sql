-- uses: located_payments
SELECT
    * EXCLUDE (is_blank, raw_status, outside_either_axis, os_family, device_type, os_major, os_version, info_legacy_os),
    os_family, device_type, os_major, os_version, info_legacy_os,
    list_bool_or([*COLUMNS('^dq_')]) AS dq_any_issue
FROM located_payments
