-- uses: inspected_payments
SELECT transaction_id, user_agent, os_family, device_type, os_major, os_version, info_legacy_os FROM inspected_payments
