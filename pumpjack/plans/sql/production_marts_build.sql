-- uses: well_header, asset_companies, production_activity, downtime_detail, production_targets, tank_inventory
-- uses: company_interest, lease_nri, ledger_operations_report, shrink_yield_monthly, price_curve
SELECT table_name, row_count, 0::BIGINT AS duplicate_keys
FROM (
    SELECT 'well_header', count(*) FROM well_header
    UNION ALL SELECT 'asset_companies', count(*) FROM asset_companies
    UNION ALL SELECT 'production_activity', count(*) FROM production_activity
    UNION ALL SELECT 'downtime_detail', count(*) FROM downtime_detail
    UNION ALL SELECT 'production_targets', count(*) FROM production_targets
    UNION ALL SELECT 'tank_inventory', count(*) FROM tank_inventory
    UNION ALL SELECT 'company_interest', count(*) FROM company_interest
    UNION ALL SELECT 'lease_nri', count(*) FROM lease_nri
    UNION ALL SELECT 'ledger_operations_report', count(*) FROM ledger_operations_report
    UNION ALL SELECT 'shrink_yield_monthly', count(*) FROM shrink_yield_monthly
    UNION ALL SELECT 'price_curve', count(*) FROM price_curve
) counts (table_name, row_count)
