-- uses: economics_monthly, run_months
FROM economics_monthly
WHERE doc_id IN (SELECT doc_id FROM run_months WHERE run_name IN ('Mid Year Reserves', 'Year End Reserves'))
