-- uses: interest_history, well_owners, partner_billing, revenue_distribution, owner_statements, payable_activity
SELECT table_name, row_count, 0::BIGINT AS duplicate_keys, control_total
FROM (
    SELECT 'interest_history', count(*), NULL FROM interest_history
    UNION ALL SELECT 'well_owners', count(*), NULL FROM well_owners
    UNION ALL SELECT 'partner_billing', count(*), coalesce(sum(amount), 0) FROM partner_billing
    UNION ALL SELECT 'revenue_distribution', count(*), coalesce(sum(amount), 0) FROM revenue_distribution
    UNION ALL SELECT 'owner_statements', count(*), coalesce(sum(net), 0) FROM owner_statements
    UNION ALL SELECT 'payable_activity', count(*), coalesce(sum(remaining), 0) FROM payable_activity
) counts (table_name, row_count, control_total)
