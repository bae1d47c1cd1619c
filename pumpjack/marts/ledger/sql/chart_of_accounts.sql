-- uses: live_masters, statement_map
SELECT master_id AS account_id, a.main_account, a.sub_account,
    coalesce(MAP {'R': 'REVENUE', 'X': 'EXPENSE', 'A': 'ASSET', 'L': 'LIABILITY', 'E': 'EQUITY'}[type_code], 'OTHER')
        AS account_class,
    count(sheet_row) > 0 AS is_statement_account, bool_or(m.is_subtraction) IS TRUE AS is_subtraction,
    max(m.report_header) AS report_header,
    CASE WHEN max(m.report_header) SIMILAR TO '(OIL|GAS|NGL) REVENUE( DEDUCTS)?' THEN 'Revenue'
        WHEN max(m.report_header) SIMILAR TO '(OIL|GAS|NGL) PRODUCTION TAXES|AD VAL TAXES'
            THEN 'Production & Ad Valorem Taxes'
        WHEN max(m.report_header) SIMILAR TO 'LEASE MAINTENANCE|SERVICES & REPAIRS|(SURFACE|RENTAL) EQUIPMENT'
            '|WELL SERVICING & DH EQUIP|COMPANY LABOR|CONTRACT LABOR & SUPERVISION|CHEMICALS & TREATING'
            '|3RD PTY WTR & DSPL|COMPANY WTR & DISPOSAL|FUEL & POWER|WEATHER|COPAS OVERHEAD|NON-OP LOE'
            '|MIDSTREAM GL INJECTION|OTHER' THEN 'Lease Operating Expenses'
        WHEN max(m.report_header) SIMILAR TO 'CMPNY PR & BNFT|CNSL & CNTR EMP|HARDWR & SOFTWR|OFFICE RENT'
            '|CORP (FEES|INSURANCE)|AUDIT|LEGAL|REAL PROP TAX|TRAVEL|UTIL & INTERNET|VEHICLES|SUPPLIES & EQP'
            '|MISCELLANEOUS' THEN 'G&A'
        WHEN max(m.report_header) SIMILAR TO '(OVERHEAD|WELL SERVICING|MISC) INCOME' THEN 'Other Income'
        WHEN max(m.report_header) SIMILAR TO '(DEV|MIDSTREAM) CAPEX' THEN 'Capital Expenses'
        WHEN max(m.report_header) SIMILAR TO 'HEDGE SETTLEMENTS|CANCELED HEDGES' THEN 'Derivatives'
        ELSE MAP {'WORKOVER EXPENSES': 'Workover Expenses', 'P&A': 'P & A Expenses', 'O&G LEASEHOLD': 'Leasehold',
            'MIDSTREAM DEAL COSTS': 'Midstream', 'INVENTORY': 'Inventory'}[max(m.report_header)] END AS category
FROM live_masters a LEFT JOIN statement_map m ON m.account = a.code
WHERE kind = 'account'
GROUP BY master_id, a.main_account, a.sub_account, type_code
