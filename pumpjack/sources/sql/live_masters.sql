SELECT master_id, kind, is_active, is_held, close_date, completion_date,
    nullif(trim(COLUMNS(['code', 'name', 'main_account', 'sub_account', 'type_code']), ' '), '')
FROM ledger_masters
