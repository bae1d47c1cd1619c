-- uses: unit_headers, live_entries
SELECT header_id AS completion_id, header_name AS completion_name, unit_id, eid, entry_type AS typed_status,
    CASE WHEN upper(entry_type) SIMILAR TO
            'PRODUCER|ACT(IVE)?|COMPLETING|ESP( - OWNED)?|FLOWING( - (CAS|TUB)ING)?|GAS LIFT' THEN 'PRODUCING'
        WHEN upper(entry_type) SIMILAR TO 'SHUT-IN|SI|INA|SUSPENDED|INACTIVE( (COMPLETED|INJECTOR|PRODUCER))?'
            THEN 'SHUT_IN'
        WHEN upper(entry_type) SIMILAR TO 'INJ(ECTOR)?' THEN 'INJECTING'
        WHEN upper(entry_type) SIMILAR TO 'T&?A' THEN 'TEMP_ABANDONED'
        WHEN upper(entry_type) SIMILAR TO 'P & A|(PLUGGED (&|AND) )?ABANDONED' THEN 'PLUGGED_ABANDONED'
        ELSE replace(upper(entry_type), ' ', '_') END AS status,
    dttm::DATE AS status_date, (DATE '2025-07-01' - status_date)::INT AS days_in_status
FROM unit_headers LEFT JOIN live_entries ON kind = 'status' AND idrecparent = header_id AND dttm < TIMESTAMP '2025-07-02'
WHERE header_kind = 'completion'
QUALIFY row_number() OVER (PARTITION BY header_id ORDER BY dttm DESC, idrec DESC) = 1
