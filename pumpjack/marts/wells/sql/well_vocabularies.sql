-- uses: live_wells, state_codes
SELECT record_id,
    coalesce(postal_code, w.state) AS state,
    CASE WHEN status SIMILAR TO 'PRODUCER|ACT(IVE)?|COMPLETING|ESP( - OWNED)?|FLOWING( - (CAS|TUB)ING)?|GAS LIFT'
            THEN 'PRODUCING'
        WHEN status SIMILAR TO 'SHUT-IN|SI|INA|SUSPENDED|INACTIVE( (COMPLETED|INJECTOR|PRODUCER))?' THEN 'SHUT_IN'
        WHEN status IN ('INJECTOR', 'INJ') THEN 'INJECTING'
        WHEN status IN ('TA', 'T&A') THEN 'TEMP_ABANDONED'
        WHEN status SIMILAR TO 'P & A|(PLUGGED (&|AND) )?ABANDONED' THEN 'PLUGGED_ABANDONED'
        ELSE replace(status, ' ', '_') END AS status,
    CASE WHEN configuration IN ('MULTI-LATERAL', 'MULTIPLE LATERALS', 'HORIZONTAL RE-ENTRY', 'PILOT & LATERAL',
            'PILOT & HORIZONTAL', 'PILOT HOLE AND LATERAL') THEN 'HORIZONTAL'
        WHEN configuration IN ('DEVIATED', 'DR') THEN 'DIRECTIONAL'
        WHEN configuration IN ('UNDETERMINED', 'SOUTH') OR configuration IS NULL THEN 'UNKNOWN'
        ELSE configuration END AS configuration,
    CASE WHEN lift_method IN ('ROD PUMP', 'PUMPING') THEN 'ROD_PUMP'
        WHEN lift_method IN ('GAS LIFT', 'JET PUMP') THEN replace(lift_method, ' ', '_')
        WHEN lift_method = 'PLUNGER ASSISTED GAS LIFT' THEN 'PLUNGER_GAS_LIFT'
        WHEN lift_method = 'PLUNGER LIFT - CONV' THEN 'PLUNGER_LIFT'
        WHEN lift_method = 'NON-OP' THEN 'NON_OPERATED'
        WHEN lift_method NOT IN ('SHUT IN', 'TEMP ABANDONED', 'PLUGGED & ABANDONED', 'UNKNOWN')
            THEN lift_method END AS lift_method
FROM (SELECT record_id, upper(COLUMNS(['state', 'status', 'configuration', 'lift_method'])) FROM live_wells) w
LEFT JOIN state_codes ON state_name = w.state
