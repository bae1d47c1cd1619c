-- uses: live_allocations
SELECT idrec, md5(idrec) AS allocation_key, idrecunit AS unit_id, dttm AS allocated_at,
    volprodallocoil / 0.158987294928 AS oil_bbl, volprodalloccond / 0.158987294928 AS condensate_bbl,
    volprodallocngl / 0.158987294928 AS ngl_bbl, volprodallocwater / 0.158987294928 AS water_bbl,
    volprodallocgas / 28.316846592 AS gas_mcf, durdown * 24 AS downtime_hours, nrihcliq * 100 AS nri_oil_pct,
    1 / nullif(densityalloc, 0) / 7.07409872233005e-06 - 131.5 AS api_gravity, synced_at
FROM live_allocations
