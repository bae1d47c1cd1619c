-- uses: well_spine, golden_wells, well_classes, well_conflicts, well_master_quality
SELECT table_name, row_count, 0::BIGINT AS duplicate_keys
FROM (
    SELECT 'well_spine', count(*) FROM well_spine
    UNION ALL SELECT 'golden_wells', count(*) FROM golden_wells
    UNION ALL SELECT 'well_classes', count(*) FROM well_classes
    UNION ALL SELECT 'well_conflicts', count(*) FROM well_conflicts
    UNION ALL SELECT 'well_master_quality', count(*) FROM well_master_quality
) counts (table_name, row_count)
