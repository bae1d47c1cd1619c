-- uses: live_drilling, golden_wells
SELECT d.*, eid FROM live_drilling d LEFT JOIN golden_wells ON drilling_id = well_id
