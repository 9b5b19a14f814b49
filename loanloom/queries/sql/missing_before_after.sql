-- uses: permit_cells, placed_permits
WITH counts AS (
    SELECT column_name, place, count(id) AS n_raw, count(x) AS raw_known,
        count(permit_id) AS n_kept, count(x) FILTER (permit_id IS NOT NULL) AS kept_known,
        if(column_name = 'estimated_cost', count(filled_cost), kept_known) AS final_known
    FROM permit_cells LEFT JOIN placed_permits ON id = permit_id GROUP BY column_name, place)
SELECT column_name, place,
    round_even(10000 * (n_raw - raw_known) / greatest(n_raw, 1), 0) / 100 AS raw_pct,
    CASE WHEN column_name <> 'street_number_suffix'
         THEN round_even(10000 * (n_kept - kept_known) / greatest(n_kept, 1), 0) / 100
    END AS kept_pct,
    CASE WHEN column_name NOT IN (
            'street_number_suffix', 'unit_suffix', 'voluntary_soft_story_retrofit',
            'tidf_compliance', 'site_permit', 'structural_notification')
         THEN round_even(10000 * (n_kept - final_known) / greatest(n_kept, 1), 0) / 100
    END AS final_pct
FROM counts
