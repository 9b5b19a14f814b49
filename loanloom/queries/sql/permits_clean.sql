-- uses: placed_permits
SELECT permit_id, nullif(permit_number, '') AS permit_number,
    nullif(permit_type_definition, '') AS permit_type_definition,
    nullif(filed_date, '') AS filed_date, street_number, nullif(street_name, '') AS street_name,
    unit_number, nullif(description, '') AS description,
    nullif(current_status, '') AS current_status, filled_cost AS estimated_cost,
    nullif(existing_construction_type, '') AS existing_construction_type, supervisor_district,
    nullif(neighborhood, '') AS neighborhood, zipcode
FROM placed_permits
