SELECT centre_id, field_name, patch_id, old_value, new_value
FROM centre_cells
WHERE patch_id IS NOT NULL
