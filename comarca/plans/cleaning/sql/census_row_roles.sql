SELECT source_file, row_no, role, area, area_name
FROM labelled_census_rows
