WITH tested AS (
    SELECT *, concat_ws(',',
        if(is_missing(latitude) OR abs(as_number(latitude)) <= 90, NULL, 'latitude'),
        if(is_missing(longitude) OR abs(as_number(longitude)) <= 180, NULL, 'longitude'),
        if(is_missing(location_type) OR as_number(location_type) IS NULL, NULL, 'location_type'),
        if(is_missing(start_year) OR as_integer(start_year) BETWEEN 1500 AND 2100,
           NULL, 'start_year'),
        if(is_missing(updated_year) OR as_integer(updated_year) BETWEEN 1500 AND 2100,
           NULL, 'updated_year')
    ) AS failed_columns
    FROM centre_rows
)
SELECT source_file, row_no, centre_name, failed_columns,
       EXISTS (SELECT 1 FROM centre_patches p WHERE p.centre_name = t.centre_name) AS has_patch
FROM tested t
WHERE len(split(failed_columns, ',')) >= 2
