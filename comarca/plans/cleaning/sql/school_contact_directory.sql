WITH marked AS (
    SELECT source_file, row_no,
           or_no_data(school_code) AS school_code, or_no_data(school_name) AS school_name,
           or_no_data(sector) AS sector, or_no_data(setting) AS setting,
           or_no_data(address) AS address, or_no_data(postcode) AS postcode,
           or_no_data(phone_area) AS phone_area, or_no_data(phone) AS phone,
           or_no_data(locality_code) AS locality_code, or_no_data(locality) AS locality,
           or_no_data(email_text) AS email_text
    FROM school_rows
    WHERE is_set(mainstream)
)
SELECT *,
       len([cell FOR cell IN [school_code, school_name, sector, setting, address, postcode,
                              phone_area, phone, locality_code, locality, email_text]
            IF cell = 's/d']) AS missing_cells
FROM marked
