SELECT as_integer(province_code) AS province_id, province
FROM centres_before_aliases
WHERE province_id IS NOT NULL AND province <> 's/d'
GROUP BY province_id, province
QUALIFY row_number() OVER (PARTITION BY province_id ORDER BY count(*) DESC, province) = 1
