WITH spellings AS (
    SELECT register, province_id, department AS spelling, count(*) AS lost_rows
    FROM unplaced_rows
    WHERE department <> 's/d'
    GROUP BY ALL
), pairs AS (
    -- levenshtein() counts bytes, so the characters of each pair are first given one-byte codes.
    SELECT s.*, department_id, match_name,
           list_distinct(split(spelling || match_name, '')) AS alphabet
    FROM spellings s
    JOIN department_keys USING (province_id)
    WHERE abs(length(spelling) - length(match_name)) <= 3
)
SELECT register, province_id, spelling, department_id, match_name AS replacement,
       levenshtein(in_alphabet(spelling), in_alphabet(match_name)) AS distance, lost_rows
FROM pairs
WHERE distance <= 3
QUALIFY distance = min(distance) OVER (PARTITION BY register, province_id, spelling)
