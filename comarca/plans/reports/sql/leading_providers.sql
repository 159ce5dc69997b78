SELECT department_id, provider_of(email) AS provider, count(DISTINCT centre_id) AS centres
FROM build_centres
JOIN build_centre_emails USING (centre_id)
WHERE email IS NOT NULL AND department_id IS NOT NULL
GROUP BY department_id, provider
QUALIFY centres = max(centres) OVER (PARTITION BY department_id)
