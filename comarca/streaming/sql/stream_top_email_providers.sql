SELECT department_id, provider, centres
FROM leading_providers
