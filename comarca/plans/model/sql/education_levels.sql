SELECT level_id::BIGINT AS level_id, level
FROM (VALUES (1, 'Nivel inicial - Jardín Maternal'), (2, 'Nivel inicial - Jardín de Infantes'),
             (3, 'Primario'), (4, 'Secundario'), (5, 'Secundario - INET'), (6, 'SNU'),
             (7, 'SNU - INET')) AS labels (level_id, level)
