SELECT row_number() OVER ()::INTEGER AS ordinal, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS column_type
FROM (DESCRIBE published_movies)
