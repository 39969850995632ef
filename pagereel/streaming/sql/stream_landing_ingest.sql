SELECT * FROM ${parse_landed_bodies} WHERE file_path LIKE 'raw/movie/%'
