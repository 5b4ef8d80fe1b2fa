SELECT * FROM {{provider_map}}
