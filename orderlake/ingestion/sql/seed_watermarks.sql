SELECT object_name, TIMESTAMP '1900-01-01' AS last_watermark,
       'SEEDED' AS last_run_status, 'initial-seed' AS last_run_id
FROM source_config
WHERE upper(rtrim(load_type, ' ')) = 'INCREMENTAL'
