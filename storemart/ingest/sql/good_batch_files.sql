SELECT * FROM (
    SELECT file_id, if(json_valid(body), body, NULL)::JSON AS batch,
           try_strptime(batch ->> 'batch_timestamp', '%Y-%m-%dT%H:%M:%S') AS batch_timestamp
    FROM batch_files)
WHERE batch_timestamp IS NOT NULL
