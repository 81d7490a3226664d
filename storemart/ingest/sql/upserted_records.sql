-- uses: batch_file_upsert
SELECT *, 'raw_' || dataset AS raw_table FROM batch_file_upsert
