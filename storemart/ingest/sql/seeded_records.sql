-- uses: seed_load
SELECT *, dataset AS raw_table FROM seed_load WHERE outcome = 'loaded'
