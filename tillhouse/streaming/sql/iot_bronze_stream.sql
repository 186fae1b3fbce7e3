-- raw_payload is equal in content only; its spelling is free.
SELECT * EXCLUDE (loaded_at) FROM {sensor_documents}
