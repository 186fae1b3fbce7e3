WITH iot_raw AS {sensor_documents}
SELECT * FROM {sensor_daily_pivot}
