WITH {{keys}}
SELECT split, TransactionID, id_30, DeviceInfo,
       replace(regexp_extract(id_30, '(?s)^(.*) ', 1), ' ', '_') AS OS_id_30,
       string_split(id_30, ' ')[-1] AS Version_id_30,
       string_split(DeviceInfo, '/')[1] AS DeviceName,
       string_split(DeviceInfo, '/')[2] AS DeviceVersion
FROM readings
