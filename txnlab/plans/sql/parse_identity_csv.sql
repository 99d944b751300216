WITH {{good_records}}
SELECT line_id, feed, f[1]::BIGINT AS TransactionID,
       f[2]::DOUBLE AS id_01, f[3]::DOUBLE AS id_02, f[4]::DOUBLE AS id_03, f[5]::DOUBLE AS id_04,
       f[6]::DOUBLE AS id_05, f[7]::DOUBLE AS id_06, f[8]::DOUBLE AS id_07, f[9]::DOUBLE AS id_08,
       f[10]::DOUBLE AS id_09, f[11]::DOUBLE AS id_10, f[12]::DOUBLE AS id_11, f[13] AS id_12,
       f[14]::DOUBLE AS id_13, f[15]::DOUBLE AS id_14, f[16] AS id_15, f[17] AS id_16,
       f[18]::DOUBLE AS id_17, f[19]::DOUBLE AS id_18, f[20]::DOUBLE AS id_19,
       f[21]::DOUBLE AS id_20, f[22]::DOUBLE AS id_21, f[23]::DOUBLE AS id_22, f[24] AS id_23,
       f[25]::DOUBLE AS id_24, f[26]::DOUBLE AS id_25, f[27]::DOUBLE AS id_26, f[28] AS id_27,
       f[29] AS id_28, f[30] AS id_29, f[31] AS id_30, f[32] AS id_31, f[33]::DOUBLE AS id_32,
       f[34] AS id_33, f[35] AS id_34, f[36] AS id_35, f[37] AS id_36, f[38] AS id_37,
       f[39] AS id_38, f[40] AS DeviceType, f[41] AS DeviceInfo
FROM good_records WHERE feed IN ('train_identity', 'test_identity')
