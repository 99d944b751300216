WITH {{keys}}
SELECT split, TransactionID, isFraud, TransactionDT, TransactionAmt, ProductCD, card1,
       is_matched AS has_identity, id_01, id_30, DeviceType, DeviceInfo
FROM payments LEFT JOIN readings USING (split, TransactionID)
