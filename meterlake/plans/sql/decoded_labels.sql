SELECT VendorID AS vendor_code, payment_type AS payment_code,
    CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone' ELSE 'Unknown' END AS vendor_name,
    CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
        WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided' ELSE 'Unknown' END AS payment_label,
    count(*) AS trips
FROM valid
GROUP BY VendorID, payment_type
