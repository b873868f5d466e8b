SELECT * FROM gold_vendor_summary
