SELECT * FROM vendor_comparison
