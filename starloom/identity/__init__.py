"""Identity resolution: find customers with multiple IDs, and mismatches between CRM and ERP records."""
