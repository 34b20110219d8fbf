"""Apply CRM deliveries to stored tables. Every update is idempotent and safe to rerun after an interruption."""
