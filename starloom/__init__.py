"""Starloom: a sales warehouse on PySpark, from raw CRM and ERP feeds to a star schema."""
