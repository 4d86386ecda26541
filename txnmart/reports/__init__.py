"""Business KPIs, data quality reports and run monitoring. Each report is a DataFrame; the caller handles rendering."""
