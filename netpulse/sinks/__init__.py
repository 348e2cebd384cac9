"""Writers for the counter lake, KPI store, alarm table and reports."""
