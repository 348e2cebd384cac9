"""Column functions: missing values, numbers, slots, paths and KPI formulas."""
