"""DataFrame operators: ingestion, topology, aggregation, KPIs, alerts, alarms, reports and quality."""
