"""netpulse: network performance analytics on Spark."""
