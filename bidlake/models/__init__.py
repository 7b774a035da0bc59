"""Models trained on the records: sectors, risks, expected values, peer groups and anomalies."""
