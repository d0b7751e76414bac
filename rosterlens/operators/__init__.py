"""Reports built from the roster tables: staffing, absence, overtime, workload, contracts and audits."""
