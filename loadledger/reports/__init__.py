"""Read-only reports on raw deliveries and on the audit logs."""
